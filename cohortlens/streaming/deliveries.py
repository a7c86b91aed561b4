"""Take in delivered export files as they arrive and keep the current version of every form.

An intake is a folder with three parts:

* ``seen``: the stream's checkpoint, with the files taken in so far;
* ``records``: every form of every file, parsed once, by the run that took it in;
* ``forms/<run>``: one row per form after that run, made from the run before and
  the new records alone.

Which version of a form is the current one depends on its file, not on when the
file was taken in, so files may come in any order.  A run that was interrupted is
finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.sources.exports import parse_two_row_exports

FILES = "file_id long, file_path string, delivered_at timestamp, content string"
#: Parquet files of deliveries in one batch of the stream, however many are waiting.
FILES_PER_BATCH = 100


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the runs whose tables were written to their end."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
    return sorted(int(status.getPath().getParent().getName()) for status in found or [])


def form_versions(records: DataFrame) -> DataFrame:
    """Latest version, deliveries and first delivery of each form in ``records``.

    Records without a whole-number form ID that fits into 64 bits are left out.
    A record is known by its ``file_id`` and ``record_number``.
    """
    version = F.struct(
        "file_id", F.regexp_extract("file_path", "^[^/]*/[^/]*/([^/]*)/", 1).alias("instrument"), "client_system_id",
        "collection", "date_completed", F.transform("answers", lambda a: a["response"]).alias("answers"))
    forms = records.withColumn("form_id", whole_form_id()).where("form_id is not null")
    return _latest_versions(forms.select(
        "form_id", F.struct("delivered_at", "file_id", "record_number").alias("latest"), version.alias("version"),
        F.lit(1).cast("long").alias("n_deliveries"), F.col("delivered_at").alias("first_delivered_at")))


def _latest_versions(versions: DataFrame) -> DataFrame:
    """One row for each form: its latest version, with all deliveries counted.

    Only keys and counts are grouped.  Answers, which take most of the memory, pass by
    the latest keys and are never sorted.
    """
    newest = versions.groupBy("form_id").agg(
        F.max("latest").alias("latest"), F.sum("n_deliveries").alias("n_deliveries"), F.min("first_delivered_at").alias("first_delivered_at"))
    found = versions.select("form_id", "latest", "version").join(newest.hint("shuffle_hash"), ["form_id", "latest"])
    return found.select("form_id", "latest", "version", "n_deliveries", "first_delivered_at")


def whole_form_id():
    """The form ID as a number; null where it is missing, not whole or too large."""
    return F.when(F.col("form_id").rlike("^[0-9]+$"), F.col("form_id").try_cast("bigint"))


def merge_versions(known: DataFrame, new: DataFrame) -> DataFrame:
    """Both tables of :func:`form_versions` as one; they have no record in common."""
    return _latest_versions(known.unionByName(new))


def _run_unsorted(stream: DataStreamWriter, spark: SparkSession) -> None:
    """Run a stream to its end whose tasks each write to one partition folder.

    Spark sorts a task's rows by folder before it writes them, and holds them for
    that, unless fewer files are open than it may keep open.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        stream.start().awaitTermination()
    finally:
        spark.conf.set(setting, before)


def take_in_deliveries(spark: SparkSession, arrivals: str, intake: str, files_per_batch: int = FILES_PER_BATCH) -> tuple[DataFrame, DataFrame]:
    """Take in what has arrived since the last run; return current forms and all records.

    ``arrivals`` holds Parquet files with one row for each delivered file (columns
    :data:`FILES`).  Files that are not CSV are passed over, and a ``file_id`` seen
    before is not taken in again.  ``intake`` is kept between runs.
    """
    runs = _finished(spark, f"{intake}/forms")
    run = runs[-1] + 1 if runs else 1
    files = (
        spark.readStream.schema(FILES).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
        .where(F.lower("file_path").endswith(".csv")).dropDuplicates(["file_id"])
    )
    parsed = parse_two_row_exports(files).withColumn("run", F.lit(run))
    stream = parsed.writeStream.format("parquet").partitionBy("run").option("path", f"{intake}/records").option(
        "checkpointLocation", f"{intake}/seen").outputMode("append").trigger(availableNow=True)
    _run_unsorted(stream, spark)
    records = spark.read.schema(parsed.schema).parquet(f"{intake}/records")
    forms = form_versions(records.where(F.col("run") >= run))
    if runs:
        forms = merge_versions(spark.read.parquet(f"{intake}/forms/{runs[-1]}"), forms)
    forms.write.mode("overwrite").parquet(f"{intake}/forms/{run}")
    return spark.read.parquet(f"{intake}/forms/{run}"), records
