"""Append newly arrived export files to a table.

Exports land as Parquet files in a drop folder, one file per delivery.
Reports are recomputed from the whole table, so ingestion only has to add
each new file once.  A Structured Streaming file source remembers which
files it has read in its checkpoint; run with the available-now trigger,
each call reads only the files that arrived since the last call, writes
them in bounded batches and stops.  The checkpoint lives under the
session's checkpoint folder, which on a cluster names shared storage, so
a restarted job resumes where the last one committed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.session import ensure_checkpoint_dir, output_path, read_output

# Files per micro-batch: bounds the memory of one batch however many
# deliveries are waiting.
MAX_FILES_PER_BATCH = 100


def _stored_rows(spark: SparkSession, table: str, schema: StructType) -> int:
    """Rows of the table so far; Parquet keeps them in its file footers."""
    stored = read_output(spark, table, schema)
    return 0 if stored is None else stored.count()


def ingest_new_exports(spark: SparkSession, drop_dir: str, table: str, schema: StructType,
                       max_files_per_batch: int = MAX_FILES_PER_BATCH) -> int:
    """Append every not yet ingested Parquet file of ``drop_dir`` to the
    table ``table`` under the output root, tagging rows with their source
    file.  Returns the number of rows appended by this call."""
    before = _stored_rows(spark, table, schema)
    checkpoint = f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{table}"
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_batch)
              .parquet(drop_dir)
              .withColumn("_source_file", F.col("_metadata.file_path")))
    query = (stream.writeStream.format("parquet")
             .option("path", output_path(spark, table))
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return _stored_rows(spark, table, stream.schema) - before
