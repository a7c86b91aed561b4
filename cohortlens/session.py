"""Session helpers: building a session, and where jobs write their tables.

Jobs write their outputs under one root folder, named by the session setting
``cohortlens.output.dir`` or else a folder in ``spark.checkpoint.dir``, which
all executors share.  Lineage is cut with ``DataFrame.checkpoint()`` into
``spark.checkpoint.dir``.  Only a session within one process may leave both
unset, as in tests: it gets a new temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_KEY = "cohortlens.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "cohortlens") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE is on so shuffles coalesce and skewed joins split at run time;
    the session time zone is UTC because export timestamps are UTC.  The
    shuffle partition count is left to the cluster's configuration unless
    given (AQE coalesces small partitions either way).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _temporary_folder(spark: SparkSession, setting: str) -> str:
    """A new local folder, for sessions whose executors run in this process."""
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {setting} to a folder that all executors share")
    return tempfile.mkdtemp(prefix="cohortlens-")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (see module docstring)."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        root = f"{shared.rstrip('/')}/cohortlens" if shared else _temporary_folder(spark, OUTPUT_DIR_KEY)
        spark.conf.set(OUTPUT_DIR_KEY, root)
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set here only where the session names none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or _temporary_folder(spark, "spark.checkpoint.dir"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as table ``name`` under the output root and return the
    written table read back, so callers continue from stored data."""
    spark = df.sparkSession
    path = output_path(spark, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # Reading with the written schema keeps partition columns typed as
    # written instead of re-inferring them from folder names.
    return spark.read.schema(df.schema).format(fmt).load(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_output(spark: SparkSession, name: str, schema: StructType) -> DataFrame | None:
    """Table ``name`` as an earlier run wrote it under the output root, if one did."""
    path = output_path(spark, name)
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else None


def data_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")
