"""Reading the programme's Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads
are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import data_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))
