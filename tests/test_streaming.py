"""Incremental ingestion: each delivered file is appended exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.session import output_path
from cohortlens.streaming import ingest_new_exports


def test_each_delivery_is_ingested_once(spark, sf_small):
    episodes = spark.read.parquet(os.path.join(sf_small, "episodes.parquet"))
    drop = tempfile.mkdtemp(prefix="drop-")
    first = episodes.filter(F.col("row_id") % 2 == 0)
    second = episodes.filter(F.col("row_id") % 2 == 1)
    first.write.parquet(os.path.join(drop, "delivery=1"))
    table = "ingested_episodes_test"
    n1 = ingest_new_exports(spark, drop, table, episodes.schema)
    assert n1 == first.count()
    # nothing new: nothing appended
    assert ingest_new_exports(spark, drop, table, episodes.schema) == 0
    second.write.parquet(os.path.join(drop, "delivery=2"))
    n2 = ingest_new_exports(spark, drop, table, episodes.schema)
    assert n2 == second.count()
    stored = spark.read.parquet(output_path(spark, table))
    assert stored.count() == episodes.count()
    assert stored.select("row_id").distinct().count() == episodes.count()
    assert stored.filter(F.col("_source_file").isNull()).count() == 0
