"""Codes, labels and missing codes of made-up labelled columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.sources.labelled import decode_labelled


def test_codes_become_labels_or_null(spark, tmp_path):
    rows = [(1.0, "999", 5.5, " a ", None), (2.0, "2", -3.0, "", None), (9.0, None, None, "b", None), (None, " 1 ", 0.0, "c", None)]
    df = spark.createDataFrame(rows, "`@1a Sex` double, track string, score double, note string, unused int")
    df = df.select(
        F.col("`@1a Sex`").alias("@1a Sex", metadata={"value_labels": {"1": "Woman", "2": " "}, "missing_values": [9]}),
        F.col("track").alias("track", metadata={"value_labels": {"1": "One"}, "missing_values": ["999"]}),
        F.col("score").alias("score", metadata={"missing_range": [-9, -1]}), "note", "unused")
    df.coalesce(1).write.parquet(str(tmp_path / "file"))  # the labels travel with the file
    found = decode_labelled(spark.read.parquet(str(tmp_path / "file")))
    assert found.columns == ["x1a_sex", "track", "score", "note"]
    assert [tuple(r) for r in found.collect()] == [("Woman", None, "5.5", "a"), (None, "2", None, None), (None, None, None, "b"), (None, "One", "0", "c")]
