"""Running totals against a plain loop, with groups that span many tasks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.running import add_running_totals, sort_groups


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_totals_span_tasks(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(["busy"] * 6 + ["b", "c", None, "z"]), i, rng.choice([None, 2**62, -5, 3])) for i in range(300)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        stored = sort_groups(spark.createDataFrame(rows, "who string, at int, n long"), ["who"], ["at"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    once = add_running_totals(stored, ["who"], {"place": F.lit(1), "total": F.col("n")})
    found = add_running_totals(once, ["who"], {"places": F.col("place")}).collect()
    want = []
    for who, group in groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])), key=lambda r: r[0]):
        group, total = list(group), 0
        for place, (_, at, n) in enumerate(group, 1):
            total = (total + (n or 0) + 2**63) % 2**64 - 2**63
            want.append((who, at, n, place, total, place * (place + 1) // 2, place == len(group)))
    got = [(r["who"], r["at"], r["n"], r["place"], r["total"], r["places"], r["is_last"]) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    stored = sort_groups(spark.createDataFrame([], "who string, at int"), ["who"], ["at"])
    assert add_running_totals(stored, ["who"], {"place": F.lit(1)}).collect() == []
