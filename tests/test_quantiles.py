"""Exact quantiles against sorted lists."""

from __future__ import annotations

import random
import statistics

from cohortlens.operators.quantiles import exact_quantiles


def test_medians_of_odd_and_even_counts(spark):
    groups = {"odd": [3.0, 1.0, 2.0], "even": [4.0, 1.0, 2.0, 9.0], "one": [5.5], "equal": [2.0] * 6, None: [1.0, None, 2.0], "none": [None]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    found = {r["g"]: r["median"] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"median": 0.5}).collect()}
    want = {name: statistics.median(kept) for name, values in groups.items() if (kept := [v for v in values if v is not None])}
    assert found == want


def test_quartiles_equal_percentile(spark):
    rng = random.Random(4)
    df = spark.createDataFrame([(rng.choice("aaab"), rng.choice(["x", "y"]), rng.gauss(0, 9)) for _ in range(999)], "g string, h string, v double")
    df.createOrReplaceTempView("made_up_values")
    want = spark.sql("select g, h, percentile(v, 0.25), percentile(v, 0.75) from made_up_values group by g, h").collect()
    found = exact_quantiles(df, ["g", "h"], "v", {"q1": 0.25, "q3": 0.75}).collect()
    assert len(found) == len(want) == 4
    for got, expected in zip(sorted(found), sorted(want), strict=True):
        assert got[:2] == expected[:2]
        assert abs(got[2] - expected[2]) < 1e-9 and abs(got[3] - expected[3]) < 1e-9
