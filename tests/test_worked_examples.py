"""Questionnaire scores of hand-written answers, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import instruments as I
from cohortlens.plans.cleaning import clean_satisfaction_frame
from cohortlens.plans.indicators import composite_frame
from cohortlens.sources import read_table


@pytest.mark.parametrize(("instrument", "scale", "answers", "expected"), [
    (I.PSS, "score", ["Agree"] * 18, 56.0),  # ten items of 4 and eight reversed ones of 2
    (I.PSS, "score", [" agree "] * 17 + ["-"], 54.0),
    (I.PSS, "score", ["Agree"] * 16, None),
    (I.BASIS24, "score", ["2"] * 24, 2.000004),  # the weights add up to 1.000002
    (I.YOQ, "score", ["1"] * 28, 28.0),
    (I.YOQ, "score", ["1"] * 27, None),
    (I.CPSS5, "score", [], 0.0),
    (I.PHQ9, "score", ["Nearly every day"] * 8 + [None], 24.0),
    (I.SDQ, "total", ["Not True"] * 25, 10.0),  # five reversed items of 2
    (I.SDQ, "ext", ["Certainly True"] * 25, 14.0),  # ten items of 2, three of them reversed to 0
])
def test_scores(spark, instrument, scale, answers, expected):
    frame = spark.createDataFrame([(answers,)], "answers array<string>")
    scored = I.with_item_values(frame, instrument).select(I.score(instrument)[scale].alias("s")).first().s
    assert scored == (None if expected is None else pytest.approx(expected, abs=1e-9))


def test_band_edges(spark):
    bounds = {10: "Minimal", 11: "Mild", 20: "Mild", 21: "Moderate", 40: "Moderate", 41: "Severe", 60: "Severe", 61: "Very Severe", 80: "Very Severe"}
    frame = spark.createDataFrame([(float(v),) for v in bounds], "v double")
    assert {r.v: r.b for r in frame.select("v", I.band_of(F.col("v"), I.CPSS5.bands).alias("b")).collect()} == bounds


def test_two_of_four_surveys_are_satisfied(spark, sf_small):
    template = read_table(spark, sf_small, "satisfaction_surveys").limit(1)
    answers = [(5, 4, 4, 4, 1), (5, 0, 0, 0, 0), (4, 4, 4, 1, 1), (0, 0, 0, 0, 0)]
    surveys = None
    for row in answers:
        values = {f"x{i}_score": F.lit(float(v)) for i, v in enumerate(row[1:], start=2)} | {f"x{i}_score": F.lit(None).cast("double") for i in (6, 7, 8)}
        first = {c: F.lit(None).cast("double") for c in ("x1_satisfied_with_services_score", "x1_services_helped_score")}
        one = template.withColumns(values | first | {"x1_overall_satisfied_score": F.lit(float(row[0])), "client_system_id": F.lit("c"), "provider_id": F.lit("1")})
        surveys = one if surveys is None else surveys.union(one)
    found = {r.form: (r.n_satisfied, r.n) for r in composite_frame(clean_satisfaction_frame(surveys)).collect()}
    assert found["All"] == (2, 4)
