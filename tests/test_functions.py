"""Worked cases for the column expressions: white space, non-answers,
test accounts, IDs, rounds, dates and whole-number answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import (
    format_provider_id,
    is_non_answer,
    is_test_account,
    normalize_round_number,
    null_non_answer,
    parse_mixed_date,
    quarter_label,
    repair_year,
    round_label,
    squish,
    whole_number,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw,expected", [
    ("  Spanish\t", "Spanish"),
    ("Not  at  all", "Not at all"),   # no-break space inside
    (" Asian　", "Asian"),
    ("", ""),
    (None, None),
])
def test_squish(spark, raw, expected):
    assert one(spark, squish, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Don't Know", True), ("Prefer Not To Answer", True), ("No Gender Identify Selected", True),
    ("No Race Selected", True), ("No", False), ("Nope Selected", False), ("English", False),
])
def test_non_answers(spark, raw, expected):
    assert one(spark, is_non_answer, raw) is expected


def test_null_non_answer_squishes_first(spark):
    assert one(spark, null_non_answer, "  Don't Know ") is None
    assert one(spark, null_non_answer, " Housed ") == "Housed"


def test_test_accounts_are_case_sensitive(spark):
    df = spark.createDataFrame(
        [("DEMO1", "1"), ("demo1", "1"), ("7", "P-DEMO"), (None, "1"), ("7", None), ("7", "1")],
        "c string, p string")
    flags = [r.t for r in df.select(is_test_account("c", "p").alias("t")).collect()]
    assert flags == [True, False, True, True, True, False]


@pytest.mark.parametrize("raw,expected", [
    ("12", "12"), ("1234", "123-4"), ("12345", "123-45"), ("123456789", "123-45-6789"),
    ("ID: 34961", "349-61"), ("abc", None), (None, None),
])
def test_format_provider_id(spark, raw, expected):
    assert one(spark, format_provider_id, raw) == expected


@pytest.mark.parametrize("raw,digit,label", [
    ("3", "3", "Round 3"), ("R3", "3", "Round 3"), ("R 3", "3", "Round 3"), ("Round 3", "3", "Round 3"),
    (" Round 5 ", "5", "Round 5"), ("No Funding Round Selected", None, None), ("6", None, "Round 6"),
])
def test_rounds(spark, raw, digit, label):
    assert one(spark, normalize_round_number, raw) == digit
    assert one(spark, round_label, raw) == label


@pytest.mark.parametrize("raw,expected", [
    ("45292", dt.date(2024, 1, 1)),          # spreadsheet serial
    ("2/29/24", dt.date(2024, 2, 29)),        # two-digit year means 20yy
    ("12/31/2025", dt.date(2025, 12, 31)),
    ("2025-07-04", dt.date(2025, 7, 4)),
    (" 2025-07-04 ", dt.date(2025, 7, 4)),
    ("2/30/24", None),                        # impossible date
    ("July 4", None),
    (None, None),
])
def test_parse_mixed_date(spark, raw, expected):
    assert one(spark, parse_mixed_date, raw) == expected


def test_repair_year_and_quarter(spark):
    df = spark.createDataFrame([("0025-03-01",), ("2925-11-30",), ("2024-05-05",)], "v string")
    out = df.select(quarter_label(F.to_date(repair_year("v"))).alias("q")).collect()
    assert [r.q for r in out] == ["Q1 2025", "Q4 2025", "Q2 2024"]


@pytest.mark.parametrize("raw,expected", [
    ("3", 3), (" 3 ", 3), ("3.0", 3), ("3.5", None), ("5", None), ("-1", None), ("N/A", None), ("", None),
])
def test_whole_number_in_range(spark, raw, expected):
    assert one(spark, lambda c: whole_number(c, 0, 4), raw) == expected
