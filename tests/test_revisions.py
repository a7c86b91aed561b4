"""Revised figures, funding rounds, codes and labels by made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import recodes, revisions
from cohortlens.sources.exports import write_bundle

SUCCESS = "Clinically referred out"


def episodes(spark, sf_small, rows):
    """Episodes with only the given columns filled in."""
    schema = spark.read.parquet(f"{sf_small}/episodes.parquet").schema
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def episode(number, end, reason, exported):
    return {"row_id": number, "client_system_id": "c", "provider_id": "1", "intervention_end": end, "reason_for_discharge": reason, "exported_at": exported}


def test_late_records_change_a_quarter(spark, sf_small):
    rows = [
        episode(1, "2025-03-31", SUCCESS, dt.datetime(2025, 4, 17, 23, 59)),  # the last day that counts for the report
        episode(2, "2025-01-01", "left", dt.datetime(2025, 2, 1)),
        episode(3, "2025-02-01", SUCCESS, dt.datetime(2025, 4, 18, 0, 0)),
        episode(4, "2025-04-01", SUCCESS, dt.datetime(2026, 1, 5)),
        episode(5, None, SUCCESS, dt.datetime(2025, 2, 1)), episode(6, "2025-02-01", None, dt.datetime(2025, 2, 1)),
    ]
    found = sorted(tuple(r) for r in revisions.report_revisions_frame(episodes(spark, sf_small, rows)).collect())
    assert found[0][:4] == ("Q1 2025", 2, 3, 50.0) and found[0][6] == dt.date(2025, 4, 18)
    assert round(found[0][4], 6) == 66.666667 and round(found[0][5], 6) == 16.666667
    assert found[1] == ("Q2 2025", 0, 1, None, 100.0, None, dt.date(2026, 1, 5))


def test_only_quarters_with_new_rows_are_replaced(spark, tmp_path):
    columns = "quarter string, n_current long, last_arrival date, note string"
    day = dt.date(2025, 1, 1)
    first = spark.createDataFrame([("Q1", 5, day, "old"), ("Q2", 7, day, "old")], columns)
    revisions.write_revised_quarters(first, str(tmp_path), None)
    second = spark.createDataFrame([("Q1", 5, day, "new"), ("Q2", 8, day, "new"), ("Q3", 1, day, "new")], columns)
    revisions.write_revised_quarters(second, str(tmp_path), spark.read.parquet(f"{tmp_path}/report_revisions"))
    stored = spark.read.parquet(f"{tmp_path}/report_revisions").collect()
    assert {(r.quarter, r.n_current, r.note) for r in stored} == {("Q1", 5, "old"), ("Q2", 8, "new"), ("Q3", 1, "new")}


def test_a_bundle_leaves_other_rounds_untouched(spark, tmp_path):
    def write(rows):
        df = spark.createDataFrame(rows, "funding_round string, n long")
        write_bundle({"split": df, "whole": df}, str(tmp_path), {"split": ["funding_round"]})

    write([("a", 1), ("b", 2)])
    write([("b", 3)])
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/split").select("funding_round", "n").collect()} == {("a", 1), ("b", 3)}
    assert spark.read.parquet(f"{tmp_path}/whole").count() == 1


def test_rounds_are_filled_in_only_where_grants_agree(spark):
    rows = [(1, "123-45", "2"), (2, "12345", None), (3, "678", None), (4, "9", None), (5, "77", None)]
    grants = [("12345", "Round 3"), ("123-45", "Round 3"), ("12-345", None), ("678", "Round 1"), ("678", "Round 2"), ("9", None)]
    found = revisions.completed_rounds_frame(
        spark.createDataFrame(rows, "row_id long, provider_id string, funding_round string"), spark.createDataFrame(grants, "provider_id string, round_label string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "123-45", "2", "export"), (2, "12345", "3", "master"), (3, "678", None, "open"), (4, "9", None, "open"), (5, "77", None, "open")]


def test_label_corrections_build_on_each_other(spark):
    rows = [("initial PHQ-9", "PHQ-9  Initial"), ("PHQ-9 Intial", "follow up 2 phq-9"), (" Pediatric  symptom Checklist (PSC) Follow Up 1", "Initial"), (None, "PSS"), ("", None)]
    found = {r["label"]: tuple(r)[1:] for r in recodes.measure_label_inventory_frame(spark.createDataFrame(rows, "pre_measure_s string, post_measure_s string")).collect()}
    assert found == {
        "initial PHQ-9": ("PHQ-9", "Initial", 1, 0), "PHQ-9  Initial": ("PHQ-9", "Initial", 0, 1), "PHQ-9 Intial": ("PHQ-9", "Initial", 1, 0),
        "follow up 2 phq-9": ("PHQ-9", "Follow Up 2", 0, 1), " Pediatric  symptom Checklist (PSC) Follow Up 1": ("PSC-35", "Follow Up 1", 1, 0),
        "Initial": (None, "Initial", 0, 1), "PSS": ("PSS", None, 0, 1), "": (None, None, 1, 0),
    }


def test_answers_are_coded_in_any_spelling(spark, sf_small):
    coded = recodes.code_client_answers(spark, sf_small)
    codes = {(r[0], r[1]) for r in coded.select(F.lower("gender_identity"), "gender_identity_code").distinct().collect()}
    assert {("female", 7), ("male", 2), (None, None)} <= codes
    assert len({answer for answer, _ in codes}) == len(codes)


@pytest.mark.parametrize("job", [revisions.report_revisions, revisions.complete_funding_rounds, recodes.measure_label_inventory, recodes.code_client_answers])
def test_jobs_run_on_tables(spark, sf_small, odd_dir, job):
    assert job(spark, sf_small).count() > 0
    job(spark, odd_dir).collect()
