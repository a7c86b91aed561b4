"""Physical plans: filters reach the Parquet scan and only the columns a
job uses are read."""

from __future__ import annotations

import os

from cohortlens.plans import cleaning, instruments as I, scoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_pushes_the_instrument_filter_and_prunes_columns(spark, sf_medium):
    forms = spark.read.parquet(os.path.join(sf_medium, "symptom_forms.parquet"))
    plan = plan_text(scoring.phq9_pairs_frame(forms))
    assert "EqualTo(instrument,PHQ-9)" in plan
    assert "exported_at" not in plan and "provider_system_id:" not in plan


def test_stacked_pairing_reads_forms_once(spark, sf_medium):
    forms = spark.read.parquet(os.path.join(sf_medium, "symptom_forms.parquet"))
    plan = plan_text(scoring.stacked_pairs_frame(forms, [I.PHQ9, I.GAD7, I.PSS, I.BASIS24, I.YOQ]))
    assert plan.count("FileScan parquet") == 1
    assert "In(instrument, [" in plan


def test_survey_cleaning_prunes_unused_columns(spark, sf_medium):
    surveys = spark.read.parquet(os.path.join(sf_medium, "satisfaction_surveys.parquet"))
    plan = plan_text(cleaning.clean_satisfaction_frame(surveys))
    assert "cps_id" not in plan and "exported_at" not in plan


def test_cleaning_demographics_counts_repeated_clients_once(spark, sf_small, monkeypatch):
    counted = []
    plain = cleaning.duplicate_keys
    monkeypatch.setattr(cleaning, "duplicate_keys", lambda *args: counted.append(args) or plain(*args))
    monkeypatch.setattr(cleaning, "drop_duplicated_keys", None)  # would count them again
    assert cleaning.clean_demographics(spark, sf_small).count() > 0
    assert len(counted) == 1
