"""The parameterised period report.

Every published table of the report is computed from one date-window
filtered base (episodes with demographics, surveys, PHQ-9 pairs), counted
per column, given a Total row and suppressed per column with
:func:`cohortlens.operators.tabulate.suppress_column`.  All tables are
stacked and counted together.  Surveys carry no funding round; they count in every
round in which their client has episodes.  The result is one
long table ``(table, row_label, column_label, cell, pct)``; hidden counts
never appear in it.  A cohort (for example the grants of one programme
type) restricts every table to its providers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import provider_digits, squish
from cohortlens.operators.tabulate import SUPPRESSION_THRESHOLD, show_linked, suppress_column
from cohortlens.plans import scoring as S
from cohortlens.plans.cleaning import (
    clean_grantee_master_frame,
    clean_satisfaction_frame,
    report_base,
)
from cohortlens.plans.indicators import is_completed, is_satisfied
from cohortlens.plans.tables import OUTCOME_LABELS
from cohortlens.session import cut_lineage
from cohortlens.sources import read_table

REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2026, 6, 30)

# Further tables of distinct clients by funding round, with the field each is about.
CLIENT_FIELDS = {
    "clients_by_insurance": "insurance_status",
    "clients_by_sexual_orientation": "sexual_orientation",
    "clients_by_primary_language": "primary_language",
    "clients_by_housing": "housing_status",
    "clients_by_caregiver_education": "highest_caregiver_education_level",
}


def _cells(name: str, row: Column, col: Column, distinct_key: str | None = None) -> Column:
    """One report table's contribution of a source row: its row and column
    levels and, for tables that count clients, the client key."""
    key = F.col(distinct_key).cast("string") if distinct_key else F.lit(None).cast("string")
    return F.struct(F.lit(name).alias("table"), row.cast("string").alias("row_label"),
                    col.cast("string").alias("column_label"), key.alias("key"))


def stacked_tables(sources: list[tuple[DataFrame, list[Column]]], distinct_tables: set[str],
                   threshold: int) -> DataFrame:
    """Count, zero-fill, total and suppress several report tables at once.

    Each source row is turned into one cell entry per table (``inline`` of
    an array of structs), so every source is scanned once whatever the
    number of tables, and all tables share one aggregation, one level grid
    and one suppression window keyed by table and column.  Tables in
    ``distinct_tables`` count distinct clients (cells and column totals);
    the others count rows.  Rows with a null row or column level are left
    out of their table.
    """
    long = None
    for df, cells in sources:
        part = df.select(F.inline(F.array(*cells)))
        long = part if long is None else long.unionByName(part)
    long = long.filter(F.col("row_label").isNotNull() & F.col("column_label").isNotNull())
    counts_clients = F.col("table").isin(*sorted(distinct_tables)) if distinct_tables else F.lit(False)

    # cells (table, row, column) and column totals (table, column) from one
    # aggregation over these two groupings.  The
    # result is small (one row per cell) and feeds three consumers, so it is
    # checkpointed: the sources are read once and a lost executor does not
    # send the grid and totals back to the raw tables.
    column = ["table", "column_label"]
    rolled = long.groupingSets([[*column, "row_label"], column], *column, "row_label").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("key").alias("_keys"))
    rolled = cut_lineage(rolled.select(
        "_level", "table", "row_label", "column_label",
        F.when(counts_clients, F.col("_keys")).otherwise(F.col("_rows")).alias("n")))
    counts = rolled.filter(F.col("_level") == 0).drop("_level")
    # zero-filled grid per table: every row level of the table for every column level
    levels = counts.groupBy("table").agg(F.collect_set("row_label").alias("_r"),
                                         F.collect_set("column_label").alias("_c"))
    grid = levels.select("table", F.explode("_r").alias("row_label"), "_c") \
        .select("table", "row_label", F.explode("_c").alias("column_label"))
    cells = grid.join(counts, ["table", "row_label", "column_label"], "left").select(
        "table", "row_label", "column_label", F.coalesce("n", F.lit(0)).alias("n"))
    totals = rolled.filter(F.col("_level") == 1).select(
        "table", F.lit("Total").alias("row_label"), "column_label", "n")
    out = suppress_column(cells.unionByName(totals), "column_label", row="row_label",
                          threshold=threshold, by=["table"], hide_shares=True)
    return out.select("table", "row_label", "column_label", "cell", "pct")


def period_report_frame(base: DataFrame, surveys: DataFrame, phq9_pairs: DataFrame,
                        start=REPORT_START, end=REPORT_END, threshold: int = SUPPRESSION_THRESHOLD,
                        cohort_providers: DataFrame | None = None) -> DataFrame:
    """Every suppressed table of the report for ``[start, end]``."""
    lo, hi = F.lit(start), F.lit(end)
    ep = base.filter(F.col("intervention_start").between(lo, hi))
    sv = surveys.filter(F.col("date").between(lo, hi))
    if cohort_providers is not None:
        cp = cohort_providers.select(F.col("provider_digits")).distinct()
        ep = ep.withColumn("provider_digits", provider_digits("provider_id")).join(cp, "provider_digits", "left_semi")
        sv = sv.withColumn("provider_digits", provider_digits("provider_id")).join(cp, "provider_digits", "left_semi")
        phq9_pairs = phq9_pairs.join(ep.select("client_system_id").distinct(), "client_system_id", "left_semi")
    rnd = F.col("funding_round")
    ethnicity = F.when(F.col("ethnicity").contains(","), F.lit("Several answers")).otherwise(F.col("ethnicity"))
    episode_tables = [
        _cells("clients_served", F.lit("Started"), rnd, "client_system_id"),
        _cells("clients_ended", F.when(F.col("intervention_end").isNotNull(), F.lit("Ended")), rnd, "client_system_id"),
        _cells("clients_by_ethnicity", ethnicity, rnd, "client_system_id"),
        *(_cells(table, F.col(field), rnd, "client_system_id") for table, field in CLIENT_FIELDS.items()),
        _cells("clients_by_type", F.col("client_type"), rnd, "client_system_id"),
        _cells("clients_by_gender", F.col("gender_identity"), rnd, "client_system_id"),
        _cells("clients_by_race", F.col("race_code"), rnd, "client_system_id"),
        _cells("discharge_reason", F.col("reason_for_discharge"), rnd),
        _cells("positive_outcomes", F.when(is_completed(), F.col("positive_outcomes")), rnd),
    ]
    survey_rows = {
        "served_in_preferred_language": F.initcap(squish("preferred_language_response")),
        "satisfaction_top_box": F.when(F.col("q1_score").isin(4.0, 5.0), F.lit("Top box"))
                                 .when(F.col("q1_score").isNotNull(), F.lit("Other answer")),
        "satisfaction_composite": F.when(is_satisfied(), F.lit("Satisfied")).otherwise(F.lit("Not satisfied")),
    }
    survey_tables = [_cells(name, row, F.col("form")) for name, row in survey_rows.items()]
    round_tables = [_cells(f"{name}_by_round", row, rnd) for name, row in survey_rows.items()]
    rounds = base.where(rnd.isNotNull()).select("client_system_id", "funding_round").distinct()
    label = F.lit(None).cast("string")
    for v, lab in OUTCOME_LABELS:
        label = F.when(F.col("positive_outcome") == v, F.lit(lab)).otherwise(label)
    pairs = phq9_pairs.filter(F.col("follow_up_date").between(lo, hi))
    pair_tables = [_cells("phq9_outcomes", label, F.col("follow_up_quarter"))]
    sources = [(ep, episode_tables), (sv, survey_tables), (sv.join(rounds, "client_system_id"), round_tables), (pairs, pair_tables)]
    counts = cut_lineage(stacked_tables(sources, {
        "clients_served", "clients_ended", "clients_by_type", "clients_by_gender", "clients_by_race",
        "clients_by_ethnicity", *CLIENT_FIELDS}, threshold))
    return counts.unionByName(mean_ages(ep, counts, threshold))


def mean_ages(episodes: DataFrame, counts: DataFrame, threshold: int) -> DataFrame:
    """Mean age of the clients in each cell of ``clients_by_type``, hidden with that cell."""
    clients = episodes.groupBy(F.col("client_type").alias("row_label"), F.col("funding_round").alias("column_label"), "client_system_id").agg(
        F.max(F.col("age_at_start_of_treatment_in_years").try_cast("double")).alias("age")).where("row_label is not null and column_label is not null")
    ages = clients.groupBy("row_label", "column_label").agg(F.count("age").alias("n"), F.format_number(F.avg("age"), 1).alias("value"))
    shown = show_linked(ages, counts.where(F.col("table") == "clients_by_type"), ["row_label", "column_label"], threshold=threshold)
    return shown.select(F.lit("mean_age_by_type").alias("table"), "row_label", "column_label", "cell", F.lit(None).cast("string").alias("pct"))


def _inputs(spark, data_dir):
    base = report_base(spark, data_dir)
    surveys = clean_satisfaction_frame(read_table(spark, data_dir, "satisfaction_surveys"))
    pairs = S.phq9_pairs_frame(read_table(spark, data_dir, "symptom_forms"))
    return base, surveys, pairs


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All suppressed report tables for the reporting period."""
    return period_report_frame(*_inputs(spark, data_dir))


def cohort_providers(grantees: DataFrame, ebp_group: str) -> DataFrame:
    """Provider ID digits of the grants of one programme type."""
    return grantees.filter(F.col("ebp_group") == ebp_group).select(
        provider_digits("provider_id").alias("provider_digits")).filter(F.col("provider_digits").isNotNull())


def period_report_cdep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period report restricted to providers holding a CDEP grant."""
    grantees = clean_grantee_master_frame(read_table(spark, data_dir, "grantees"),
                                          read_table(spark, data_dir, "county_regions"))
    return period_report_frame(*_inputs(spark, data_dir), cohort_providers=cohort_providers(grantees, "CDEP"))
