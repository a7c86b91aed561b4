"""Published figures and what changed since: late records, and rounds filled in later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import quarter_label
from cohortlens.plans.cleaning import clean_episodes_frame, clean_grantee_master_frame, is_successful
from cohortlens.plans.indicators import pct
from cohortlens.session import cut_lineage, output_root, read_output
from cohortlens.sources import read_table
from cohortlens.sources.exports import write_bundle

#: Days from a quarter's last day to the day on which its report is drawn.
REPORT_DELAY_DAYS = 17


def report_revisions_frame(episodes: DataFrame) -> DataFrame:
    """Discharge figures per quarter as first reported and as they stand now."""
    done = clean_episodes_frame(episodes, also=("exported_at",)).where("intervention_end is not null and reason_for_discharge is not null")
    arrived = F.date_from_unix_date(F.floor(F.unix_micros(F.col("exported_at").cast("timestamp")) / 86_400_000_000).cast("int"))
    next_quarter = F.add_months(F.trunc("intervention_end", "quarter"), 3)
    reported = arrived <= F.date_add(next_quarter, REPORT_DELAY_DAYS - 1)
    success = is_successful(F.col("reason_for_discharge"))
    figures = done.groupBy(quarter_label("intervention_end").alias("quarter")).agg(
        F.count_if(reported).alias("n_reported"), F.count(F.lit(1)).alias("n_current"),
        pct(F.count_if(reported & success), F.count_if(reported)).alias("pct_success_reported"),
        pct(F.count_if(success), F.count(F.lit(1))).alias("pct_success_current"), F.max(arrived).alias("last_arrival"))
    return figures.select(
        "quarter", "n_reported", "n_current", "pct_success_reported", "pct_success_current",
        (F.col("pct_success_current") - F.col("pct_success_reported")).alias("change_points"), "last_arrival")


def write_revised_quarters(figures: DataFrame, root: str, stored: DataFrame | None) -> None:
    """Write the figures by quarter; of those ``stored`` before, only quarters that got rows are replaced."""
    if stored is not None:
        figures = figures.join(stored.select("quarter", "n_current", "last_arrival"), ["quarter", "n_current", "last_arrival"], "left_anti")
    write_bundle({"report_revisions": figures}, root, {"report_revisions": ["quarter"]})


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each quarter's discharge figures changed as late records arrived.

    Writes the figures by quarter, leaving quarters without new rows as they are.
    """
    figures = cut_lineage(report_revisions_frame(read_table(spark, data_dir, "episodes")))
    write_revised_quarters(figures, output_root(spark), read_output(spark, "report_revisions", figures.schema))
    return figures


def completed_rounds_frame(episodes: DataFrame, grantees: DataFrame) -> DataFrame:
    """Clean episodes with the funding round of their provider's grants where they name none.

    A provider whose grants name different rounds settles nothing.
    """
    def key(column: str):
        return F.regexp_replace(column, "-", "")

    rounds = grantees.where("round_label is not null").groupBy(key("provider_id").alias("provider")).agg(
        F.min("round_label").alias("first"), F.max("round_label").alias("last"))
    known = rounds.where(F.col("first") == F.col("last")).select("provider", F.regexp_extract("first", "[0-9]+", 0).alias("master_round"))
    joined = episodes.withColumn("provider", key("provider_id")).join(known, "provider", "left")
    source = F.when(F.col("funding_round").isNotNull(), "export").when(F.col("master_round").isNotNull(), "master").otherwise("open")
    return joined.select("row_id", "provider_id", F.coalesce("funding_round", "master_round").alias("funding_round"), source.alias("round_source"))


def complete_funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in funding rounds that providers did not select from the grantee master.

    Writes the completed episodes by round, and apart from them those left open for review.
    """
    grantees = clean_grantee_master_frame(read_table(spark, data_dir, "grantees"), read_table(spark, data_dir, "county_regions"))
    completed = cut_lineage(completed_rounds_frame(clean_episodes_frame(read_table(spark, data_dir, "episodes")), grantees))
    settled, still_open = (completed.where(F.col("round_source") != "open"), completed.where(F.col("round_source") == "open"))
    write_bundle({"episodes_with_round": settled, "episodes_without_round": still_open}, output_root(spark), {"episodes_with_round": ["funding_round"]})
    return completed
