"""Programme indicators: clients served, discharge success, outcome flags,
treatment goals, satisfaction and language access, demographic profile and
the per-round scorecard.

Breakdowns that the reports show side by side are computed in one pass
with ``groupingSets`` (one scan, one shuffle), and returned as long tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import squish
from cohortlens.plans.cleaning import (
    clean_demographics_frame,
    clean_episodes_frame,
    clean_satisfaction_frame,
    is_successful,
    report_base,
)
from cohortlens.sources import read_table


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; null when den is 0."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def share_within(n: str, by) -> Column:
    """100 * n / the total of n within ``by``.  Used on aggregated results
    only, whose size is bounded by the number of groups."""
    return pct(F.col(n), F.sum(n).over(Window.partitionBy(*by)))


def _episodes(spark, data_dir):
    return clean_episodes_frame(read_table(spark, data_dir, "episodes"))


def _surveys(spark, data_dir):
    return clean_satisfaction_frame(read_table(spark, data_dir, "satisfaction_surveys"))


# ---------------------------------------------------------------------------
# clients served


def is_served() -> Column:
    name = squish("intervention_name")
    return F.col("intervention_start").isNotNull() & name.isNotNull()


def clients_served_frame(episodes: DataFrame) -> DataFrame:
    served = episodes.filter(is_served())
    return served.groupBy("funding_round").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.countDistinct("client_system_id").alias("n_clients"),
        F.count_if(F.col("intervention_end").isNotNull()).alias("n_discharged"),
    )


def clients_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served episodes, distinct clients and discharges per funding round."""
    return clients_served_frame(_episodes(spark, data_dir))


# ---------------------------------------------------------------------------
# successful discharge


def success_by_group_frame(base: DataFrame, breakdowns=("funding_round", "provider_id",
                                                        "client_type")) -> DataFrame:
    """Success rate per level of each breakdown plus an overall row, in one
    grouping-sets aggregate."""
    df = base.filter(F.col("reason_for_discharge").isNotNull()).select(
        *[F.col(b).cast("string").alias(b) for b in breakdowns],
        is_successful(F.col("reason_for_discharge")).alias("_ok"))
    sets = [[F.col(b)] for b in breakdowns] + [[]]
    agg = df.groupingSets(sets, *[F.col(b) for b in breakdowns]).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("_ok").alias("n_success"),
    )
    k = len(breakdowns)
    breakdown = F.lit("all")
    level = F.lit(None).cast("string")
    for idx, b in enumerate(breakdowns):
        # grouping_id bit for b is 0 when b is grouped
        gid = ((1 << k) - 1) ^ (1 << (k - 1 - idx))
        breakdown = F.when(F.col("_gid") == gid, F.lit(b)).otherwise(breakdown)
        level = F.when(F.col("_gid") == gid, F.col(b)).otherwise(level)
    return agg.select(breakdown.alias("breakdown"), level.alias("level"), "n", "n_success",
                      pct(F.col("n_success"), F.col("n")).alias("pct"))


def successful_discharge_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful discharge share by round, provider, client type and overall."""
    return success_by_group_frame(report_base(spark, data_dir))


# ---------------------------------------------------------------------------
# platform outcome flag


def is_completed() -> Column:
    return (F.col("intervention_start").isNotNull() & F.col("intervention_end").isNotNull()
            & F.col("reason_for_discharge").isNotNull())


def improved_outcomes_frame(episodes: DataFrame) -> DataFrame:
    done = episodes.filter(is_completed())
    counts = done.groupBy("funding_round", "positive_outcomes").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", share_within("n", ["funding_round"]))


def improved_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform outcome flag among completed episodes, by funding round."""
    return improved_outcomes_frame(_episodes(spark, data_dir))


# ---------------------------------------------------------------------------
# outcome by instrument rule


def episode_outcomes_frame(episodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each episode's change with its instrument's rule."""
    r = rules.select(
        F.col("trimmed_pre_assessment_name").alias("_rule_name"), "higher_is_better", "min_change")
    j = episodes.join(r, episodes["pre_instrument"] == r["_rule_name"], "left")
    diff = F.col("post_score") - F.col("pre_score")
    change = F.when(F.col("higher_is_better"), diff).otherwise(-diff)
    has = F.col("_rule_name").isNotNull() & F.col("pre_score").isNotNull() & F.col("post_score").isNotNull()
    outcome = (F.when(~has, F.lit(None).cast("string"))
               .when(change >= F.col("min_change"), F.lit("improved"))
               .when(change <= -F.col("min_change"), F.lit("worsened"))
               .otherwise(F.lit("no_change")))
    return j.select(*[F.col(c) for c in episodes.columns], outcome.alias("outcome"),
                    F.col("_rule_name").isNull().alias("rule_missing"))


def episode_outcomes_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean episode's outcome under its instrument's direction and
    minimum-change rule."""
    out = episode_outcomes_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "outcome_rules"))
    return out.select("row_id", "pre_instrument", "pre_score", "post_score", "outcome", "rule_missing")


def treatment_goals_frame(outcomes: DataFrame) -> DataFrame:
    df = outcomes.filter(F.col("reason_for_discharge").isNotNull())
    met = is_successful(F.col("reason_for_discharge")) & F.coalesce(F.col("outcome") == "improved", F.lit(False))
    return df.groupBy("funding_round").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(met).alias("n_goals_met")
    ).withColumn("pct", pct(F.col("n_goals_met"), F.col("n")))


def treatment_goals_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharged episodes that completed successfully and improved."""
    out = episode_outcomes_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "outcome_rules"))
    return treatment_goals_frame(out)


# ---------------------------------------------------------------------------
# satisfaction


def top_box_frame(surveys: DataFrame, keys=("form", "quarter_label")) -> DataFrame:
    q1 = F.col("q1_score")
    return surveys.groupBy(*keys).agg(
        F.count_if(q1.isNotNull()).alias("n_answered"),
        F.count_if(q1.isin(4.0, 5.0)).alias("n_top"),
    ).withColumn("pct_top", pct(F.col("n_top"), F.col("n_answered")))


def top_box_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share answering 4 or 5 on question 1, by form and quarter."""
    return top_box_frame(_surveys(spark, data_dir))


def is_satisfied() -> Column:
    """At least 80% of answered items are 4 or 5 (integer comparison)."""
    a, s = F.col("answered_items"), F.col("satisfied_items")
    return (a > 0) & (s * 5 >= a * 4)


def composite_frame(surveys: DataFrame) -> DataFrame:
    df = surveys.select("form", is_satisfied().alias("_sat"))
    agg = df.rollup("form").agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"),
                                F.count_if("_sat").alias("n_satisfied"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("form")).alias("form"),
                      "n", "n_satisfied", pct(F.col("n_satisfied"), F.col("n")).alias("pct"))


def composite_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of surveys with at least 80% of answered items at 4 or 5, by form."""
    return composite_frame(_surveys(spark, data_dir))


def language_access_frame(surveys: DataFrame) -> DataFrame:
    ans = F.lower(squish("preferred_language_response"))
    df = surveys.filter(ans.isin("yes", "no")).select(
        "quarter_label", F.year("date").cast("string").alias("year"), (ans == "yes").alias("_yes"))
    agg = df.groupingSets([[F.col("quarter_label")], [F.col("year")], []], "quarter_label", "year").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"), F.count_if("_yes").alias("n_yes"))
    ptype = (F.when(F.col("_g") == 1, F.lit("quarter")).when(F.col("_g") == 2, F.lit("year"))
             .otherwise(F.lit("overall")))
    period = (F.when(F.col("_g") == 1, F.col("quarter_label")).when(F.col("_g") == 2, F.col("year")))
    return agg.select(ptype.alias("period_type"), period.alias("period"), "n", "n_yes",
                      pct(F.col("n_yes"), F.col("n")).alias("pct_yes"))


def language_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share served in their preferred language by quarter, year and overall."""
    return language_access_frame(_surveys(spark, data_dir))


# ---------------------------------------------------------------------------
# demographic profile of served clients

PROFILE_FIELDS = ("client_type", "gender_identity", "preferred_language", "housing_status", "race_code")


def demographic_profile_frame(base: DataFrame, demographics: DataFrame,
                              fields=PROFILE_FIELDS) -> DataFrame:
    clients = base.filter(F.col("intervention_start").isNotNull()).select("client_system_id").distinct()
    demo = demographics.select("client_system_id", *[F.col(f).cast("string").alias(f) for f in fields],
                               F.col("age_at_start_of_treatment_in_years").try_cast("double").alias("_age"))
    per_client = clients.join(demo, "client_system_id", "left")
    no_age = F.lit(None).cast("double")
    long = per_client.select("client_system_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value"),
                 (F.col("_age") if f == "client_type" else no_age).alias("age")) for f in fields])))
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"))
    w = Window.partitionBy("field")
    j = counts.select("*", F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(w).alias("_valid"),
                      F.sum("n").over(w).alias("_all"))
    return j.select(
        "field", F.coalesce(F.col("value"), F.lit("(missing)")).alias("value"), "n",
        F.when(F.col("value").isNotNull(), pct(F.col("n"), F.col("_valid")))
        .otherwise(pct(F.col("n"), F.col("_all"))).alias("pct"), "mean_age")


def demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each demographic field among distinct served clients,
    with the mean age of each client type."""
    demo = clean_demographics_frame(read_table(spark, data_dir, "client_profiles"))
    episodes = clean_episodes_frame(read_table(spark, data_dir, "episodes"))
    return demographic_profile_frame(episodes, demo)


def mean_age_by_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age at start of treatment by client type among served clients."""
    demo = clean_demographics_frame(read_table(spark, data_dir, "client_profiles"))
    served = _episodes(spark, data_dir).filter(F.col("intervention_start").isNotNull()) \
        .select("client_system_id").distinct()
    age = F.col("age_at_start_of_treatment_in_years").try_cast("double")
    return served.join(demo, "client_system_id").groupBy("client_type").agg(
        F.count(age).alias("n"), F.avg(age).alias("mean_age"))


# ---------------------------------------------------------------------------
# scorecard


def kpi_scorecard_frame(episodes: DataFrame, surveys: DataFrame) -> DataFrame:
    served = F.countDistinct(F.when(is_served(), F.col("client_system_id")))
    done, outcome, reason = is_completed(), F.col("positive_outcomes"), F.col("reason_for_discharge")
    rounds = episodes.groupBy("funding_round").agg(
        F.nullif(served, F.lit(0)).alias("clients_served"),
        pct(F.count_if(done & (outcome == "Yes")), F.count_if(done & outcome.isNotNull())).alias("pct_improved"),
        pct(F.count_if(is_successful(reason)), F.count_if(reason.isNotNull())).alias("pct_success"))
    client_rounds = episodes.select("client_system_id", "funding_round").distinct()
    sv = surveys.select("client_system_id", "q1_score", is_satisfied().alias("_sat"))
    joined = sv.join(client_rounds, "client_system_id")
    sat = joined.groupBy("funding_round").agg(
        pct(F.count_if(F.col("q1_score").isin(4.0, 5.0)), F.count_if(F.col("q1_score").isNotNull()))
        .alias("pct_top_box"),
        pct(F.count_if("_sat"), F.count(F.lit(1))).alias("pct_composite"))

    sat = sat.withColumnRenamed("funding_round", "_fr")
    out = rounds.join(sat, rounds["funding_round"].eqNullSafe(sat["_fr"]), "left")
    return out.select("funding_round", "clients_served", "pct_improved", "pct_success",
                      "pct_top_box", "pct_composite")


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per funding round with the headline indicators."""
    return kpi_scorecard_frame(_episodes(spark, data_dir), _surveys(spark, data_dir))
