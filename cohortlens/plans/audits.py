"""Data-quality audits and reconciliation between exports.

Each audit is a small set of aggregates and joins over the clean or raw
tables.  Per-entity work uses ``groupBy`` aggregates (partial aggregation
before the shuffle) and joins, never windows over whole entities, so a
very busy client or provider does not become one oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import (
    format_provider_id,
    is_non_answer,
    is_test_account,
    parse_mixed_date,
    provider_digits,
    squish,
)
from cohortlens.operators.dedupe import keep_duplicated_keys
from cohortlens.plans import instruments as I
from cohortlens.plans import noms as N
from cohortlens.plans import scoring as S
from cohortlens.plans.cleaning import (
    clean_demographics_frame,
    clean_episodes_frame,
    clean_grantee_master_frame,
    clean_satisfaction_frame,
    is_successful,
    real_client_rows,
    report_base,
)
from cohortlens.plans.indicators import episode_outcomes_frame, pct, share_within
from cohortlens.sources import read_table

PROFILE_KEY_COLUMNS = ("row_id", "client_system_id", "exported_at")


def _episodes(spark, data_dir):
    return clean_episodes_frame(read_table(spark, data_dir, "episodes"))


# ---------------------------------------------------------------------------
# duplicated clients


def duplicate_client_frame(profiles: DataFrame) -> DataFrame:
    real = real_client_rows(profiles)
    content = [c for c in profiles.columns if c not in ("row_id", "exported_at", "client_system_id")]
    per_content = real.groupBy("client_system_id", *content).agg(F.count(F.lit(1)).alias("_n"))
    return per_content.groupBy("client_system_id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    ).filter(F.col("n_rows") > 1)


def duplicate_client_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients on more than one real profile row, with row counts."""
    return duplicate_client_frame(read_table(spark, data_dir, "client_profiles"))


def conflict_profile_frame(profiles: DataFrame) -> DataFrame:
    """Per repeated client and column: the distinct values (null as ``NA``)
    in order of first appearance, where there is more than one."""
    dup_rows = keep_duplicated_keys(real_client_rows(profiles), ["client_system_id"])
    cols = [c for c in profiles.columns if c not in PROFILE_KEY_COLUMNS]
    long = dup_rows.select("client_system_id", "row_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias("value"))
        for c in cols])))
    firsts = long.groupBy("client_system_id", "column_name", "value").agg(
        F.min("row_id").alias("first_row"))
    per_col = firsts.groupBy("client_system_id", "column_name").agg(
        F.array_sort(F.collect_list(F.struct("first_row", "value"))).alias("vals"))
    return per_col.filter(F.size("vals") > 1).select(
        "client_system_id", "column_name",
        F.array_join(F.transform("vals", lambda x: x["value"]), ", ").alias("values"))


def duplicate_conflict_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For repeated clients, the columns whose values conflict."""
    return conflict_profile_frame(read_table(spark, data_dir, "client_profiles"))


# ---------------------------------------------------------------------------
# overlapping episodes


def complete_pairs(episodes: DataFrame) -> DataFrame:
    """Episodes with both scores, for clients with at least two of them."""
    done = episodes.filter(F.col("pre_score").isNotNull() & F.col("post_score").isNotNull())
    multi = done.groupBy("client_system_id").count().filter(F.col("count") >= 2).select("client_system_id")
    return done.join(multi, "client_system_id", "left_semi")


def concurrent_episodes_frame(episodes: DataFrame) -> DataFrame:
    cp = complete_pairs(episodes).filter(F.col("pre_completion_date").isNotNull())
    g = cp.groupBy("client_system_id", "pre_completion_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("pre_instrument").alias("_k"),
        F.array_join(F.array_sort(F.collect_set("pre_instrument")), ", ").alias("measures"))
    return g.filter(F.col("_k") > 1).drop("_k")


def concurrent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with several distinct measures on the same pre date."""
    return concurrent_episodes_frame(_episodes(spark, data_dir))


def sequential_episodes_frame(episodes: DataFrame) -> DataFrame:
    cp = complete_pairs(episodes)
    g = cp.groupBy("client_system_id").agg(
        F.countDistinct("intervention_start").alias("n_starts"),
        F.array_join(F.array_sort(F.collect_set(F.date_format("intervention_start", "yyyy-MM-dd"))),
                     ", ").alias("starts"),
        F.array_join(F.array_sort(F.collect_set("pre_instrument")), ", ").alias("measures"))
    return g.filter(F.col("n_starts") > 1)


def sequential_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with complete pairs on more than one start date."""
    return sequential_episodes_frame(_episodes(spark, data_dir))


# ---------------------------------------------------------------------------
# discharge export against item-level pairs

# Instruments whose discharge rows are matched with item-level pairs.
MATCH_INSTRUMENTS = (I.PHQ9, I.GAD7, I.PSS, I.BASIS24)


def match_rates_frame(episodes: DataFrame, forms: DataFrame) -> DataFrame:
    disc = episodes.filter(F.col("pre_instrument").isin(*[i.name for i in MATCH_INSTRUMENTS])).groupBy(
        F.col("pre_instrument").alias("instrument"), "client_system_id").agg(
        F.bool_or(F.col("post_score").isNotNull()).alias("with_post"))
    items = S.stacked_pairs_frame(forms, MATCH_INSTRUMENTS).select(
        "instrument", "client_system_id", F.lit(True).alias("on_item"))
    j = disc.join(items, ["instrument", "client_system_id"], "full")
    agg = j.groupBy("instrument").agg(
        F.count_if(F.col("with_post").isNotNull()).alias("n_discharge"),
        F.count_if(F.col("with_post")).alias("n_with_post"),
        F.count_if(F.col("on_item").isNotNull()).alias("n_item"),
        F.count_if(F.col("with_post").isNotNull() & F.col("on_item").isNotNull()).alias("n_both"))
    return agg.withColumn("pct_matched", pct(F.col("n_both"), F.col("n_discharge")))


def discharge_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, discharge clients also found among item-level pairs."""
    return match_rates_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "symptom_forms"))


def _phq9_matched(episodes: DataFrame, forms: DataFrame) -> DataFrame:
    first = episodes.filter(F.col("pre_instrument") == "PHQ-9").groupBy("client_system_id").agg(
        F.min_by(F.struct("row_id", "pre_score", "post_score", "pre_completion_date"),
                 F.col("row_id")).alias("e"))
    first = first.select("client_system_id", "e.*")
    return first.join(S.phq9_pairs_frame(forms), "client_system_id")


def score_agreement_frame(episodes: DataFrame, forms: DataFrame) -> DataFrame:
    m = _phq9_matched(episodes, forms)
    pre_d = F.col("pre_score") - F.col("initial_score")
    post_d = F.col("post_score") - F.col("follow_up_score")
    return m.agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.avg(pre_d).alias("mean_pre_diff"),
        (100.0 * F.avg((pre_d == 0).cast("double"))).alias("pct_pre_equal"),
        F.avg(post_d).alias("mean_post_diff"),
        (100.0 * F.avg((post_d == 0).cast("double"))).alias("pct_post_equal"))


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of platform PHQ-9 scores with the recomputed pairs."""
    return score_agreement_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "symptom_forms"))


def baseline_date_audit_frame(episodes: DataFrame, forms: DataFrame) -> DataFrame:
    m = _phq9_matched(episodes, forms).filter(
        F.col("pre_score").isNotNull() & F.col("initial_score").isNotNull()
        & (F.col("pre_score") != F.col("initial_score")))
    earliest = forms.filter(F.col("instrument") == "PHQ-9").groupBy("client_system_id").agg(
        F.min(parse_mixed_date("date_completed")).alias("earliest"))
    j = m.join(earliest, "client_system_id", "left")
    late = F.datediff("pre_completion_date", "earliest")
    return j.agg(
        F.count(F.lit(1)).alias("n_discordant"),
        F.count_if(late == 0).alias("n_baseline_is_earliest"),
        F.min(late).alias("min_days_late"), F.avg(late).alias("mean_days_late"),
        F.max(late).alias("max_days_late"))


def baseline_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether discordant clients' discharge baseline is their earliest form."""
    return baseline_date_audit_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "symptom_forms"))


def outcome_concordance_frame(outcomes: DataFrame) -> DataFrame:
    df = outcomes.filter(F.col("outcome").isNotNull())
    c = df.groupBy("positive_outcomes", "outcome").agg(F.count(F.lit(1)).alias("n"))
    return c.withColumn("pct_within_flag", share_within("n", ["positive_outcomes"]))


def outcome_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform outcome flag against the rule-based outcome."""
    out = episode_outcomes_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "outcome_rules"))
    return outcome_concordance_frame(out)


# ---------------------------------------------------------------------------
# presence of client IDs across sources

PRESENCE_SOURCES = {
    "in_profiles": "client_profiles",
    "in_episodes": "episodes",
    "in_surveys": "satisfaction_surveys",
    "in_forms": "symptom_forms",
}


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients show each pattern of presence across the sources."""
    parts = None
    for flag, table in PRESENCE_SOURCES.items():
        ids = read_table(spark, data_dir, table).select("client_system_id").filter(
            F.col("client_system_id").isNotNull()).select(
            "client_system_id", F.lit(flag).alias("src"))
        parts = ids if parts is None else parts.unionByName(ids)
    per_client = parts.groupBy("client_system_id").agg(*[
        F.bool_or(F.col("src") == flag).alias(flag) for flag in PRESENCE_SOURCES])
    return per_client.groupBy(*PRESENCE_SOURCES).agg(F.count(F.lit(1)).alias("n_clients"))


# ---------------------------------------------------------------------------
# drift between exports

DRIFT_CUT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
DRIFT_FIELDS = ("client_type", "gender_identity", "housing_status")
#: Bits that say on which sides of a cut a client has rows.
BEFORE_CUT, SINCE_CUT = 1, 2
#: Bits of a client id's hash: few enough that a list of all hashes stays small however many clients there are.
CLIENT_HASH_BITS = 20


def distribution_drift_frame(profiles: DataFrame, cut=DRIFT_CUT, fields=DRIFT_FIELDS) -> DataFrame:
    real = real_client_rows(profiles).select(
        "provider_id", (F.col("exported_at") < F.lit(cut)).alias("_old"), *fields)
    totals = real.groupBy("provider_id").agg(F.count_if("_old").alias("_t_old"),
                                             F.count(F.lit(1)).alias("_t_new"))
    long = real.select("provider_id", "_old", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit("(Missing)")).alias("level"))
        for f in fields])))
    counts = long.groupBy("provider_id", "field", "level").agg(
        F.count_if("_old").alias("n_old"), F.count(F.lit(1)).alias("n_new"))
    j = counts.join(totals, counts["provider_id"].eqNullSafe(totals["provider_id"])).drop(totals["provider_id"])
    pct_old = F.when(F.col("_t_old") > 0, pct(F.col("n_old"), F.col("_t_old")))
    pct_new = F.when(F.col("_t_new") > 0, pct(F.col("n_new"), F.col("_t_new")))
    return j.select(
        "provider_id", "field", "level", "n_old", "n_new", pct_old.alias("pct_old"),
        pct_new.alias("pct_new"), (F.col("n_new") - F.col("n_old")).alias("diff_n"),
        (pct_new - pct_old).alias("diff_pct"))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, field and level: earlier vs current export shares."""
    return distribution_drift_frame(read_table(spark, data_dir, "client_profiles"))


def drift_summary_frame(drift: DataFrame, epsilon: float = 1e-9) -> DataFrame:
    d, n = F.col("diff_pct"), F.col("diff_n")
    changed = (F.abs(d) > epsilon) | (d.isNull() & (n != 0))
    # Shifts are compared as whole numbers on the common denominator of both
    # totals: as rounded percentages equal shifts would not always tie.
    totals = Window.partitionBy("provider_id", "field")
    drift = drift.withColumn("_shift", F.abs(
        F.col("n_new") * F.sum("n_old").over(totals) - F.col("n_old") * F.sum("n_new").over(totals)))
    pct_order = F.struct(d.isNull(), -F.col("_shift"), F.col("level"))
    n_order = F.struct(-F.abs(n), F.col("level"))
    g = drift.groupBy("provider_id", "field").agg(
        F.count_if(F.coalesce(changed, F.lit(False))).alias("n_levels_changed"),
        F.max(F.abs(d)).alias("max_abs_pct_shift"),
        F.min_by(F.struct(d.isNull().alias("null_pct"), F.col("level")), pct_order).alias("_p"),
        F.max(F.abs(n)).alias("max_abs_n_shift"),
        F.min_by(F.col("level"), n_order).alias("n_shift_level"))
    return g.select("provider_id", "field", "n_levels_changed", "max_abs_pct_shift",
                    F.when(~F.col("_p.null_pct"), F.col("_p.level")).alias("pct_shift_level"),
                    "max_abs_n_shift", "n_shift_level")


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and field: levels changed and the largest shifts."""
    return drift_summary_frame(distribution_drift_frame(read_table(spark, data_dir, "client_profiles")))


def snapshot(profiles: DataFrame, cut=None) -> DataFrame:
    """Latest row per client (by exported_at, row_id), optionally as of a cut."""
    df = profiles if cut is None else profiles.filter(F.col("exported_at") < F.lit(cut))
    payload = [c for c in profiles.columns if c != "client_system_id"]
    g = df.groupBy("client_system_id").agg(
        F.max_by(F.struct(*payload), F.struct("exported_at", "row_id")).alias("r"))
    return g.select("client_system_id", "r.*")


def snapshot_diff_frame(profiles: DataFrame, cut=DRIFT_CUT) -> DataFrame:
    """Differences between each client's latest row before ``cut`` and the latest of all.

    Only clients with rows on both sides of the cut can have changed cells.  Most
    clients have one row, so ids and dates alone say who was added, and whole rows
    are compared only for clients whose id hashes like that of one with both.
    Undated rows count as added where a client has no earlier ones.  Rows without
    a client id match no others: they are added, and removed if before the cut.
    """
    cols = [c for c in profiles.columns if c not in PROFILE_KEY_COLUMNS]
    exported, client = F.col("exported_at"), F.col("client_system_id")
    before, since = exported < F.lit(cut), exported >= F.lit(cut)
    # One column for both sides: the two uses below then share one shuffle.
    sides = profiles.groupBy("client_system_id").agg(
        F.bit_or(F.when(before, BEFORE_CUT).when(since, SINCE_CUT).otherwise(0)).alias("_sides"))
    was_before = F.col("_sides").bitwiseAND(BEFORE_CUT) != 0
    nul = F.lit(None).cast("string")
    whole = sides.select("client_system_id", F.explode(F.filter(F.array(
        F.when(~was_before | client.isNull(), "added"), F.when(was_before & client.isNull(), "removed"),
    ), lambda x: x.isNotNull())).alias("change"), nul.alias("column_name"), nul.alias("old_value"), nul.alias("new_value"))

    hashed = F.shiftrightunsigned(F.xxhash64("client_system_id"), 64 - CLIENT_HASH_BITS)
    both = sides.filter(F.col("_sides") == BEFORE_CUT + SINCE_CUT).select(hashed.alias("_hash")).distinct()
    compared = profiles.join(F.broadcast(both), hashed == F.col("_hash"), "left_semi")
    old = snapshot(compared, cut).select("client_system_id", F.struct(*cols).alias("o"))
    new = snapshot(compared.filter(since)).select("client_system_id", F.struct(*cols).alias("n"))
    diffs = F.filter(F.array(*[
        F.struct(F.lit("changed").alias("change"), F.lit(c).alias("column_name"),
                 F.col(f"o.{c}").cast("string").alias("old_value"), F.col(f"n.{c}").cast("string").alias("new_value"))
        for c in cols]), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return whole.unionByName(old.join(new, "client_system_id").select("client_system_id", F.inline(diffs)))


def profile_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed and changed profile cells between mid-2025 and now."""
    return snapshot_diff_frame(read_table(spark, data_dir, "client_profiles"))


# ---------------------------------------------------------------------------
# incident list, rule violations, completeness


def affected_share_frame(demographics: DataFrame, incidents: DataFrame) -> DataFrame:
    clients = demographics.select("provider_id", "client_system_id").distinct()
    hit = incidents.select(F.col("system_client_id").alias("client_system_id")).distinct() \
        .withColumn("_hit", F.lit(True))
    j = clients.join(hit, "client_system_id", "left")
    return j.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_clients"), F.count_if(F.col("_hit").isNotNull()).alias("n_affected")
    ).withColumn("pct", pct(F.col("n_affected"), F.col("n_clients")))


def affected_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each provider's clients on the incident list."""
    demo = clean_demographics_frame(read_table(spark, data_dir, "client_profiles"))
    return affected_share_frame(demo, read_table(spark, data_dir, "incident_clients"))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking consistency rules, one row per row and rule."""
    out = episode_outcomes_frame(_episodes(spark, data_dir), read_table(spark, data_dir, "outcome_rules"))
    ep_rules = F.filter(F.array(
        F.when((F.col("outcome") == "worsened") & (F.col("positive_outcomes") == "Yes"),
               F.lit("worse_flagged_positive")),
        F.when(F.col("pre_instrument").isNotNull() & F.col("post_instrument").isNotNull()
               & (F.col("pre_instrument") != F.col("post_instrument")), F.lit("instrument_mismatch")),
    ), lambda x: x.isNotNull())
    ep = out.select(F.lit("episodes").alias("source"), F.col("row_id").cast("string").alias("row_ref"),
                    F.explode(ep_rules).alias("rule"))
    noms = N.lenient_total(read_table(spark, data_dir, "noms_forms"))
    nm = noms.filter(F.col("final_score_score").isNotNull()
                     & ~F.coalesce(F.col("final_score_score") == F.col("total").cast("double"), F.lit(False))
                     ).select(F.lit("noms_forms").alias("source"),
                              F.col("row_id").cast("string").alias("row_ref"),
                              F.lit("total_mismatch").alias("rule"))
    demo = clean_demographics_frame(read_table(spark, data_dir, "client_profiles"))
    pm = demo.filter((F.col("gender_identity") == "Male") & (F.col("pregnant") == "Yes")).select(
        F.lit("client_profiles").alias("source"), F.col("client_system_id").alias("row_ref"),
        F.lit("pregnant_male").alias("rule"))
    return ep.unionByName(nm).unionByName(pm)


def pair_completeness_frame(episodes: DataFrame) -> DataFrame:
    pre, post = F.col("pre_score").isNotNull(), F.col("post_score").isNotNull()
    return episodes.groupBy("pre_instrument").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(pre & ~post).alias("n_pre_only"),
        F.count_if(~pre & post).alias("n_post_only"), F.count_if(pre & post).alias("n_both"),
        F.count_if(~pre & ~post).alias("n_neither"))


def pair_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge rows with only a pre score, only a post score, or both."""
    return pair_completeness_frame(_episodes(spark, data_dir))


def quality_profile_frame(surveys: DataFrame) -> DataFrame:
    from cohortlens.functions import parse_iso_date, repair_year
    date = parse_iso_date(repair_year(F.trim(F.col("date_completed"))))
    df = surveys.select("provider_id", "client_system_id", date.alias("date"),
                        (F.coalesce(F.col("client_system_id").contains("DEMO"), F.lit(False))
                         | F.coalesce(F.col("provider_id").contains("DEMO"), F.lit(False))).alias("_test"))
    agg = df.rollup("provider_id").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("client_system_id").alias("n_clients"),
        F.count_if(F.col("date").isNull()).alias("n_missing_date"),
        F.count_if("_test").alias("n_test_accounts"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    return agg.select(
        "provider_id", (F.col("_g") == 1).alias("is_total"), "n_rows", "n_clients", "n_missing_date",
        pct(F.col("n_missing_date"), F.col("n_rows")).alias("pct_missing_date"), "n_test_accounts",
        "min_date", "max_date")


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of the satisfaction export per provider."""
    return quality_profile_frame(read_table(spark, data_dir, "satisfaction_surveys"))


GAP_BANDS = (("0", 0, 0), ("1", 1, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-1000", 31, 1000))


def date_gap_profile_frame(episodes: DataFrame) -> DataFrame:
    lo, hi = F.lit(dt.date(2020, 1, 1)), F.lit(dt.date(2026, 12, 31))
    df = episodes.filter(F.col("intervention_start").between(lo, hi)
                         & F.col("pre_completion_date").between(lo, hi))
    gap = F.abs(F.datediff("pre_completion_date", "intervention_start"))
    agg = df.agg(*[F.count_if(gap.between(a, b)).alias(name) for name, a, b in GAP_BANDS])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("band"), F.col(f"`{name}`").alias("n")) for name, _, _ in GAP_BANDS])))


def date_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of day gaps between intervention start and baseline date."""
    return date_gap_profile_frame(_episodes(spark, data_dir))


KEY_SETS = (
    ("client", ("client_system_id",)),
    ("client_provider", ("client_system_id", "provider_id")),
    ("client_provider_system", ("client_system_id", "provider_id", "provider_system_id")),
)


def survey_join_frame(surveys: DataFrame, episodes: DataFrame, top: int = 10) -> DataFrame:
    flags = surveys.select("row_id", "client_system_id", "provider_id", "provider_system_id")
    for name, keys in KEY_SETS:
        ek = episodes.select(*keys).distinct().withColumn(f"_m_{name}", F.lit(True))
        flags = flags.join(ek, list(keys), "left")
    flags = flags.select("provider_id", *[F.col(f"_m_{n}").isNotNull().alias(n) for n, _ in KEY_SETS])
    agg = flags.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(n).alias(n) for n, _ in KEY_SETS])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("key_set"), F.lit(None).cast("string").alias("provider_id"),
                 F.col("n").alias("n_surveys"), F.col(n).alias("n_matched")) for n, _ in KEY_SETS])))
    rows = rows.withColumn("pct", pct(F.col("n_matched"), F.col("n_surveys")))
    last = KEY_SETS[-1][0]
    unmatched = flags.filter(~F.col(last)).groupBy("provider_id").agg(F.count(F.lit(1)).alias("n_matched"))
    top_rows = unmatched.orderBy(F.col("n_matched").desc(), F.col("provider_id").asc_nulls_last()).limit(top)
    top_rows = top_rows.select(F.lit("top_unmatched").alias("key_set"), "provider_id",
                               F.lit(None).cast("bigint").alias("n_surveys"), "n_matched",
                               F.lit(None).cast("double").alias("pct"))
    return rows.unionByName(top_rows)


def survey_join_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-to-episode matches under stricter keys; top unmatched providers."""
    surveys = clean_satisfaction_frame(read_table(spark, data_dir, "satisfaction_surveys"))
    return survey_join_frame(surveys, _episodes(spark, data_dir))


# ---------------------------------------------------------------------------
# regions, latest survey, clinical cut-offs


def discharge_by_region_frame(episodes: DataFrame, grantees: DataFrame) -> DataFrame:
    g = grantees.select(provider_digits("provider_id").alias("_digits"), "grant_id", "county_region") \
        .filter(F.col("_digits").isNotNull())
    region_of = g.groupBy("_digits").agg(F.min_by("county_region", "grant_id").alias("region"))
    ep = episodes.filter(F.col("reason_for_discharge").isNotNull()).select(
        provider_digits("provider_id").alias("_digits"), is_successful(F.col("reason_for_discharge")).alias("_ok"))
    j = ep.join(region_of, "_digits", "left")
    return j.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.count_if("_ok").alias("n_success")) \
        .withColumn("pct", pct(F.col("n_success"), F.col("n")))


def discharge_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful discharge rate per region via the grantee master."""
    cr = read_table(spark, data_dir, "county_regions")
    grantees = clean_grantee_master_frame(read_table(spark, data_dir, "grantees"), cr)
    rates = discharge_by_region_frame(_episodes(spark, data_dir), grantees)
    counties = cr.groupBy(F.col("region").cast("int").alias("region")).agg(
        F.array_join(F.array_sort(F.collect_set("county")), ", ").alias("counties"))
    return rates.join(counties, "region", "left").select("region", "n", "n_success", "pct", "counties")


def latest_survey_frame(pairs: DataFrame, surveys: DataFrame) -> DataFrame:
    latest = surveys.groupBy("client_system_id").agg(F.max_by(
        F.struct("row_id", "date", "q1_score"),
        F.struct(F.col("date").isNotNull(), F.col("date"), F.col("row_id"))).alias("s"))
    j = pairs.select("client_system_id", "positive_outcome").join(latest, "client_system_id", "left")
    return j.select("client_system_id", "positive_outcome", F.col("s.row_id").alias("survey_row_id"),
                    F.col("s.date").alias("survey_date"), F.col("s.q1_score").alias("q1_score"))


def latest_survey_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paired PHQ-9 client's most recent question-1 survey answer."""
    pairs = S.phq9_pairs_frame(read_table(spark, data_dir, "symptom_forms"))
    surveys = clean_satisfaction_frame(read_table(spark, data_dir, "satisfaction_surveys"))
    return latest_survey_frame(pairs, surveys)


def clinical_cutoff(instrument: Column, client_type: Column) -> Column:
    """Clinical cut-off for a discharge instrument and client type."""
    return (F.when((instrument == "PSC-35") & (client_type == "Child (0-15)"), F.lit(24))
            .when(instrument == "Y-PSC", F.lit(28))
            .when(instrument == "YOQ", F.lit(29))
            .when(instrument == "CPSS-5", F.lit(31)))


def clinical_cutoff_frame(base: DataFrame) -> DataFrame:
    cut = clinical_cutoff(F.col("pre_instrument"), F.col("client_type"))
    df = base.filter(F.col("pre_score").isNotNull() & F.col("post_score").isNotNull()) \
        .withColumn("_cut", cut).filter(F.col("_cut").isNotNull())
    g = df.groupBy("pre_instrument", "client_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pre_score") >= F.col("_cut")).alias("n_clinical_pre"),
        F.count_if(F.col("post_score") >= F.col("_cut")).alias("n_clinical_post"))
    return g.withColumn("pct_clinical_pre", pct(F.col("n_clinical_pre"), F.col("n"))) \
        .withColumn("pct_clinical_post", pct(F.col("n_clinical_post"), F.col("n")))


def clinical_cutoff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share in the clinical range at intake and discharge."""
    return clinical_cutoff_frame(report_base(spark, data_dir))


# ---------------------------------------------------------------------------
# coverage of demographic fields

COVERAGE_FIELDS = ("race", "ethnicity", "gender_identity", "preferred_language", "housing_status",
                   "urban_rural")


def is_usable(c: Column) -> Column:
    s = squish(c)
    return s.isNotNull() & (s != "") & ~is_non_answer(s)


def field_coverage_frame(profiles: DataFrame, fields=COVERAGE_FIELDS) -> DataFrame:
    real = real_client_rows(profiles)
    long = real.select("client_system_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), is_usable(F.col(f)).alias("usable")) for f in fields])))
    per_client = long.groupBy("field", "client_system_id").agg(F.bool_or("usable").alias("u"))
    g = per_client.groupBy("field").agg(F.count(F.lit(1)).alias("n_clients"), F.count_if("u").alias("n_with"))
    return g.select("field", "n_clients", "n_with", (F.col("n_clients") - F.col("n_with")).alias("n_without"),
                    pct(F.col("n_with"), F.col("n_clients")).alias("pct_with"))


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients with and without a usable value per field."""
    return field_coverage_frame(read_table(spark, data_dir, "client_profiles"))
