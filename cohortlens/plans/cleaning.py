"""Cleaning of the raw exports into typed, de-duplicated tables.

* client profiles -> one recoded row per real client (duplicated clients are
  removed whole and written aside for review);
* discharge episodes -> typed episodes with parsed measure labels, dates
  and funding rounds;
* satisfaction surveys -> dated, quarter-labelled surveys with question 1
  merged over its three wordings;
* grantee master and auditor reviews -> standardised labels and classes;
* the report base: episodes left-joined to clean demographics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import (
    is_non_answer,
    is_test_account,
    normalize_round_number,
    null_non_answer,
    parse_iso_date,
    parse_mixed_date,
    quarter_label,
    repair_year,
    round_label,
    squish,
    whole_number,
)
from cohortlens.operators.dedupe import drop_duplicated_keys, duplicate_keys
from cohortlens.operators.frames import classify_first_match
from cohortlens.session import cut_lineage, write_table
from cohortlens.sources import read_table

# Race answers in code order 1..7; several answers are coded 88.
RACE_CODES = (
    "American Indian or Alaska Native",
    "Asian",
    "Black or African American",
    "Native Hawaiian or Other Pacific Islander",
    "White",
    "Other Race",
    "Middle Eastern or North African",
)
MULTIPLE_RACE_CODE = 88

# Discharge reasons that count as a successful completion.
SUCCESS_REASONS = (
    "Mutually agreed cessation of treatment (Successful Completion)",
    "Clinically referred out",
)


# --------------------------------------------------------------------------
# demographics


def clean_multiselect(c: Column) -> Column:
    """Split a comma list, squish the items and drop non-answers; the
    cleaned items as an array (empty when none remain)."""
    items = F.transform(F.split(c, ","), lambda x: squish(x))
    return F.filter(items, lambda x: ~is_non_answer(x))


def race_columns(race: Column) -> dict[str, Column]:
    items = clean_multiselect(race)
    n = F.size(items)
    codes = F.array(*[F.lit(v) for v in RACE_CODES])
    position = F.array_position(codes, F.get(items, 0)).cast("int")
    return {
        "race_clean": F.when(race.isNotNull() & (n > 0), F.array_join(items, ",")),
        "race_count": F.when(race.isNotNull() & (n > 0), n.cast("int")),
        "race_code": (
            F.when(race.isNull() | (n == 0), F.lit(None).cast("int"))
            .when(n > 1, F.lit(MULTIPLE_RACE_CODE))
            .when(position > 0, position)
        ),
    }


def real_client_rows(profiles: DataFrame) -> DataFrame:
    """Client-profile rows without test accounts."""
    return profiles.filter(~is_test_account("client_system_id", "provider_id"))


DEMOGRAPHIC_FIELDS = (
    "ethnicity", "client_type", "age_at_start_of_treatment_in_years", "insurance_status",
    "sexual_orientation", "gender_identity", "preferred_language", "primary_language",
    "housing_status", "urban_rural", "primary_family_client",
    "highest_caregiver_education_level", "pregnant",
)


def unique_client_rows(profiles: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Raw profile rows of real clients seen on exactly one row.

    ``repeated`` may name the clients seen more often, where they are known."""
    real = real_client_rows(profiles)
    if repeated is None:
        return drop_duplicated_keys(real, ["client_system_id"])
    return real.join(repeated, "client_system_id", "left_anti")


def clean_demographics_frame(profiles: DataFrame, keep_all_fields: bool = True, repeated: DataFrame | None = None) -> DataFrame:
    """One clean, recoded row per real client.

    Test accounts are dropped, then every row of a client seen more than
    once is dropped (conflicting re-exports cannot be resolved safely).
    Text is squished and non-answers become null; race is recoded.
    """
    unique = unique_client_rows(profiles, repeated)
    cols = {
        "row_id": F.col("row_id"),
        "client_system_id": squish("client_system_id"),
        "provider_id": squish("provider_id"),
        "provider_system_id": squish("provider_system_id"),
        **race_columns(F.col("race")),
    }
    fields = DEMOGRAPHIC_FIELDS if keep_all_fields else (
        "ethnicity", "client_type", "age_at_start_of_treatment_in_years",
        "gender_identity", "preferred_language", "housing_status")
    for f in fields:
        cols[f] = null_non_answer(f)
    cols["exported_at"] = F.col("exported_at")
    return unique.select(*[c.alias(n) for n, c in cols.items()])


CLEAN_DEMOGRAPHICS_COLUMNS = (
    "client_system_id", "provider_id", "provider_system_id", "race_clean", "race_count",
    "race_code", "ethnicity", "client_type", "age_at_start_of_treatment_in_years",
    "gender_identity", "preferred_language", "housing_status",
)


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the client profile export; writes the clean table, the removed
    duplicate rows for review, and a count of rows removed per reason."""
    raw = read_table(spark, data_dir, "client_profiles")
    real = real_client_rows(raw)
    repeated = cut_lineage(duplicate_keys(real, ["client_system_id"]))
    clean = write_table(clean_demographics_frame(raw, repeated=repeated), "clean_demographics")
    write_table(real.join(repeated, "client_system_id", "left_semi"), "clean_demographics_removed_duplicates")
    # one (reason, n_rows) row per count: rows read, test-account rows, and
    # rows of clients seen more than once
    read_counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_test_account("client_system_id", "provider_id")).alias("test_account_rows"),
    ).select(F.inline(F.array(
        F.struct(F.lit("rows_in").alias("reason"), F.col("rows_in").alias("n_rows")),
        F.struct(F.lit("test_account_rows").alias("reason"), F.col("test_account_rows").alias("n_rows")))))
    dup_counts = repeated.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")).select(F.lit("duplicate_rows").alias("reason"), "n_rows")
    counts = read_counts.unionByName(dup_counts)
    write_table(counts, "clean_demographics_removed_counts")
    return clean.select(*CLEAN_DEMOGRAPHICS_COLUMNS)


# --------------------------------------------------------------------------
# episodes


def parse_measure(label: Column) -> tuple[Column, Column]:
    """Split a measure label into time point and instrument.

    The time point is ``Initial`` (exact case) or ``Follow Up N`` (any
    case, shown as ``Follow Up N``); the instrument is the label with the
    first such part removed, squished.
    """
    s = squish(label)
    fu_pat = r"(?i)follow up (\d+)"
    has_initial = s.contains("Initial")
    fu_n = F.regexp_extract(s, fu_pat, 1)
    time = (F.when(has_initial, F.lit("Initial"))
            .when(s.rlike(fu_pat), F.concat(F.lit("Follow Up "), fu_n)))
    removed = (F.when(has_initial, F.regexp_replace(s, r"Initial", ""))
               .when(s.rlike(fu_pat), F.regexp_replace(s, fu_pat, ""))
               .otherwise(s))
    # regexp_replace replaces every match; labels hold the part once.
    instrument = F.when(s.isNotNull(), F.nullif(squish(removed), F.lit("")))
    return time, instrument


def clean_episodes_frame(episodes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed episodes without test accounts (one row per export row).

    ``also`` names raw columns to keep as they are."""
    real = episodes.filter(~is_test_account("client_system_id", "provider_id"))
    pre_time, pre_instr = parse_measure(F.col("pre_measure_s"))
    post_time, post_instr = parse_measure(F.col("post_measure_s"))
    return real.select(
        "row_id", "client_system_id", "provider_id", "provider_system_id", "provider",
        "location", "intervention_name",
        normalize_round_number("funding_round").alias("funding_round"),
        parse_mixed_date("intervention_start").alias("intervention_start"),
        parse_mixed_date("intervention_end").alias("intervention_end"),
        parse_mixed_date("pre_completion_date").alias("pre_completion_date"),
        parse_mixed_date("post_completion_date").alias("post_completion_date"),
        pre_time.alias("pre_time"), pre_instr.alias("pre_instrument"),
        post_time.alias("post_time"), post_instr.alias("post_instrument"),
        F.when(pre_instr.isNotNull() & post_instr.isNotNull(), pre_instr == post_instr)
        .alias("same_instrument"),
        "pre_score", "post_score", "positive_outcomes", "reason_for_discharge",
        "intervention_start_quarter", *also,
        # raw text kept so parse failures can be counted
        F.col("intervention_start").alias("_raw_intervention_start"),
        F.col("intervention_end").alias("_raw_intervention_end"),
        F.col("pre_completion_date").alias("_raw_pre_completion_date"),
        F.col("post_completion_date").alias("_raw_post_completion_date"),
    )


CLEAN_EPISODE_COLUMNS = (
    "row_id", "client_system_id", "provider_id", "funding_round", "intervention_start",
    "intervention_end", "pre_completion_date", "post_completion_date", "pre_time",
    "pre_instrument", "post_time", "post_instrument", "same_instrument", "pre_score",
    "post_score", "positive_outcomes", "reason_for_discharge",
)

_DATE_COLUMNS = ("intervention_start", "intervention_end", "pre_completion_date",
                 "post_completion_date")


def clean_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the discharge export; writes the clean table and a count of
    date values that fail to parse, per column."""
    full = clean_episodes_frame(read_table(spark, data_dir, "episodes"))
    keep = [c for c in full.columns if not c.startswith("_raw_")]
    clean = write_table(full.select(*keep), "clean_episodes")
    failures = full.agg(*[
        F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(c)
        for c in _DATE_COLUMNS
    ])
    write_table(failures, "clean_episodes_date_failures")
    return clean.select(*CLEAN_EPISODE_COLUMNS)


def is_successful(reason: Column, reasons=SUCCESS_REASONS) -> Column:
    return F.coalesce(reason.isin(*reasons), F.lit(False))


# --------------------------------------------------------------------------
# satisfaction surveys

Q1_WORDINGS = ("x1_overall_satisfied_score", "x1_satisfied_with_services_score",
               "x1_services_helped_score")
SURVEY_ITEMS = tuple(f"x{i}_score" for i in range(2, 9))


def clean_satisfaction_frame(surveys: DataFrame) -> DataFrame:
    """Dated, quarter-labelled surveys without test accounts."""
    real = surveys.filter(~is_test_account("client_system_id", "provider_id"))
    date = parse_iso_date(repair_year(F.trim(F.col("date_completed"))))
    q1 = F.coalesce(*[F.col(c) for c in Q1_WORDINGS])
    items = [q1] + [F.col(c) for c in SURVEY_ITEMS]
    answered = sum((F.coalesce(i > 0, F.lit(False))).cast("int") for i in items)
    satisfied = sum((F.coalesce(i.isin(4.0, 5.0), F.lit(False))).cast("int") for i in items)
    return real.select(
        "row_id", "form", "provider", "client_system_id", "provider_id",
        "provider_system_id", date.alias("date"), quarter_label(date).alias("quarter_label"),
        q1.alias("q1_score"), *SURVEY_ITEMS,
        answered.cast("int").alias("answered_items"),
        satisfied.cast("int").alias("satisfied_items"),
        "preferred_language_response",
    )


CLEAN_SATISFACTION_COLUMNS = (
    "row_id", "form", "client_system_id", "provider_id", "date", "quarter_label",
    "q1_score", "answered_items", "satisfied_items", "preferred_language_response",
)


def clean_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the satisfaction surveys and write the clean table."""
    clean = write_table(clean_satisfaction_frame(read_table(spark, data_dir, "satisfaction_surveys")),
                        "clean_satisfaction")
    return clean.select(*CLEAN_SATISFACTION_COLUMNS)


# --------------------------------------------------------------------------
# grantee master and auditor reviews


def clean_grantee_master_frame(grantees: DataFrame, county_regions: DataFrame) -> DataFrame:
    """Standardised grantee master, one row per grant.

    The county lookup is a fixed 58-row table and is broadcast.
    """
    county = squish("primary_county")
    county = F.regexp_replace(county, r" County$", "")
    county = F.when(county != "", county)
    group = F.upper(squish("ebp_vs_cdep"))
    region_text = squish("region")
    lookup = county_regions.select(
        F.col("county").alias("_county"), F.col("region").cast("int").alias("county_region"))
    base = grantees.select(
        "grant_id", "provider_name", "provider_id",
        round_label("funding_round").alias("round_label"),
        whole_number(region_text).alias("region"),
        county.alias("county"),
        F.when(group.isin("EBP", "CDEP"), group).alias("ebp_group"),
        (F.col("ebp_type") == "999").alias("excluded"),
        F.col("num_clients").cast("int").alias("num_clients"),
        "grant_track", "entity_type", "ebp_type", "funding_round",
    )
    joined = base.join(lookup, base["county"] == lookup["_county"], "left").drop("_county")
    return joined


CLEAN_GRANTEE_COLUMNS = (
    "grant_id", "provider_name", "provider_id", "round_label", "region", "county",
    "county_region", "ebp_group", "excluded", "num_clients",
)


def clean_grantee_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the grantee master: rounds, regions, counties, type."""
    return clean_grantee_master_frame(
        read_table(spark, data_dir, "grantees"), read_table(spark, data_dir, "county_regions")
    ).select(*CLEAN_GRANTEE_COLUMNS)


def yes_no_flag(c) -> Column:
    """y/yes/true/1 -> 1 and n/no/false/0 -> 0 (trimmed, any case); else null."""
    s = F.lower(squish(c))
    return (F.when(s.isin("y", "yes", "true", "1"), F.lit(1))
            .when(s.isin("n", "no", "false", "0"), F.lit(0)))


def quality_rating(c) -> Column:
    """Title-cased rating kept only when it is Low, Medium or High."""
    s = F.initcap(F.lower(squish(c)))
    return F.when(s.isin("Low", "Medium", "High"), s)


def risk_rating(c) -> Column:
    """Integer 1-3 from the rating text (``2`` or ``2.0``), else null."""
    return whole_number(c, 1, 3)


def clean_auditor_reviews_frame(reviews: DataFrame) -> DataFrame:
    demo_q = quality_rating("demo_data_quality")
    clin_q = quality_rating("clinical_data_quality")
    corrective = yes_no_flag("corrective_action_needed")
    risk = risk_rating("risk_assessment_rating")
    pathway = classify_first_match([
        (corrective == 1, "corrective"),
        (risk == 3, "high_risk"),
        ((demo_q == "Low") | (clin_q == "Low"), "data_quality"),
    ], "routine")
    return reviews.select(
        "grant_id", "audit_staff", "round",
        yes_no_flag("data_submitted_on_time").alias("data_submitted"),
        yes_no_flag("site_visit_completed").alias("site_visit"),
        corrective.alias("corrective_action"),
        demo_q.alias("demo_quality"), clin_q.alias("clinical_quality"),
        risk.alias("risk"), pathway.alias("pathway"),
    )


CLEAN_AUDITOR_COLUMNS = (
    "grant_id", "audit_staff", "data_submitted", "site_visit", "corrective_action",
    "demo_quality", "clinical_quality", "risk", "pathway",
)


def clean_auditor_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise auditor review flags and ratings; assign a risk pathway."""
    return clean_auditor_reviews_frame(read_table(spark, data_dir, "auditor_reviews")).select(
        *CLEAN_AUDITOR_COLUMNS)


# --------------------------------------------------------------------------
# report base


def client_episode_join_frame(episodes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Clean episodes left-joined to clean demographics on the three IDs.

    Demographics hold one row per client, so episodes never fan out.  The
    join shuffles both sides on the IDs; AQE splits a hot client if any.
    """
    demo = demographics.select(
        F.col("client_system_id").alias("_cid"), F.col("provider_id").alias("_pid"),
        F.col("provider_system_id").alias("_psid"),
        *[c for c in demographics.columns
          if c not in ("client_system_id", "provider_id", "provider_system_id", "row_id",
                       "exported_at")],
        F.lit(True).alias("_matched"),
    )
    cond = ((episodes["client_system_id"] == demo["_cid"])
            & (episodes["provider_id"] == demo["_pid"])
            & (episodes["provider_system_id"] == demo["_psid"]))
    joined = episodes.join(demo, cond, "left").drop("_cid", "_pid", "_psid")
    return joined.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")


CLIENT_EPISODE_COLUMNS = (
    "row_id", "client_system_id", "provider_id", "funding_round", "pre_instrument",
    "pre_score", "post_score", "reason_for_discharge", "client_type", "race_code",
    "gender_identity", "matched",
)


def report_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean episodes with demographics attached (all columns)."""
    episodes = clean_episodes_frame(read_table(spark, data_dir, "episodes"))
    demo = clean_demographics_frame(read_table(spark, data_dir, "client_profiles"))
    return client_episode_join_frame(episodes, demo)


def client_episode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report base table, written partitioned by funding round."""
    base = report_base(spark, data_dir).select(*CLIENT_EPISODE_COLUMNS)
    return write_table(base, "client_episode_join", partition_by=["funding_round"]).select(
        *CLIENT_EPISODE_COLUMNS)
