"""Report tables: outcome summaries, band transitions, suppressed tables,
frequencies, cross-tabulations, distributions and group comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import is_non_answer, parse_mixed_date, quarter_order_from_label, squish
from cohortlens.operators.frames import label_by_share, to_long, to_wide
from cohortlens.operators.quantiles import exact_quantiles
from cohortlens.operators.tabulate import (
    crosstab_with_margins,
    frequency_with_total,
    suppress_column,
)
from cohortlens.plans import instruments as I
from cohortlens.plans import scoring as S
from cohortlens.plans.cleaning import (
    clean_demographics_frame,
    clean_episodes_frame,
    clean_grantee_master_frame,
    is_successful,
    report_base,
    unique_client_rows,
)
from cohortlens.plans.indicators import pct
from cohortlens.session import cut_lineage
from cohortlens.sources import read_table


def _forms(spark, data_dir):
    return read_table(spark, data_dir, "symptom_forms")


def _demographics(spark, data_dir):
    return clean_demographics_frame(read_table(spark, data_dir, "client_profiles"))


# ---------------------------------------------------------------------------
# PHQ-9 outcome tables


def outcome_summary_by_quarter_frame(pairs: DataFrame) -> DataFrame:
    o = F.col("positive_outcome")
    g = pairs.groupBy("follow_up_quarter").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(o == 1).alias("n_improved"),
        F.count_if(o == 0).alias("n_unchanged"), F.count_if(o == -1).alias("n_worsened"),
        F.count_if(o.isNull()).alias("n_missing"))
    return g.select(
        "follow_up_quarter", quarter_order_from_label(F.col("follow_up_quarter")).cast("int").alias("quarter_order"),
        "n_pairs", "n_improved", "n_unchanged", "n_worsened", "n_missing",
        pct(F.col("n_improved"), F.col("n_pairs")).alias("pct_improved_all"),
        pct(F.col("n_improved"), F.col("n_pairs") - F.col("n_missing")).alias("pct_improved_valid"))


def outcome_summary_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHQ-9 outcome counts by follow-up quarter with both percentage bases."""
    return outcome_summary_by_quarter_frame(S.phq9_pairs_frame(_forms(spark, data_dir)))


PHQ9_BANDS = tuple(b.label for b in I.PHQ9.bands)


def band_transitions_frame(pairs: DataFrame, bands=PHQ9_BANDS) -> DataFrame:
    levels = [F.lit(b) for b in bands] + [F.lit(None).cast("string")]
    grid = F.array(*[F.struct(a.alias("initial_band"), b.alias("follow_up_band"))
                     for a in levels for b in levels])
    counts = pairs.groupBy("initial_band", "follow_up_band").agg(F.count(F.lit(1)).alias("n"))
    spine = counts.sparkSession.range(1).select(F.inline(grid))
    cond = (spine["initial_band"].eqNullSafe(counts["initial_band"])
            & spine["follow_up_band"].eqNullSafe(counts["follow_up_band"]))
    j = spine.join(F.broadcast(counts), cond, "left")
    return j.select(spine["initial_band"], spine["follow_up_band"], F.coalesce(counts["n"], F.lit(0)).alias("n"))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHQ-9 pairs moving from each initial band to each follow-up band."""
    return band_transitions_frame(S.phq9_pairs_frame(_forms(spark, data_dir)))


OUTCOME_LABELS = ((1, "Improved"), (0, "No change"), (-1, "Worsened"))


def suppressed_outcome_frame(pairs: DataFrame) -> DataFrame:
    label = F.lit(None).cast("string")
    for v, lab in OUTCOME_LABELS:
        label = F.when(F.col("positive_outcome") == v, F.lit(lab)).otherwise(label)
    df = pairs.filter(F.col("positive_outcome").isNotNull()).select(
        label.alias("outcome"), "follow_up_quarter")
    counts = df.groupBy("outcome", "follow_up_quarter").agg(F.count(F.lit(1)).alias("n"))
    quarters = df.agg(F.collect_set("follow_up_quarter").alias("_q"))
    grid = quarters.select(F.explode("_q").alias("follow_up_quarter"),
                           F.array(*[F.lit(lab) for _, lab in OUTCOME_LABELS]).alias("_o")) \
        .select(F.explode("_o").alias("outcome"), "follow_up_quarter")
    cells = grid.join(counts, ["outcome", "follow_up_quarter"], "left").select(
        "outcome", "follow_up_quarter", F.coalesce("n", F.lit(0)).alias("n"))
    totals = cells.groupBy("follow_up_quarter").agg(F.sum("n").alias("n")).select(
        F.lit("Total").alias("outcome"), "follow_up_quarter", "n")
    table = cells.unionByName(totals)
    return suppress_column(table, "follow_up_quarter", row="outcome")


def suppressed_outcome_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHQ-9 outcome counts by quarter with cells under 11 hidden."""
    return suppressed_outcome_frame(S.phq9_pairs_frame(_forms(spark, data_dir)))


# ---------------------------------------------------------------------------
# frequency and cross tables

FREQUENCY_FIELDS = ("client_type", "gender_identity", "housing_status", "urban_rural", "insurance_status")


def demographic_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of clean demographic fields with percent, valid
    percent and a total."""
    return frequency_with_total(_demographics(spark, data_dir), FREQUENCY_FIELDS)


def discharge_reason_by_round_frame(episodes: DataFrame) -> DataFrame:
    t = crosstab_with_margins(episodes, "reason_for_discharge", "funding_round")
    w = Window.partitionBy("funding_round")
    col_total = F.max(F.when(F.col("reason_for_discharge") == "Total", F.col("n"))).over(w)
    return t.select("reason_for_discharge", "funding_round", "n",
                    pct(F.col("n"), col_total).alias("col_pct"))


def discharge_reason_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge reason by funding round with margins and column percents."""
    return discharge_reason_by_round_frame(clean_episodes_frame(read_table(spark, data_dir, "episodes")))


def urban_rural_gap_frame(base: DataFrame) -> DataFrame:
    df = base.filter(F.col("reason_for_discharge").isNotNull() & F.col("urban_rural").isin("Urban", "Rural"))
    ok = is_successful(F.col("reason_for_discharge"))
    u, r = F.col("urban_rural") == "Urban", F.col("urban_rural") == "Rural"
    g = df.groupBy("provider_id").agg(
        F.count_if(u).alias("n_urban"), F.count_if(r).alias("n_rural"),
        F.count_if(u & ok).alias("_su"), F.count_if(r & ok).alias("_sr"))
    g = g.filter((F.col("n_urban") > 0) & (F.col("n_rural") > 0))
    pu, pr = pct(F.col("_su"), F.col("n_urban")), pct(F.col("_sr"), F.col("n_rural"))
    return g.select("provider_id", "n_urban", "n_rural", pu.alias("pct_urban"), pr.alias("pct_rural"),
                    (pu - pr).alias("gap"))


def urban_rural_success_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urban and rural success rates side by side per provider."""
    return urban_rural_gap_frame(report_base(spark, data_dir))


# ---------------------------------------------------------------------------
# distributions

def instrument_pairs(forms: DataFrame, with_yoq: bool = False) -> DataFrame:
    """Pairs of PHQ-9, GAD-7, PSS and BASIS-24 (and YOQ, per form version)
    stacked and tagged with the instrument, from one scan of the forms."""
    insts = [I.PHQ9, I.GAD7, I.PSS, I.BASIS24] + ([I.YOQ] if with_yoq else [])
    return S.stacked_pairs_frame(forms, insts).select(
        "instrument", "initial_score", "follow_up_score", "days_since_initial")


def days_to_followup_five_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of days between initial and follow-up."""
    p = instrument_pairs(_forms(spark, data_dir))
    d = F.col("days_since_initial")
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = p.groupBy("instrument").agg(F.count(d).alias("n"), F.min(d).cast("double").alias("min"),
                                    q.alias("_q"), F.max(d).cast("double").alias("max"))
    return g.select("instrument", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max")


def pre_post_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial and follow-up statistics over complete pairs per instrument."""
    p = instrument_pairs(_forms(spark, data_dir), with_yoq=True).filter(
        F.col("initial_score").isNotNull() & F.col("follow_up_score").isNotNull())
    p = cut_lineage(p)
    i, f = F.col("initial_score"), F.col("follow_up_score")
    means = p.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("n"), F.avg(i).alias("initial_mean"), F.stddev_samp(i).alias("initial_sd"),
        F.avg(f).alias("follow_up_mean"), F.stddev_samp(f).alias("follow_up_sd"))
    medians = exact_quantiles(to_long(p, ["instrument"], ["initial_score", "follow_up_score"]), ["instrument", "name"], "value", {"median": 0.5})
    medians = to_wide(medians, ["instrument"], "name", "median", ["initial_score", "follow_up_score"])
    return means.join(medians, "instrument").select(
        "instrument", "n", "initial_mean", i.alias("initial_median"), "initial_sd", "follow_up_mean", f.alias("follow_up_median"), "follow_up_sd",
        (F.col("follow_up_mean") - F.col("initial_mean")).alias("mean_diff"))


def score_histogram_frame(pairs: DataFrame, width: float = 5.0) -> DataFrame:
    long = pairs.select(F.inline(F.array(
        F.struct(F.lit("initial").alias("time"), F.col("initial_score").alias("score")),
        F.struct(F.lit("follow_up").alias("time"), F.col("follow_up_score").alias("score")))))
    long = long.filter(F.col("score").isNotNull())
    b = (F.lit(width) * F.ceil(F.col("score") / F.lit(width) - F.lit(0.5))).cast("double")
    return long.groupBy("time", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial and follow-up YOQ scores in width-5 bins."""
    return score_histogram_frame(S.yoq_pairs_frame(_forms(spark, data_dir)))


DENSITY_GRID = (-27.0, 27.0, 0.5)


def score_density_frame(values: DataFrame, col: str, grid=DENSITY_GRID) -> DataFrame:
    """Gaussian kernel density on a fixed grid, Silverman's bandwidth.

    Values are first reduced to (value, count); each distinct value then
    contributes its kernel to every grid point through one ``transform``
    over the literal grid, and contributions are summed per grid point.
    The bandwidth comes from one aggregate row (n, sd, quartiles).
    """
    # Stored, as the bandwidth and the density each read the values.
    v = cut_lineage(values.select(F.col(col).cast("double").alias("v"))).filter(F.col("v").isNotNull())
    st = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
               F.percentile("v", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()
    lo, hi, step = grid
    n_points = int(round((hi - lo) / step)) + 1
    xs = [lo + i * step for i in range(n_points)]
    spark = values.sparkSession
    if not st["n"] or st["sd"] is None:
        return spark.createDataFrame([(x, None) for x in xs], "x double, density double")
    spread = min(st["sd"], (st["q"][1] - st["q"][0]) / 1.34)
    h = 0.9 * spread * st["n"] ** -0.2
    if not h > 0:
        return spark.createDataFrame([(x, None) for x in xs], "x double, density double")
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid_arr = F.array(*[F.lit(float(x)) for x in xs])
    norm = 1.0 / (h * math.sqrt(2 * math.pi) * st["n"])
    contrib = F.transform(grid_arr, lambda x: F.col("c") * F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2.0))
    exploded = counts.select(F.posexplode(contrib).alias("i", "k"))
    dens = exploded.groupBy("i").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return dens.select((F.lit(lo) + F.col("i") * F.lit(step)).alias("x"), "density")


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of PHQ-9 follow-up score change on a fixed grid."""
    return score_density_frame(S.phq9_pairs_frame(_forms(spark, data_dir)), "score_change")


def yoq_reliable_change_frame(pairs: DataFrame) -> DataFrame:
    rci = F.col("rci")
    kept = pairs.filter(rci.isNotNull() & (rci != 0))
    g = kept.groupBy("form_version").agg(
        F.count(F.lit(1)).alias("n_kept"), F.count_if(rci >= I.YOQ_RELIABLE_CHANGE).alias("n_better"),
        F.count_if(rci <= -I.YOQ_RELIABLE_CHANGE).alias("n_worse"))
    g = g.withColumn("n_meaningful", F.col("n_better") + F.col("n_worse"))
    return g.select("form_version", "n_kept", "n_better", "n_worse", "n_meaningful",
                    pct(F.col("n_better"), F.col("n_meaningful")).alias("pct_better"),
                    pct(F.col("n_worse"), F.col("n_meaningful")).alias("pct_worse"),
                    pct(F.col("n_meaningful"), F.col("n_kept")).alias("pct_meaningful"))


def yoq_reliable_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of YOQ pairs with reliable improvement or worsening, by form."""
    return yoq_reliable_change_frame(S.yoq_pairs_frame(_forms(spark, data_dir)))


# ---------------------------------------------------------------------------
# languages


def modal_language_frame(demographics: DataFrame) -> DataFrame:
    df = demographics.filter(F.col("preferred_language").isNotNull())
    c = df.groupBy("provider_id", "preferred_language").agg(F.count(F.lit(1)).alias("n"))
    g = c.groupBy("provider_id").agg(
        F.min_by(F.struct("preferred_language", "n"), F.struct(-F.col("n"), F.col("preferred_language"))).alias("m"),
        F.sum("n").alias("n_total"))
    return g.select("provider_id", F.col("m.preferred_language").alias("mode_language"),
                    F.col("m.n").alias("n_mode"), "n_total")


def modal_language_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common preferred language among each provider's clean clients."""
    return modal_language_frame(_demographics(spark, data_dir))


def lump_rare_frame(client_rows: DataFrame, col: str = "preferred_language", min_count: int = 60) -> DataFrame:
    """Count each squished value over the clean client rows; values in
    ``min_count`` or fewer rows become ``Other`` and non-answers stay as
    rows with a null group, so the table shows how many rows they cover."""
    v = squish(col)
    c = client_rows.select(v.alias(col)).filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("n_rows"))
    group = (F.when(is_non_answer(F.col(col)), F.lit(None).cast("string"))
             .when(F.col("n_rows") > min_count, F.col(col)).otherwise(F.lit("Other")))
    return c.select(col, "n_rows", group.alias("language_group"))


def lump_rare_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred languages seen in 60 or fewer clean rows grouped as Other."""
    return lump_rare_frame(unique_client_rows(read_table(spark, data_dir, "client_profiles")))


# ---------------------------------------------------------------------------
# assessment counts over every instrument

SCORED_INSTRUMENTS = (I.PHQ9, I.GAD7, I.PSS, I.BASIS24, I.CPSS5, I.SDQ, I.YOQ, I.CATS)


def any_instrument_score(forms: DataFrame) -> DataFrame:
    """One score per form whatever its instrument (SDQ: total; CATS by version)."""
    name = F.col("instrument")
    values = F.lit(None).cast("array<int>")
    for inst in SCORED_INSTRUMENTS:
        values = F.when(name == inst.name, I.item_values_expr(inst)).otherwise(values)
    df = forms.withColumn(I.VALUES, values)
    score = F.lit(None).cast("double")
    for inst in SCORED_INSTRUMENTS:
        if inst.name == "CATS":
            s = F.lit(None).cast("double")
            for version, (n_items, _) in I.CATS_VERSIONS.items():
                s = F.when(F.col("form_version") == version, I.fold_sum(range(1, n_items + 1)).cast("double")).otherwise(s)
        else:
            sc = I.score(inst)
            s = sc["total"] if inst.name == "SDQ" else sc["score"]
        score = F.when(name == inst.name, s).otherwise(score)
    return df.select("row_id", "client_system_id", "instrument", score.alias("score"))


def assessment_counts_frame(forms: DataFrame) -> DataFrame:
    scored = any_instrument_score(forms)
    g = scored.rollup("instrument").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_forms"),
        F.count("score").alias("n_scored"), F.countDistinct("client_system_id").alias("n_clients"))
    return g.select(F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("instrument")).alias("instrument"),
                    "n_forms", "n_scored", "n_clients")


def assessment_counts_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms and scored forms per instrument in the period, with a Total."""
    forms = _forms(spark, data_dir).withColumn("date", parse_mixed_date("date_completed")) \
        .filter(F.col("date").between(F.lit(S.PERIOD_START), F.lit(S.PERIOD_END)))
    return assessment_counts_frame(forms)


# ---------------------------------------------------------------------------
# grantee mix


def grantee_mix_frame(grantees: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Per round: shares of EBP and CDEP grants among non-excluded grants
    and a ``Mostly X`` / ``Mixed`` label."""
    df = grantees.filter(~F.col("excluded"))
    return label_by_share(df, ["round_label"], "ebp_group", ["EBP", "CDEP"], threshold).select(
        "round_label", "n", "share_ebp", "share_cdep", "label")


def grantee_mix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each round by its EBP / CDEP mix."""
    g = clean_grantee_master_frame(read_table(spark, data_dir, "grantees"),
                                   read_table(spark, data_dir, "county_regions"))
    return grantee_mix_frame(g)
