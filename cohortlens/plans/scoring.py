"""Scoring questionnaires and pairing each client's first and last form.

Every job here reads ``symptom_forms`` once, filtered to one instrument
(the filter reaches the Parquet scan), parses the completion date, keeps
the reporting period, scores the items with the declarative spec from
:mod:`cohortlens.plans.instruments` and pairs per client (and form
version where versions are scored differently).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_mixed_date, quarter_label
from cohortlens.operators.pairing import change_direction, pair_first_last
from cohortlens.plans import instruments as I
from cohortlens.session import write_table
from cohortlens.sources import read_table

PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2026, 6, 30)


def forms_in_period(forms: DataFrame, instrument: str, start=PERIOD_START,
                    end=PERIOD_END) -> DataFrame:
    """Forms of one instrument with a parsed date inside ``[start, end]``."""
    df = forms.filter(F.col("instrument") == instrument)
    df = df.withColumn("date", parse_mixed_date("date_completed"))
    return df.filter(F.col("date").between(F.lit(start), F.lit(end)))


def _forms(spark: SparkSession, data_dir: str, instrument: str) -> DataFrame:
    return forms_in_period(read_table(spark, data_dir, "symptom_forms"), instrument)


_BASE = ("row_id", "client_system_id", "provider_system_id", "instrument", "form_version",
         "collection", "date")


# ---------------------------------------------------------------------------
# single-scale instruments with a client-level pair (PHQ-9, GAD-7, PSS, BASIS-24)


def score_forms(forms: DataFrame, inst: I.Instrument) -> DataFrame:
    """Score each form: ``score``, ``missing`` and ``band`` when banded."""
    forms = I.with_item_values(forms, inst)
    sc = I.score(inst)
    cols = [F.col(c) for c in _BASE] + [sc["score"].alias("score"),
                                         sc["score_missing"].alias("missing")]
    if inst.bands:
        cols.append(I.band_of(sc["score"], inst.bands).alias("band"))
    return forms.select(*cols)


def pair_scored(scored: DataFrame, keys=("client_system_id",), banded: bool = True,
                quarters: bool = True) -> DataFrame:
    """First/last pair per key with outcome (lower is better), change, days
    between and follow-up quarters."""
    values = ["score"] + (["band"] if banded else [])
    pairs = pair_first_last(scored, list(keys), values)
    cols: list[Column] = [F.col(k) for k in keys] + [
        F.col("n_assessments"), F.col("initial_date"), F.col("initial_score")]
    if banded:
        cols.append(F.col("initial_band"))
    cols += [F.col("follow_up_date"), F.col("follow_up_score")]
    if banded:
        cols.append(F.col("follow_up_band"))
    cols += [
        F.datediff("follow_up_date", "initial_date").alias("days_since_initial"),
        change_direction(F.col("initial_score"), F.col("follow_up_score"), False)
        .alias("positive_outcome"),
        (F.col("follow_up_score") - F.col("initial_score")).alias("score_change"),
    ]
    if quarters:
        cols += [quarter_label("initial_date").alias("initial_quarter"),
                 quarter_label("follow_up_date").alias("follow_up_quarter")]
    return pairs.select(*cols)


def outcome_counts(pairs: DataFrame) -> DataFrame:
    """Improved, unchanged, worsened and missing outcome counts with both
    percentage bases (all pairs, pairs with an outcome)."""
    o = F.col("positive_outcome")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(o == 1).alias("n_improved"),
        F.count_if(o == 0).alias("n_unchanged"),
        F.count_if(o == -1).alias("n_worsened"),
        F.count_if(o.isNull()).alias("n_missing"),
    )
    return agg.withColumn("pct_improved_all", F.try_divide(100.0 * F.col("n_improved"), F.col("n_pairs"))) \
        .withColumn("pct_improved_valid",
                    F.try_divide(100.0 * F.col("n_improved"), F.col("n_pairs") - F.col("n_missing")))


def phq9_pairs_frame(forms: DataFrame) -> DataFrame:
    return pair_scored(score_forms(forms_in_period(forms, "PHQ-9"), I.PHQ9))


def gad7_pairs_frame(forms: DataFrame) -> DataFrame:
    return pair_scored(score_forms(forms_in_period(forms, "GAD-7"), I.GAD7))


def pss_pairs_frame(forms: DataFrame) -> DataFrame:
    return pair_scored(score_forms(forms_in_period(forms, "PSS"), I.PSS), banded=False)


def basis24_pairs_frame(forms: DataFrame) -> DataFrame:
    return pair_scored(score_forms(forms_in_period(forms, "BASIS-24"), I.BASIS24),
                       banded=False, quarters=False)


def stacked_pairs_frame(forms: DataFrame, instruments, per_version=("YOQ",)) -> DataFrame:
    """First/last pairs of several single-score instruments from one scan.

    Forms of all ``instruments`` are read together (one pushed-down ``IN``
    filter), each scored by its own spec in a ``CASE`` on the instrument,
    and paired in a single ``groupBy`` keyed by instrument and client, plus
    the form version for instruments in ``per_version`` (their versions
    are scored on different norms).  Returns ``instrument``,
    ``client_system_id``, ``n_assessments``, both dates and scores and
    ``days_since_initial``; the same pairs as the per-instrument jobs.
    """
    names = [inst.name for inst in instruments]
    df = forms.filter(F.col("instrument").isin(*names))
    df = df.withColumn("date", parse_mixed_date("date_completed"))
    df = df.filter(F.col("date").between(F.lit(PERIOD_START), F.lit(PERIOD_END)))
    name = F.col("instrument")
    values = F.lit(None).cast("array<int>")
    score = F.lit(None).cast("double")
    for inst in instruments:
        values = F.when(name == inst.name, I.item_values_expr(inst)).otherwise(values)
        score = F.when(name == inst.name, I.score(inst)["score"]).otherwise(score)
    df = df.withColumn(I.VALUES, values)
    version = F.when(name.isin(*per_version), F.col("form_version")).alias("form_version")
    scored = df.select("row_id", "client_system_id", "instrument", version, "date", score.alias("score"))
    pairs = pair_first_last(scored, ["instrument", "client_system_id", "form_version"], ["score"])
    return pairs.select(
        "instrument", "client_system_id", "form_version", "n_assessments",
        "initial_date", "initial_score", "follow_up_date", "follow_up_score",
        F.datediff("follow_up_date", "initial_date").alias("days_since_initial"))


#: The instruments with one main score, and the scale that gives it.
MAIN_SCALES = {
    "PHQ-9": (I.PHQ9, "score"), "GAD-7": (I.GAD7, "score"), "PSS": (I.PSS, "score"), "BASIS-24": (I.BASIS24, "score"),
    "CPSS-5": (I.CPSS5, "score"), "SDQ": (I.SDQ, "total"), "YOQ": (I.YOQ, "score"),
}


def main_scores(forms: DataFrame) -> DataFrame:
    """Dated forms of the period with their instrument's main ``score``, from one scan.

    CATS is scored where the forms have a ``form_version``; other instruments and
    unusable forms get a null score.
    """
    dated = forms.withColumn("date", parse_mixed_date("date_completed"))
    dated = dated.filter(F.col("date").between(F.lit(PERIOD_START), F.lit(PERIOD_END)))
    name = F.col("instrument")
    values, score = F.lit(None).cast("array<int>"), F.lit(None).cast("double")
    for label, (inst, scale) in MAIN_SCALES.items():
        values = F.when(name == label, I.item_values_expr(inst)).otherwise(values)
        score = F.when(name == label, I.score(inst)[scale].cast("double")).otherwise(score)
    if "form_version" in forms.columns:
        values = F.when(name == "CATS", I.item_values_expr(I.CATS)).otherwise(values)
        score = F.when(name == "CATS", cats_score()[0]).otherwise(score)
    return dated.withColumn(I.VALUES, values).withColumn("score", score).drop(I.VALUES)


def _score_and_pair(spark, data_dir, name, inst, banded, quarters, summary=False):
    scored = score_forms(_forms(spark, data_dir, inst.name), inst)
    scored = write_table(scored, f"{name}_scored_forms")
    pairs = write_table(pair_scored(scored, banded=banded, quarters=quarters), f"{name}_pairs")
    if summary:
        write_table(outcome_counts(pairs), f"{name}_outcome_summary")
    return pairs


def score_and_pair_phq9(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHQ-9: score forms, pair first and last per client, classify the
    change; writes scored forms, pairs and the outcome summary."""
    return _score_and_pair(spark, data_dir, "phq9", I.PHQ9, True, True, summary=True)


def score_and_pair_gad7(spark: SparkSession, data_dir: str) -> DataFrame:
    """GAD-7: as PHQ-9 with its own bands; writes scored forms and pairs."""
    return _score_and_pair(spark, data_dir, "gad7", I.GAD7, True, True)


def score_and_pair_pss(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSS with reversed items; writes the pairs."""
    return _score_and_pair(spark, data_dir, "pss", I.PSS, False, True)


def score_and_pair_basis24(spark: SparkSession, data_dir: str) -> DataFrame:
    """BASIS-24 weighted score; writes the pairs."""
    return _score_and_pair(spark, data_dir, "basis24", I.BASIS24, False, False)


# ---------------------------------------------------------------------------
# CPSS-5


def cpss5_scored_frame(forms: DataFrame) -> DataFrame:
    forms = I.with_item_values(forms, I.CPSS5)
    sc = I.score(I.CPSS5)
    score = sc["score"]
    return forms.select(
        *_BASE, score.alias("score"), sc["score_missing"].alias("missing"),
        (score >= I.CPSS5_CLINICAL).alias("clinical"), I.band_of(score, I.CPSS5.bands).alias("band"))


def cpss5_pairs_frame(forms: DataFrame) -> DataFrame:
    scored = cpss5_scored_frame(forms_in_period(forms, "CPSS-5"))
    p = pair_first_last(scored, ["client_system_id", "form_version"],
                        ["score", "missing", "clinical", "band"])
    return p.select(
        "client_system_id", "form_version", "n_assessments", "initial_date", "initial_score",
        "initial_missing", "initial_clinical", "initial_band", "follow_up_date",
        "follow_up_score", "follow_up_clinical", "follow_up_band",
        change_direction(F.col("initial_score"), F.col("follow_up_score"), False).alias("positive_outcome"),
    )


def score_and_pair_cpss5(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPSS-5 with clinical flag and bands, paired per client and form."""
    pairs = cpss5_pairs_frame(read_table(spark, data_dir, "symptom_forms"))
    return write_table(pairs, "cpss5_pairs")


# ---------------------------------------------------------------------------
# SDQ


def sdq_band(score: Column, version: Column, which: int) -> Column:
    out = F.lit(None).cast("string")
    for v, bounds in I.SDQ_BANDS.items():
        uppers = bounds[which]
        b = None
        for upper, label in zip(uppers, I.SDQ_BAND_LABELS):
            b = F.when(score <= upper, F.lit(label)) if b is None else b.when(score <= upper, F.lit(label))
        out = F.when(version == v, b).otherwise(out)
    return out


def sdq_scored_frame(forms: DataFrame) -> DataFrame:
    forms = I.with_item_values(forms, I.SDQ)
    sc = I.score(I.SDQ)
    v = F.col("form_version")
    return forms.select(
        *_BASE, sc["total"].alias("total"), sc["ext"].alias("ext"),
        sdq_band(sc["total"], v, 0).alias("total_band"), sdq_band(sc["ext"], v, 1).alias("ext_band"))


def sdq_pairs_frame(forms: DataFrame) -> DataFrame:
    scored = sdq_scored_frame(forms_in_period(forms, "SDQ"))
    p = pair_first_last(scored, ["client_system_id", "form_version"], ["total", "total_band", "ext"])
    return p.select(
        "client_system_id", "form_version", "n_assessments", "initial_date", "initial_total",
        "initial_total_band", "initial_ext", "follow_up_date", "follow_up_total",
        "follow_up_total_band", "follow_up_ext",
        change_direction(F.col("initial_total"), F.col("follow_up_total"), False).alias("total_outcome"),
        change_direction(F.col("initial_ext"), F.col("follow_up_ext"), False).alias("ext_outcome"),
    )


def score_and_pair_sdq(spark: SparkSession, data_dir: str) -> DataFrame:
    """SDQ total and externalizing with version bands, paired per client
    and form version."""
    return write_table(sdq_pairs_frame(read_table(spark, data_dir, "symptom_forms")), "sdq_pairs")


def sdq_prorated_frame(forms: DataFrame) -> DataFrame:
    """Five-item SDQ scales prorated when at least 3 items are answered:
    mean of the answered items times 5, rounded half-even."""
    forms = I.with_item_values(forms, I.SDQ)
    cols = {}
    for name, items in I.SDQ_SUBSCALES.items():
        answered = I.fold_answered(items)
        total = I.fold_sum(items)
        # total * 5 / answered, rounded half to even in exact decimal arithmetic
        scaled = F.bround((total * 5).cast("decimal(10,0)") / answered.cast("decimal(10,0)"), 0)
        cols[name] = F.when(answered >= 3, scaled.cast("int"))
    cols["internalizing"] = cols["emotional"] + cols["peer"]
    return forms.select("row_id", "client_system_id", *[c.alias(n) for n, c in cols.items()])


def sdq_prorated_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """SDQ subscales prorated over answered items, and internalizing."""
    return sdq_prorated_frame(_forms(spark, data_dir, "SDQ"))


# ---------------------------------------------------------------------------
# YOQ


def yoq_scored_frame(forms: DataFrame) -> DataFrame:
    forms = I.with_item_values(forms, I.YOQ)
    sc = I.score(I.YOQ)
    return forms.select(*_BASE, sc["score"].alias("score"), sc["score_missing"].alias("missing"))


def yoq_clinical(score: Column, version: Column) -> Column:
    cut = F.lit(None).cast("int")
    for v, c in I.YOQ_CLINICAL.items():
        cut = F.when(version == v, F.lit(c)).otherwise(cut)
    return score >= cut


def yoq_pairs_frame(forms: DataFrame) -> DataFrame:
    scored = yoq_scored_frame(forms_in_period(forms, "YOQ"))
    p = pair_first_last(scored, ["client_system_id", "form_version"], ["score"])
    rci = F.col("initial_score") - F.col("follow_up_score")
    t = I.YOQ_RELIABLE_CHANGE
    return p.select(
        "client_system_id", "form_version", "n_assessments", "initial_date", "initial_score",
        "follow_up_date", "follow_up_score", rci.alias("rci"),
        (rci >= t).alias("reliable_better"), (rci <= -t).alias("reliable_worse"),
        ((rci >= t) | (rci <= -t)).alias("meaningful"),
        yoq_clinical(F.col("initial_score"), F.col("form_version")).alias("initial_clinical"),
        yoq_clinical(F.col("follow_up_score"), F.col("form_version")).alias("follow_up_clinical"),
    )


def score_and_pair_yoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """YOQ pairs per client and form with reliable change and clinical range."""
    return yoq_pairs_frame(read_table(spark, data_dir, "symptom_forms"))


# ---------------------------------------------------------------------------
# CATS


def cats_score() -> tuple[Column, Column]:
    """Score and clinical flag by form version, over the item values."""
    v = F.col("form_version")
    score = F.lit(None).cast("double")
    clinical = F.lit(None).cast("boolean")
    for version, (n_items, cut) in I.CATS_VERSIONS.items():
        s = I.fold_sum(range(1, n_items + 1)).cast("double")
        score = F.when(v == version, s).otherwise(score)
        clinical = F.when(v == version, s >= cut).otherwise(clinical)
    return score, clinical


def cats_scored_frame(forms: DataFrame) -> DataFrame:
    forms = I.with_item_values(forms, I.CATS)
    score, clinical = cats_score()
    return forms.select(*_BASE, score.alias("score"), clinical.alias("clinical"))


def cats_pairs_frame(forms: DataFrame) -> DataFrame:
    scored = cats_scored_frame(forms_in_period(forms, "CATS"))
    p = pair_first_last(scored, ["client_system_id", "form_version"], ["score", "clinical"])
    return p.select(
        "client_system_id", "form_version", "n_assessments", "initial_date", "initial_score",
        "initial_clinical", "follow_up_date", "follow_up_score", "follow_up_clinical",
        change_direction(F.col("initial_score"), F.col("follow_up_score"), False).alias("positive_outcome"),
    )


def score_and_pair_cats(spark: SparkSession, data_dir: str) -> DataFrame:
    """CATS by age version with clinical cut-offs, paired per client and version."""
    return cats_pairs_frame(read_table(spark, data_dir, "symptom_forms"))


# ---------------------------------------------------------------------------
# BASIS-24 subscales


def basis24_subscales_frame(forms: DataFrame) -> DataFrame:
    """Six BASIS-24 subscales as means of answered items (null when none),
    with the weighted total."""
    forms = I.with_item_values(forms, I.BASIS24)
    cols = []
    for name, items in I.BASIS24_SUBSCALES.items():
        answered = I.fold_answered(items)
        total = I.fold_sum(items)
        cols.append(F.try_divide(total.cast("double"), answered.cast("double")).alias(name))
    sc = I.score(I.BASIS24)
    return forms.select("row_id", "client_system_id", "form_version", "date", *cols,
                        sc["score"].alias("total"))


def basis24_subscales(spark: SparkSession, data_dir: str) -> DataFrame:
    """BASIS-24 subscale means per form in the period."""
    return basis24_subscales_frame(_forms(spark, data_dir, "BASIS-24"))
