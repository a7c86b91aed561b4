"""NOMS outcome forms: scoring, pairing and pairing audits.

NOMS forms are wide (21 item columns, values ``1``-``5`` as text) and
higher is better.  A follow-up must come more than 3 days after the
client's first form in the period.  Because the last form has the largest
gap, "the last form more than 3 days after the initial" is simply the last
form when its gap exceeds 3 days; so pairs are built on wide rows with one
``groupBy`` and unpivoted to questions afterwards, instead of unpivoting
21x the rows first and sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_mixed_date, whole_number
from cohortlens.operators.pairing import change_direction
from cohortlens.plans.scoring import PERIOD_END, PERIOD_START
from cohortlens.session import write_table
from cohortlens.sources import read_table

# The 21 NOMS item columns, in questionnaire order.
NOMS_ITEMS = (
    ["q1_overall_health_score"]
    + [f"x2{c}_score" for c in "abcdefg"]
    + [f"x3{c}_score" for c in "abcdefg"]
    + [f"x4{c}_score" for c in "abcdef"]
)
GAP_DAYS = 3

# Domains: items, valid total range and attainment threshold.
DOMAINS = {
    "q1": (["q1_overall_health_score"], (1, 5), 4),
    "x2": ([f"x2{c}_score" for c in "abcdefg"], (7, 35), 28),
    "x3": ([f"x3{c}_score" for c in "abcdefg"], (7, 35), 28),
    "x4": ([f"x4{c}_score" for c in "abcdef"], (6, 30), 24),
}


def item_value(c: str) -> Column:
    """Whole number 1-5 (surrounding space ignored), else null."""
    return whole_number(c, 1, 5)


ITEM_VALUES = "_item_values"


def with_item_values(noms: DataFrame) -> DataFrame:
    """Add the 21 parsed item values as one array column.  Each item text is
    parsed once; counts and totals fold over the array, which keeps the
    generated code of the projection small."""
    return noms.withColumn(ITEM_VALUES, F.array(*[item_value(c) for c in NOMS_ITEMS]))


def _answered(values: Column) -> Column:
    return F.size(F.filter(values, lambda x: x.isNotNull())).cast("int")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint"))


def scored_forms_frame(noms: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """NOMS forms in the period with numeric items and totals.

    ``total`` is lenient (sum of answered items, null if none); ``strict_total``
    is null when any item is missing; ``answered`` counts valid items.
    """
    date = parse_mixed_date("date_completed")
    df = with_item_values(noms.select("row_id", "client_system_id", "provider_system_id",
                                      "collection", date.alias("date"), "final_score_score",
                                      *NOMS_ITEMS))
    df = df.filter(F.col("date").between(F.lit(start), F.lit(end)))
    values = F.col(ITEM_VALUES)
    df = df.select("row_id", "client_system_id", "provider_system_id", "collection", "date",
                   "final_score_score",
                   *[F.get(values, i).alias(c) for i, c in enumerate(NOMS_ITEMS)],
                   _answered(values).alias("answered"), _sum(values).alias("_sum"))
    return df.select(
        *[c for c in df.columns if c != "_sum"],
        F.when(F.col("answered") > 0, F.col("_sum")).alias("total"),
        F.when(F.col("answered") == len(NOMS_ITEMS), F.col("_sum")).alias("strict_total"),
        (F.col("answered") < len(NOMS_ITEMS)).alias("any_missing"),
    )


def lenient_total(noms: DataFrame) -> DataFrame:
    """All NOMS rows (no period) with the lenient total."""
    df = with_item_values(noms)
    values = F.col(ITEM_VALUES)
    df = df.select(*noms.columns, _answered(values).alias("_answered"), _sum(values).alias("_sum"))
    return df.select(*noms.columns, F.when(F.col("_answered") > 0, F.col("_sum")).alias("total"))


def _first_last(scored: DataFrame) -> DataFrame:
    """Per client: kept-row count, first and last form (by date, row_id)."""
    order = F.struct("date", "row_id")
    payload = F.struct("row_id", "date", *NOMS_ITEMS)
    return scored.groupBy("client_system_id").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.min_by(payload, order).alias("first"),
        F.max_by(payload, order).alias("last"),
    )


def wide_pairs(scored: DataFrame) -> DataFrame:
    """Clients whose last form is more than 3 days after the first."""
    fl = _first_last(scored)
    return fl.filter(F.datediff("last.date", "first.date") > GAP_DAYS)


def item_pairs_frame(scored: DataFrame) -> DataFrame:
    """Long table: one row per client and question."""
    wp = wide_pairs(scored)
    rows = F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(f"first.{q}").alias("i"),
                 F.col(f"last.{q}").alias("f"))
        for q in NOMS_ITEMS
    ])
    long = wp.select("client_system_id", F.col("first.date").alias("initial_date"),
                     F.col("last.date").alias("follow_up_date"), F.inline(rows))
    i, f = F.col("i").cast("double"), F.col("f").cast("double")
    return long.select(
        "client_system_id", "question", "initial_date", i.alias("initial_score"),
        "follow_up_date", f.alias("follow_up_score"),
        F.datediff("follow_up_date", "initial_date").alias("days_since_initial"),
        change_direction(i, f, True).alias("positive_outcome"),
        (f - i).alias("score_change"),
    )


def _scored(spark, data_dir):
    return scored_forms_frame(read_table(spark, data_dir, "noms_forms"))


def noms_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-question NOMS pairs; writes the scored forms and the long pairs."""
    scored = write_table(_scored(spark, data_dir), "noms_scored_forms")
    return write_table(item_pairs_frame(scored), "noms_item_pairs")


def domain_outcomes_frame(scored: DataFrame) -> DataFrame:
    """Per client and domain: totals over items answered at both times,
    kept when inside the domain's range."""
    wp = wide_pairs(scored)
    structs = []
    for d, (items, (lo, hi), _) in DOMAINS.items():
        both = [F.col(f"first.{q}").isNotNull() & F.col(f"last.{q}").isNotNull() for q in items]
        n = sum(b.cast("int") for b in both)
        it = sum(F.when(b, F.col(f"first.{q}")).otherwise(0) for b, q in zip(both, items))
        ft = sum(F.when(b, F.col(f"last.{q}")).otherwise(0) for b, q in zip(both, items))
        structs.append(F.struct(F.lit(d).alias("domain"), n.cast("int").alias("n_items"),
                                it.cast("bigint").alias("initial_total"),
                                ft.cast("bigint").alias("follow_up_total"),
                                F.lit(lo).alias("lo"), F.lit(hi).alias("hi")))
    long = wp.select("client_system_id", F.inline(F.array(*structs)))
    kept = long.filter((F.col("n_items") >= 1)
                       & F.col("initial_total").between(F.col("lo"), F.col("hi"))
                       & F.col("follow_up_total").between(F.col("lo"), F.col("hi")))
    return kept.select(
        "client_system_id", "domain", "n_items", "initial_total", "follow_up_total",
        F.signum(F.col("follow_up_total") - F.col("initial_total")).cast("int").alias("outcome"),
    )


def noms_domain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and NOMS domain: initial vs follow-up domain totals."""
    return domain_outcomes_frame(_scored(spark, data_dir))


def threshold_attainment_frame(domains: DataFrame) -> DataFrame:
    thr = F.lit(None).cast("int")
    for d, (_, _, t) in DOMAINS.items():
        thr = F.when(F.col("domain") == d, F.lit(t)).otherwise(thr)
    df = domains.withColumn("_t", thr)
    return df.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_clients"),
        (100.0 * F.avg((F.col("initial_total") >= F.col("_t")).cast("double"))).alias("pct_initial"),
        (100.0 * F.avg((F.col("follow_up_total") >= F.col("_t")).cast("double"))).alias("pct_follow_up"),
    )


def noms_threshold_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of clients at or above each domain threshold at both times."""
    return threshold_attainment_frame(domain_outcomes_frame(_scored(spark, data_dir)))


def _initials(scored: DataFrame) -> DataFrame:
    order = F.struct("date", "row_id")
    return scored.groupBy("client_system_id").agg(
        F.min_by(F.struct("row_id", "date", "total"), order).alias("init"),
        F.count(F.lit(1)).alias("n_forms"),
        F.max("date").alias("last_date"),
    )


def best_followup_frame(scored: DataFrame) -> DataFrame:
    """Initial form joined to its best follow-up candidate.

    Candidates are joined to the per-client initial (a shuffle join on the
    client, which AQE splits if one client is very busy) and reduced with
    ``max_by`` on the preference struct.
    """
    init = _initials(scored).select("client_system_id", "init")
    cand = scored.join(init, "client_system_id").filter(
        F.datediff("date", "init.date") > GAP_DAYS)
    pref = F.struct(F.col("total").isNotNull(), F.col("answered"), F.col("date"), F.col("row_id"))
    best = cand.groupBy("client_system_id").agg(
        F.first("init").alias("init"),
        F.max_by(F.struct("row_id", "total", "answered", "date"), pref).alias("fu"))
    return best.select(
        "client_system_id", F.col("init.row_id").alias("initial_row_id"),
        F.col("init.total").alias("initial_total"), F.col("fu.row_id").alias("follow_up_row_id"),
        F.col("fu.total").alias("follow_up_total"), F.col("fu.answered").alias("follow_up_answered"),
        F.datediff("fu.date", "init.date").alias("days_since_initial"),
    )


def best_followup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial NOMS form paired with the best follow-up more than 3 days on."""
    return best_followup_frame(_scored(spark, data_dir))


def pairs_by_label_frame(scored: DataFrame) -> DataFrame:
    """Initial-labelled forms with a total, each with the client's latest
    other form that has a total.  The follow-up side skips forms without a
    total through a null ordering in ``max_by`` rather than a filter, so
    the item parsing behind ``total`` is not copied into a pushed-down
    filter."""
    initial = scored.filter((F.col("collection") == "Initial") & F.col("total").isNotNull())
    latest_valid = F.when(F.col("total").isNotNull(), F.struct("date", "row_id"))
    later = scored.filter(F.col("collection") != "Initial").groupBy("client_system_id").agg(
        F.max_by(F.struct("row_id", "total"), latest_valid).alias("fu"))
    j = initial.join(later, "client_system_id", "left")
    return j.select(
        "row_id", "client_system_id", F.col("date").alias("initial_date"),
        F.col("total").alias("initial_total"), F.col("fu.row_id").alias("follow_up_row_id"),
        F.col("fu.total").alias("follow_up_total"))


def noms_pairs_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid Initial-labelled form with the client's latest later total."""
    return pairs_by_label_frame(_scored(spark, data_dir))


def review_queue_frame(scored: DataFrame) -> DataFrame:
    """Forms that make pairing doubtful, one row per form and issue."""
    init = _initials(scored).select("client_system_id", "init")
    j = scored.join(init, "client_system_id").filter(F.col("row_id") != F.col("init.row_id"))
    days = F.datediff("date", "init.date")
    issues = F.filter(F.array(
        F.when(F.col("date") == F.col("init.date"), F.lit("same_day_extra")),
        F.when(days.between(0, GAP_DAYS), F.lit("within_gap")),
    ), lambda x: x.isNotNull())
    return j.select(
        "row_id", "client_system_id", F.explode(issues).alias("issue"),
        F.col("init.date").alias("initial_date"), "date", days.alias("days_since_initial"))


def pairing_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOMS forms on the initial day or within 3 days of it."""
    return review_queue_frame(_scored(spark, data_dir))


def unpaired_initials_frame(scored: DataFrame) -> DataFrame:
    init = _initials(scored)
    return init.filter(F.datediff("last_date", "init.date") <= GAP_DAYS).select(
        "client_system_id", F.col("init.row_id").alias("initial_row_id"),
        F.col("init.date").alias("initial_date"), "n_forms")


def unpaired_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose initial NOMS form has no follow-up more than 3 days later."""
    return unpaired_initials_frame(_scored(spark, data_dir))
