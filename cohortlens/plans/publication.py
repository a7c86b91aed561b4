"""Tables for publication whose small counts stay hidden."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.disclosure import deducible, hide_cells
from cohortlens.operators.tabulate import SUPPRESSION_THRESHOLD
from cohortlens.plans.cleaning import clean_demographics_frame
from cohortlens.session import cut_lineage
from cohortlens.sources import read_table

TOTAL = "Total"


def publishable_counts(df: DataFrame, row: str, column: str, threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    """Counts per ``row`` and ``column`` with totals, null where hidden.

    Hidden are counts below ``threshold`` and as many more as it takes that none of them
    can be worked out; none of these could be shown alone.  There may be any number of rows
    but only few columns: rows whose small counts lie in the same columns are treated
    alike, and only some of each kind are gathered to decide.  Rows with a null in
    either column are left out.
    """
    df = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    levels = [r[0] for r in df.select(column).distinct().orderBy(column).collect()]
    if not levels:
        return df.select(row, column, F.lit(None).cast("long").alias("n"))
    columns = [*levels, TOTAL]
    counts = F.array(*(F.count_if(F.col(column) == level) for level in levels), F.count(F.lit(1))).alias("counts")
    rows = df.groupBy(row).agg(counts).withColumn("is_total", F.lit(False)).unionByName(
        df.agg(F.lit(TOTAL).alias(row), counts).withColumn("is_total", F.lit(True)))
    small = F.filter(F.transform("counts", lambda n, i: F.when(n < threshold, i)), lambda i: i.isNotNull())
    rows = cut_lineage(rows.withColumn("small", small))

    # With two rows for each column, three rows of a kind at least are treated alike.
    place = F.row_number().over(Window.partitionBy("is_total", "small").orderBy(row))
    samples = rows.withColumn("place", place).where(F.col("place") <= 2 * len(columns)).select(row, "is_total", "small").collect()
    hidden = hide_cells([set(r["small"]) for r in samples], len(columns))
    kinds = defaultdict(list)
    for sample, cells in zip(samples, hidden, strict=True):
        kinds[tuple(sample["small"])].append(sorted(cells))
    spark = df.sparkSession
    # Other rows of a kind follow its most frequent choice; with several small counts they hide no more.
    usual = spark.createDataFrame(
        [(list(kind), list(kind) if len(kind) != 1 else max(chosen, key=chosen.count)) for kind, chosen in kinds.items()], "small array<int>, usual array<int>")
    own = spark.createDataFrame([(r[row], r["is_total"], sorted(cells)) for r, cells in zip(samples, hidden, strict=True)], f"{row} string, is_total boolean, own array<int>")
    decided = cut_lineage(rows.join(usual, "small").join(own, [row, "is_total"], "left").withColumn("hidden", F.coalesce("own", "usual")))

    # Checked before anything is published: three rows of each kind stand for all of them.
    final = decided.groupBy("hidden").agg(F.count(F.lit(1)).alias("n")).collect()
    if deducible([set(r["hidden"]) for r in final for _ in range(min(r["n"], 3))]):
        raise ValueError("a hidden count could be worked out from the shown ones")
    names = F.array(*map(F.lit, columns))
    cells = F.transform("counts", lambda n, i: F.struct(F.get(names, i).alias(column), F.when(~F.array_contains("hidden", i), n).alias("n")))
    return decided.select(row, F.inline(cells))


def publishable_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per provider and client type, safe to publish with all totals."""
    return publishable_counts(clean_demographics_frame(read_table(spark, data_dir, "client_profiles")), "provider_id", "client_type")
