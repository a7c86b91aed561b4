"""Tabulation and small-cell suppression.

Counts stay numeric until the last step.  Percent text is rounded half to
even with integer arithmetic, so ties round the same way on every engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUPPRESSION_THRESHOLD = 11


def percent_text(n: Column, total: Column, decimals: int = 1) -> Column:
    """``100 * n / total`` rounded half to even to ``decimals`` places, as
    text with exactly that many decimals.  Integer arithmetic throughout."""
    scale = 10 ** decimals
    num = n.cast("bigint") * F.lit(100 * scale)
    den = total.cast("bigint")
    q = F.floor(num / den).cast("bigint")
    rem = num - q * den
    up = (rem * 2 > den) | ((rem * 2 == den) & (q % 2 == 1))
    r = q + up.cast("bigint")
    whole = F.floor(r / scale).cast("bigint").cast("string")
    frac = F.lpad((r % scale).cast("string"), decimals, "0")
    return F.when(den > 0, F.concat(whole, F.lit("."), frac) if decimals else whole)


def levels_grid(df: DataFrame, row: str, col: str, extra_level: str | None = None) -> DataFrame:
    """Every combination of the distinct row and column levels present
    (plus ``extra_level`` on both sides when given).

    The distinct levels of each key are gathered in one aggregate row and
    exploded; the result has (#row levels x #column levels) rows, bounded
    by the categories, not by the data.
    """
    r, c = F.collect_set(row), F.collect_set(col)
    if extra_level is not None:
        r = F.array_union(r, F.array(F.lit(extra_level)))
        c = F.array_union(c, F.array(F.lit(extra_level)))
    lv = df.agg(r.alias("_r"), c.alias("_c"))
    return lv.select(F.explode("_r").alias(row), "_c").select(row, F.explode("_c").alias(col))


def crosstab_with_margins(df: DataFrame, row: str, col: str, total_label: str = "Total") -> DataFrame:
    """Zero-filled two-way counts with a ``Total`` row level, column level
    and grand total; null keys are dropped first."""
    base = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).select(
        F.col(row).cast("string").alias(row), F.col(col).cast("string").alias(col))
    counts = base.cube(row, col).agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        F.when(F.col("_g").bitwiseAND(2) == 2, F.lit(total_label)).otherwise(F.col(row)).alias(row),
        F.when(F.col("_g").bitwiseAND(1) == 1, F.lit(total_label)).otherwise(F.col(col)).alias(col),
        "n")
    grid = levels_grid(base, row, col, extra_level=total_label)
    return grid.join(counts, [row, col], "left").select(row, col, F.coalesce("n", F.lit(0)).alias("n"))


def suppress_column(counts: DataFrame, col: str, n: str = "n", row: str = "row",
                    total_label: str = "Total",
                    threshold: int = SUPPRESSION_THRESHOLD,
                    by: Sequence[str] = (), hide_shares: bool = False) -> DataFrame:
    """Per column level: hide cells with ``n`` below the threshold (zeros
    included) as ``<11`` / ``suppressed``; hide the column total too when any
    cell in the column is hidden.  Visible cells show ``n`` and the percent
    of the column total.  Hidden counts are not returned.  ``by`` names
    columns that separate independent tables stacked in ``counts``.  With
    ``hide_shares`` no percent is shown in a column whose total is hidden: a
    count and its percent give the total back, and with it a single hidden cell."""
    w = Window.partitionBy(*by, col)
    is_total = F.col(row) == total_label
    small = (F.col(n) < threshold) & ~is_total
    total = F.max(F.when(is_total, F.col(n))).over(w)
    any_small = F.max(small.cast("int")).over(w) == 1
    hidden = F.when(is_total, any_small | (F.col(n) < threshold)).otherwise(F.col(n) < threshold)
    label = f"<{threshold}"
    hidden_share = (hidden | any_small | (total < threshold)) if hide_shares else hidden
    return counts.select(
        *by, row, col,
        F.when(hidden, F.lit(label)).otherwise(F.col(n).cast("string")).alias("cell"),
        F.when(hidden_share, F.lit("suppressed")).otherwise(percent_text(F.col(n), total)).alias("pct"))


def show_linked(statistics: DataFrame, counts: DataFrame, keys: Sequence[str], n: str = "n",
                threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    """Statistics of another measure, hidden with the cell that they belong to.

    ``statistics`` has the ``keys`` of a cell, ``value`` and the number ``n`` that it is
    drawn from; ``counts`` has the same keys and the published ``cell``.  A value is
    shown if its cell is, and if it is drawn from enough members itself; a mean with a
    hidden count beside it could otherwise give the count away.  Returns keys and ``cell``.
    """
    shown = F.coalesce(~F.col("cell").startswith("<"), F.lit(False)) & (F.col(n) >= threshold)
    return statistics.join(counts.select(*keys, "cell"), list(keys), "left").select(
        *keys, F.when(shown, F.col("value")).otherwise("suppressed").alias("cell"))


def frequency_with_total(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field and value (null a level): n, percent of all rows, valid
    percent of non-null rows (null for the null level), plus a Total row."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])))
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("field")
    allrows = F.sum("n").over(w)
    valid = F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(w)
    body = counts.select("field", "value", "n",
                         F.try_divide(100.0 * F.col("n"), allrows.cast("double")).alias("percent"),
                         F.when(F.col("value").isNotNull(),
                                F.try_divide(100.0 * F.col("n"), valid.cast("double"))).alias("valid_percent"))
    totals = counts.groupBy("field").agg(F.sum("n").alias("n")).select(
        "field", F.lit("Total").alias("value"), "n", F.lit(100.0).alias("percent"),
        F.lit(100.0).alias("valid_percent"))
    return body.unionByName(totals)
