"""Pairing of repeated assessments.

Each pairing is one ``groupBy`` on the entity keys with ``min_by`` /
``max_by`` over a (date, row_id) ordering struct.  Spark plans these as a
partial aggregate before the shuffle, so a client with thousands of forms
costs one small buffer per task rather than a sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_first_last(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                    date_col: str = "date", tie_col: str = "row_id",
                    min_rows: int = 2) -> DataFrame:
    """First and last row per key by ``(date, tie)``.

    Returns the keys, ``n_assessments`` and, for each value column ``v``,
    ``initial_v`` and ``follow_up_v``; also ``initial_date``,
    ``follow_up_date`` and the tie column of both ends.  Keys with fewer
    than ``min_rows`` rows are left out.  Scores may be null at either end:
    ends are picked by date alone.
    """
    order = F.struct(F.col(date_col), F.col(tie_col))
    payload = F.struct(F.col(date_col).alias("date"), F.col(tie_col).alias("tie"),
                       *[F.col(v) for v in values])
    agg = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_assessments"),
                F.min_by(payload, order).alias("_first"),
                F.max_by(payload, order).alias("_last"))
           .filter(F.col("n_assessments") >= min_rows))
    cols: list[Column] = [F.col(k) for k in keys] + [F.col("n_assessments")]
    cols += [F.col("_first.date").alias("initial_date"), F.col("_first.tie").alias(f"initial_{tie_col}")]
    cols += [F.col(f"_first.{v}").alias(f"initial_{v}") for v in values]
    cols += [F.col("_last.date").alias("follow_up_date"), F.col("_last.tie").alias(f"follow_up_{tie_col}")]
    cols += [F.col(f"_last.{v}").alias(f"follow_up_{v}") for v in values]
    return agg.select(*cols)


def change_direction(initial: Column, follow_up: Column, higher_is_better: bool) -> Column:
    """1 improved, 0 unchanged, -1 worsened; null if either score is null."""
    diff = F.signum(follow_up - initial).cast("int")
    out = diff if higher_is_better else -diff
    return F.when(initial.isNotNull() & follow_up.isNotNull(), out)
