"""Exact quantiles of groups with any number of different values.

``percentile`` holds every different value of a group in one buffer.  Here values
are counted, sorted over all tasks and numbered by running totals; a quantile is
then a filter on those numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.running import add_running_totals, sort_groups


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """One row per group with a column for each of ``shares``, such as ``{"median": 0.5}``.

    Between two values the quantile is interpolated, as by ``percentile``.  Null
    values do not count; groups without others are left out.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    placed = add_running_totals(sort_groups(counted, by, ["_value"]), by, {"_upto": F.col("_n")})
    sizes = placed.where("is_last").select(*(F.col(name).alias(f"_{name}") for name in by), F.col("_upto").alias("_size"))
    same = F.lit(True)
    for name in by:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    picks, results = [], []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_size") - 1)
        for end, at in (("low", F.floor(place)), ("high", F.ceil(place))):
            picks.append(F.max(F.when((at < F.col("_upto")) & (at >= F.col("_upto") - F.col("_n")), F.col("_value"))).alias(f"_{name}_{end}"))
        part = F.lit(share) * (F.col("_size") - 1)
        results.append((F.col(f"_{name}_low") + (part - F.floor(part)) * (F.col(f"_{name}_high") - F.col(f"_{name}_low"))).alias(name))
    found = placed.join(sizes, same).groupBy(*by, "_size").agg(*picks)
    return found.select(*by, *results)
