"""De-duplication operators.

Per-key counts use ``groupBy`` (map-side partial aggregation), never a
window partitioned by the key, so one very busy key does not land whole
in one task; the counts are then joined back, where AQE can split a skewed
key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen on more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def drop_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every row of a key that occurs more than once."""
    dups = duplicate_keys(df, keys).select(*keys)
    return df.join(dups, list(keys), "left_anti")


def keep_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of keys that occur more than once."""
    dups = duplicate_keys(df, keys).select(*keys)
    return df.join(dups, list(keys), "left_semi")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first whole row per key by ``order_by`` (ascending, ending in a
    unique column).  Uses ``min_by`` on a struct, a partial aggregate."""
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order_by])
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), ordering).alias("_row"))
    return agg.select(*keys, "_row.*")
