"""General DataFrame operators used across the cleaning and reporting jobs.

Each is a composition of built-in DataFrame operations, so it stays inside
the optimizer: projections and filters fuse with their neighbours, joins
against small rule tables are broadcast only after a size check, and
reshaping uses ``inline`` / ``groupBy().pivot`` rather than Python loops
over rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import norm_key


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row (one aggregate pass)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return df.select(*[F.col(f"`{c}`") for c in df.columns if counts[c] > 0])


def coerce_types(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Lenient casts: values that do not parse as the target type become
    null instead of failing the job."""
    return df.select(*[F.col(c).try_cast(mapping[c]).alias(c) if c in mapping else F.col(c)
                       for c in df.columns])


def recode(c: Column | str, codebook: Mapping[str, object]) -> Column:
    """Exact label-to-code mapping; labels outside the codebook give null."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = [x for k, v in codebook.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), col)


def collapse_levels(c: Column | str, keep: Sequence[str], merge: Mapping[str, str] | None = None,
                    other: str = "Other", null_as: str | None = None) -> Column:
    """Merge synonyms (``merge``), keep the listed levels, send every other
    value to ``other``; null stays null unless ``null_as`` names a level."""
    col = F.col(c) if isinstance(c, str) else c
    merged = recode(col, merge) if merge else F.lit(None).cast("string")
    value = F.coalesce(merged, col)
    out = F.when(value.isin(*keep), value).otherwise(F.lit(other))
    return F.when(col.isNull(), F.lit(null_as).cast("string")).otherwise(out)


def classify_first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition is true; a null condition
    counts as not true and falls through to the next rule."""
    out = F.lit(default)
    for cond, label in reversed(list(rules)):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(out)
    return out


def coalesce_variants(df: DataFrame, target: str, variants: Sequence[str]) -> DataFrame:
    """Merge alternative spellings of one column into ``target`` (first
    non-null wins), tolerating variants absent from this export."""
    present = [v for v in variants if v in df.columns]
    merged = F.coalesce(*[F.col(v) for v in present]) if present else F.lit(None).cast("string")
    rest = [F.col(c) for c in df.columns if c not in present and c != target]
    return df.select(*rest, merged.alias(target))


def order_levels(c: Column | str, levels: Sequence[str]) -> Column:
    """Position (1-based) of a value in an explicit level order, for sorting
    and for choosing the reference level; values outside the list give null."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(lv) for lv in levels]), col).cast("int")
    return F.when(pos > 0, pos)


def override_values(df: DataFrame, rules: DataFrame, key: str, col: str,
                    only_over: Sequence[str] | None = None) -> DataFrame:
    """Keyed manual corrections from a rule table ``(key, value)``.  With
    ``only_over`` the rule replaces only those placeholder values (use
    ``None`` in the list for nulls); otherwise it always wins.  The rule
    table is broadcast only when its size is within bounds."""
    r = rules.select(F.col(key).alias("_rule_key"), F.col("value").alias("_rule_value"))
    j = df.join(r, df[key] == r["_rule_key"], "left")
    current = F.col(col)
    if only_over is None:
        hit = F.lit(True)
    else:
        tokens = [t for t in only_over if t is not None]
        hit = F.lit(False)
        if tokens:
            hit = hit | F.coalesce(current.isin(*tokens), F.lit(False))
        if None in only_over:
            hit = hit | current.isNull()
    applies = F.col("_rule_key").isNotNull() & hit
    out = F.when(applies, F.col("_rule_value")).otherwise(current).alias(col)
    return j.select(*[out if c == col else F.col(c) for c in df.columns])


def join_first_match(left: DataFrame, right: DataFrame, on: Sequence[str], entity: Sequence[str],
                     order_by: Sequence[str]) -> DataFrame:
    """Left join to a non-unique dimension, then one row per ``entity``:
    the first by ``order_by`` (a ``groupBy`` with ``min_by``, not a window,
    so a busy entity is combined map-side)."""
    j = left.join(right, list(on), "left")
    payload = [c for c in j.columns if c not in entity]
    first = j.groupBy(*entity).agg(F.min_by(F.struct(*payload), F.struct(*order_by)).alias("_row"))
    return first.select(*entity, "_row.*")


def join_normalized(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    how: str = "inner") -> DataFrame:
    """Join on text keys compared lower-cased with white space squished."""
    l2 = left.withColumn("_nkey", norm_key(left_key))
    r2 = right.withColumn("_nkey", norm_key(right_key))
    return l2.join(r2, "_nkey", how).drop("_nkey")


def bridge_join(left: DataFrame, right: DataFrame, crosswalk: DataFrame, key: str,
                from_col: str = "from_key", to_col: str = "to_key") -> DataFrame:
    """Match directly on ``key``; rows left over are matched through a name
    crosswalk ``(from_key, to_key)``.  Returns the matched rows of both
    ways with a ``matched_by`` column."""
    direct = left.join(right, key, "inner").withColumn("matched_by", F.lit("direct"))
    rest = left.join(right.select(key), key, "left_anti")
    cw = crosswalk.select(F.col(from_col).alias(key), F.col(to_col).alias("_to"))
    via = rest.join(cw, key, "inner").drop(key).withColumnRenamed("_to", key) \
        .join(right, key, "inner").withColumn("matched_by", F.lit("crosswalk"))
    return direct.unionByName(via.select(*direct.columns))


def filter_groups(df: DataFrame, by: Sequence[str], min_n: int) -> DataFrame:
    """Rows of groups holding at least ``min_n`` rows (aggregate, then a
    semi join, so no group is gathered into one task)."""
    big = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_n).select(*by)
    return df.join(big, list(by), "left_semi")


def label_by_share(df: DataFrame, by: Sequence[str], col: str, levels: Sequence[str],
                   threshold: float = 0.75, mixed: str = "Mixed") -> DataFrame:
    """Per group: the share of each level among all rows (null values count
    in the denominator only) and a label ``Mostly <level>`` for the first
    level at or above ``threshold``, else ``mixed``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [(F.count_if(F.col(col) == lv) / F.count(F.lit(1))).alias(f"share_{lv.lower()}") for lv in levels]
    g = df.groupBy(*by).agg(*aggs)
    label = classify_first_match([(F.col(f"share_{lv.lower()}") >= threshold, f"Mostly {lv}") for lv in levels],
                                 mixed)
    return g.withColumn("label", label)


def crosstab_percent(table: DataFrame, row: str, col: str, n: str = "n", axis: str = "col") -> DataFrame:
    """Row or column percentages of a long two-way table (margins included
    if present: add them first)."""
    by = col if axis == "col" else row
    total = F.sum(n).over(Window.partitionBy(by))
    return table.withColumn("pct", F.when(total > 0, 100.0 * F.col(n) / total))


def format_crosstab(table: DataFrame, row: str, col: str, n: str = "n", pct: str = "pct",
                    style: str = "pct (n)", digits: int = 1) -> DataFrame:
    """Wide table of ``pct (n)`` or ``n (pct)`` text cells, one column per
    level of ``col`` (a ``pivot`` over the long counts)."""
    p = F.format_number(F.coalesce(F.col(pct), F.lit(0.0)), digits)
    cnt = F.coalesce(F.col(n), F.lit(0)).cast("string")
    cell = (F.concat(p, F.lit("% ("), cnt, F.lit(")")) if style == "pct (n)"
            else F.concat(cnt, F.lit(" ("), p, F.lit("%)")))
    return table.withColumn("_cell", cell).groupBy(row).pivot(col).agg(F.first("_cell"))


def group_gap(df: DataFrame, by: Sequence[str], group: str, a: str, b: str, value: str) -> DataFrame:
    """``value`` of groups ``a`` and ``b`` side by side per ``by`` key with
    the gap ``a - b``; keys missing either side are left out."""
    g = df.groupBy(*by).agg(
        F.max(F.when(F.col(group) == a, F.col(value))).alias(f"{value}_{a}"),
        F.max(F.when(F.col(group) == b, F.col(value))).alias(f"{value}_{b}"),
        F.count_if(F.col(group) == a).alias("_has_a"), F.count_if(F.col(group) == b).alias("_has_b"))
    g = g.filter((F.col("_has_a") > 0) & (F.col("_has_b") > 0)).drop("_has_a", "_has_b")
    return g.withColumn("gap", F.col(f"{value}_{a}") - F.col(f"{value}_{b}"))


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Bag union by column name; columns missing from a frame are null and
    each row carries the name of its frame in ``tag``."""
    out = None
    for name, df in frames.items():
        part = df.withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], names_to: str = "name",
            values_to: str = "value") -> DataFrame:
    """Wide to long with nulls kept: one row per id and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(names_to), F.col(c).alias(values_to)) for c in cols])
    return df.select(*ids, F.inline(pairs))


def to_wide(df: DataFrame, ids: Sequence[str], names_from: str, values: str,
            names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one column per name (``names`` fixes the columns and
    saves the pass that finds them).  An id and name given several values
    keep the largest, so a recomputed task gives the same table."""
    g = df.groupBy(*ids)
    g = g.pivot(names_from, list(names)) if names is not None else g.pivot(names_from)
    return g.agg(F.max(values))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (a per-partition top-k before
    one small exchange)."""
    return df.orderBy(*order_by).limit(k)


def classify_groups(df: DataFrame, by: Sequence[str], condition: Column, min_rows: int = 1) -> DataFrame:
    """Per group of ``min_rows`` or more: ``share_class`` ``all``, ``some`` or ``none``, by
    how many of its rows meet the condition (null does not)."""
    met, n = F.count_if(condition), F.count(F.lit(1))
    share = F.when(met == 0, "none").when(met == n, "all").otherwise("some")
    return df.groupBy(*by).agg(n.alias("n"), share.alias("share_class")).where(F.col("n") >= min_rows)
