"""Running totals within groups of any size.

A window function sorts each group in one task.  Here rows are sorted over all
tasks, each task adds up its own rows, and a group that began in an earlier task
starts from what that task had reached.  Only one row per task is gathered for
that, so neither a task nor the driver ever holds a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

_GROUP = "_group_hash"


def sort_groups(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` sorted by group and ``order`` over all partitions, nulls first, and stored so."""
    keys = [*by, *order]
    return cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys))


def _wrap(value: int) -> int:
    """A whole number as the 64-bit addition of Arrow and numpy would leave it."""
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def _begins(groups: np.ndarray, before: int | None) -> np.ndarray:
    """Which rows begin a group, given the group before the first row."""
    first = np.ones(len(groups), dtype=bool)
    first[1:] = groups[1:] != groups[:-1]
    if before is not None:
        first[0] = groups[0] != before
    return first


def _since_group_began(values: np.ndarray, begins: np.ndarray, carried: int) -> np.ndarray:
    """Totals since the row's group began; rows before the first beginning go on from ``carried``."""
    totals = np.cumsum(values)
    at = np.flatnonzero(begins)
    base = np.concatenate([[-carried], totals[at] - values[at]]).astype(np.int64)
    return totals - base[np.cumsum(begins)]


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _summary(names: Sequence[str], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each partition: its first and last group, and what the last one adds up to here."""
    first = last = None
    whole, totals = True, [0] * len(names)
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = _numbers(batch, _GROUP)
        begins = _begins(groups, last)
        if first is None:
            first, begins[0] = int(groups[0]), False
        whole &= not begins.any()
        totals = [int(_since_group_began(_numbers(batch, name), begins, total)[-1]) for name, total in zip(names, totals, strict=True)]
        last = int(groups[-1])
    if first is not None:
        yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "first": first, "last": last, "whole": whole, "totals": totals}])


def _add(names: Sequence[str], starts: Mapping[int, tuple[list[int], int | None]], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, next_group = starts.get(TaskContext.get().partitionId(), ([0] * len(names), None))
    last = None
    full = (batch for batch in batches if batch.num_rows)
    for batch, following in pairwise(chain(full, [None])):
        groups = _numbers(batch, _GROUP)
        begins = _begins(groups, last)
        if last is None:
            begins[0] = False
        running = [_since_group_began(_numbers(batch, name), begins, total) for name, total in zip(names, totals, strict=True)]
        totals, last = [int(values[-1]) for values in running], int(groups[-1])
        after = next_group if following is None else int(_numbers(following.slice(0, 1), _GROUP)[0])
        ends = np.append(groups[1:] != groups[:-1], after is None or after != last)
        kept = [name for name in batch.schema.names if name != _GROUP and name not in names]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), *map(pa.array, running), pa.array(ends)], names=[*kept, *names, "is_last"]
        )


def add_running_totals(stored: DataFrame, by: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Add running totals within each group, the row itself included, and ``is_last``.

    ``stored`` comes from :func:`sort_groups`, by the same groups; columns may have
    been added or dropped since, and whole groups dropped, but no other rows.  ``totals`` names the new columns and
    the whole numbers that they add up; nulls count as 0.  Sums wrap around at 64
    bits.  ``is_last`` marks each group's last row.  The result can be passed in again.
    """
    names = list(totals)
    kept = stored.drop("is_last", *names)
    rows = stored.select(*kept.columns, *(value.cast("long").alias(name) for name, value in totals.items()), F.xxhash64(*by).alias(_GROUP))
    ends = rows.select(*names, _GROUP).mapInArrow(
        partial(_summary, names), "task long, first long, last long, whole boolean, totals array<long>"
    ).collect()
    starts, carried, previous = {}, [0] * len(names), None
    ends.sort(key=lambda row: row["task"])
    for row, following in zip(ends, [*ends[1:], None], strict=False):
        begun = carried if row["first"] == previous else [0] * len(names)
        starts[row["task"]] = begun, following and following["first"]
        carried = [_wrap(total + (more if row["whole"] else 0)) for total, more in zip(row["totals"], begun, strict=True)]
        previous = row["last"]
    fields = ", ".join([*(f"`{name}` {kind}" for name, kind in kept.dtypes), *(f"`{name}` long" for name in names), "is_last boolean"])
    return rows.mapInArrow(partial(_add, names, starts), fields)
