"""Benchmark passages in training documents, found by word windows.

The windows of all benchmark items are hashed into sorted arrays that every
task gets as a broadcast.  Each document's windows are looked up there, every
match is confirmed word by word, and the words inside matches are marked or cut
out.  Documents are scanned where they are read: there is no shuffle, and a
passage that thousands of documents share costs each of them one lookup.

A broadcast holds at most ``BLOCK_BYTES`` of benchmark text.  A larger benchmark
is dealt over several broadcasts, and documents pass through one scan for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textarrays import Words, hash_windows, separators, small_slices, words_of

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

#: Words are runs of digits, letters and bytes outside ASCII.
BREAKS = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_FILTER_BITS = np.uint64(64 - 22)


@dataclass
class WindowIndex:
    """Windows of benchmark items by their length in words.

    ``windows`` holds for each length the sorted hashes and, beside each, the
    position of the window's first word in ``words``.
    """

    ids: list[str | None]
    words: Words
    windows: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: list, texts: list[str | None]) -> WindowIndex:
        words = words_of(pa.array(texts, pa.string()), BREAKS)
        lengths = np.minimum(np.diff(words.first), WINDOW_WORDS)
        windows = {}
        for size in np.unique(lengths[lengths > 0]):
            hashes, at = hash_windows(words, int(size))
            own = lengths[np.searchsorted(words.first, at, side="right") - 1] == size
            order = np.argsort(hashes[own], kind="stable")
            windows[int(size)] = hashes[own][order], at[own][order]
        return cls([None if i is None else str(i) for i in ids], words, windows)

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Mark each word that lies in a benchmark window, and list the items found in each text."""
        hit = np.zeros(len(words.hashes), dtype=bool)
        items: list[set[str]] = [set() for _ in range(len(words.first) - 1)]
        for size, (known, places) in self.windows.items():
            hashes, at = hash_windows(words, size)
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[known >> _FILTER_BITS] = True
            some = np.flatnonzero(maybe[hashes >> _FILTER_BITS])
            low = np.searchsorted(known, hashes[some], side="left")
            high = np.searchsorted(known, hashes[some], side="right")
            for i in np.flatnonzero(high > low):
                first = int(at[some[i]])
                window = [words.text(first + k) for k in range(size)]
                text = int(np.searchsorted(words.first, first, side="right")) - 1
                for place in places[low[i] : high[i]]:
                    if window == [self.words.text(int(place) + k) for k in range(size)]:
                        hit[first : first + size] = True
                        item = self.ids[int(np.searchsorted(self.words.first, place, side="right")) - 1]
                        if item is not None:
                            items[text].add(item)
        return hit, items


def window_indexes(benchmark: DataFrame) -> list[Broadcast]:
    """Broadcast the benchmark's windows, in as many parts as its size asks for."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_BYTES
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = WindowIndex.build([r[0] for r in rows], [r[1] for r in rows])
        found.append(benchmark.sparkSession.sparkContext.broadcast(index))
    return found


def _mark(index: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        words = words_of(batch.column("text"), BREAKS)
        hit, items = index.value.find(words)
        for i, (words_before, items_before) in enumerate(zip(batch.column("hit_words"), batch.column("items"), strict=True)):
            if len(words_before):
                hit[words.first[i] + np.array(words_before.as_py())] = True
                items[i].update(items_before.as_py())
        at = np.flatnonzero(hit)
        ends = np.searchsorted(at, words.first)
        place = at - np.repeat(words.first[:-1], np.diff(ends))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                batch.column("text"),
                pa.array(np.diff(words.first), pa.int64()),
                pa.ListArray.from_arrays(ends.astype(np.int32), place.astype(np.int32)),
                pa.array([sorted(found) for found in items], pa.list_(pa.string())),
            ],
            names=["doc_id", "text", "n_words", "hit_words", "items"],
        )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark passages in documents.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored.  A window is ten
    consecutive words of an item in lower case; a shorter item is one window.
    Returns one row for each input row: ``doc_id``, ``n_words``, ``hit_words``
    (positions of words inside any benchmark window) and ``items`` (ids of the
    items that have such a window, sorted as strings).

    A null text has no words.  An item without id marks words but is not listed.
    Repeated items count once.
    """
    found = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"),
    )
    for index in window_indexes(benchmark):
        found = found.mapInArrow(
            partial(_mark, index), "doc_id long, text string, n_words long, hit_words array<int>, items array<string>"
        )
    return found.drop("text")


def _cut(index: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        words = words_of(batch.column("text"), BREAKS)
        hit = index.value.find(words)[0]
        texts = batch.column("text").to_pylist()
        touched = [i for i in range(batch.num_rows) if hit[words.first[i] : words.first[i + 1]].any()]
        before = np.concatenate([[0], np.cumsum([len((t or "").encode()) for t in texts])])
        for i in touched:
            own = slice(words.first[i], words.first[i + 1])
            raw, edges = texts[i].encode(), np.flatnonzero(np.diff(np.concatenate([[0], hit[own], [0]])))
            starts, ends = words.starts[own] - before[i], words.ends[own] - before[i]
            kept, at = [], 0
            for first, last in edges.reshape(-1, 2):
                kept.append(raw[at : starts[first]])
                at = ends[last - 1]
            texts[i] = b"".join([*kept, raw[at:]]).decode()
        if touched:
            place = batch.schema.get_field_index("text")
            batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
        yield batch


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut every word run that lies in a benchmark window out of ``text``.

    Rows, columns and texts without such words stay as they are.
    """
    scans: list[Callable] = [partial(_cut, index) for index in window_indexes(benchmark)]
    for scan in scans:
        docs = docs.mapInArrow(scan, docs.schema)
    return docs
