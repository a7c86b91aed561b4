"""Near-duplicate documents by SuperMinHash signatures.

Documents are compared as sets of 5-word shingles.  SuperMinHash gives each
shingle a random permutation of the signature's slots, so the ranks it leaves
in different slots are correlated and the estimate varies less than with
independent hash functions; large sets need only the first few ranks.  Bands of
the signature propose groups of candidates, the full shingle sets confirm the
links, and linked documents are grouped by union-find.

Skew: documents with equal sets are merged before banding, so thousands of
copies travel as one.  A large group of candidates is dealt into blocks of
bounded size and each pair of blocks is one task's work; what leaves a task is
a forest of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.textarrays import Words, hash_windows, mix, small_slices, words_of
from cohortlens.session import cut_lineage

SHINGLE_WORDS = 5
#: Unless told otherwise, two documents are linked from this similarity (intersection over union) in percent on.
MIN_SIMILARITY = 85
#: 26 bands of 5 slots miss a pair at 85 percent with a chance of about 2 in 10 million, at 80 percent of 3 in 100,000.
BANDS, BAND_SLOTS = 26, 5
SLOTS = BANDS * BAND_SLOTS
#: Shingles in one block of a group of candidates; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
#: Added to an element's hash to draw anew in each step.
_STEPS = np.arange(1, SLOTS + 1, dtype=np.uint64) * _GOLDEN


def shingle_sets(words: Words) -> list[np.ndarray]:
    """For each text its distinct shingle hashes, sorted.

    A text with fewer words than a shingle has its whole word sequence as its
    one shingle; a text without words has none.
    """
    hashes, at = hash_windows(words, SHINGLE_WORDS)
    low = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(low[:-1], low[1:], strict=True)]
    count = np.diff(words.first)
    for i in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        short = Words(words.data, words.starts, words.ends, words.hashes[words.first[i] : words.first[i + 1]], np.array([0, count[i]]))
        sets[i] = hash_windows(short, int(count[i]))[0]
    return sets


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row for each non-empty set.

    In step ``j`` each element draws a random fraction and the next slot of its
    own random permutation, and offers ``j`` plus the fraction to that slot.  A
    set whose slots all hold less than ``j + 1`` is done, as later steps can
    only offer more.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    seeds = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    signature = np.full(len(sets) * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(seeds), 1))
    for step in range(slots):
        if not len(seeds):
            break
        rows = np.arange(len(seeds))
        draw = mix(seeds + _STEPS[step])
        pick = step + (((draw & _LOW) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, pick]
        order[rows, pick] = order[:, step]
        np.minimum.at(signature, owner * slots + slot, (np.uint64(step) << np.uint64(32)) | (draw >> np.uint64(32)))
        open_sets = signature.reshape(-1, slots).max(axis=1) >= np.uint64(step + 1) << np.uint64(32)
        keep = open_sets[owner]
        if not keep.all():
            seeds, owner, order = seeds[keep], owner[keep], order[keep]
    return signature.reshape(-1, slots)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature, different between bands."""
    keys = np.zeros((len(signatures), BANDS), dtype=np.uint64)
    for row in range(BAND_SLOTS):
        keys = mix(keys ^ signatures[:, row::BAND_SLOTS]) + _GOLDEN
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        sets = shingle_sets(words_of(batch.column("text")))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
        keys[full] = band_keys(super_minhash([sets[i] for i in full]))
        content = np.zeros((2, len(sets)), dtype=np.uint64)
        for i in full:
            content[0, i] = np.bitwise_xor.reduce(mix(sets[i]))
            content[1, i] = np.add.reduce(mix(sets[i] + _GOLDEN))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(content[0].view(np.int64)),
                pa.array(content[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel()),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def linked_forest(sets: list[np.ndarray], block: np.ndarray, crossing: bool, similarity: int) -> list[tuple[int, int]]:
    """Links between sets at least ``similarity`` percent alike, enough to join each connected group.

    Compares each set once with every set of a size that allows the wanted
    similarity, counting common elements over one flat array.  ``crossing``
    compares only sets of different ``block``.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    values, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    parent = np.arange(len(sets))
    marked = np.zeros(len(values), dtype=np.int32)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    # A larger set can hold at most 100 / similarity times the elements.
    stops = np.searchsorted(sizes, sizes * 100 // similarity, side="right")
    for i, stop in enumerate(stops):
        if stop <= i + 1:
            continue
        own = flat[starts[i] : starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat[starts[i + 1] : starts[stop]]], starts[i + 1 : stop] - starts[i + 1])
        marked[own] = 0
        near = 100 * common >= similarity * (sizes[i] + sizes[i + 1 : stop] - common)
        if crossing:
            near &= block[order[i + 1 : stop]] != block[order[i]]
        for j in np.flatnonzero(near) + i + 1:
            a, b = root(i), root(int(j))
            if a != b:
                parent[b] = a
                links.append((int(order[i]), int(order[j])))
    return links


def _confirm(table: pa.Table, similarity: int) -> pa.Table:
    ids, block, sets = [], [], []
    for batch in small_slices(table.to_batches()):
        ids.append(batch.column("node").to_numpy())
        block.append(batch.column("block").to_numpy())
        sets += shingle_sets(words_of(batch.column("text")))
    ids, block = np.concatenate(ids), np.concatenate(block)
    crossing = table.column("left")[0].as_py() != table.column("right")[0].as_py()
    links = np.array(linked_forest(sets, block, crossing, similarity), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def near_duplicates(docs: DataFrame, similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets are at least ``similarity`` percent alike.

    The lower ``similarity``, the more pairs the signatures miss (see ``BANDS``);
    below 80 percent that is more than a rare case.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row for each input row:

    * ``doc_id``;
    * ``n_shingles``: size of the document's shingle set;
    * ``component_id``: smallest ``doc_id`` reachable over links, itself included;
    * ``kept``: whether the document is the one that stays of its group.

    A null or wordless text has an empty set and is linked with nothing.  Rows
    that repeat a ``doc_id`` are each returned.  A row without ``doc_id`` has no
    ``component_id`` and is kept.
    """
    sketch = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(
            _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        )
    )
    content = ["n_shingles", "set_a", "set_b"]
    classes = sketch.where("n_shingles > 0 and doc_id is not null").groupBy(*content).agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")
    )
    classes = cut_lineage(classes)
    banded = classes.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b")))

    members = groups.union(groups.select("component", "component").distinct().toDF("node", "component"))
    members = members.join(classes.select("node", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "component", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(dealt, "node")
    links = texts.groupBy("component", "left", "right").applyInArrow(lambda table: _confirm(table, similarity), "a long, b long")
    components = connected_components(links)

    found = (
        classes.select(*content, "node")
        .join(components, "node", "left")
        .select(*content, F.coalesce("component", "node").alias("component_id"))
    )
    return sketch.drop("bands").join(found, content, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Keep one document of each group that ``near_duplicates`` finds; its row and all columns stay as they are.

    Of rows that repeat a ``doc_id`` one stays, and so does one of several rows
    without ``doc_id`` that have equal texts.
    """
    dropped = near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id").distinct()
    marked = docs.join(dropped, "doc_id", "left_anti")
    without_id = F.when(F.col("doc_id").isNull(), F.coalesce("text", F.lit("")))
    # One column holds the row, so that no name of it can clash.
    rows = marked.select(F.col("doc_id").alias("id"), F.xxhash64(without_id).alias("other"), F.struct(*(marked[c] for c in docs.columns)).alias("row"))
    return rows.dropDuplicates(["id", "other"]).select("row.*")
