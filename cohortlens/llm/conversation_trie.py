"""A trie of conversations: which opening turns are shared, and what sharing them saves.

A node is a distinct sequence of first turns.  A count-min sketch over digests of
all prefixes says how many conversations a prefix may have at most.  Where it says
one, the rest of the conversation is its own and its nodes are written out where
they lie; only prefixes that may be shared are shuffled and grouped exactly.

Sums over a node's subtree need no walk through the tree.  Each node belongs to
its smallest conversation, so what a subtree holds is the sum, over the node's
members, of what each of them owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textarrays import WHITE_SPACE, small_slices, text_bytes
from cohortlens.operators.running import add_running_totals, sort_groups
from cohortlens.session import cut_lineage

#: The sketch has this many rows of counters of one byte each.
SKETCH_ROWS = 4
#: Most counters in a row: the sketch never takes more than 64 MB.  If it fills up, more prefixes are shuffled.
MOST_COUNTERS = 1 << 24
_BLOCK = 1 << 16
#: Conversation ids are written out in runs of at most this many.
_RUN = 1 << 16

_PATH = "conv_id long, depth long, a long, b long, parent_a long, parent_b long, words long, total long, is_last boolean"


def _cells(a: np.ndarray, b: np.ndarray, counters: int) -> Iterator[np.ndarray]:
    """The counter of each prefix in each row of the sketch."""
    for row in range(SKETCH_ROWS):
        yield (a + row * (b | 1)) & (counters - 1)


def _digests(batch: pa.RecordBatch, a: str = "a", b: str = "b") -> tuple[np.ndarray, np.ndarray]:
    return batch.column(a).to_numpy(), batch.column(b).to_numpy()


def _count(counters: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sketch of one task's prefixes, in blocks; counters stop at 2, as only 1 or more than 1 matters."""
    sketch = np.zeros((SKETCH_ROWS, counters), dtype=np.uint8)
    for batch in batches:
        for row, cells in zip(sketch, _cells(*_digests(batch), counters), strict=True):
            hit, times = np.unique(cells, return_counts=True)
            row[hit] = np.minimum(2, row[hit] + np.minimum(times, 2))
    for at, block in enumerate(sketch.reshape(-1, min(_BLOCK, counters))):
        if block.any():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([block.tobytes()])], names=["block", "counts"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up equal blocks, which come one after the other."""
    current, total = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([total.tobytes()])], names=["block", "counts"])

    for batch in batches:
        for at, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            counts = np.frombuffer(counts.as_buffer(), dtype=np.uint8)
            if at != current:
                if current is not None:
                    yield done()
                current, total = at, np.zeros_like(counts)
            total = np.minimum(2, total + counts)
    if current is not None:
        yield done()


def sketch_prefixes(paths: DataFrame) -> np.ndarray:
    """Count-min sketch of the prefixes in ``paths``, with about two counters for each of them."""
    counters = min(MOST_COUNTERS, 1 << max(10, (2 * paths.count()).bit_length()))
    cores = paths.sparkSession.sparkContext.defaultParallelism
    parts = paths.select("a", "b").coalesce(cores).mapInArrow(partial(_count, counters), "block long, counts binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block long, counts binary")
    sketch = np.zeros((SKETCH_ROWS * counters // min(_BLOCK, counters), min(_BLOCK, counters)), dtype=np.uint8)
    for row in merged.collect():
        sketch[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return sketch.reshape(SKETCH_ROWS, counters)


def _screen(sketch: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each prefix's parent, and whether the sketch proves that it has one conversation."""
    for batch in batches:
        a, b = _digests(batch)
        own_a, own_b = _digests(batch, "own_a", "own_b")
        rows = zip(sketch.value, _cells(a, b, sketch.value.shape[1]), strict=True)
        single = np.min([row[cells] for row, cells in rows], axis=0) == 1
        columns = {name: batch.column(name) for name in ("conv_id", "depth", "a", "b", "words", "total", "is_last")}
        columns |= {"parent_a": pa.array(a - own_a), "parent_b": pa.array(b - own_b), "single": pa.array(single)}
        yield pa.RecordBatch.from_pydict(columns).select([field.split()[0] for field in _PATH.split(", ")] + ["single"])


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs joined by commas; they come in order, so none is kept."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids")), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield done()
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if node is not None:
        yield done()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its number of words, which end at white space."""
    for batch in small_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        begins = ~WHITE_SPACE[data]
        begins[1:] &= WHITE_SPACE[data[:-1]]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = ~WHITE_SPACE[data[edges]]
        words = np.searchsorted(np.flatnonzero(begins), offsets)
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(np.diff(words))], names=[*kept, "words"])


def _paths(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation with a digest of 128 bits, ``a`` and ``b``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), text.alias("text"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in hashed.drop("text").dtypes)
    # Stored first, as sorting reads its rows twice; from here on there are no texts.
    hashed = cut_lineage(hashed.mapInArrow(_count_words, f"{fields}, words long"))
    numbered = add_running_totals(sort_groups(hashed, ["conv_id"], ["turn", "x", "y"]), ["conv_id"], {"depth": F.lit(1)})
    own = numbered.select("conv_id", "depth", "words", F.xxhash64("x", "y", "depth").alias("own_a"), F.xxhash64("depth", "y", "x").alias("own_b"))
    return cut_lineage(add_running_totals(own, ["conv_id"], {"a": F.col("own_a"), "b": F.col("own_b"), "total": F.col("words")}))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id`` (whole number), ``turn`` (its place, null first), ``role`` and
    ``text``; other columns are ignored.  Null roles and texts count as empty.  Turns with
    the same place follow each other in the order of a digest; rows that repeat are
    turns of their own.  ``conversations`` may name more ``conv_id``, for conversations
    without turns.  Rows without ``conv_id`` are left out.  No conversations, no nodes.

    * ``conv_id``, ``depth``: the smallest conversation that starts so, and the number of turns;
    * ``parent_conv_id``: that of the node one turn shorter, null for the empty one;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so, nodes one turn
      longer, and nodes without children in the subtree, the node itself included;
    * ``saved_tokens``: words of last turns in the subtree that need not be processed again,
      each as often as its node has conversations beyond the first;
    * ``ends_sha256``: digest of the conversations that end here, rising, comma-joined.
    """
    paths = _paths(turns)
    sketch = paths.sparkSession.sparkContext.broadcast(sketch_prefixes(paths))
    screened = add_running_totals(
        paths.mapInArrow(partial(_screen, sketch), f"{_PATH}, single boolean"), ["conv_id"], {"singles": F.col("single").cast("long")}
    )
    known = paths.where("is_last").select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(True).alias("is_last")))
    zero = F.lit(0).cast("long")
    roots = known.groupBy("conv_id").agg(F.min("is_last").alias("is_last")).select(
        "conv_id", *(zero.alias(name) for name in ("depth", "a", "b")), *(F.lit(None).cast("long").alias(name) for name in ("parent_a", "parent_b")),
        zero.alias("words"), zero.alias("total"), "is_last", F.lit(False).alias("single"), zero.alias("singles"),
    )
    stored = cut_lineage(screened.unionByName(roots))
    shared, tails = stored.where("singles = 0"), stored.where("singles > 0")
    heads = tails.where("single and singles = 1")

    same = {name: F.min(name).alias(name) for name in ("depth", "parent_a", "parent_b", "words", "total")}
    nodes = shared.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same.values())
    nodes = cut_lineage(nodes.withColumn("before", F.col("total") - F.col("words")))
    children = nodes.select("parent_a", "parent_b").unionByName(heads.select("parent_a", "parent_b")).groupBy(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, ["a", "b"], "left").fillna(0, "n_children"))

    # What each conversation owns: words in shared nodes of which it is the smallest member, and a leaf.
    reach, start, leaf = F.col("total").alias("reach"), F.col("before").alias("start"), (F.col("n_children") == 0).cast("int").alias("leaf")
    none = F.lit(None).cast("long")
    owned = shared.select("conv_id", reach, none.alias("start"), F.lit(0).alias("leaf")).unionByName(
        nodes.select("conv_id", none.alias("reach"), start, leaf)).unionByName(
        heads.select("conv_id", none.alias("reach"), none.alias("start"), F.lit(1).alias("leaf"))
    ).groupBy("conv_id").agg(F.max("reach").alias("reach"), F.min("start").alias("start"), F.max("leaf").alias("leaf"))
    # Words that the conversation shares with smaller ones; the others are its own.
    owned = cut_lineage(owned.select("conv_id", F.coalesce("start", "reach").alias("copied"), "leaf"))
    sums = shared.select("a", "b", "conv_id").join(owned, "conv_id").groupBy("a", "b").agg(
        F.sum("copied").alias("copied"), F.min_by("copied", "conv_id").alias("first_copied"), F.sum("leaf").alias("n_leaves"))

    runs = shared.where("is_last").groupBy("a", "b", F.floor(F.col("conv_id") / _RUN).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ends = runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").mapInArrow(_hash_runs, "a long, b long, ends_sha256 string")

    nothing = F.sha2(F.lit(""), 256)
    itself = F.when(F.col("is_last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing)
    single = [F.lit(1).cast("long").alias("n_convs"), (~F.col("is_last")).cast("long").alias("n_children"),
              F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"), itself.alias("ends_sha256")]
    grouped = nodes.join(sums, ["a", "b"]).join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_a", "parent_b", "n_convs", "n_children", "n_leaves",
        (F.col("copied") - F.col("first_copied") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = grouped.unionByName(heads.select("conv_id", "depth", "parent_a", "parent_b", *single)).join(parents, ["parent_a", "parent_b"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rest = tails.where("not (single and singles = 1)").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    return linked.select(*columns).unionByName(rest.select(*columns))
