"""Packing tokenized documents into fixed-length training sequences.

Documents that lie near each other on a Hilbert curve share sequences.  Each
document's token counts are hashed to a vector of few dimensions, the vector's
cell on the curve is its sort key, and a range sort puts neighbours together.
Each sorted partition is then cut into sequences on its own, so packing needs
no global count and a lost task is redone alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.textarrays import WHITE_SPACE, separators, small_slices, words_of
from cohortlens.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 10
#: Distinct words whose ids a Python worker remembers at a time.
REMEMBERED_WORDS = 1_000_000

#: A letter and a mark after it are never in one token: "word" and "word," then share their ids.
_LETTERS = separators((0x41, 0x5A), (0x61, 0x7A))
_MARKS = separators((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x3B), (0x3F, 0x3F))

_PROJECTION = np.random.default_rng(30).standard_normal((1 << 12, DIMENSIONS)).astype(np.float32)


class WordEncoder:
    """Token ids of many texts, encoding each distinct word once.

    Fits tokenizers that never join characters across white space, nor a letter
    with a punctuation mark after it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # hashes of words, sorted
        self.places = np.zeros((2, 0), dtype=np.int64)  # where each word's ids start and end
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found, sizes = [], np.zeros(len(texts), dtype=np.int64)
        for at in range(0, len(texts), 4096):
            some = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + 4096], add_special_tokens=False)]
            sizes[at : at + 4096] = [len(ids) for ids in some]
            found.append(np.fromiter(chain.from_iterable(some), dtype=np.uint32))
        ends = len(self.ids) + np.cumsum(sizes)
        self.ids = np.concatenate([self.ids, *found])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.places = np.insert(self.places, at, [ends - sizes, ends], axis=1)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        words = words_of(column, WHITE_SPACE, lower=False, cut=(_LETTERS, _MARKS))
        order = np.argsort(words.hashes)
        distinct = words.hashes[order]
        begins = np.ones(len(distinct), dtype=bool)
        begins[1:] = distinct[1:] != distinct[:-1]
        distinct, first = distinct[begins], order[begins]
        inverse = np.empty(len(order), dtype=np.int64)
        inverse[order] = np.cumsum(begins) - 1
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [words.text(i).decode() for i in first[new]])
            at = np.searchsorted(self.known, distinct)
        starts, ends = self.places[:, at]
        sizes = (ends - starts)[inverse]
        total = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(starts[inverse] - total[:-1], sizes) + np.arange(total[-1])
        return self.ids[source], np.diff(total[words.first])


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below ``2 ** bits``."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flips) >> level) & 1)
    return key


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's hashed token vector; 0 for documents without tokens."""
    vectors = np.zeros((len(counts), DIMENSIONS), dtype=np.float64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        buckets = (ids * np.uint32(2654435761)) >> np.uint32(20)
        vectors[full] = np.add.reduceat(_PROJECTION[buckets], starts, axis=0)
    length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    cells = np.clip((vectors / length + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1).astype(np.int64)
    return np.where(counts > 0, hilbert_keys(cells, BITS), 0)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(Tokenizer.from_str(tokenizer))


def _encode(tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer.value)
    for batch in small_slices(batches):
        ids, counts = encoder.encode(batch.column("text"))
        ends = np.cumsum(counts)
        closed = np.insert(ids, ends, END_ID).astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)
        offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * closed.itemsize
        packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(closed)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(curve_keys(ids, counts)),
                pa.array(counts + 1, pa.int64()),
                packed,
            ],
            names=["doc_id", "curve_key", "doc_tokens", "ids"],
        )


def cut_pieces(lengths: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents laid end to end at ``cuts`` (rising, the last one is where cutting ends).

    Returns the pieces' edges and each piece's document.
    """
    starts = np.cumsum(lengths) - lengths
    edges = np.unique(np.concatenate([starts[starts < cuts[-1]], cuts]))
    return edges, np.searchsorted(starts, edges[:-1], side="right") - 1


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill sequences from documents in the order they come."""
    _encoder.cache_clear()  # its words are not needed any more
    sequence = TaskContext.get().partitionId() << 40
    docs = np.zeros((3, 0), dtype=np.int64)  # id, tokens of the whole document, tokens before the open part
    named = np.zeros(0, dtype=bool)
    ids = np.zeros(0, dtype=np.uint32)
    lengths = np.zeros(0, dtype=np.int64)

    def take(cuts: np.ndarray) -> pa.RecordBatch:
        nonlocal sequence, docs, named, ids, lengths
        edges, owner = cut_pieces(lengths, cuts)
        starts = np.cumsum(lengths) - lengths
        number = np.searchsorted(cuts, edges[:-1], side="right")
        begins = np.concatenate([[0], cuts])[number]
        data = pa.Array.from_buffers(
            pa.binary(), len(owner), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids[: edges[-1]].astype("<u4"))]
        )
        out = pa.RecordBatch.from_arrays(
            [
                pa.array(docs[0, owner], mask=~named[owner]),
                pa.array(edges[:-1] - starts[owner] + docs[2, owner]),
                pa.array(np.diff(edges)),
                pa.array(docs[1, owner]),
                pa.array(sequence + number),
                pa.array(edges[:-1] - begins),
                data,
            ],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        sequence += len(cuts)
        used = np.clip(cuts[-1] - starts, 0, lengths)
        rest = lengths > used
        docs = docs[:, rest] + np.outer([0, 0, 1], used[rest])
        named, lengths, ids = named[rest], (lengths - used)[rest], ids[cuts[-1] :]
        return out

    for batch in small_slices(batches, "ids"):
        column = batch.column("doc_id")
        tokens = batch.column("doc_tokens").to_numpy()
        parts = [np.frombuffer(x.as_buffer(), np.uint16 if len(x.as_buffer()) == 2 * n else np.uint32) for x, n in zip(batch.column("ids"), tokens, strict=True)]
        docs = np.concatenate([docs, [column.fill_null(0).to_numpy(), tokens, np.zeros_like(tokens)]], axis=1)
        named = np.concatenate([named, column.is_valid().to_numpy(zero_copy_only=False)])
        lengths = np.concatenate([lengths, tokens])
        ids = np.concatenate([ids, *parts])
        if len(ids) >= SEQUENCE_TOKENS:
            yield take(np.arange(SEQUENCE_TOKENS, len(ids) + 1, SEQUENCE_TOKENS))
    if len(ids):
        powers = [1 << bit for bit in range(SEQUENCE_TOKENS.bit_length() - 1, -1, -1) if len(ids) >> bit & 1]
        yield take(np.cumsum(powers))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``SEQUENCE_TOKENS`` ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer_file`` is a tokenizer in JSON form whose pattern splits at white
    space; it is read once and sent to the tasks.  Each document is its ids and
    one end id.  Returns one row for each piece of a document:

    * ``doc_id``, ``doc_tokens``: the document and all its ids, end id included;
    * ``start``, ``length``: the piece's place among its document's ids;
    * ``sequence_id``, ``offset``: the sequence and the piece's place in it;
    * ``ids``: the piece's ids as little-endian unsigned 32-bit numbers.

    Every id lies in one piece.  Sequences are full but for the last ids of each
    partition, which fill shorter sequences whose lengths are powers of two, so
    nothing is padded.  A null or empty text is an end id alone.  Repeated rows
    are packed as often as they come.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    encoded = docs.select("doc_id", "text").mapInArrow(
        partial(_encode, tokenizer), "doc_id long, curve_key long, doc_tokens long, ids binary"
    )
    # A range sort samples its input first; without this the texts would be encoded twice.
    encoded = cut_lineage(encoded)
    order = [F.col("curve_key"), F.col("doc_id"), F.xxhash64("ids")]
    return encoded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
