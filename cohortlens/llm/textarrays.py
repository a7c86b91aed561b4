"""Words and hashes of many texts at once, as numpy arrays over Arrow buffers.

The Arrow batches that Spark hands to ``mapInArrow`` hold a column of texts as
one run of UTF-8 bytes with offsets.  The functions here find words and hash
them for a whole slice of texts without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes and rows handled at once; temporary arrays take a small multiple of this.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Multipliers of the word positions in a run of words.
_PLACES = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

#: Every byte, with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that says for each byte whether it lies in one of the ranges (ends included)."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def small_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), start + SLICE_ROWS, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
        # Arrow keeps freed memory for itself; a Python worker shares its executor's memory with others.
        del batch, ends
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the ``n + 1`` offsets between them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def words_of(
    column: pa.Array, breaks: np.ndarray = WHITE_SPACE, lower: bool = True, cut: tuple[np.ndarray, np.ndarray] | None = None
) -> Words:
    """Find the words (longest runs of bytes outside ``breaks``) of each text and hash them.

    ``cut`` also ends a word between a byte of its first table and one of its second.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(breaks[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    if cut is not None:
        between = np.flatnonzero(cut[0][data[:-1]] & cut[1][data[1:]])
        begins[between + 1] = True
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    stops[last] = inside[last]
    if cut is not None:
        stops[between] = True
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, hash_runs(data, starts, ends), np.searchsorted(starts, offsets))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; the runs are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(before, lengths)
    source = place + np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUES[data[source]] * powers[place]
    return mix(np.add.reduceat(values, before))


def hash_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words inside one text.

    Returns the hashes and the position of each run's first word.
    """
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total += words.hashes[place : place + count] * _PLACES[place]
    whole = np.ones(count, dtype=bool)
    for back in range(1, size):
        cut = words.first[1:-1] - back
        whole[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at] + np.uint64(size)), at


def to_planes(values: np.ndarray) -> tuple[int, int, bytes]:
    """Whole numbers as bytes by place: high places are mostly 0 and compress well."""
    values = values.astype("<u8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return len(values), width, values.view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def from_planes(packed: tuple[int, int, bytes]) -> np.ndarray:
    count, width, data = packed
    values = np.zeros((count, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, count).T
    return values.reshape(-1).view("<u8")
