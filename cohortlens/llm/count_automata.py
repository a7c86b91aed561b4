"""Counts of word sequences as weighted acyclic automata.

A sequence leads along one arc for each word, and the last arc's weight is its
count.  Arcs lie in sorted arrays, one for each length, so automata are built,
united and searched without a Python loop over sequences.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from cohortlens.llm.textarrays import from_planes, mix, to_planes

_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def prefix_ranges(first: np.ndarray, second: np.ndarray | None, ranges: int) -> np.ndarray:
    """The range, below ``ranges``, of sequences that begin with these words.

    Sequences of two words and more are dealt by their first two, so that those
    after a very common word are spread over all ranges.
    """
    digest = mix(first) if second is None else mix(first * _SPREAD + second)
    return ((digest >> _HIGH) * np.uint64(ranges) >> _HIGH).astype(np.int32)


@dataclass
class CountAutomaton:
    """Counts of sequences of up to ``len(weights)`` words.

    ``words`` are the sorted hashes of all words, ``texts`` their texts (null where
    the word alone is not counted here) and ``weights[0]`` their counts.
    ``arcs[i]`` leads from a sequence of i + 1 words to a longer one: the place of
    the shorter one among its kind in the high half, that of the word in the low half.
    """

    words: np.ndarray
    texts: pa.Array
    weights: list[np.ndarray]
    arcs: list[np.ndarray] = field(default_factory=list)

    def __len__(self) -> int:
        return sum(map(len, self.weights))

    def dumps(self) -> bytes:
        arcs = [(to_planes(np.diff(arcs >> _HIGH, prepend=np.uint64(0))), to_planes(arcs & _LOW)) for arcs in self.arcs]
        return pickle.dumps((self.words, self.texts, [to_planes(w.astype(np.uint64)) for w in self.weights], arcs), protocol=5)

    @staticmethod
    def loads(data: bytes) -> CountAutomaton:
        words, texts, weights, arcs = pickle.loads(data)
        return CountAutomaton(
            words, texts, [from_planes(w).astype(np.int64) for w in weights],
            [np.cumsum(from_planes(steps), dtype=np.uint64) << _HIGH | from_planes(letters) for steps, letters in arcs],
        )

    def split(self, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
        """The automaton of each prefix range that has any sequences."""
        owner = prefix_ranges(self.words, None, ranges)
        owners = [owner]
        for level, arcs in enumerate(self.arcs):
            source = (arcs >> _HIGH).astype(np.int64)
            owners.append(owners[-1][source] if level else prefix_ranges(self.words[source], self.words[(arcs & _LOW).astype(np.int64)], ranges))
        order = [np.argsort(own, kind="stable") for own in owners]
        edges = [np.searchsorted(own[by], np.arange(ranges + 1)) for own, by in zip(owners, order, strict=True)]
        for part in np.unique(np.concatenate(owners)):
            mine = [by[edge[part] : edge[part + 1]] for by, edge in zip(order, edges, strict=True)]
            yield int(part), self._part(mine)

    def _part(self, mine: Sequence[np.ndarray]) -> CountAutomaton:
        """The automaton with only some sequences of each length, given by their places, rising."""
        arcs = [all_arcs[places] for all_arcs, places in zip(self.arcs, mine[1:], strict=True)]
        letters = [(kept & _LOW).astype(np.int64) for kept in arcs]
        used = np.unique(np.concatenate([mine[0], *((kept >> _HIGH).astype(np.int64) for kept in arcs[:1]), *letters]))
        counted = np.isin(used, mine[0], assume_unique=True)
        texts = self.texts.take(pa.array(used, mask=~counted))
        states, moved = used, []
        for kept, letter, places in zip(arcs, letters, mine[1:], strict=True):
            source = np.searchsorted(states, (kept >> _HIGH).astype(np.int64)).astype(np.uint64)
            moved.append(source << _HIGH | np.searchsorted(used, letter).astype(np.uint64))
            states = places
        weights = [np.where(counted, self.weights[0][used], 0), *(w[places] for w, places in zip(self.weights[1:], mine[1:], strict=True))]
        return CountAutomaton(self.words[used], texts, weights, moved)

    def at_least(self, count: int) -> CountAutomaton:
        """Only sequences with this count; what a sequence begins with is at least as frequent."""
        return self._part([np.flatnonzero(weights >= count) for weights in self.weights])

    def find(self, first: np.ndarray, later: Sequence[np.ndarray] = ()) -> np.ndarray:
        """Follow sequences of equal length from their first word; the places where they end, -1 for none."""
        def place(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(sorted_values, wanted), max(len(sorted_values) - 1, 0))
            return np.where(sorted_values[at] == wanted, at, -1) if len(sorted_values) else np.full(len(wanted), -1)

        state = place(self.words, first)
        for arcs, words in zip(self.arcs, later, strict=False):
            letter = place(self.words, words)
            known = (state >= 0) & (letter >= 0)
            ends = place(arcs, np.maximum(state, 0).astype(np.uint64) << _HIGH | np.maximum(letter, 0).astype(np.uint64))
            state = np.where(known, ends, -1)
        return state

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All sequences of ``length`` words as rows of hashes, and the counts of their first 1, 2 ... words."""
        words, counts = self.words[:, None], self.weights[0][:, None]
        for arcs, weights in zip(self.arcs[: length - 1], self.weights[1:], strict=False):
            source, letter = (arcs >> _HIGH).astype(np.int64), (arcs & _LOW).astype(np.int64)
            words = np.concatenate([words[source], self.words[letter][:, None]], axis=1)
            counts = np.concatenate([counts[source], weights[:, None]], axis=1)
        return words, counts


def _number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted, the place of each key among them, and how often each occurs.

    Like ``np.unique``, with half of its memory: places take four bytes.
    """
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    places = np.empty(len(keys), dtype=np.uint32)
    places[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    del order
    starts = np.flatnonzero(new)
    return keys[starts], places, np.diff(starts, append=len(keys))


def count_sequences(hashes: np.ndarray, left: np.ndarray, longest: int) -> CountAutomaton:
    """Count all runs of up to ``longest`` words.

    ``left`` says for each word how many follow in its piece of text, itself included.
    The automaton has no texts.
    """
    words, letters, counts = _number(hashes)
    del hashes
    weights, all_arcs, state = [counts], [], letters
    for length in range(2, longest + 1):
        at = np.flatnonzero(left >= length)
        keys = state[at].astype(np.uint64)
        keys <<= _HIGH
        keys |= letters[at + (length - 1)]
        del at
        arcs, ends, counts = _number(keys)
        del keys
        state = np.zeros(len(letters), dtype=np.uint32)
        state[left >= length] = ends
        weights.append(counts)
        all_arcs.append(arcs)
    return CountAutomaton(words, pa.nulls(len(words), pa.string()), weights, all_arcs)


def unite(automata: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton with the sums of all counts."""
    words = np.unique(np.concatenate([one.words for one in automata]))
    letters = [np.searchsorted(words, one.words) for one in automata]
    joined = np.concatenate(letters)
    weights = [np.zeros(len(words), dtype=np.int64)]
    np.add.at(weights[0], joined, np.concatenate([one.weights[0] for one in automata]))
    texts = pa.chunked_array([one.texts for one in automata]).combine_chunks()
    having = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
    source = np.full(len(words), -1)
    source[joined[having]] = having
    texts = texts.take(pa.array(np.maximum(source, 0), mask=source < 0))
    states, all_arcs = letters, []
    for level in range(len(automata[0].arcs)):
        moved = [
            state[(one.arcs[level] >> _HIGH).astype(np.int64)].astype(np.uint64) << _HIGH | letter[(one.arcs[level] & _LOW).astype(np.int64)].astype(np.uint64)
            for one, state, letter in zip(automata, states, letters, strict=True)
        ]
        arcs, ends = np.unique(np.concatenate(moved), return_inverse=True)
        total = np.zeros(len(arcs), dtype=np.int64)
        np.add.at(total, ends, np.concatenate([one.weights[level + 1] for one in automata]))
        states = np.split(ends, np.cumsum([len(part) for part in moved])[:-1])
        weights.append(total)
        all_arcs.append(arcs)
    return CountAutomaton(words, texts, weights, all_arcs)
