"""Document quality from a conditional random field over lines.

Every line is labelled good or bad by a linear-chain model that looks at the
line, its neighbours and the neighbours' labels.  The chance that a line is
good, weighted by the line's length, gives the document's quality.

A chain of two labels is a product of 2 x 2 matrices.  The first line of a text
has a matrix with equal rows, which forgets what came before, so all lines of
many texts run through one doubling scan without a loop over lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortlens.llm.samples import fit_logistic, labelled_sample, logistic
from cohortlens.llm.textarrays import separators, small_slices, text_bytes, words_of

#: Labelled documents of each label that the model is fitted on.
DOCUMENTS_PER_LABEL = 1_500
STEPS, RATE, PENALTY = 200, 0.1, 1e-3

_CLASSES = [
    separators((0x61, 0x7A), (0x80, 0xFF)),
    separators((0x41, 0x5A)),
    separators((0x30, 0x39)),
    separators((0x2C, 0x2C), (0x2E, 0x2E)),
    separators((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
]


@dataclass
class Lines:
    """Features and byte lengths of all lines; text ``i`` has lines ``first[i]`` to ``first[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def line_features(column: pa.Array) -> Lines:
    """Describe each line by its characters, its repeated words, and the lines beside it.

    Lines end at line feeds; a text without characters has one empty line.
    """
    data, offsets = text_bytes(column)
    words = words_of(column)
    breaks = np.flatnonzero(data == 10)
    counts = np.bincount(np.searchsorted(offsets, breaks, side="right") - 1, minlength=len(offsets) - 1) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    edges = np.append(starts, len(data))
    lengths = np.diff(edges)

    def per_line(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    word_edges = np.searchsorted(words.starts, edges)
    word_counts = np.diff(word_edges)
    repeats = np.zeros(len(words.hashes), dtype=bool)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    shares = [per_line(table[data], edges) / np.maximum(lengths, 1) for table in _CLASSES]
    repeated = per_line(repeats, word_edges) / np.maximum(word_counts, 1)
    text_words = np.repeat(np.diff(words.first), counts)
    own = np.stack(
        [
            *shares, repeated, shares[1] > 0.4, shares[4] > 0.04, repeated > 0.3,
            np.log1p(word_counts) / 5, lengths / np.maximum(word_counts, 1) / 20 > 0.8,
        ],
        axis=1,
    ).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    general = np.stack([np.ones(len(own)), np.log1p(text_words) / 5, text_words < 12, text_words < 25], axis=1)
    return Lines(np.concatenate([general, own, before, after], axis=1), lengths + 1.0, first)


def _running_products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Products of the last ``longest`` or more matrices up to each place, up to a factor."""
    done, reach = steps.copy(), 1
    while reach < longest:
        done[reach:] = done[:-reach] @ done[reach:]
        done /= done.sum(axis=(1, 2), keepdims=True)
        reach *= 2
    return done


@dataclass
class LineModel:
    """Weights of the field, and of the document score on top.

    ``lines`` weighs a line's features for the label good, ``moves`` holds the
    log weights of label pairs of neighbouring lines (bad is 0, good is 1).
    """

    lines: np.ndarray
    moves: np.ndarray
    scale: np.ndarray

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and of each label pair with the line before."""
        signal = np.clip(lines.features @ self.lines, -30, 30)
        emit = np.stack([np.zeros_like(signal), signal], axis=1)
        emit = np.exp(emit - emit.max(axis=1, keepdims=True))
        steps = np.exp(self.moves)[None] * emit[:, None, :]
        opening = lines.first[:-1]
        steps[opening] = emit[opening][:, None, :]
        longest = int(np.diff(lines.first).max(initial=1)) + 1
        ahead = _running_products(steps, longest).sum(axis=1)
        turned = _running_products(steps[::-1].transpose(0, 2, 1), longest)[::-1].transpose(0, 2, 1)
        behind = np.ones_like(ahead)
        behind[:-1] = turned[1:].sum(axis=2)
        behind[lines.first[1:] - 1] = 1
        chance = ahead * behind
        chance /= chance.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(steps)
        pairs[1:] = ahead[:-1, :, None] * steps[1:] * behind[1:, None, :]
        pairs[opening] = 0
        pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
        return chance[:, 1], pairs

    def score(self, lines: Lines) -> np.ndarray:
        """Quality of each text: its good lines' share by length, calibrated."""
        good = self.marginals(lines)[0]
        share = np.add.reduceat(good * lines.lengths, lines.first[:-1]) / np.add.reduceat(lines.lengths, lines.first[:-1])
        return logistic(_log_odds(share) @ self.scale)

    @classmethod
    def fit(cls, lines: Lines, labels: np.ndarray, weights: np.ndarray) -> LineModel:
        """Maximize the penalized likelihood of texts whose lines all carry the text's label."""
        counts = np.diff(lines.first)
        target = np.repeat(labels.astype(float), counts)
        weight = np.repeat(weights / weights.sum() / counts, counts)
        model = cls(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), np.array([0.0, 1.0]))
        follows = np.ones(len(target))
        follows[lines.first[:-1]] = 0
        same = np.array([[(target == 0) * follows, 0 * target], [0 * target, (target == 1) * follows]]).transpose(2, 0, 1)
        state = [np.zeros(model.lines.size + 4), np.zeros(model.lines.size + 4)]
        for step in range(1, STEPS + 1):
            good, pairs = model.marginals(lines)
            slope = np.concatenate([
                lines.features.T @ (weight * (target - good)) - PENALTY * model.lines,
                ((same - pairs) * weight[:, None, None]).sum(axis=0).ravel() - PENALTY * model.moves.ravel(),
            ])
            state = [0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2]
            move = RATE * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            model.lines += move[:-4]
            model.moves += move[-4:].reshape(2, 2)
        good = model.marginals(lines)[0]
        share = np.add.reduceat(good * lines.lengths, lines.first[:-1]) / np.add.reduceat(lines.lengths, lines.first[:-1])
        model.scale = fit_logistic(_log_odds(share), labels, weights)
        return model


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.stack([np.ones_like(share), np.log(share / (1 - share))], axis=1)


def fit_line_model(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> LineModel:
    """Fit the field on about ``per_label`` documents of each label, whole texts.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad).  Only line features
    reach the driver.  Without labels every score is one half.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            lines = line_features(batch.column("text"))
            parts = [np.column_stack([lines.features[a:b], lines.lengths[a:b]]).astype(np.float32).tobytes() for a, b in zip(lines.first, lines.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int64()), batch.column("weight"), pa.array(parts, pa.binary())], names=["label", "weight", "lines"]
            )

    rows = labelled_sample(docs, labels, per_label).mapInArrow(features, "label long, weight double, lines binary").toArrow()
    width = line_features(pa.array([""])).features.shape[1]
    if not rows.num_rows:
        return LineModel(np.zeros(width), np.zeros((2, 2)), np.zeros(2))
    parts = [np.frombuffer(x, np.float32).reshape(-1, width + 1) for x in rows.column("lines").to_pylist()]
    data = np.concatenate(parts).astype(np.float64)
    lines = Lines(data[:, :-1], data[:, -1], np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
    return LineModel.fit(lines, rows.column("label").to_numpy(), rows.column("weight").to_numpy())


def _score(model: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        scores = model.value.score(line_features(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Score each whole text from 0 (bad) to 1 (good).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id`` and ``score`` for each input row.  A null or empty text is
    one empty line and is scored as such.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_score, shared), "doc_id long, score double")
