"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled text.  Both hold the same
ordinary text; the toxic one also holds the word beginnings that toxic documents
use far more often than others.  A window of words that compresses better with
the toxic dictionary shares such language, and the gains of all windows of a text
give its calibrated score.

Since the dictionaries differ in nothing else, ordinary words cost the same with
both.  (Two dictionaries from zstandard's own trainer mostly differ by chance in
which ordinary text they hold, and that hides single words.)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortlens.llm.samples import fit_logistic, labelled_sample, logistic
from cohortlens.llm.textarrays import Words, hash_runs, small_slices, words_of

WINDOW_WORDS, WINDOW_BYTES = 12, 256
LEVEL = 3
#: Labelled documents of each label that dictionaries and calibration are fitted on.
DOCUMENTS_PER_LABEL = 1_200
#: Bytes of ordinary text in both dictionaries, and of toxic word beginnings in one.
ORDINARY_BYTES, TOXIC_BYTES = 30_000, 12_000
#: Lengths of word beginnings, and how many standard errors their shares must lie apart.
BEGINNINGS, MIN_DEVIATION = (4, 5, 7), 6.0


def windows_of(words: Words) -> tuple[list[bytes], np.ndarray]:
    """Runs of ``WINDOW_WORDS`` words of each text, and where each text's windows start.

    Longer windows than ``WINDOW_BYTES`` are cut; a text without words has one empty window.
    """
    found, first = [], [0]
    data = words.data.tobytes()
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        starts = words.starts[begin:end:WINDOW_WORDS].tolist()
        stops = [*words.ends[begin + WINDOW_WORDS - 1 : end : WINDOW_WORDS].tolist(), *words.ends[end - 1 : end].tolist()]
        for start, stop in zip(starts, stops, strict=False):
            for at in range(start, stop, WINDOW_BYTES):
                found.append(b" " + data[at : min(at + WINDOW_BYTES, stop)])
        if begin == end:
            found.append(b"")
        first.append(len(found))
    return found, np.array(first)


def _beginnings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and length of each distinct word beginning of each text."""
    parts = []
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for length in BEGINNINGS:
        long = words.ends - words.starts >= length
        starts = words.starts[long]
        hashes = hash_runs(words.data, starts, starts + length)
        order = np.lexsort((hashes, owner[long]))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[long][order]) != 0)
        parts.append((hashes[order][new], starts[order][new], np.full(new.sum(), length)))
    return tuple(np.concatenate(part) for part in zip(*parts, strict=True))


def toxic_beginnings(words: Words, toxic: np.ndarray) -> list[bytes]:
    """Word beginnings that more toxic texts hold than others, most telling first."""
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_other:
        return []
    hashes, starts, lengths = _beginnings(words)
    in_toxic = toxic[np.searchsorted(words.first, np.searchsorted(words.starts, starts), side="right") - 1]
    _, first, inverse, total = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    with_toxic = np.bincount(inverse, weights=in_toxic)
    share = (total + 1) / (n_toxic + n_other)
    apart = (with_toxic / n_toxic - (total - with_toxic) / n_other) / np.sqrt(share * (1 / n_toxic + 1 / n_other))
    found = {}
    for i in np.flatnonzero(apart >= MIN_DEVIATION):
        start = starts[first[i]]
        found[b" " + words.data[start : start + lengths[first[i]]].tobytes()] = apart[i]
    kept: list[bytes] = []
    for piece in sorted(found, key=found.get, reverse=True):
        if not any(k.startswith(piece) or piece.startswith(k) for k in kept):
            longer = [p for p in found if p.startswith(piece) and found[p] >= 0.8 * found[piece]]
            kept.append(max(longer, key=len))
    return kept


def at_every_alignment(piece: bytes) -> bytes:
    """``piece`` three times, starting once at each remainder by three.

    zstandard looks up short matches at every third byte of a dictionary only, so
    a piece that stands there once is found or missed by chance.
    """
    return 3 * (piece if len(piece) % 3 else piece + b"\1")


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries and the calibration of their gains."""

    ordinary: bytes
    toxic: bytes
    scale: np.ndarray

    def __post_init__(self) -> None:
        self._compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def gains(self, windows: list[bytes]) -> np.ndarray:
        """Bytes that each window saves with the toxic dictionary."""
        if self._compressors is None:
            self._compressors = []
            for content in (self.ordinary, self.toxic):
                dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(level=LEVEL)
                self._compressors.append(
                    zstandard.ZstdCompressor(LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False).compress
                )
        ordinary, toxic = self._compressors
        return np.array([len(ordinary(window)) - len(toxic(window)) for window in windows], dtype=np.int64)

    def features(self, column: pa.Array) -> np.ndarray:
        """Mean, frequent and largest gains of each text's windows."""
        windows, first = windows_of(words_of(column))
        gains, count = self.gains(windows), np.diff(first)

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(float), first[:-1])

        shares = [np.maximum(gains, 0), gains, *(gains >= least for least in (1, 2, 3, 5))]
        return np.stack(
            [np.ones(len(count)), *(total(x) / (count + 2) for x in shares), np.maximum.reduceat(gains, first[:-1]) / 5, np.log(count) / 5],
            axis=1,
        )

    def score(self, column: pa.Array) -> np.ndarray:
        return logistic(self.features(column) @ self.scale)

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
        """Train both dictionaries, then calibrate; without any labels scores are low."""
        if not len(toxic):
            return cls(b"", b"", np.array([-3.0, *[0.0] * 8]))
        words = words_of(texts)
        windows, first = windows_of(words)
        other = [w for i in np.flatnonzero(~toxic) for w in windows[first[i] : first[i + 1]]]
        step = 1 + sum(map(len, other)) // ORDINARY_BYTES
        ordinary = b"".join(other[::step])[:ORDINARY_BYTES]
        pieces = b"".join(map(at_every_alignment, toxic_beginnings(words, toxic)[::-1]))[-TOXIC_BYTES:]
        # Bytes that no text holds keep the ordinary part at the same distance in both.
        filler = bytes(np.random.default_rng(50).integers(1, 9, len(pieces), dtype=np.uint8))
        model = cls(filler + ordinary, pieces + ordinary, np.zeros(9))
        model.scale = fit_logistic(model.features(texts), toxic.astype(float), weights, ridge=0.01)
        return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Fit on whole texts of about ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not).
    """
    rows = labelled_sample(docs, labels, per_label).where("text is not null").orderBy("doc_id").toArrow()
    return ToxicityModel.fit(
        rows.column("text").combine_chunks(), rows.column("label").to_numpy() == 1, rows.column("weight").to_numpy()
    )


def _score(model: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        scores = model.value.score(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each whole text from 0 (ordinary) to 1 (toxic).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id`` and ``score`` for each input row.  A null or wordless text
    is one empty window, which gains nothing.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_score, shared), "doc_id long, score double")
