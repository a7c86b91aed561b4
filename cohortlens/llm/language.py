"""Language identification with error-correcting output codes.

Each language has a codeword of signs.  One linear classifier for each bit
predicts that bit from byte n-gram frequencies, and a text gets the language
whose codeword loses least against the predicted margins.  With codewords far
apart, a few wrong bits do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.samples import labelled_sample
from cohortlens.llm.textarrays import LOWER, small_slices, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 11
#: Labelled documents of each language that the classifiers are fitted on.
DOCUMENTS_PER_LANGUAGE = 800
#: Below this score the best two languages are too close to call.
AMBIGUOUS_BELOW = 0.4


def ngram_frequencies(column: pa.Array) -> np.ndarray:
    """Square roots of hashed byte trigram frequencies, one row for each text."""
    data, offsets = text_bytes(column)
    data = LOWER[data].astype(np.uint32)
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, BUCKETS), dtype=np.float32)
    grams = data[:-2] | (data[1:-1] << 8) | (data[2:] << 16)
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - 11)
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(rows), lengths)[:-2]
    inside = owner == np.repeat(np.arange(rows), lengths)[2:]
    counts = np.bincount(owner[inside] * BUCKETS + buckets[inside], minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    return np.sqrt(counts / np.maximum(lengths - 2, 1)[:, None]).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of signs for each language, with rows far apart and no column of one sign.

    Up to five languages every possible split of them is a bit; beyond, the best
    of many random codes.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng, length, best = np.random.default_rng(40), 12 + 8 * int(np.ceil(np.log2(languages))), (-1, None)
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, length))
        apart = (length - code @ code.T) / 2 + length * np.eye(languages)
        if apart.min() > best[0] and (np.abs(code.sum(axis=0)) < languages).all():
            best = (apart.min(), code)
    return best[1]


@dataclass
class LanguageModel:
    """Bit classifiers and codewords; ``bit_weights`` tell how reliable each bit is."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: list[str], ridge: float = 1e-3) -> LanguageModel:
        """Fit each bit by ridge regression on the codewords' signs, languages weighted alike."""
        languages = sorted(set(labels))
        code = codewords(len(languages))
        own = np.searchsorted(languages, labels) if labels else np.zeros(0, dtype=int)
        signs = code[own]
        x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
        share = 1 / np.maximum(np.bincount(own, minlength=len(languages)), 1)[own] / max(len(languages), 1)
        weighted = x * share[:, None]
        weights = np.linalg.solve(weighted.T @ x + ridge * np.eye(x.shape[1]), weighted.T @ signs)
        right = share @ (np.sign(x @ weights) == signs)
        return cls(languages, code, weights.astype(np.float32), np.clip(right, 0.5, 1) - 0.45)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the best language and its share of the decoding weight (0 to 1)."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        loss = np.exp(-np.clip(margins[:, None, :] * self.code, -4, 4)) @ (self.bit_weights / self.bit_weights.sum())
        odds = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
        return loss.argmin(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def fit_language_model(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Whole texts are turned into features by the tasks; only features reach the driver.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            rows = ngram_frequencies(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows])], names=["label", "features"])

    rows = sample.mapInArrow(features, "label string, features binary").toArrow()
    data = np.frombuffer(b"".join(rows.column("features").to_pylist()), dtype=np.float16)
    return LanguageModel.fit(data.reshape(-1, BUCKETS).astype(np.float32), rows.column("label").to_pylist())


def _predict(model: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.value.languages, UNKNOWN], dtype=object)
    for batch in small_slices(batches):
        best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
        known = batch.column("has_letter").to_numpy(zero_copy_only=False)
        if known.any() and model.value.languages:
            at = np.flatnonzero(known)
            best[at], score[at] = model.value.predict(ngram_frequencies(batch.column("text").take(pa.array(at))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score)],
            names=["doc_id", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its whole text.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``lang_pred``, ``score`` (0
    to 1, how clearly the best codeword wins) and ``ambiguous`` (whether the
    score is below ``AMBIGUOUS_BELOW``).

    A text that is null or has no letter, and every text when the model knows no
    language, gets ``und`` and score 0.  Equal texts get equal predictions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    found = lettered.mapInArrow(partial(_predict, shared), "doc_id long, lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW)


def _keep(model: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array(model.value.languages, dtype=object)
    for batch in small_slices(batches):
        best, score = model.value.predict(ngram_frequencies(batch.column("text")))
        place = batch.schema.get_field_index("lang")
        lang = pc.coalesce(batch.column("lang"), pa.array(names[best], batch.schema.field(place).type))
        yield batch.set_column(place, batch.schema.field(place), lang).filter(pa.array(score >= AMBIGUOUS_BELOW))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language is unknown or ambiguous.

    Kept rows stay as they are, but a null ``lang`` is filled with the prediction.
    A text that is null or has no letter goes.  A model that knows no language
    cannot call a text ambiguous, so all others stay as they are.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return lettered.mapInArrow(partial(_keep, shared), docs.schema)
