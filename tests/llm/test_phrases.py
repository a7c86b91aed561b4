"""Phrases against a plain count over made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import phrases
from cohortlens.llm.count_automata import count_sequences

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def plain_phrases(rows: list[tuple], longest: int, least: int, percent: int, best: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    found = []
    for (lang, *words), a in candidates.items():
        score, k, left, right = min(
            (10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k, counts[(lang, *words[:k])], counts[(lang, *words[k:])])
            for k in range(1, len(words))
        )
        inside = any(
            key[0] == lang and len(key) - 1 > len(words) and 100 * b >= percent * a and any(list(key[i : i + len(words)]) == words for i in range(1, len(key)))
            for key, b in candidates.items()
        )
        if not inside:
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result = []
    for lang in totals:
        ranked = sorted(row for row in found if row[0] == lang)[:best]
        result += [(lang, i, text.decode(), -a, left, right, totals[lang], -score) for i, (_, score, a, text, left, right) in enumerate(ranked, 1)]
    return sorted(result)


def made_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["The", "the", "of", "ka", "LO", "é", "É", "Ωx", "mi-tu", "\x0b", "x"] + [f"w{i}" for i in range(12)]
    fixed = ["new york city hall", "New York City", "a b", "a b c d", "the the the"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(fixed if rng.random() < 0.2 else words) + rng.choice(["", "", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(0, 60)))
        rows.append((i, rng.choice([text, text, text, text, None if i % 7 == 0 else text, ""]), rng.choice(["en", "en", "en", "de", None, "und", "t\tb", ""]), i, "x"))
    return rows + rows[:20]


@pytest.mark.parametrize(("longest", "best", "small"), [(3, 2000, False), (3, 7, True), (4, 50, True)])
def test_equals_a_plain_count(spark, monkeypatch, longest, best, small):
    """Also with many ranges, automata and unions."""
    if small:
        monkeypatch.setattr(phrases, "RANGE_BYTES", 4000)
        monkeypatch.setattr(phrases, "COMMON_SHARE", 0.02)
    rows = made_rows(longest + best)
    found = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), longest, 5, 50, best).collect()
    assert sorted(tuple(row) for row in found) == plain_phrases(rows, longest, 5, 50, best)


def test_uniting_in_steps_changes_nothing():
    rows = [(i, text, lang) for i, text, lang, *_ in made_rows(3)]
    batch = pa.RecordBatch.from_pylist([{"text": text, "lang": lang} for _, text, lang in rows])
    parts = [part for start in range(0, 320, 40) for part in phrases._count(3, 4, [batch.slice(start, 40)])]
    parts.sort(key=lambda part: part.column("range")[0].as_py())
    whole = sorted(phrases._count(3, 4, [batch]), key=lambda part: part.column("range")[0].as_py())

    def counts(batches):
        return [one.as_py() for batch in phrases._words(phrases._unite(1, batches)) for one in batch.to_struct_array()]

    assert counts(parts) == counts(whole)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counting_takes_few_bytes_a_word():
    """Tasks count side by side in one executor, so what counting takes for each word is bounded."""
    words = 400_000
    hashes = np.random.default_rng(1).zipf(1.3, words).astype(np.uint64)
    left = np.minimum(np.arange(words, 0, -1), 3).astype(np.uint8)
    tracemalloc.start()
    try:
        counted = count_sequences(hashes, left, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [int(weights.sum()) for weights in counted.weights] == [words, words - 1, words - 2]
    assert peak < 75 * words
