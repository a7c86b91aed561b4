"""Whole-table jobs against plain Python over the smallest tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from cohortlens.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokens_equal_the_library(spark, sf_small, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    found = {row[0]: tuple(row)[1:] for row in jobs.token_digests(spark, sf_small).collect()}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[doc_id] == (len(ids), hashlib.sha256(packed).hexdigest(), sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_near_duplicates_equal_all_pairs(spark, sf_small, texts):
    sets = {}
    for doc_id, text in texts.items():
        found = words(text)
        size = min(5, len(found))
        sets[doc_id] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    group = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    rows = jobs.near_duplicate_groups(spark, sf_small).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(row) for row in rows} == {(i, len(sets[i]), group[i], group[i] == i) for i in ids}


def test_shards_hold_every_document_once(spark, sf_small, texts):
    rows = jobs.document_shards(spark, sf_small).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 8)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_word_baseline_of_language_model_scores(spark, sf_small, texts):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(token for i, text in texts.items() if not held_out[i] for token in [*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in jobs.lm_scores(spark, sf_small).collect():
        tokens = [*words(texts[row["doc_id"]]), None]
        want = (held_out[row["doc_id"]], len(tokens), sum(t in counts for t in tokens), total)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == want
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)


def test_contamination_equals_a_plain_search(spark, sf_small, texts):
    def plain(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows = defaultdict(set)
    for item in spark.read.parquet(os.path.join(sf_small, "benchmark.parquet")).collect():
        found = plain(item["text"])
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(str(item["item_id"]))
    sizes = {len(window) for window in windows}
    want = set()
    for doc_id, text in texts.items():
        found, hit, items = plain(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if matched := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= matched
        want.add((doc_id, len(found), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert {tuple(row) for row in jobs.contamination_report(spark, sf_small).collect()} == want
