"""The conversation trie against a plain one.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cohortlens.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a int"


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            if node:
                saved[node[:depth]] += (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, convs in members.items()
    }


def made_conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    made = {}
    for conv_id in range(-3, 180):
        if made and rng.random() < 0.7:
            made[conv_id] = list(made[rng.choice(list(made))])[: rng.randint(0, 12)]
        else:
            made[conv_id] = []
        made[conv_id] += [(rng.choice(["user", ""]), rng.choice(["hi", "tell me more ", "", "a b\tc"])) for _ in range(rng.choice([0, 0, 1, 3, 40]))]
    return made


@pytest.mark.parametrize("counters", [1 << 4, 1 << 24])
def test_equals_a_plain_trie(spark, monkeypatch, counters):
    """Also with a sketch so small that it proves next to nothing."""
    monkeypatch.setattr(conversation_trie, "MOST_COUNTERS", counters)
    monkeypatch.setattr(conversation_trie, "_RUN", 16)
    made = made_conversations(counters)
    rows = [(conv_id, place or None, role or None, text or None, "x", 1) for conv_id, turns in made.items() for place, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
    found = [tuple(row) for row in conversation_trie.conversation_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(made)


def test_no_conversations(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_are_turns(spark):
    rows = [(1, 1, "user", "hello there", "", 0)] * 3 + [(2, 1, "user", "hello there", "", 0)]
    found = {tuple(row) for row in conversation_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    turn = ("user", "hello there")
    assert found == plain_trie({1: [turn] * 3, 2: [turn]})


def test_texts_are_read_once(spark):
    """Hashing texts and counting their words takes most of the time; sorting must not repeat it."""
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = ["", " ", None, "one", " two\x0bwords\t", "é\u00a0ü \u2003 x", "a\x1cb\r\n\r\nc"]
    turns = spark.createDataFrame([(i, 0, "user", text) for i, text in enumerate(texts)], "conv_id long, turn int, role string, text string")
    paths = conversation_trie._paths(turns.mapInArrow(watched, turns.schema)).collect()
    assert {row["conv_id"]: row["words"] for row in paths} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(texts)}
    assert read.value == len(texts)
