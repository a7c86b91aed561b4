"""Token ids equal those of the tokenizers library, however a text is cut."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, decoders

from cohortlens.llm import tokenization
from cohortlens.llm.jobs import TOKENIZER

#: Made-up snippets that are easily encoded wrongly when cut.
SNIPPETS = ["it's", "!'s", "''''re", " ", "\n\n", "   ", "é", "̣́", "İstanbul", "ΟΔΟΣ", "😀👍🏽", "漢字かな", "한국어", "한",
            "<|endoftext|>", "<|endof", "text|>", "aaaaaaaa", "abababab", "12345", "...", "http://x.org/a?b=c", "Straße", " ", "the", "ing", "tion", "ﬁ", "\x00", "q" * 70]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def encoder(file):
    with open(file, encoding="utf-8") as opened:
        return tokenization.SpanEncoder(tokenization.plain_tokenizer(opened.read()))


def made_text(rng: random.Random, pieces: int, spaced: float) -> str:
    return "".join(rng.choice(SNIPPETS) + (" " if rng.random() < spaced else "") for _ in range(pieces))


@pytest.mark.parametrize("spaced", [0.0, 0.1, 0.7])
def test_joined_parts_equal_the_whole_text(encoder, spaced, monkeypatch):
    monkeypatch.setattr(tokenization, "PART_CHARS", 90)
    rng = random.Random(7)
    for _ in range(250):
        text = made_text(rng, rng.randint(30, 400), spaced)
        parts = tokenization.halve(text)
        assert "".join(parts) == text
        joined = tokenization.join_parts(encoder, [part.encode() for part in parts], [encoder.encode_text(part) for part in parts])
        assert joined["id"].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_of_all_lengths_round_trip(spark, file, encoder):
    rng = random.Random(8)
    texts = [None, "", " ", "word", made_text(rng, 9000, 0.3), "ab" * 20000, "́" * 17000, "lorem ipsum, " * 3000, "<|startoftext|>x"]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(4, texts[4], 1), (3, "word", 1)]  # rows that repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")  # a column with a clashing name
    found = tokenization.decode_ids(tokenization.encode_texts(docs, file), file).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(row[0] for row in rows)
    for row in found:
        ids = encoder.tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == encoder.tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("at_once", [1, 7, 4096])
def test_words_learned_together_have_the_tokens_of_whole_texts(file, encoder, at_once, monkeypatch):
    monkeypatch.setattr(tokenization, "WORDS_AT_ONCE", at_once)
    learner, rng = tokenization.SpanEncoder(encoder.tokenizer), random.Random(9)
    for _ in range(20):
        texts = [made_text(rng, rng.randint(0, 60), 0.4) for _ in range(30)] + [None, "", " "]
        tokens, edges = learner.encode(pa.array(texts))
        for text, start, stop in zip(texts, edges[:-1], edges[1:], strict=True):
            assert tokens[start:stop].tolist() == encoder.encode_text(text or "").tolist()


def test_new_words_share_calls_of_the_tokenizer(encoder):
    class Counting:
        calls = 0

        def encode(self, text, **options):
            self.calls += 1
            return encoder.tokenizer.encode(text, **options)

    counting = Counting()
    learner = tokenization.SpanEncoder(counting)
    for _ in range(2):  # known words are not encoded again
        learner.encode(pa.array([" ".join(f"w{i}" for i in range(tokenization.WORDS_AT_ONCE + 1))]))
        assert counting.calls == 2


def test_an_empty_table_gives_no_rows(spark, file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenization.decode_ids(tokenization.encode_texts(docs, file), file).count() == 0


@pytest.mark.parametrize("decoder", [None, decoders.BPEDecoder()])
def test_decoded_texts_are_those_of_the_library(spark, file, decoder, tmp_path):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.decoder = decoder
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    past_end = tokenizer.get_vocab_size() + 5
    rows = [[320, 49407, 5], [], None, [past_end, 320, 2**32 - 1, 7], [past_end], [49406]]
    batch = pa.record_batch([pa.array(range(6)), pa.array([None if row is None else np.array(row, "<u4").tobytes() for row in rows], pa.binary())], names=["doc_id", "ids"])
    shared = spark.sparkContext.broadcast((tmp_path / "tokenizer.json").read_text(encoding="utf-8"))
    found = pa.Table.from_batches(tokenization._decode(shared, [batch.slice(0, 1), batch.slice(1)]))
    assert found["decoded"].to_pylist() == [tokenizer.decode(row or [], skip_special_tokens=False) for row in rows]


def test_tokens_without_a_decoder_are_joined_in_columns(spark, file, monkeypatch):
    class Undecoding:
        decoder = None

    with open(file, encoding="utf-8") as opened:
        shared = spark.sparkContext.broadcast(opened.read())
    strings = tokenization._token_strings(shared.value)
    monkeypatch.setattr(tokenization, "plain_tokenizer", lambda _: Undecoding())  # has no call for single texts
    batch = pa.record_batch([pa.array([1]), pa.array([np.array([320, 7], "<u4").tobytes()])], names=["doc_id", "ids"])
    assert next(tokenization._decode(shared, [batch]))["decoded"].to_pylist() == [f"{strings[320]} {strings[7]}"]
