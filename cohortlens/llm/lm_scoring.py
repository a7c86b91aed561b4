"""Log-probabilities of documents under a byte model learned from the corpus.

The model (``context_trees``) needs the counts of every byte in its context over
all training text, far more than one machine should hold.  So documents are dealt
into blocks; each block counts its own distinct n-grams and words once, the counts
meet by branch of the context tree, and each block gets back just the numbers for
its own n-grams and words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import context_trees
from cohortlens.llm.context_trees import DEPTH, Level
from cohortlens.llm.textarrays import Words, mix, small_slices, words_of
from cohortlens.session import cut_lineage

#: Text in one block, and parts that n-grams and words are dealt into by hash.
BLOCK_BYTES = 16 << 20
PARTS = 64

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end token among word hashes
_SPACE, _STOP = 32, 10


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers, first bytes of all numbers first, as most are alike there."""
    values = np.ascontiguousarray(values).ravel()
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, which are small numbers."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "u8"), dtype=np.uint64)


def text_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text in its context, and the number of bytes of each text.

    A text is written as its words with one space between them and a line feed
    at its end; line feeds also stand before its start.
    """
    count = np.diff(words.first)
    sizes = words.ends - words.starts + 1
    total = np.concatenate([[0], np.cumsum(sizes)])
    lengths = np.diff(total[words.first]) + (count == 0)
    begins = np.cumsum(lengths + DEPTH) - lengths
    data = np.full(int((lengths + DEPTH).sum()), _STOP, dtype=np.uint64)
    owner = np.repeat(np.arange(len(count)), count)
    word_at = begins[owner] + total[:-1] - total[words.first[:-1]][owner]
    inside = np.arange(total[-1]) - np.repeat(total[:-1], sizes)
    target = np.repeat(word_at, sizes) + inside
    source = np.minimum(np.repeat(words.starts, sizes) + inside, max(len(words.data) - 1, 0))
    last = inside == np.repeat(sizes - 1, sizes)
    data[target] = np.where(last, _SPACE, words.data[source]) if len(target) else 0
    data[begins + lengths - 1] = _STOP
    grams = data.copy()
    for back in range(1, DEPTH + 1):
        grams[DEPTH:] |= data[DEPTH - back : -back] << np.uint64(8 * (DEPTH + 1 - back))
    real = np.ones(len(data), dtype=bool)
    for back in range(1, DEPTH + 1):
        real[begins - back] = False
    return grams[real], lengths


def _parts(keys: np.ndarray, grams: bool) -> np.ndarray:
    """The part of each key; all n-grams of one branch of the tree share a part."""
    if grams:
        keys = mix(keys >> np.uint64(8 * (DEPTH + 1 - context_trees.BRANCH_DEPTH)))
    return (keys >> np.uint64(40)) % np.uint64(PARTS)


def _counted(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge lists of distinct keys with counts."""
    keys, inverse = np.unique(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in found)]), return_inverse=True)
    return keys, np.bincount(inverse, weights=np.concatenate([np.zeros(0), *(n for _, n in found)]), minlength=len(keys))


def _count(values: np.ndarray, learn: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    keys, counts = np.unique(values[learn], return_counts=True)
    other = np.unique(values[~learn])
    return [(keys, counts), (other, np.zeros(len(other)))]


def _word_tokens(words: Words) -> np.ndarray:
    """Hashes of all tokens: the words of each text and then its end."""
    return np.insert(words.hashes, words.first[1:], END)


def _gather(table: pa.Table) -> pa.Table:
    """Distinct n-grams and words of a block with their training counts, by part."""
    grams, tokens = [], []
    for batch in small_slices(table.to_batches()):
        words = words_of(batch.column("text"))
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        values, lengths = text_grams(words)
        grams += _count(values, np.repeat(learn, lengths))
        tokens += _count(_word_tokens(words), np.repeat(learn, np.diff(words.first) + 1))
    columns: dict[str, list] = {"part": list(range(PARTS))}
    for name, found in (("gram", grams), ("word", tokens)):
        keys, counts = _counted(found)
        part = _parts(keys, name == "gram")
        columns[f"{name}s"] = [_pack_keys(keys[part == p]) for p in range(PARTS)]
        columns[f"{name}_counts"] = [_pack(counts[part == p].astype(np.uint32)) for p in range(PARTS)]
    return pa.table({"block": pa.array([table.column("block")[0].as_py()] * PARTS, pa.int32()), **columns})


def _merged(table: pa.Table, name: str) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    keys = [_unpack_keys(x) for x in table.column(f"{name}s").to_pylist()]
    counts = [_unpack(x, "u4") for x in table.column(f"{name}_counts").to_pylist()]
    return keys, *_counted(list(zip(keys, counts, strict=True)))


def _roots(table: pa.Table) -> pa.Table:
    """Roots of a part's branches, and its training tokens and distinct words."""
    _, grams, counts = _merged(table, "gram")
    root = context_trees.branch_levels(grams, counts)[-1]
    words = _merged(table, "word")[2]
    return pa.table(
        {
            "keys": [_pack(root.keys)], "counts": [_pack(root.counts)], "deeper": [_pack(root.deeper)],
            "tokens": [int(words.sum())], "words": [int((words > 0).sum())],
        }
    )


def _answer(top: Broadcast, table: pa.Table) -> pa.Table:
    """Give each block the log-probabilities of its n-grams and the counts of its words."""
    asked, grams, counts = _merged(table, "gram")
    chances = context_trees.log10_chances(grams, context_trees.branch_levels(grams, counts), top.value)
    asked_words, words, word_counts = _merged(table, "word")
    return pa.table(
        {
            "block": table.column("block"), "part": table.column("part"),
            "chances": [_pack(chances[np.searchsorted(grams, keys)].astype(np.float32)) for keys in asked],
            "found": [_pack(word_counts[np.searchsorted(words, keys)]) for keys in asked_words],
            "grams": table.column("grams"), "words": table.column("words"),
        }
    )


def _look_up(answers: pa.Table, keys: str, values: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    known = np.concatenate([_unpack_keys(x) for x in answers.column(keys).to_pylist()])
    found = np.concatenate([_unpack(x, kind) for x in answers.column(values).to_pylist()])
    order = np.argsort(known)
    return known[order], found[order]


def _score(tokens: int, distinct: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    grams, chances = _look_up(answers, "grams", "chances", "f4")
    words_known, word_counts = _look_up(answers, "words", "found", "f8")
    batches = []
    for batch in small_slices(table.to_batches()):
        words = words_of(batch.column("text"))
        values, lengths = text_grams(words)
        some, inverse = np.unique(values, return_inverse=True)
        score = np.add.reduceat(chances[np.searchsorted(grams, some)].astype(np.float64)[inverse], np.cumsum(lengths) - lengths)
        count = np.diff(words.first) + 1
        seen = word_counts[np.searchsorted(words_known, _word_tokens(words))]
        starts = np.cumsum(count) - count
        base = np.add.reduceat(np.log10((seen + 1) / (tokens + distinct + 1)), starts)
        batches.append(
            pa.table(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()), "n_tokens": count,
                    "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                    "base_score": base, "score": score, "bits_per_byte": -score * np.log2(10) / lengths,
                }
            )
        )
    return pa.concat_tables(batches)


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score each whole text by context-tree weighting and by word frequencies.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``learn`` says which rows are
    training text.  Letters A-Z count as lower case and white space between words
    as one space.  Returns one row for each input row:

    * ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in training text);
    * ``train_tokens``: all training tokens;
    * ``base_score``: log10 probability by word frequencies with one added to each count;
    * ``score``: log10 probability by the byte model;
    * ``bits_per_byte``: the byte model's code length.

    A null text is empty: it has its end alone.  Without training text every
    choice of a bit is even.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(1 + size // BLOCK_BYTES)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), blocks).cast("int"))
    gathered = cut_lineage(
        texts.groupBy("block").applyInArrow(
            _gather, "block int, part long, grams binary, gram_counts binary, words binary, word_counts binary"
        )
    )
    by_part = gathered.groupBy("part")
    roots = by_part.applyInArrow(_roots, "keys binary, counts binary, deeper binary, tokens long, words long").toArrow()
    levels = [
        Level(_unpack(row["keys"], "u8"), _unpack(row["counts"], "f8").reshape(2, -1), _unpack(row["deeper"], "f8"))
        for row in roots.select(["keys", "counts", "deeper"]).to_pylist()
    ]
    top = docs.sparkSession.sparkContext.broadcast(context_trees.top_levels(levels))
    tokens, distinct = (sum(roots.column(name).to_pylist()) for name in ("tokens", "words"))
    answers = by_part.applyInArrow(
        lambda table: _answer(top, table), "block int, part long, chances binary, found binary, grams binary, words binary"
    )
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda table, found: _score(tokens, distinct, table, found),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
