"""Phrases whose words occur together more often than apart, for each language.

Each task counts runs of words in its texts as automata, cut by ranges of their
first words.  The automata of a range are united and their counts added up.  A
phrase is then scored by how often its parts occur, which are looked up in the
automata of their own ranges.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.count_automata import CountAutomaton, count_sequences, prefix_ranges, unite
from cohortlens.llm.textarrays import mix, separators, small_slices, words_of
from cohortlens.session import cut_lineage

#: Pieces of text end at these marks and line breaks; words end there and at spaces and tabs.
_ENDS = separators((0x0A, 0x0D), *((ord(mark), ord(mark)) for mark in ".,;:!?"))
_BREAKS = _ENDS | separators((0x20, 0x20), (0x09, 0x09))

#: Bytes of text that a task counts before it passes its automata on, and bytes of text for each prefix range.
COUNTED_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
#: Sequences that wait for being united with others of their range.
WAITING = 1_000_000
#: The counts of words with a larger share of all words go to every task; fewer than 10,000 words have one.
COMMON_SHARE = 1e-4

#: Automata travel in pieces of this many bytes, so that a batch of rows stays small.
PIECE_BYTES = 1 << 12

_AUTOMATA = "range int, automaton binary"
_QUESTION = pa.schema([
    ("range", pa.int32()), ("place", pa.int32()), ("phrase", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("path", pa.list_(pa.int64())), ("n", pa.int64()), ("word", pa.string()), ("automaton", pa.binary()),
])
_QUESTIONS = "range int, place int, phrase array<long>, counts array<long>, path array<long>, n long, word string, automaton binary"


class _Shard:
    """The words of some texts, hashed together with their languages."""

    def __init__(self, longest: int) -> None:
        self.longest = longest
        self.hashes, self.left, self.known, self.names = [], [], [], []
        self.totals: Counter[str] = Counter()
        self.bytes = 0

    def add(self, batch: pa.RecordBatch) -> None:
        words = words_of(batch.column("text"), _BREAKS)
        langs = batch.column("lang").fill_null("und").dictionary_encode()
        salts = _language_hashes(langs.dictionary.to_pylist())
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        lang = langs.indices.to_numpy()[text]
        hashes = mix(words.hashes + salts[lang])
        distinct, first = np.unique(hashes, return_index=True)
        texts = _stretches(words.data, words.starts[first], words.ends[first])
        self.names.append(pc.binary_join_element_wise(langs.dictionary.take(pa.array(lang[first])), texts, "\t"))
        self.known.append(distinct)
        self.totals.update(dict(zip(langs.dictionary.to_pylist(), np.bincount(lang, minlength=len(salts)).tolist(), strict=True)))
        piece = np.concatenate([[0], np.cumsum(_ENDS[words.data])])[words.starts] + text
        ends = np.flatnonzero(np.diff(piece, append=-1))
        self.hashes.append(hashes)
        left = ends[np.searchsorted(ends, np.arange(len(text)))] - np.arange(len(text)) + 1
        self.left.append(np.minimum(left, self.longest).astype(np.min_scalar_type(self.longest)))
        self.bytes += len(words.data)

    def _take(self, name: str) -> np.ndarray:
        """All of a list of arrays as one; the shard itself keeps none, so that a task holds its words once."""
        parts = getattr(self, name)
        setattr(self, name, [])
        return np.concatenate(parts)

    def automata(self, ranges: int) -> Iterator[pa.RecordBatch]:
        """Counts of all runs of words by range; a language's number of words is that of an empty word.

        This uses the shard up.
        """
        longest = self.longest
        counted = count_sequences(self._take("hashes"), self._take("left"), longest)
        first = np.unique(self._take("known"), return_index=True)[1]
        counted.texts = pa.chunked_array(self.names, pa.string()).combine_chunks().take(pa.array(first))
        self.names = []
        langs, totals = list(self.totals), np.array(list(self.totals.values()))
        none = [np.zeros(0, dtype=np.int64)] * (longest - 1), [np.zeros(0, dtype=np.uint64)] * (longest - 1)
        total = CountAutomaton(mix(_language_hashes(langs)), pa.array([f"{lang}\t" for lang in langs]), [totals, *none[0]], none[1])
        for part, automaton in [*counted.split(ranges), *total.split(ranges)]:
            data = automaton.dumps()
            pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            one = uuid.uuid4().int >> 65
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(pieces), pa.int32()), pa.array([one] * len(pieces)), pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())],
                names=["range", "shard", "piece", "automaton"],
            )


def _language_hashes(langs: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs], dtype=np.uint64)


def _stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of bytes as an array of texts."""
    sizes = ends - starts
    edges = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[places])])


def _count(longest: int, ranges: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard(longest)
    for batch in small_slices(batches):
        shard.add(batch)
        if shard.bytes >= COUNTED_BYTES:
            yield from shard.automata(ranges)
            shard = _Shard(longest)
    if shard.hashes:
        yield from shard.automata(ranges)


def _assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, CountAutomaton]]:
    """Automata from their pieces, which come in order."""
    part, shard, data = None, None, bytearray()
    for batch in batches:
        for new_part, new_shard, piece in zip(*(batch.column(name).to_pylist() for name in ("range", "shard", "automaton")), strict=True):
            if new_shard != shard or new_part != part:
                if data:
                    yield part, CountAutomaton.loads(data)
                part, shard, data = new_part, new_shard, bytearray()
            data += piece
        del batch
        pa.default_memory_pool().release_unused()
    if data:
        yield part, CountAutomaton.loads(data)


def _unite(least: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the automata of each range, which come one after the other, and keep frequent sequences."""
    current, waiting = None, []

    def done() -> pa.RecordBatch:
        automaton = unite(waiting).at_least(least)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([automaton.dumps()])], names=["range", "automaton"])

    for part, automaton in _assemble(batches):
        if part != current:
            if waiting:
                yield done()
            current, waiting = part, []
        waiting.append(automaton)
        if sum(map(len, waiting[1:])) > max(WAITING, len(waiting[0])):
            waiting = [unite(waiting)]
    if waiting:
        yield done()


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words with their counts; an empty word stands for its whole language."""
    for batch in batches:
        for automaton in map(CountAutomaton.loads, (one.as_buffer() for one in batch.column("automaton"))):
            columns = [pa.array(automaton.words.view(np.int64)), pa.array(automaton.weights[0]), automaton.texts]
            yield pa.RecordBatch.from_arrays(columns, names=["hash", "n", "word"])


def _rows(values: np.ndarray) -> pa.Array:
    """A table of whole numbers as one list for each row."""
    edges = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.ascontiguousarray(values).view(np.int64).reshape(-1)))


def _ask(longest: int, ranges: int, common: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass each automaton on, with questions for the counts of its phrases' parts, addressed to the parts' ranges.

    Question i below the phrase's length is for word i, later ones for what follows the first words.
    """
    hashes, counts, names = common.value

    def question(**columns: pa.Array) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in _QUESTION], schema=_QUESTION)

    for batch in batches:
        for part, data in zip(batch.column("range"), batch.column("automaton"), strict=True):
            yield question(range=pa.array([part.as_py()], pa.int32()), place=pa.array([-1], pa.int32()), automaton=pa.array([data.as_py()]))
            automaton = CountAutomaton.loads(data.as_buffer())
            for length in range(2, longest + 1):
                phrases, found = automaton.sequences(length)
                for at in range(0, len(phrases), 10_000):
                    phrase, known = phrases[at : at + 10_000], _rows(found[at : at + 10_000, 1:])
                    for place in range(2 * length - 2):
                        path = phrase[:, place : place + 1] if place < length else phrase[:, place - length + 1 :]
                        alone = path.shape[1] == 1
                        spot = np.searchsorted(hashes, path[:, 0]) % max(len(hashes), 1)
                        answered = hashes[spot] == path[:, 0] if alone and len(hashes) else np.zeros(len(path), dtype=bool)
                        to = np.where(answered, part.as_py(), prefix_ranges(path[:, 0], None if alone else path[:, 1], ranges))
                        answers = {}
                        if answered.any():
                            answers = {"n": pa.array(counts[spot], mask=~answered), "word": names.take(pa.array(spot, mask=~answered))}
                        yield question(
                            range=pa.array(to, pa.int32()), place=pa.array(np.full(len(path), place), pa.int32()), phrase=_rows(phrase),
                            counts=known, path=_rows(path), **answers,
                        )


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the questions to each range in its automaton, which comes first."""
    automaton = None
    for batch in batches:
        ranges = batch.column("range").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            rows = batch.slice(start, stop - start)
            if rows.num_rows and rows.column("automaton")[0].is_valid:
                automaton = CountAutomaton.loads(rows.column("automaton")[0].as_buffer())
                rows = rows.slice(1)
            if not rows.num_rows:
                continue
            paths = rows.column("path")
            sizes = paths.value_lengths().to_numpy()
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            words = paths.flatten().to_numpy().view(np.uint64)
            counts = rows.column("n").fill_null(0).to_numpy().copy()
            open_rows = rows.column("n").is_null().to_numpy(zero_copy_only=False)
            names = rows.column("word")
            for size in np.unique(sizes[open_rows]):
                at = np.flatnonzero(open_rows & (sizes == size))
                ends = automaton.find(words[first[at]], [words[first[at] + i] for i in range(1, size)])
                counts[at] = automaton.weights[size - 1][ends]
                if size == 1:
                    spots = np.full(len(counts), -1)
                    spots[at] = ends
                    names = pc.coalesce(names, automaton.texts.take(pa.array(np.maximum(spots, 0), mask=spots < 0)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("phrase"), rows.column("counts"), rows.column("place"), pa.array(counts), names], names=["phrase", "counts", "place", "n", "word"]
            )


def _weakest_cut(length: Column) -> Column:
    """Score, place and parts of the cut that speaks least for the phrase."""
    lefts = F.concat(F.array(F.col("parts")[0]["n"]), F.slice("counts", 1, length - 2))
    rights = F.concat(F.transform(F.slice("parts", length + 1, length - 2), lambda part: part["n"]), F.array(F.element_at("parts", length)["n"]))
    # Counts have up to 15 digits, so products fit into the 38 digits of a decimal.
    a = F.element_at("counts", -1).cast("decimal(15,0)")

    def cut(left: Column, place: Column) -> Column:
        right = F.get(rights, place)
        whole = F.call_function("div", a * a * F.lit(1_000_000), left.cast("decimal(15,0)") * right.cast("decimal(15,0)"))
        return F.struct(whole.alias("score"), place.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(lefts, cut))


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, contained_percent: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, of 2 to ``longest`` words.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  Null texts are
    empty, and a null language is ``und``.  Letters A-Z count as small ones.  Phrases lie
    within a piece of text, between two marks of ``. , ; : ! ?`` or line breaks.

    A phrase occurring ``a`` times, ``least`` or more, is cut after its first words into parts
    that occur ``l`` and ``r`` times.  Its score is 1,000,000 a a / (l r), rounded down, at the
    cut where that is smallest, the first of equals.  Phrases that lie in a longer one
    with ``contained_percent`` or more of their occurrences are left out.  Rows that repeat
    count each time.

    Returns ``lang``, ``rank`` (from 1, by score, then ``a``, then the phrase's bytes), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    spark = docs.sparkSession
    docs = docs.select("lang", "text")
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    counted = docs.mapInArrow(partial(_count, longest, ranges), "range int, shard long, piece int, automaton binary")
    automata = cut_lineage(counted.repartition("range").sortWithinPartitions("range", "shard", "piece").mapInArrow(partial(_unite, least), _AUTOMATA))

    words = automata.mapInArrow(_words, "hash long, n long, word string").where("word is not null")
    totals = words.where(F.col("word").endswith("\t")).select(F.expr("left(word, length(word) - 1)").alias("lang"), F.col("n").alias("all_words"))
    most = COMMON_SHARE * (totals.agg(F.sum("all_words")).first()[0] or 0)
    found = words.where((F.col("n") > most) & ~F.col("word").endswith("\t")).collect()
    found = sorted((row["hash"] % (1 << 64), row["n"], row["word"]) for row in found)
    common = spark.sparkContext.broadcast((
        np.array([row[0] for row in found], dtype=np.uint64), np.array([row[1] for row in found], dtype=np.int64), pa.array([row[2] for row in found], pa.string())
    ))

    questions = automata.mapInArrow(partial(_ask, longest, ranges, common), _QUESTIONS)
    answers = questions.repartition("range").sortWithinPartitions("range", "place").mapInArrow(
        _answer, "phrase array<long>, counts array<long>, place int, n long, word string")
    phrases = answers.groupBy("phrase", "counts").agg(F.sort_array(F.collect_list(F.struct("place", "n", "word"))).alias("parts"))
    length = F.size("phrase")
    names = F.transform(F.slice("parts", 1, length), lambda part: F.substring_index(part["word"], "\t", -1))
    scored = cut_lineage(phrases.select(
        "phrase", F.regexp_extract(F.col("parts")[0]["word"], r"(?s)^(.*)\t", 1).alias("lang"), F.array_join(names, " ").alias("words"),
        F.element_at("counts", -1).alias("a"), _weakest_cut(length).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda size: F.transform(
        F.sequence(F.lit(1), length - size + 1), lambda start: F.slice("phrase", start, size))))
    longer = scored.where(length > 2).select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, "phrase", "left").where(100 * F.coalesce("longer", F.lit(0)) < contained_percent * F.col("a"))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("words")]
    # The best of each language are among the best of its shares, so no task sorts a whole language.
    share = F.pmod(F.xxhash64("words"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    first = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), F.col("words").alias("phrase"), "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")
