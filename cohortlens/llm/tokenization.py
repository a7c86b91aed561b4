"""Encoding texts to token ids and back, long texts in parallel.

A long text is halved until its parts are short, the parts are encoded by
different tasks, and neighbours are joined again.  A cut may fall into a word, so
around each join a window is encoded anew and grows until its first token is the
left part's and its last one is the right part's.  Byte-pair merging depends on
neighbouring tokens alone: if every pair of neighbours is as the tokenizer would
leave it, so is the whole text.
"""

from __future__ import annotations

import os
import pickle
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.textarrays import WHITE_SPACE, from_planes, separators, small_slices, text_bytes, to_planes, words_of

#: Longer texts (in characters) are encoded in parts.
PART_CHARS = 1 << 14
#: Distinct words whose tokens a Python worker remembers at a time.
REMEMBERED_WORDS = 1_000_000
#: New words that are encoded in one call.
WORDS_AT_ONCE = 4096
#: First reach of a window to either side of a join, in bytes; longer than any added token.
REACH = 64

#: No token spans a letter and a mark after it: "word" and "word," then share their tokens.
_LETTERS = separators((0x41, 0x5A), (0x61, 0x7A))
_MARKS = separators((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x3B), (0x3F, 0x3F))

#: Token id and the bytes of the text that it covers.
TOKEN = np.dtype([("id", np.uint32), ("start", np.int32), ("end", np.int32)])


def _byte_places(text: str) -> np.ndarray:
    """Where each character of ``text`` begins in UTF-8, and where the text ends."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])


class SpanEncoder:
    """Tokens of texts with the bytes they cover, encoding each distinct word once.

    Fits tokenizers that never join characters across white space, nor a letter
    with a punctuation mark after it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # hashes of words, sorted
        self.places = np.zeros((2, 0), dtype=np.int64)  # where each word's tokens start and end
        self.tokens = np.zeros(0, dtype=TOKEN)

    def encode_text(self, text: str) -> np.ndarray:
        """Tokens of one text, as the tokenizer gives them."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        tokens = np.zeros(len(encoded.ids), dtype=TOKEN)
        tokens["id"] = encoded.ids
        spans = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(tokens))
        if not text.isascii():
            spans = _byte_places(text)[spans]
        tokens["start"], tokens["end"] = spans[::2], spans[1::2]
        return tokens

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, thousands at a time as one text with a space after each."""
        found, sizes = [self.tokens], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            starts = np.cumsum([0] + [len(word) + 1 for word in some])
            tokens = self.encode_text(b" ".join(some).decode())
            sizes.append(np.diff(np.searchsorted(tokens["start"], starts)))
            shift = np.repeat(starts[:-1], sizes[-1])
            tokens["start"] -= shift
            tokens["end"] -= shift
            found.append(tokens)
        sizes = np.concatenate(sizes)
        ends = len(self.tokens) + np.cumsum(sizes)
        self.tokens = np.concatenate(found)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.places = np.insert(self.places, at, [ends - sizes, ends], axis=1)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where each text's tokens begin and end."""
        offsets = text_bytes(column)[1]
        words = words_of(column, WHITE_SPACE, lower=False, cut=(_LETTERS, _MARKS))
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            self._learn(distinct[new], [words.text(i) for i in first[new]])
        starts, ends = self.places[:, np.searchsorted(self.known, distinct)]
        sizes = (ends - starts)[inverse]
        total = np.concatenate([[0], np.cumsum(sizes)])
        tokens = self.tokens[np.repeat(starts[inverse] - total[:-1], sizes) + np.arange(total[-1])]
        text_start = np.repeat(offsets[:-1], np.diff(words.first))
        shift = np.repeat(words.starts - text_start, sizes)
        tokens["start"] += shift
        tokens["end"] += shift
        return tokens, total[words.first]


def _clean(text: bytes, tokens: np.ndarray, place: int) -> bool:
    """Whether no character before token ``place`` can change it or share its bytes."""
    start = tokens["start"][place]
    if place and tokens["end"][place - 1] > start:
        return False
    char = text[start : start + 4].decode(errors="ignore")[:1]
    return joins_nothing(char)


def joins_nothing(char: str) -> bool:
    """Whether a character never composes with one before it (accents and Korean vowels do)."""
    return bool(char) and unicodedata.category(char)[0] != "M" and not "ᅠ" <= char <= "ᇿ"


def _meeting(text: bytes, window: np.ndarray, right: np.ndarray, after: int) -> tuple[int, int] | None:
    """The first token from byte ``after`` on that both sequences have, as its place in each."""
    at = np.searchsorted(right["start"], after)
    for place in range(np.searchsorted(window["start"], after), len(window)):
        start = window["start"][place]
        while at < len(right) and right["start"][at] < start:
            at += 1
        if at < len(right) and window[place] == right[at] and _clean(text, window, place) and _clean(text, right, at):
            return place, at
    return None


def join_tokens(encoder: SpanEncoder, text: bytes, left: np.ndarray, right: np.ndarray, span: tuple[int, int, int]) -> np.ndarray:
    """Tokens of a stretch of ``text`` from those of its two parts.

    ``span`` holds the bytes where the left part begins, the right one begins and
    the right one ends.  Token places count from the start of ``text``.
    """
    begin, cut, end = span
    reach = REACH
    while True:
        first = np.searchsorted(left["start"], cut - reach, side="right") - 1
        while first > 0 and not _clean(text, left, first):
            first -= 1
        first = max(first, 0)
        start = int(left["start"][first]) if first else begin
        stop = min(cut + 2 * reach, end)
        while stop < end and text[stop] & 0xC0 == 0x80:
            stop += 1
        window = encoder.encode_text(text[start:stop].decode())
        window["start"] += start
        window["end"] += start
        if not first or len(window) and window[0] == left[first]:
            if stop == end:
                return np.concatenate([left[:first], window])
            if met := _meeting(text, window, right, cut + reach):
                return np.concatenate([left[:first], window[: met[0]], right[met[1] :]])
        reach *= 2


def join_parts(encoder: SpanEncoder, texts: list[bytes], parts: list[np.ndarray]) -> np.ndarray:
    """Join the tokens of consecutive parts of a text pair by pair, as a tree.

    Token places in ``parts`` count from the start of each part.
    """
    edges = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).tolist()
    text = b"".join(texts)
    for part, start in zip(parts, edges, strict=False):
        part["start"] += start
        part["end"] += start
    while len(parts) > 1:
        spans = zip(edges[:-2:2], edges[1:-1:2], edges[2::2], strict=False)
        joined = [join_tokens(encoder, text, *pair, span) for pair, span in zip(zip(parts[::2], parts[1::2], strict=False), spans, strict=False)]
        if len(parts) % 2:
            joined.append(parts[-1])
        edges = [*edges[::2], *([edges[-1]] if len(parts) % 2 else [])]
        parts = joined
    return parts[0]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> SpanEncoder:
    """One encoder for all tasks of a Python worker, with the words it has met."""
    return SpanEncoder(plain_tokenizer(tokenizer))


@lru_cache(maxsize=1)
def plain_tokenizer(tokenizer: str) -> Tokenizer:
    """A tokenizer from its JSON form, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    made = Tokenizer.from_str(tokenizer)
    made.no_truncation()
    made.no_padding()
    return made


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Values cut at ``edges`` into one byte string for each text."""
    places = (edges * values.itemsize).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))])
    return column.cast(pa.binary())


def _encode_whole(tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer.value)
    for batch in small_slices(batches):
        tokens, edges = encoder.encode(batch.column("text"))
        ids = _binary(tokens["id"].astype("<u4"), edges)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])


def halve(text: str) -> list[str]:
    """Cut a text into halves until none is longer than ``PART_CHARS``.

    A cut moves on to a character that joins nothing before it; parts without
    one stay whole.
    """
    cut = len(text) // 2
    while cut < len(text) and not joins_nothing(text[cut]):
        cut += 1
    if len(text) <= PART_CHARS or cut == len(text):
        return [text]
    return halve(text[:cut]) + halve(text[cut:])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        for doc_id, digest, text in zip(*(batch.column(name) for name in ("doc_id", "digest", "text")), strict=True):
            parts = halve(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.as_py()] * len(parts), x.type) for x in (doc_id, digest)] + [pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                names=["doc_id", "digest", "part", "text"],
            )


def _pack(tokens: np.ndarray) -> bytes:
    """Tokens in few bytes: ids, steps from start to start, and lengths."""
    steps = np.diff(tokens["start"], prepend=0)
    return pickle.dumps([to_planes(values) for values in (tokens["id"], steps, tokens["end"] - tokens["start"])], protocol=5)


def _unpack(packed: bytes) -> np.ndarray:
    ids, steps, lengths = map(from_planes, pickle.loads(packed))
    tokens = np.zeros(len(ids), dtype=TOKEN)
    tokens["id"], tokens["start"] = ids, np.cumsum(steps)
    tokens["end"] = tokens["start"] + lengths.astype(np.int32)
    return tokens


def _encode_parts(tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer.value)
    for batch in small_slices(batches):
        tokens, edges = encoder.encode(batch.column("text"))
        packed = pa.array([_pack(tokens[start:stop]) for start, stop in pairwise(edges)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns, packed], names=[*batch.schema.names, "tokens"])


def _join(tokenizer: Broadcast, table: pa.Table) -> pa.Table:
    table = table.sort_by("part")
    texts = [text.encode() for text in table.column("text").to_pylist()]
    parts = [_unpack(tokens) for tokens in table.column("tokens").to_pylist()]
    ids = join_parts(_encoder(tokenizer.value), texts, parts)["id"].astype("<u4").tobytes()
    copies = table.column("copies")[0].as_py()
    return pa.table({"doc_id": pa.array([table.column("doc_id")[0].as_py()] * copies, table.schema.field("doc_id").type), "ids": pa.array([ids] * copies, pa.binary())})


def _broadcast_file(docs: DataFrame, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text, exactly as the tokenizers library gives them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is a byte-pair tokenizer in JSON form whose pattern splits
    at white space; it is read once and sent to the tasks.  Special tokens are
    not added; their strings in a text become their ids.

    Returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers), one
    row for each row of ``docs``.  A null or empty text has no ids, an empty table
    no rows.
    """
    tokenizer = _broadcast_file(docs, tokenizer_file)
    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    long = F.coalesce(F.length("text") > PART_CHARS, F.lit(False))
    whole = docs.where(~long).mapInArrow(partial(_encode_whole, tokenizer), f"doc_id {key}, ids binary")
    cut = docs.where(long).select("doc_id", F.sha2("text", 256).alias("digest"), "text").mapInArrow(
        _cut, f"doc_id {key}, digest string, part int, text string"
    )
    # Grouping by part spreads one text over many tasks, and counts rows that repeat.
    parts = cut.groupBy("doc_id", "digest", "part", "text").agg(F.count(F.lit(1)).alias("copies")).mapInArrow(
        partial(_encode_parts, tokenizer), f"doc_id {key}, digest string, part int, text string, copies long, tokens binary"
    )
    joined = parts.groupBy("doc_id", "digest").applyInArrow(lambda table: _join(tokenizer, table), f"doc_id {key}, ids binary")
    return whole.unionByName(joined)


@lru_cache(maxsize=1)
def _token_strings(tokenizer: str) -> pa.Array:
    """The string of every token id from 0 on, null for ids without one."""
    made = plain_tokenizer(tokenizer)
    return pa.array([made.id_to_token(i) for i in range(max(made.get_vocab().values(), default=-1) + 1)], pa.string())


def _join_strings(strings: pa.Array, column: pa.Array) -> pa.Array:
    """The token strings of each text with spaces between them; ids without a string are left out."""
    data, edges = text_bytes(column)
    ids = data.view("<u4")
    known = np.append(strings.is_valid().to_numpy(zero_copy_only=False), False)[np.minimum(ids, len(strings))]
    edges = np.concatenate([[0], np.cumsum(known)])[edges // ids.itemsize]
    lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), strings.take(pa.array(ids[known])))
    return pc.binary_join(lists, " ")


def _decode(tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = plain_tokenizer(tokenizer.value)
    for batch in small_slices(batches, "ids"):
        if decoder.decoder is None:  # the library then only joins the tokens' strings
            texts = _join_strings(_token_strings(tokenizer.value), batch.column("ids"))
        else:
            ids = [np.frombuffer(one.as_buffer(), "<u4").tolist() if one.is_valid else [] for one in batch.column("ids")]
            texts = pa.array(decoder.decode_batch(ids, skip_special_tokens=False), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the text that the tokenizers library decodes from ``ids``, as ``decoded``.

    ``encoded`` has the columns of :func:`encode_texts`.  Special tokens are
    written out; null ids give an empty text.
    """
    encoded = encoded.select("doc_id", "ids")
    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(partial(_decode, _broadcast_file(encoded, tokenizer_file)), f"doc_id {key}, ids binary, decoded string")
