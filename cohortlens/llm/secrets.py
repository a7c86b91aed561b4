"""Secrets in documents: fixed formats, and strings that look random.

Fixed formats are found by patterns.  Other long strings of letters and digits
are scored by two character Markov models, one of random strings and one of
ordinary identifiers; a high log-likelihood ratio marks a secret.  Everything
here is column expressions, evaluated where the text is read.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, characters that group has at least.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = ("random", r"[A-Za-z0-9+/_=-]{16,}", 0, 16)
KINDS = [kind for kind, *_ in (*FORMATS, RANDOM)]

CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{5,}"
#: Natural logarithm of how much likelier the random model must be.
MIN_LOG_RATIO = 12.0
#: Weight of a character's general share against the counts after another character.
SMOOTHING = 4.0
#: Documents that the models are fitted on, about; all labelled strings in them count.
SAMPLE_DOCUMENTS = 4_000

def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches whose ``group`` has ``least`` characters, left to right.

    The texts between matches give their places: a match starts where the
    lengths of all that stands before it end.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(between.alias("between"), found.alias("found"), secret.alias("secret"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = F.when(F.length(part["secret"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(_SPANS)
    all_spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), all_spans).otherwise(none)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Labelled samples for the Markov models: ``string`` and ``is_random``.

    Secrets in fixed formats are the random strings, words of the same texts the
    ordinary identifiers.  Takes all strings of about ``SAMPLE_DOCUMENTS``
    documents, chosen by a hash of their text.
    """
    share = max(1, docs.count() // SAMPLE_DOCUMENTS)
    texts = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    secrets = F.concat(*(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for _, pattern, group, _ in FORMATS))
    words = F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))
    pairs = texts.select(secrets.alias("secrets"), F.array_except(words, secrets).alias("words"))
    return pairs.select(F.explode("secrets").alias("string"), F.lit(True).alias("is_random")).where(F.length("string") >= 16).union(
        pairs.select(F.explode("words"), F.lit(False))
    )


def fit_log_ratios(samples: DataFrame) -> list[float]:
    """Fit both models and return the log-likelihood ratio of every pair of characters.

    Only counts of character pairs reach the driver, at most two for each pair of
    ``CHARACTERS``.  Pairs are smoothed towards how often their second character
    comes at all; without samples every ratio is 0.
    """
    size = len(CHARACTERS) + 1
    codes = F.transform(F.split("string", ""), lambda c: F.instr(F.lit(CHARACTERS), c))
    coded = samples.select("is_random", codes.alias("codes"))
    pairs = F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes")).alias("b"))
    counts = coded.where(F.size("codes") > 1).select("is_random", F.explode(pairs).alias("pair"))
    table = {label: [[0.0] * size for _ in range(size)] for label in (True, False)}
    for label, a, b, n in counts.groupBy("is_random", "pair.a", "pair.b").count().collect():
        table[label][a][b] += n
    chances = {}
    for label, rows in table.items():
        totals = [sum(column) + 0.5 for column in zip(*rows, strict=True)]
        share = [total / sum(totals) for total in totals]
        chances[label] = [
            math.log((row[b] + SMOOTHING * share[b]) / (sum(row) + SMOOTHING)) for row in rows for b in range(size)
        ]
    return [random - ordinary for random, ordinary in zip(chances[True], chances[False], strict=True)]


def log_ratio(text: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string: random against ordinary."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(done: Column, character: Column) -> Column:
        code = F.instr(F.lit(CHARACTERS), character)
        gain = F.when(done["last"] < 0, 0.0).otherwise(F.get(table, done["last"] * (len(CHARACTERS) + 1) + code))
        return F.struct(code.alias("last"), (done["sum"] + gain).alias("sum"))

    return F.aggregate(F.split(text, ""), start, step, lambda done: done["sum"])


def _outside(span: Column, taken: Column, least: int) -> Column:
    """What spans in ``taken``, sorted, leave of a span: all parts of ``least`` characters or more."""

    def step(done: Column, other: Column) -> Column:
        part = F.struct(done["at"].alias("start"), span["kind"].alias("kind"), other["start"].alias("end"))
        parts = F.when(other["start"] - done["at"] >= least, F.concat(done["parts"], F.array(part))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], other["end"]).alias("at"), parts.alias("parts"))

    touching = F.filter(taken, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    last = F.struct(span["end"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))
    start = F.struct(span["start"].alias("at"), F.array().cast(_SPANS).alias("parts"))
    return F.aggregate(F.concat(touching, F.array(last)), start, step, lambda done: done["parts"])


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets in a text as an array of ``start``, ``kind`` (place in ``KINDS``) and ``end``.

    Places count characters from 0, ends excluded.  Random strings are added
    where no fixed format matches, also right beside one; they hold both letters
    and digits.
    """

    def is_secret(span: Column) -> Column:
        found = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]") & (log_ratio(found, ratios) >= MIN_LOG_RATIO)

    def with_random(base: Column) -> Column:
        parts = F.flatten(F.transform(_spans(text, *RANDOM), lambda span: _outside(span, base, RANDOM[-1])))
        return F.array_sort(F.concat(base, F.filter(parts, is_secret)))

    return _once(F.array_sort(F.concat(*(_spans(text, *entry) for entry in FORMATS))), with_random)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Secrets of each document: ``doc_id`` and ``spans`` (see ``secret_spans``).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty and has no secrets.  Repeated rows are each returned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", secret_spans(text, ratios).alias("spans"))


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all else stays as it is."""
    text = F.col("text")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        cut = F.struct(span["end"].alias("at"), F.concat(done["text"], gap, F.lit(mark)).alias("text"))
        inside = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
        return F.when(span["start"] >= done["at"], cut).otherwise(inside)

    def clean(spans: Column) -> Column:
        redacted = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
            lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn("text", _once(secret_spans(text, ratios), clean))
