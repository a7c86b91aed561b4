"""Text clean-up expressions.

Exports carry trailing spaces, tabs and no-break spaces, so every
comparison goes through :func:`squish`, which treats any Unicode white
space run as one space (Spark's ``trim`` alone keeps tabs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \s match Unicode white space, no-break space included.
WHITESPACE_RUN = r"(?U)\s+"

# Answers that mean "no answer" in the exports.
NON_ANSWERS = ("Don't Know", "Prefer Not To Answer")

TEST_ACCOUNT_MARKER = "DEMO"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_c(c), WHITESPACE_RUN, " "))


def is_non_answer(c) -> Column:
    """True for a non-answer token: ``Don't Know``, ``Prefer Not To Answer``
    or ``No ... Selected`` (case-sensitive, on already squished text)."""
    c = _c(c)
    return c.isin(*NON_ANSWERS) | (c.startswith("No ") & c.endswith(" Selected"))


def null_non_answer(c) -> Column:
    """Squish the text and turn non-answers into null."""
    s = squish(c)
    return F.when(is_non_answer(s), F.lit(None).cast("string")).otherwise(s)


def is_test_account(*id_cols) -> Column:
    """A row belongs to a test account when any ID is null or contains the
    marker (case-sensitive; lower-case ``demo`` is a real client)."""
    cond = F.lit(False)
    for c in id_cols:
        c = _c(c)
        cond = cond | c.isNull() | c.contains(TEST_ACCOUNT_MARKER)
    return cond


def format_provider_id(c) -> Column:
    """Keep the digits of a provider ID and hyphenate them: up to 3 digits
    unchanged, 4-5 as ``ddd-d[d]``, 6 or more as ``ddd-dd-rest``; no
    digits gives null."""
    digits = F.regexp_replace(_c(c), r"[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(digits.isNull() | (n == 0), F.lit(None).cast("string"))
        .when(n <= 3, digits)
        .when(n <= 5, F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 2)))
        .otherwise(F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 2),
                               F.substr(digits, F.lit(6))))
    )


def provider_digits(c) -> Column:
    """Digits of a provider ID, null when there are none."""
    d = F.regexp_replace(_c(c), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def normalize_round_number(c) -> Column:
    """Funding round ``1``-``5`` from ``3``, ``R3``, ``R 3`` or ``Round 3``;
    anything else null."""
    s = squish(c)
    pattern = r"^(?:Round |R ?)?([1-5])$"
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1))


def round_label(c) -> Column:
    """``Round n`` form of a funding round (see :func:`normalize_round_number`)."""
    s = squish(c)
    pattern = r"^(?:Round |R ?)?([0-9]+)$"
    return F.when(s.rlike(pattern), F.concat(F.lit("Round "), F.regexp_extract(s, pattern, 1)))


def round_digit(c) -> Column:
    """The digits of a round label (``Round 3`` -> ``3``)."""
    s = squish(c)
    pattern = r"^(?:Round |R ?)?([0-9]+)$"
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1))


# Ranges up to this width get a fast path for their plain digit spellings.
FAST_PATH_MAX_WIDTH = 20


def whole_number(c, lo: int | None = None, hi: int | None = None) -> Column:
    """Integer value of text spelling a whole number (``3``, `` 3 ``,
    ``3.0``), optionally limited to ``[lo, hi]``; anything else is null.

    Plain digit text inside a small range (nearly every answer) is read
    without a regular expression; ``CASE WHEN`` evaluates the general
    parse only for the remaining spellings."""
    raw = _c(c)
    s = squish(raw)
    value = s.try_cast("double").cast("int")
    ok = s.rlike(r"^[0-9]+(\.0+)?$")
    if lo is not None:
        ok = ok & (value >= lo)
    if hi is not None:
        ok = ok & (value <= hi)
    general = F.when(ok, value)
    if lo is not None and hi is not None and 0 <= hi - lo <= FAST_PATH_MAX_WIDTH:
        plain = raw.isin(*[str(v) for v in range(lo, hi + 1)])
        return F.when(plain, raw.cast("int")).otherwise(general)
    return general


def norm_key(c) -> Column:
    """Lower-cased, squished text for matching names."""
    return F.lower(squish(c))


def replace_in_order(c, rules) -> Column:
    """Apply ``(pattern, replacement)`` rules one after the other, each to the
    result of the one before, in any case.  Patterns are regular expressions."""
    out = _c(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, f"(?i){pattern}", replacement)
    return out
