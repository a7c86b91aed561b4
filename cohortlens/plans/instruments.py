"""Declarative specifications of the scored questionnaires.

A form row carries ``answers`` (element i is item i).  An
:class:`Instrument` says how each answer text becomes a number, which
items are reversed, and how item values add up to scales.  :func:`score`
compiles a spec into plain column expressions, so scoring is one
projection with no shuffle and no Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions import squish, whole_number


@dataclass(frozen=True)
class Scale:
    """A sum over items; null once ``missing_limit`` items are missing."""
    name: str
    items: tuple[int, ...]
    missing_limit: int | None = None
    # integer weights (millionths) for weighted means such as BASIS-24
    weights_micro: tuple[int, ...] | None = None


@dataclass(frozen=True)
class Band:
    """Label for scores up to ``upper`` (inclusive)."""
    upper: float
    label: str


@dataclass(frozen=True)
class Instrument:
    name: str
    n_items: int
    labels: dict[str, int] = field(default_factory=dict)  # lower-case text -> value
    digit_range: tuple[int, int] | None = None  # numeric text accepted in this range
    # True: any whole-number spelling (``2``, ``2.0``); False: digits only
    whole_numbers: bool = True
    reversed_items: tuple[int, ...] = ()
    reverse_total: int = 0  # reversed value = reverse_total - x
    scales: tuple[Scale, ...] = ()
    bands: tuple[Band, ...] = ()


def text_value(raw: Column, inst: Instrument) -> Column:
    """Numeric value of one answer text; unknown text is missing.

    Digits are read with :func:`whole_number` (or as plain digits where the
    instrument allows no other spelling); labels match ignoring case and
    white space.  Text equal to a label as written in the codebook, or to a
    plain digit, is read without a regular expression; ``CASE WHEN``
    evaluates the general match only for the other spellings."""
    value = F.lit(None).cast("int")
    fast: list[tuple[Column, Column]] = []
    if inst.digit_range is not None:
        lo, hi = inst.digit_range
        if inst.whole_numbers:
            value = whole_number(raw, lo, hi)
        else:
            s = squish(raw)
            as_int = s.try_cast("int")
            value = F.when(s.rlike(r"^[0-9]+$") & as_int.between(lo, hi), as_int)
            fast.append((raw.isin(*[str(v) for v in range(lo, hi + 1)]), raw.cast("int")))
    if inst.labels:
        lowered = F.lower(squish(raw))
        lookup = F.lit(None).cast("int")
        for text, v in inst.labels.items():
            lookup = F.when(lowered == text.lower(), F.lit(v)).otherwise(lookup)
            fast.append((raw == F.lit(text), F.lit(v)))
        value = F.coalesce(value, lookup) if inst.digit_range is not None else lookup
    if not fast:
        return value
    out = None
    for cond, v in fast:
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(value)


VALUES = "_item_values"


def item_values_expr(inst: Instrument, answers: str = "answers") -> Column:
    """Fixed-length array of item values (reversal applied).

    Element i-1 holds item i; items beyond the end of ``answers`` are
    missing.  One higher-order ``transform`` keeps the generated code small;
    scales then fold over literal item-number arrays.
    """
    items = F.sequence(F.lit(1), F.lit(inst.n_items))
    rev = F.array(*[F.lit(i) for i in inst.reversed_items]) if inst.reversed_items else None

    def value(i):
        v = text_value(F.get(F.col(answers), i - 1), inst)
        if rev is None:
            return v
        return F.when(F.array_contains(rev, i), F.lit(inst.reverse_total) - v).otherwise(v)

    return F.transform(items, value)


def with_item_values(df, inst: Instrument, answers: str = "answers"):
    """Add :func:`item_values_expr` as the column scales read from."""
    return df.withColumn(VALUES, item_values_expr(inst, answers))


def _items_array(items) -> Column:
    return F.array(*[F.lit(i) for i in items])


def fold_sum(items, values: Column | None = None) -> Column:
    """Sum of the answered values of ``items`` (0 when none)."""
    arr = F.col(VALUES) if values is None else values
    return F.aggregate(_items_array(items), F.lit(0),
                       lambda acc, i: acc + F.coalesce(F.get(arr, i - 1), F.lit(0)))


def fold_answered(items, values: Column | None = None) -> Column:
    """Number of answered items among ``items``."""
    arr = F.col(VALUES) if values is None else values
    return F.aggregate(_items_array(items), F.lit(0),
                       lambda acc, i: acc + F.get(arr, i - 1).isNotNull().cast("int"))


def scale_score(scale: Scale) -> tuple[Column, Column]:
    """(score, missing count) of a scale."""
    arr = F.col(VALUES)
    missing = F.lit(len(scale.items)) - fold_answered(scale.items)
    if scale.weights_micro is None:
        total = fold_sum(scale.items).cast("double")
    else:
        pairs = F.arrays_zip(_items_array(scale.items).alias("i"),
                             F.array(*[F.lit(w) for w in scale.weights_micro]).alias("w"))
        num = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda acc, p: acc + F.coalesce(
            F.get(arr, p["i"] - 1).cast("bigint") * p["w"], F.lit(0).cast("bigint")))
        missing_w = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda acc, p: acc + F.when(
            F.get(arr, p["i"] - 1).isNull(), p["w"].cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        total = num.cast("double") / (F.lit(1_000_000) - missing_w).cast("double")
    if scale.missing_limit is not None:
        total = F.when(missing < scale.missing_limit, total)
    return total, missing.cast("int")


def band_of(score: Column, bands: tuple[Band, ...]) -> Column:
    out = None
    for b in bands:
        cond = score <= F.lit(b.upper)
        out = F.when(cond, F.lit(b.label)) if out is None else out.when(cond, F.lit(b.label))
    return out if out is not None else F.lit(None).cast("string")


# ---------------------------------------------------------------------------
# specifications

FREQUENCY_LABELS = {  # PHQ-9 / GAD-7 answer labels and their values
    "Not at all": 0, "Several days": 1, "More than half the days": 2, "Nearly every day": 3,
}

PHQ9 = Instrument(
    name="PHQ-9", n_items=9, labels=FREQUENCY_LABELS,
    scales=(Scale("score", tuple(range(1, 10)), missing_limit=2),),
    bands=(Band(4, "minimal"), Band(9, "mild"), Band(14, "moderate"),
           Band(19, "moderately severe"), Band(float("inf"), "severe")),
)

GAD7 = Instrument(
    name="GAD-7", n_items=7, labels=FREQUENCY_LABELS,
    scales=(Scale("score", tuple(range(1, 8)), missing_limit=2),),
    bands=(Band(4, "minimal"), Band(9, "mild"), Band(14, "moderate"),
           Band(float("inf"), "severe")),
)

PSS = Instrument(
    name="PSS", n_items=18,
    labels={"Strongly disagree": 1, "Disagree": 2, "Undecided": 3, "Agree": 4, "Strongly agree": 5},
    reversed_items=(1, 2, 5, 6, 7, 8, 17, 18), reverse_total=6,
    scales=(Scale("score", tuple(range(1, 19)), missing_limit=2),),
)

# Published BASIS-24 item weights, items 1 to 24 in order.
BASIS24_WEIGHTS = (
    0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052,
    0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274,
    0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771,
)
# As whole millionths, so that equal answers give exactly equal scores.
BASIS24_WEIGHTS_MICRO = tuple(round(weight * 1_000_000) for weight in BASIS24_WEIGHTS)

BASIS24 = Instrument(
    name="BASIS-24", n_items=24, digit_range=(0, 4),
    reversed_items=(4, 5, 6, 7, 8, 9), reverse_total=4,
    scales=(Scale("score", tuple(range(1, 25)), missing_limit=2,
                  weights_micro=BASIS24_WEIGHTS_MICRO),),
)

CPSS5 = Instrument(
    name="CPSS-5", n_items=20, digit_range=(0, 4),
    scales=(Scale("score", tuple(range(1, 21))),),
    bands=(Band(10, "Minimal"), Band(20, "Mild"), Band(40, "Moderate"), Band(60, "Severe"),
           Band(80, "Very Severe")),
)
CPSS5_CLINICAL = 31

SDQ = Instrument(
    name="SDQ", n_items=25, digit_range=(0, 2), whole_numbers=False,
    labels={"Not True": 0, "Somewhat True": 1, "Certainly True": 2},
    reversed_items=(7, 11, 14, 21, 25), reverse_total=2,
    scales=(
        Scale("total", tuple(i for i in range(1, 26) if i not in (1, 4, 9, 17, 20)), missing_limit=3),
        Scale("ext", (2, 5, 7, 10, 12, 15, 18, 21, 22, 25), missing_limit=3),
    ),
)

# SDQ band upper bounds (inclusive) per form version: total, then externalizing.
SDQ_BAND_LABELS = ("close to average", "slightly raised", "high", "very high")
SDQ_BANDS = {
    "Parent 2-4": ((12, 15, 18, 40), (8, 11, 13, 20)),
    "Parent 4-10": ((13, 16, 19, 40), (8, 10, 12, 20)),
    "Parent 11-17": ((13, 16, 19, 40), (8, 10, 12, 20)),
    "Self 11-17": ((14, 17, 19, 40), (8, 10, 12, 20)),
}

# SDQ five-item subscales (items in questionnaire order).
SDQ_SUBSCALES = {
    "emotional": (3, 8, 13, 16, 24),
    "conduct": (5, 7, 12, 18, 22),
    "hyperactivity": (2, 10, 15, 21, 25),
    "peer": (6, 11, 14, 19, 23),
    "prosocial": (1, 4, 9, 17, 20),
}

YOQ = Instrument(
    name="YOQ", n_items=30, digit_range=(0, 4),
    scales=(Scale("score", tuple(range(1, 31)), missing_limit=3),),
)
YOQ_CLINICAL = {"Caregiver": 29, "Self": 30}
YOQ_RELIABLE_CHANGE = 10

CATS = Instrument(name="CATS", n_items=20, digit_range=(0, 3))
# CATS versions: items used and clinical cut-off.
CATS_VERSIONS = {
    "Caregiver 3-6": (16, 16),
    "Caregiver 7-17": (20, 20),
    "Self 7-17": (20, 20),
}

# BASIS-24 subscales and their items; each is the mean of its answered items.
BASIS24_SUBSCALES = {
    "depression_functioning": (1, 2, 3, 9, 10, 12),
    "relationships": (4, 5, 6, 7, 8),
    "self_harm": (11, 20),
    "emotional_lability": (13, 18, 19),
    "psychosis": (14, 15, 16, 17),
    "substance_abuse": (21, 22, 23, 24),
}


def score(inst: Instrument) -> dict[str, Column]:
    """Scale scores and missing counts of an instrument (``<scale>`` and
    ``<scale>_missing``), over the column added by :func:`with_item_values`."""
    out: dict[str, Column] = {}
    for sc in inst.scales:
        total, missing = scale_score(sc)
        out[sc.name] = total
        out[f"{sc.name}_missing"] = missing
    return out
