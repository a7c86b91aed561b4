"""Date parsing for mixed export formats and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial dates count days after this date.
SERIAL_EPOCH = "1899-12-30"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_date(c) -> Column:
    """Parse export date text.

    * digits only: spreadsheet serial (days after 1899-12-30);
    * ``m/d/yy`` or ``m/d/yyyy``: a two-digit year means 20yy;
    * ``yyyy-mm-dd``;
    * anything else, or an impossible date, gives null.
    """
    s = F.trim(_c(c))
    mdy = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
    year = F.regexp_extract(s, mdy, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    mdy_iso = F.concat_ws("-", year4, F.regexp_extract(s, mdy, 1), F.regexp_extract(s, mdy, 2))
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), s.try_cast("int"))
    return (
        F.when(s.rlike(r"^\d+$"), serial)
        .when(s.rlike(mdy), F.try_to_date(mdy_iso, "y-M-d"))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    )


def repair_year(c) -> Column:
    """Replace a leading ``00`` or ``29`` year prefix by ``20``."""
    return F.regexp_replace(_c(c), r"^(00|29)", "20")


def parse_iso_date(c) -> Column:
    s = F.trim(_c(c))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def quarter_label(c) -> Column:
    """``Qn yyyy`` label of a date; null date gives null."""
    d = _c(c)
    return F.when(d.isNotNull(),
                  F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "),
                           F.year(d).cast("string")))


def quarter_order(c) -> Column:
    """Sort key ``year * 10 + quarter`` of a date."""
    d = _c(c)
    return (F.year(d) * 10 + F.quarter(d)).cast("int")


def quarter_order_from_label(c) -> Column:
    """Sort key of a ``Qn yyyy`` label."""
    lab = _c(c)
    return (F.regexp_extract(lab, r"(\d{4})$", 1).cast("int") * 10
            + F.regexp_extract(lab, r"^Q(\d)", 1).cast("int"))
