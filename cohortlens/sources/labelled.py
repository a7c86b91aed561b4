"""Files of statistics packages, whose columns hold codes with labels.

Such a file declares labels for some codes, and codes that stand for a missing
answer.  Spark keeps both as column metadata, also in Parquet:

* ``value_labels``: labels by code, written as text (``{"1": "Yes"}``);
* ``missing_values``: codes for missing answers;
* ``missing_range``: lowest and highest code of a range that is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from cohortlens.operators.frames import drop_empty_columns, recode
from cohortlens.sources.exports import clean_names


def _decoded(field: StructField) -> Column:
    """The text that a column's codes stand for."""
    value = F.col(f"`{field.name}`")
    text = value.cast("string")
    if isinstance(field.dataType, NumericType):
        # Packages store whole codes as 1.0; labels are declared for 1.
        text = F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(text)
    text = F.trim(text)
    missing = text.isin(*map(str, field.metadata.get("missing_values", []))) | (text == "")
    if limits := field.metadata.get("missing_range"):
        missing = missing | F.coalesce(text.try_cast("double").between(*limits), F.lit(False))
    labels = field.metadata.get("value_labels")
    shown = F.coalesce(recode(text, labels), text) if labels else text
    return F.when(~missing, F.nullif(F.trim(shown), F.lit("")))


def decode_labelled(df: DataFrame) -> DataFrame:
    """Text columns in place of coded ones.

    Codes declared missing become null, other codes their labels; a code without a
    label stays as it is, and so does other text, but blank text becomes null.  Names
    are cleaned, and columns without any value are dropped.
    """
    fields = df.schema.fields
    names = clean_names(field.name for field in fields)
    return drop_empty_columns(df.select(*(_decoded(field).alias(name) for field, name in zip(fields, names, strict=True))))
