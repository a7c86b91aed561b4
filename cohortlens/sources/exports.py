"""Readers and writers for raw exports.

* :func:`read_export` - single-header CSV read as text, with several
  non-answer tokens turned into null and column names cleaned.
* :func:`read_files` - every export file under a folder, with its path.
* :func:`parse_two_row_exports` - the forms in CSV exports whose column names
  span two header rows (questions, and Response / Score below them).
* :func:`write_bundle` - a named set of tables, one folder each.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NA_TOKENS = ("-", "", "NA", "N/A")


def clean_name(name: str) -> str:
    """snake_case a column name: punctuation becomes ``_``, a leading digit
    gains ``x``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip()) if name.isascii() else name.strip()
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def clean_names(names: Iterable[str]) -> list[str]:
    """Clean names and make repeats unique with ``_2``, ``_3`` ..."""
    out, seen = [], {}
    for n in names:
        c = clean_name(n or "")
        if c in seen:
            seen[c] += 1
            c = f"{c}_{seen[c]}"
        else:
            seen[c] = 1
        out.append(c)
    return out


def null_tokens(df: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Turn every token in ``tokens`` (after trimming) into null, in one select."""
    return df.select(*[
        F.when(F.trim(F.col(c)).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        for c in df.columns])


def read_export(spark: SparkSession, path: str | list[str], tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Single-header CSV export as text columns with cleaned names.

    Names come from the header itself, as Spark's reader renames repeated ones.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
          .option("inferSchema", False).csv(path))
    header = spark.read.text(path).where("trim(value) <> ''").first()
    names = next(csv.reader([header[0].removeprefix("\ufeff")])) if header else []
    df = df.toDF(*clean_names(names))
    return null_tokens(df, tokens)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """All CSV files under ``root``, however deep: ``file_path`` and ``content``.

    Spark's readers pass over files without any bytes; those hold no forms.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(root))
    return files.select(F.col("path").alias("file_path"), F.decode("content", "UTF-8").alias("content"))


FORM_FIELDS = {
    "Form ID": "form_id", "Client System ID": "client_system_id", "Provider System ID": "provider_system_id",
    "Collection": "collection", "Date Completed": "date_completed",
}
_FORM_SCHEMA = pa.schema([
    ("record_number", pa.int32()), *((name, pa.string()) for name in FORM_FIELDS.values()),
    ("answers", pa.list_(pa.struct([("question", pa.string()), ("response", pa.string()), ("score", pa.string())]))),
    ("notes", pa.list_(pa.string())),
])


def two_row_records(content: str) -> list[dict]:
    """The forms in one file, numbered from 1; fewer than three records hold none.

    A question stands over its first column only and counts for the columns
    after it, up to the next one.  Missing cells are null.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    records = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
    if len(records) < 3:
        return []
    questions, labels = records[:2]
    forms = []
    for number, record in enumerate(records[2:], start=1):
        form = {"record_number": number, "answers": [], "notes": []}
        question = None
        for place, label in enumerate(labels):
            question = " ".join(questions[place].split()) or question if place < len(questions) else question
            cell = record[place].strip() if place < len(record) else ""
            value = None if cell in NA_TOKENS else cell
            if label in FORM_FIELDS:
                form[FORM_FIELDS[label]] = value
            elif label == "Response":
                form["answers"].append({"question": question, "response": value})
            elif label == "Score" and form["answers"]:
                form["answers"][-1]["score"] = value
            else:
                form["notes"].append(value)
        forms.append(form)
    return forms


def parse_two_row_exports(files: DataFrame) -> DataFrame:
    """One row per form of each file: the columns of ``files`` but ``content``, then the form's.

    A file is parsed as a whole, as quoted cells may hold line breaks; files are
    spread over the tasks.  Null or empty content has no forms.
    """
    kept = [c for c in files.columns if c != "content"]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for place, content in enumerate(batch.column("content").to_pylist()):
                if forms := two_row_records(content or ""):
                    parsed = pa.RecordBatch.from_pylist(forms, schema=_FORM_SCHEMA)
                    own = batch.select(kept).take(pa.array([place] * len(forms)))
                    yield pa.RecordBatch.from_arrays([*own.columns, *parsed.columns], names=[*kept, *_FORM_SCHEMA.names])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in files.select(*kept).dtypes)
    texts = ", ".join(f"{name} string" for name in FORM_FIELDS.values())
    return files.mapInArrow(parse, f"{fields}, record_number int, {texts}, "
                            "answers array<struct<question: string, response: string, score: string>>, notes array<string>")


def write_bundle(tables: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None,
                 fmt: str = "parquet") -> None:
    """Write a named set of tables, one folder per table under ``root``.

    A table split by columns (``partition_by``) replaces only the parts that it has
    rows for; parts written earlier stay.  Other tables are replaced as a whole.
    """
    for name, df in tables.items():
        w = df.write.mode("overwrite").format(fmt)
        if cols := (partition_by or {}).get(name):
            w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
        if fmt == "csv":
            w = w.option("header", True).option("nullValue", "NA")
        w.save(f"{root.rstrip('/')}/{name}")
