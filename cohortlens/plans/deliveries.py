"""Raw deliveries of instrument exports: what came in, and the forms inside.

``export_files`` holds one row per delivered file with its text.  A folder of
files on disk is read into the same shape by ``sources.exports.read_files``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.frames import coerce_types, drop_empty_columns
from cohortlens.session import data_path, output_path, write_table
from cohortlens.sources import read_table
from cohortlens.sources.exports import parse_two_row_exports, read_export
from cohortlens.streaming.deliveries import take_in_deliveries, whole_form_id


def export_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files; notes and other files in the same folders are left out."""
    return read_table(spark, data_dir, "export_files").filter(F.lower("file_path").endswith(".csv"))


def read_two_row_header_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form in every delivered export, with its file and its answers by question."""
    return parse_two_row_exports(export_csv_files(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered CSV file with its folder and number of forms, empty files included."""
    files = export_csv_files(spark, data_dir)
    forms = parse_two_row_exports(files.select("file_id", "content")).groupBy("file_id").count()
    return files.join(forms, "file_id", "left").select(
        "file_id", F.regexp_extract("file_path", "^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("file_path", "[^/]*$", 0).alias("file"), "delivered_at",
        F.coalesce("count", F.lit(0)).alias("n_forms"))


def current_forms(spark: SparkSession, data_dir: str, intake: str | None = None) -> DataFrame:
    """Current version of every delivered form, however often and in whatever order it came.

    Files are taken in as a stream.  With an ``intake`` folder that is kept between
    runs, only files that arrived since the last run are read.  Writes the current
    forms, and the records without a usable form ID for review.
    """
    intake = intake or output_path(spark, f"deliveries-{uuid.uuid4().hex}")
    # A stream reads a folder or a pattern; as a pattern, the table may also be a single file.
    forms, records = take_in_deliveries(spark, data_path(data_dir, "{export_files}"), intake)
    unnamed = records.where(whole_form_id().isNull())
    write_table(unnamed.select("file_id", "record_number", "client_system_id", "form_id"), "forms_without_id")
    return write_table(forms.select("form_id", "version.*", "n_deliveries", "first_delivered_at"), "current_forms")


# Columns of a discharge export that are not text.
DISCHARGE_TYPES = {
    "row_id": "bigint", "intervention_start": "date", "intervention_end": "date",
    "pre_score": "double", "post_score": "double", "exported_at": "timestamp",
}


def read_discharge_export(spark: SparkSession, path: str) -> DataFrame:
    """A discharge export's CSV files as a typed table.

    Names become snake_case, missing-value marks become null, and columns that no row
    fills are dropped.  A value that its column's type cannot hold is null.
    """
    export = drop_empty_columns(read_export(spark, path))
    return coerce_types(export, {c: kind for c, kind in DISCHARGE_TYPES.items() if c in export.columns})
