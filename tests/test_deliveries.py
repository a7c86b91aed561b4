"""Forms in raw exports, and their current versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.plans.deliveries import current_forms, file_manifest, read_discharge_export, read_two_row_header_export
from cohortlens.sources.exports import parse_two_row_exports, read_files
from cohortlens.streaming.deliveries import form_versions, merge_versions, take_in_deliveries


def export(rows: list[list[str]]) -> str:
    """A made-up export of two questions and a note."""
    out = io.StringIO()
    head = [["", "", "", "", "", "1. Feeling, tense", "", "2. Sleep\nat night", "", "Staff notes"],
            ["Form ID", "Client System ID", "Provider System ID", "Collection", "Date Completed", "Response", "Score", "Response", "Score", "Text"]]
    csv.writer(out).writerows(head + rows)
    return out.getvalue()


def test_forms_survive_a_round_trip(spark, tmp_path):
    (tmp_path / "deep" / "er").mkdir(parents=True)
    text = "\ufeff" + export([["1", "c1", "p", "Initial", "2024-01-02", "Often, \"very\"", "3", "-", "N/A", "two\nlines"], ["", "c2", "p"]])
    (tmp_path / "deep" / "er" / "a.CSV").write_text(text, encoding="utf-8", newline="")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "note.txt").write_text("not an export")
    files = read_files(spark, str(tmp_path))
    assert files.count() == 1
    first, second = sorted(parse_two_row_exports(files).collect(), key=lambda r: r.record_number)
    assert (first.form_id, first.client_system_id, first.notes) == ("1", "c1", ["two\nlines"])
    assert [tuple(a) for a in first.answers] == [("1. Feeling, tense", 'Often, "very"', "3"), ("2. Sleep at night", None, None)]
    assert (second.form_id, second.collection, [a.response for a in second.answers]) == (None, None, [None, None])


FILES = "file_id long, file_path string, delivered_at timestamp, content string"


def form(number: str, answer: str) -> list[str]:
    return [number, "c", "p", "Initial", "2025-01-01", answer, "1", "x", "1", ""]


def deliveries() -> list[tuple]:
    """Made-up files: a form that comes three times, IDs that are none, a note and an empty file."""
    day = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    return [
        (1, "drop/q/PSS/a.csv", day[0], export([form("7", "first"), ["", "c"], form("9" * 20, "too large")])),
        (2, "drop/q/PSS/late/b.CSV", day[1], export([form("7", "second"), form("7", "-"), form("8", "only")])),
        (3, "drop/q/PSS/note.txt", day[2], "not an export"),
        (4, "drop/q/PSS/empty.csv", day[2], ""),
        (5, "drop/q/GAD-7/old.csv", day[0], export([form("7", "older file"), form("x1", "no number")])),
    ]


def state(forms) -> set:
    return {(f.form_id, f.version.file_id, f.version.instrument, tuple(f.version.answers), f.n_deliveries, f.first_delivered_at.day) for f in forms.collect()}


@pytest.mark.parametrize("order", [[[0, 1, 2, 3, 4]], [[4], [1, 3], [2], [0]], [[1], [0, 1], [4, 2, 0], [], [3, 4]]])
def test_files_may_come_in_any_order_and_twice(spark, tmp_path, order):
    """One run over all files, and several runs, some with files that were taken in before."""
    files = deliveries()
    for number, places in enumerate(order):
        arrived = spark.createDataFrame([files[i] for i in places], FILES)
        arrived.coalesce(1).write.parquet(str(tmp_path / "in" / f"delivery={number}"))
        forms, records = take_in_deliveries(spark, f"{tmp_path}/in/*", str(tmp_path / "intake"))
    assert state(forms) == {(7, 2, "PSS", (None, "x"), 4, 1), (8, 2, "PSS", ("only", "x"), 1, 2)}
    assert records.count() == 8


def test_an_interrupted_run_is_finished_by_the_next(spark, tmp_path):
    files = deliveries()
    spark.createDataFrame(files[:1], FILES).write.parquet(str(tmp_path / "in" / "delivery=1"))
    take_in_deliveries(spark, f"{tmp_path}/in/*", str(tmp_path / "intake"))
    # The stream took in the file, but the table of forms was not written to its end.
    (tmp_path / "intake" / "forms" / "1" / "_SUCCESS").unlink()
    spark.createDataFrame(files[1:], FILES).write.parquet(str(tmp_path / "in" / "delivery=2"))
    forms, _ = take_in_deliveries(spark, f"{tmp_path}/in/*", str(tmp_path / "intake"))
    assert {(f.form_id, f.n_deliveries) for f in forms.collect()} == {(7, 4), (8, 1)}


def test_current_forms_of_all_deliveries(spark, sf_small):
    """The stream's result equals one pass over the whole table."""
    forms = current_forms(spark, sf_small)
    whole = form_versions(read_two_row_header_export(spark, sf_small))
    assert sorted(map(str, forms.collect())) == sorted(map(str, whole.select("form_id", "version.*", "n_deliveries", "first_delivered_at").collect()))
    assert forms.count() > 0


def test_answers_are_neither_sorted_nor_grouped(spark, sf_small):
    """Sorting holds a task's rows in memory, so only keys and counts may be sorted."""
    forms = form_versions(read_two_row_header_export(spark, sf_small))
    for found in (forms, merge_versions(forms, forms)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        sorting = [line for line in plan.splitlines() if re.search(r"\b(Sort|SortAggregate|SortMergeJoin)\b", line)]
        assert sorting and not [line for line in sorting if "version" in line or "answers" in line]


def test_records_are_written_unsorted(spark, tmp_path, monkeypatch):
    """Spark sorts rows by folder before writing unless more than one file may stay open; the session keeps its setting."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(setting), []
    start = DataStreamWriter.start

    def watched(stream):
        during.append(spark.conf.get(setting))
        return start(stream)

    monkeypatch.setattr(DataStreamWriter, "start", watched)
    spark.createDataFrame(deliveries(), FILES).write.parquet(str(tmp_path / "in"))
    forms, _ = take_in_deliveries(spark, f"{tmp_path}/in", str(tmp_path / "intake"))
    assert forms.count() == 2
    assert during == ["2"] and spark.conf.get(setting) == before


def test_manifest_lists_empty_files(spark, sf_medium):
    files = file_manifest(spark, sf_medium).collect()
    assert len({f.file_id for f in files}) == len(files)
    assert any(f.n_forms == 0 for f in files) and all(f.file.lower().endswith(".csv") for f in files)


def test_discharge_export_is_typed(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'Row ID,"Client System ID",Pre Score,Pre Score,Intervention Start,1st Note,Unused\n'
        '1,c1,3.5,x,2025-01-02,"a, ""b""",-\n2, N/A ,many,NA,soon,-,\n', encoding="utf-8")
    found = read_discharge_export(spark, str(tmp_path))
    assert found.columns == ["row_id", "client_system_id", "pre_score", "pre_score_2", "intervention_start", "x1st_note"]
    assert [tuple(map(str, r)) for r in found.orderBy("row_id").collect()] == [
        ("1", "c1", "3.5", "x", "2025-01-02", 'a, "b"'), ("2", "None", "None", "None", "None", "None")]
