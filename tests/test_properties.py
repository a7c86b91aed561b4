"""Properties: results do not depend on partitioning, margins add up,
hidden cells stay hidden, and the drawn sample matches its plan."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators.dedupe import drop_duplicated_keys, first_per_key
from cohortlens.operators.pairing import pair_first_last
from cohortlens.operators.tabulate import suppress_column
from cohortlens.plans import audits, scoring, tables

FORM = st.tuples(
    st.sampled_from(["c1", "c2", "c3", "c4"]),
    st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 3, 1)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=27).map(float)),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(FORM, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_pairing_ignores_partitioning(spark, forms, parts):
    rows = [(i, c, d, s) for i, (c, d, s) in enumerate(forms)]
    df = spark.createDataFrame(rows, "row_id long, client_system_id string, date date, score double")
    a = pair_first_last(df, ["client_system_id"], ["score"]).collect()
    b = pair_first_last(df.repartition(parts, "row_id"), ["client_system_id"], ["score"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    # brute force: first and last row per client by (date, row_id)
    by_client: dict[str, list] = {}
    for r in rows:
        by_client.setdefault(r[1], []).append(r)
    expected = {}
    for c, rs in by_client.items():
        if len(rs) >= 2:
            rs = sorted(rs, key=lambda r: (r[2], r[0]))
            expected[c] = (len(rs), rs[0][0], rs[0][3], rs[-1][0], rs[-1][3])
    got = {r.client_system_id: (r.n_assessments, r.initial_row_id, r.initial_score,
                                r.follow_up_row_id, r.follow_up_score) for r in a}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 9)), min_size=1, max_size=30))
def test_drop_duplicated_keys_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "row_id long, k string, v int")
    keep = drop_duplicated_keys(df, ["k"]).select("row_id").collect()
    counts: dict[str, int] = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    assert sorted(r.row_id for r in keep) == [i for i, (k, _) in enumerate(rows) if counts[k] == 1]
    first = {r.k: r.row_id for r in first_per_key(df, ["k"], ["v", "row_id"]).collect()}
    brute = {}
    for i, (k, v) in sorted(enumerate(rows), key=lambda t: (t[1][1], t[0])):
        brute.setdefault(k, i)
    assert first == brute


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Improved", "No change", "Worsened"]),
                          st.sampled_from(["Q1 2025", "Q2 2025"]), st.integers(0, 40)), min_size=1, max_size=6,
                unique_by=lambda t: (t[0], t[1])))
def test_suppression_never_shows_a_small_count(spark, cells):
    quarters = {q for _, q, _ in cells}
    rows = list(cells)
    for q in quarters:
        rows.append(("Total", q, sum(n for _, qq, n in cells if qq == q)))
    df = spark.createDataFrame(rows, "row string, q string, n long")
    out = suppress_column(df, "q").collect()
    for r in out:
        if r.cell != "<11":
            assert int(r.cell) >= 11
        else:
            assert r.pct == "suppressed"
    for q in quarters:
        body = [r for r in out if r.q == q and r.row != "Total"]
        total = [r for r in out if r.q == q and r.row == "Total"][0]
        if any(r.cell == "<11" for r in body):
            assert total.cell == "<11"


def test_scoring_has_no_python_udf_or_global_window(spark, sf_medium):
    """Scoring, pairing and tabulation stay in the JVM: no Python UDF and no
    window without a partition key over form rows."""
    forms = spark.read.parquet(f"{sf_medium}/symptom_forms.parquet")
    pairs = [scoring.phq9_pairs_frame(forms), scoring.cpss5_pairs_frame(forms)]
    report = tables.suppressed_outcome_frame(scoring.phq9_pairs_frame(forms))
    for df in [*pairs, report]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # pairing shuffles by client only; nothing is gathered into one task
    for df in pairs:
        assert "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()


def test_suppressed_report_cells_are_valid(spark, sf_medium):
    for r in tables.suppressed_outcome_by_quarter(spark, sf_medium).collect():
        assert r.cell == "<11" or int(r.cell) >= 11


def test_band_edges(spark):
    from cohortlens.plans import instruments as I
    df = spark.createDataFrame([(float(v),) for v in (0, 4, 5, 9, 10, 14, 15, 19, 20, 27)], "s double")
    bands = [r.b for r in df.select(I.band_of(F.col("s"), I.PHQ9.bands).alias("b")).collect()]
    assert bands == ["minimal", "minimal", "mild", "mild", "moderate", "moderate",
                     "moderately severe", "moderately severe", "severe", "severe"]


def test_snapshot_diff_of_undated_and_unnamed_rows(spark):
    old, cut, new = (dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (6, 7, 8))
    rows = [
        ("changed", old, "a", "x"), ("changed", old, "b", None), ("changed", cut, "c", None), ("changed", new, None, "y"), ("changed", None, "z", "z"),
        ("equal", old, "a", None), ("equal", new, "a", None), ("equal", new, "a", None),
        ("earlier", old, "a", "x"), ("earlier", None, "b", "y"),
        ("later", cut, "a", "x"), ("undated", None, "a", "x"),
        (None, old, "a", "x"), (None, new, "b", "x"),
    ]
    profiles = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "row_id long, client_system_id string, exported_at timestamp, race string, pregnant string")
    expected = {
        ("changed", "changed", "race", "b", None), ("changed", "changed", "pregnant", None, "y"),
        ("later", "added", None, None, None), ("undated", "added", None, None, None),
        (None, "added", None, None, None), (None, "removed", None, None, None),
    }
    found = [tuple(row) for row in audits.snapshot_diff_frame(profiles).collect()]
    assert len(found) == len(expected) and set(found) == expected
    named = [tuple(row) for row in audits.snapshot_diff_frame(profiles.where("client_system_id is null and row_id = 13")).collect()]
    assert named == [(None, "added", None, None, None)]
    assert audits.snapshot_diff_frame(profiles.limit(0)).count() == 0
