"""The stacked report tabulation against a brute-force count, and the
published report's disclosure rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.plans.reports import _cells, mean_ages, period_report, stacked_tables


def brute_force(rows, threshold):
    """Per table: cells and totals counted in Python, then suppressed."""
    out = {}
    tables = {
        "by_type": lambda r: (r[1], r[2], r[0]),   # distinct clients
        "reasons": lambda r: (r[3], r[2], None),  # rows
    }
    for name, pick in tables.items():
        entries = [pick(r) for r in rows]
        entries = [e for e in entries if e[0] is not None and e[1] is not None]
        row_levels = {e[0] for e in entries}
        col_levels = {e[1] for e in entries}
        distinct = name == "by_type"
        for c in col_levels:
            in_col = [e for e in entries if e[1] == c]
            cells = {}
            for rl in row_levels:
                hits = [e for e in in_col if e[0] == rl]
                cells[rl] = len({e[2] for e in hits}) if distinct else len(hits)
            total = len({e[2] for e in in_col}) if distinct else len(in_col)
            hidden_any = any(n < threshold for n in cells.values())
            for rl, n in cells.items():
                out[(name, rl, c)] = "<11" if n < threshold else str(n)
            out[(name, "Total", c)] = "<11" if hidden_any or total < threshold else str(total)
    return out


def test_stacked_tables_match_brute_force(spark):
    # made-up rows: (client, type, round, reason)
    rows = []
    for i in range(60):
        rows.append((f"c{i % 23}", ["A", "B", None][i % 3], str(1 + i % 2), ["done", "left", None, "done"][i % 4]))
    rows += [("c1", "A", "1", "done")] * 5   # one client repeated
    df = spark.createDataFrame(rows, "client string, type string, round string, reason string")
    got = stacked_tables(
        [(df, [_cells("by_type", F.col("type"), F.col("round"), "client"),
               _cells("reasons", F.col("reason"), F.col("round"))])],
        {"by_type"}, threshold=11).collect()
    assert {(r.table, r.row_label, r.column_label): r.cell for r in got} == brute_force(rows, 11)


def test_period_report_discloses_no_small_count(spark, sf_medium):
    rows = period_report(spark, sf_medium).collect()
    assert rows
    by_column = {}
    for r in rows:
        if r.table == "mean_age_by_type":
            continue
        assert r.cell == "<11" or int(r.cell) >= 11
        by_column.setdefault((r.table, r.column_label), []).append(r)
    for cells in by_column.values():
        total = [c for c in cells if c.row_label == "Total"]
        assert len(total) == 1
        if any(c.cell == "<11" for c in cells if c.row_label != "Total"):
            assert total[0].cell == "<11"
        # a visible percent would give a hidden total back
        assert {c.pct == "suppressed" for c in cells} == {total[0].cell == "<11"}


def test_mean_ages_disappear_with_their_cells(spark):
    """Made-up cells: one shown, one hidden, one whose clients mostly gave no age."""
    episodes = [(f"{kind}{i}", kind, "1", str(age) if i < ages else "No Age Provided") for kind, n, ages, age in
                [("Child", 12, 12, 9), ("Youth", 10, 10, 20), ("Parent", 15, 3, 40)] for i in range(n)]
    df = spark.createDataFrame(episodes + episodes[:3], "client_system_id string, client_type string, funding_round string, age_at_start_of_treatment_in_years string")
    counts = spark.createDataFrame([("clients_by_type", kind, "1", cell) for kind, cell in [("Child", "12"), ("Youth", "<11"), ("Parent", "15")]],
                                   "table string, row_label string, column_label string, cell string")
    found = {r.row_label: r.cell for r in mean_ages(df, counts, 11).collect()}
    assert found == {"Child": "9.0", "Youth": "suppressed", "Parent": "suppressed"}


def test_the_report_has_satisfaction_by_round(spark, sf_medium):
    rows = period_report(spark, sf_medium).collect()
    by_round = {r.column_label for r in rows if r.table == "satisfaction_top_box_by_round"}
    assert by_round and by_round <= {"1", "2", "3", "4", "5"}
    hidden = {(r.row_label, r.column_label) for r in rows if r.table == "clients_by_type" and r.cell == "<11"}
    assert all(r.cell == "suppressed" for r in rows if r.table == "mean_age_by_type" and (r.row_label, r.column_label) in hidden)
