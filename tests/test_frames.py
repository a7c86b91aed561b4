"""Worked cases for the general DataFrame operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import frames as O


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_drop_empty_columns_and_coerce_types(spark):
    df = spark.createDataFrame([("1", None, "x"), ("b", None, None)], "a string, empty string, c string")
    assert O.drop_empty_columns(df).columns == ["a", "c"]
    assert rows(O.coerce_types(df, {"a": "int"}), "a") == [(1,), (None,)]


def test_recode_and_collapse_levels(spark):
    df = spark.createDataFrame([("Housed",), ("Unhoused",), ("Shelter",), ("Couch",), (None,)], "h string")
    out = df.select(
        O.recode("h", {"Housed": 1, "Unhoused": 2}).alias("code"),
        O.collapse_levels("h", ["Housed", "Unhoused"], merge={"Shelter": "Unhoused"},
                          null_as="No Response").alias("level"))
    assert rows(out, "code", "level") == sorted(
        [(1, "Housed"), (2, "Unhoused"), (None, "Unhoused"), (None, "Other"), (None, "No Response")], key=str)


def test_classify_first_match_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 3), (None, 3), (0, 1), (None, None)], "c int, r int")
    label = O.classify_first_match([(F.col("c") == 1, "corrective"), (F.col("r") == 3, "high_risk")], "routine")
    assert [r.l for r in df.select(label.alias("l")).collect()] == ["corrective", "high_risk", "routine", "routine"]


def test_coalesce_variants_tolerates_absent_columns(spark):
    df = spark.createDataFrame([(None, 4.0, 1), (5.0, None, 2)], "q1a double, q1b double, id int")
    out = O.coalesce_variants(df, "q1", ["q1a", "q1b", "q1c"])
    assert out.columns == ["id", "q1"]
    assert rows(out, "id", "q1") == [(1, 4.0), (2, 5.0)]


def test_order_levels(spark):
    df = spark.createDataFrame([("mild",), ("severe",), ("other",)], "b string")
    got = [r.o for r in df.select(O.order_levels("b", ["minimal", "mild", "severe"]).alias("o")).collect()]
    assert got == [2, 3, None]


def test_override_values(spark):
    df = spark.createDataFrame([("g1", "No Funding Round Selected"), ("g2", "2"), ("g3", None), ("g4", "1")],
                               "grant string, round string")
    rules = spark.createDataFrame([("g1", "3"), ("g2", "4"), ("g3", "5")], "grant string, value string")
    always = O.override_values(df, rules, "grant", "round")
    assert rows(always, "grant", "round") == [("g1", "3"), ("g2", "4"), ("g3", "5"), ("g4", "1")]
    placeholders = O.override_values(df, rules, "grant", "round", only_over=["No Funding Round Selected", None])
    assert rows(placeholders, "grant", "round") == [("g1", "3"), ("g2", "2"), ("g3", "5"), ("g4", "1")]


def test_join_first_match_and_normalized_join(spark):
    left = spark.createDataFrame([("c1", "P1"), ("c2", "P2")], "client string, provider string")
    right = spark.createDataFrame([("P1", "2024-02-01", "North"), ("P1", "2024-01-01", "South")],
                                  "provider string, since string, region string")
    first = O.join_first_match(left, right, ["provider"], ["client"], ["since"])
    assert rows(first, "client", "region") == [("c1", "South"), ("c2", None)]
    a = spark.createDataFrame([("  Oak  Clinic",)], "name string")
    b = spark.createDataFrame([("oak clinic", 7)], "site string, n int")
    assert O.join_normalized(a, b, "name", "site").count() == 1


def test_bridge_join_matches_leftovers_through_crosswalk(spark):
    left = spark.createDataFrame([("Oak", 1), ("Pine Inc", 2), ("Elm", 3)], "name string, v int")
    right = spark.createDataFrame([("Oak", "A"), ("Pine", "B")], "name string, region string")
    cw = spark.createDataFrame([("Pine Inc", "Pine")], "from_key string, to_key string")
    out = O.bridge_join(left, right, cw, "name")
    assert rows(out, "name", "v", "region", "matched_by") == [
        ("Oak", 1, "A", "direct"), ("Pine", 2, "B", "crosswalk")]


def test_filter_groups_and_label_by_share(spark):
    df = spark.createDataFrame([("r1", "EBP")] * 3 + [("r1", "CDEP")] + [("r2", "EBP"), ("r2", None)],
                               "round string, kind string")
    assert O.filter_groups(df, ["round"], 3).select("round").distinct().collect()[0][0] == "r1"
    lab = {r["round"]: (r.n, r.share_ebp, r.label) for r in O.label_by_share(df, ["round"], "kind", ["EBP", "CDEP"]).collect()}
    assert lab == {"r1": (4, 0.75, "Mostly EBP"), "r2": (2, 0.5, "Mixed")}


def test_crosstab_percent_and_format(spark):
    t = spark.createDataFrame([("a", "1", 3), ("b", "1", 1), ("a", "2", 0), ("b", "2", 2)],
                              "r string, c string, n long")
    pct = O.crosstab_percent(t, "r", "c")
    assert rows(pct, "r", "c", "pct") == [("a", "1", 75.0), ("a", "2", 0.0), ("b", "1", 25.0), ("b", "2", 100.0)]
    wide = O.format_crosstab(pct, "r", "c")
    assert rows(wide, "r", "1", "2") == [("a", "75.0% (3)", "0.0% (0)"), ("b", "25.0% (1)", "100.0% (2)")]


def test_group_gap_drops_one_sided_keys(spark):
    df = spark.createDataFrame([("p1", "Urban", 60.0), ("p1", "Rural", 50.0), ("p2", "Urban", 70.0)],
                               "provider string, area string, rate double")
    out = O.group_gap(df, ["provider"], "area", "Urban", "Rural", "rate")
    assert rows(out, "provider", "rate_Urban", "rate_Rural", "gap") == [("p1", 60.0, 50.0, 10.0)]


def test_union_tagged_and_reshape_round_trip(spark):
    a = spark.createDataFrame([(1, 2.0)], "id int, x double")
    b = spark.createDataFrame([(2, "t")], "id int, y string")
    u = O.union_tagged({"a": a, "b": b})
    assert rows(u, "id", "x", "y", "source") == [(1, 2.0, None, "a"), (2, None, "t", "b")]
    wide = spark.createDataFrame([(1, "3", None), (2, "1", "2")], "id int, q1 string, q2 string")
    long = O.to_long(wide, ["id"], ["q1", "q2"], "question", "answer")
    assert long.count() == 4
    back = O.to_wide(long, ["id"], "question", "answer", ["q1", "q2"])
    assert rows(back, "id", "q1", "q2") == rows(wide, "id", "q1", "q2")


def test_top_k(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(50)], "id int, v int")
    assert [r.id for r in O.top_k(df, [F.col("v").desc(), F.col("id")], 3).collect()] == [6, 13, 20]
