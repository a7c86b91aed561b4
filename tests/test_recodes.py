"""Recoded demographics and grantee characteristics on hand-written rows."""

from __future__ import annotations

from cohortlens.plans.recodes import grantee_characteristics_frame, grantee_table_frame, recode_demographics_frame


def test_demographics_are_recoded(spark):
    rows = [
        ("a", "mexican , No Ethnicity Selected", " White,Other Race", "english", "Farsi", "Housed"),
        ("b", "Irish,Irish", "No Race Selected", "don't know", None, "Shelter"),
        ("c", "Martian", None, "Spanish ", "SPANISH", "unhoused"), ("d", None, "", "", "", ""),
    ]
    names = "client_system_id string, ethnicity string, race string, preferred_language string, primary_language string, housing_status string"
    frame = spark.createDataFrame(rows, names).selectExpr("*", "'1' AS provider_id", "1L AS row_id")
    assert sorted(tuple(r) for r in recode_demographics_frame(frame).collect()) == [
        ("a", 12, "mexican", "White", "English", "Other", "Housed"),
        ("b", 88, "2+ ethnicities selected", "No Race Selected", None, None, "Other (i.e. treatment facility)"),
        ("c", None, "Martian", None, "Spanish", "Spanish", "Unhoused"),
        ("d", None, None, "", None, None, None),
    ]


def test_grantees_are_counted_between_and_within_rounds(spark):
    rows = [("Round 1", "T", "School", "EBP", 11), ("Round 1", "T ", "", "CDEP", 2), ("Round 3", "U", "School", None, None), (None, "T", "School", "EBP", 1)]
    frame = spark.createDataFrame(rows, "round_label string, grant_track string, entity_type string, ebp_group string, region int")
    found = {(r.characteristic, r.level, r.round): r for r in grantee_characteristics_frame(frame).collect()}
    assert len(found) == 7 * 6
    assert found["grant_track", "T", "All Rounds"].cell == "2 (66.7%)"
    assert found["grant_track", "T", "Round 1"].pct_of_level == 100.0
    assert found["grant_track", "T", "Round 3"].cell == "0 (0.0%)"
    assert found["region", "Statewide", "Round 1"].cell == "1 (50.0%)"
    assert found["ebp_group", "EBP", "Round 3"].pct_of_round == 0.0


def test_printed_table_takes_missing_regions_from_the_county(spark):
    rows = [("Round 1", "U", "X", None, None, "Elm"), ("Round 2", "T", "X", None, 2, "Elm"), ("Round 2", "T", "X", None, None, "Ash"), ("Round 2", "T", "X", None, 11, None)]
    grantees = spark.createDataFrame(rows, "round_label string, grant_track string, entity_type string, ebp_group string, region int, county string")
    regions = spark.createDataFrame([("Elm", 10), ("Oak", 3)], "county string, region int")
    found = [tuple(r) for r in grantee_table_frame(grantees, regions).orderBy("characteristic", "position").collect()]
    none, all_of = "0 (0.0%)", "1 (100.0%)"
    assert found == [
        ("entity_type", 1, "X", all_of, "3 (100.0%)", none, none, none, "4 (100.0%)"),
        ("grant_track", 1, "T", none, "3 (100.0%)", none, none, none, "3 (75.0%)"),
        ("grant_track", 2, "U", all_of, none, none, none, none, "1 (25.0%)"),
        ("region", 1, "Region 2", none, "1 (50.0%)", none, none, none, "1 (33.3%)"),
        ("region", 2, "Region 10", all_of, none, none, none, none, "1 (33.3%)"),
        ("region", 3, "Statewide", none, "1 (50.0%)", none, none, none, "1 (33.3%)"),
    ]
