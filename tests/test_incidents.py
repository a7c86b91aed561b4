"""Notices about a data incident on hand-written rows; all clients and names are made up for the test."""

from __future__ import annotations

from cohortlens.plans.incidents import incident_notices_frame


def test_providers_are_found_by_any_name_kept_for_them(spark):
    incidents = spark.createDataFrame([
        ("c1", " oak  CLINIC", "North"), ("c1", "Oak Clinic", "Annex"), ("c1", "Oak Clinic", "North"),
        ("c2", "Old Pine House", None), ("c3", "Shared Name", " "), ("c4", "Nobody", None), ("c5", "Twice Given", None),
    ], "system_client_id string, provider_name string, location_name string")
    grantees = spark.createDataFrame([
        ("OAK CLINIC", "111-22"), ("Oak Clinic", "11122"), ("Pine House", "333"), ("Shared Name", "444"), ("Shared Name", "555"),
    ], "provider_name string, provider_id string")
    names = spark.createDataFrame([
        ("old pine  house", "333"), ("Twice Given", "333"), ("Twice Given", "111-22"), ("", "333"), (None, "333"), ("Nobody", "999"),
    ], "official_name string, provider_id string")
    episodes = spark.createDataFrame([
        ("c1", "111-22", "2025-01-01", "2025-02-01"), ("c1", "11122", "2025-03-01", None), ("c2", "444", "2025-01-01", None), ("c2", "333", None, None),
    ], "client_system_id string, provider_id string, intervention_start string, intervention_end string")
    profiles = spark.createDataFrame([
        (1, "c1", "Child (0-15)"), (2, "c2", "Parent/Caregiver"), (3, "c3", "Youth (16-25)"), (4, "c3", "Child (0-15)"), (5, "c4", "No Client Type Selected"),
    ], "row_id long, client_system_id string, client_type string").selectExpr("*", "'1' AS provider_id")
    found = incident_notices_frame(incidents, grantees, names, episodes, profiles)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("c1", "Oak Clinic", "111-22", "direct", "Annex; North", "caregiver", True),
        ("c2", "Pine House", "333", "crosswalk", "", "client", False),
        ("c3", "Shared Name", None, "direct", "", None, False),
        ("c4", "nobody", None, None, "", None, False),
        ("c5", "twice given", None, None, "", None, False),
    ]
    assert incident_notices_frame(incidents.limit(0), grantees, names, episodes, profiles).count() == 0
