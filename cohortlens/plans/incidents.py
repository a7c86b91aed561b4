"""Notices to the clients named in a data incident.

The incident list names providers as people wrote them, without an ID.  Each
name is looked up in the grantee master, and where it is not found there, in the
other names kept for grantees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import format_provider_id, norm_key, provider_digits, squish
from cohortlens.operators.frames import bridge_join, join_normalized
from cohortlens.plans.cleaning import clean_episodes_frame, unique_client_rows
from cohortlens.session import write_table
from cohortlens.sources import read_table


def provider_directory(grantees: DataFrame) -> DataFrame:
    """Each provider name of the master with its usual spelling and the ID digits behind it.

    ``digits`` is null for a name that several providers share.
    """
    named = grantees.select(norm_key("provider_name").alias("name"), squish("provider_name").alias("spelling"), provider_digits("provider_id").alias("digits"))
    # Of spellings in capitals and in mixed case, the latter sorts last.
    return named.where("name <> ''").groupBy("name").agg(
        F.max("spelling").alias("provider_name"), F.when(F.count_distinct("digits") == 1, F.min("digits")).alias("digits"))


def other_names(names: DataFrame, directory: DataFrame) -> DataFrame:
    """Crosswalk from other names (``from_key``) to master names (``to_key``), where only one provider has the name."""
    master = directory.where("digits is not null").groupBy("digits").agg(F.min("name").alias("to_key"))
    known = names.select(norm_key("official_name").alias("from_key"), provider_digits("provider_id").alias("digits")).where("from_key <> ''")
    single = known.groupBy("from_key").agg(F.count_distinct("digits").alias("n"), F.min("digits").alias("digits")).where("n = 1")
    return single.join(master, "digits").select("from_key", "to_key")


def incident_notices_frame(incidents: DataFrame, grantees: DataFrame, names: DataFrame, episodes: DataFrame, profiles: DataFrame) -> DataFrame:
    """One notice for each client and provider on the incident list.

    ``matched_by`` tells how the provider was found: by its ``direct`` name, over the
    ``crosswalk`` of other names, or not (null).  A name of several providers has no
    ``provider_id``.  ``addressee`` is the caregiver of a child, else the client, and null
    for clients of unknown type.
    """
    listed = incidents.groupBy(squish("system_client_id").alias("client_system_id"), norm_key("provider_name").alias("listed_name")).agg(
        F.array_join(F.array_sort(F.collect_set(F.nullif(squish("location_name"), F.lit("")))), "; ").alias("locations"))
    directory = provider_directory(grantees)
    asked = listed.select("listed_name", F.col("listed_name").alias("name")).distinct()
    found = bridge_join(asked, directory, other_names(names, directory), "name").drop("name")
    treated = episodes.where("intervention_start is not null").groupBy(
        squish("client_system_id").alias("client_system_id"), provider_digits("provider_id").alias("digits")
    ).agg(F.bool_or(F.col("intervention_end").isNull()).alias("open"))
    kinds = unique_client_rows(profiles).select(squish("client_system_id").alias("profile_id"), squish("client_type").alias("client_type"))
    notices = join_normalized(listed, found.withColumnRenamed("listed_name", "found_name"), "listed_name", "found_name", "left")
    addressee = F.when(F.col("client_type") == "Child (0-15)", "caregiver").when(F.col("client_type").isin("Youth (16-25)", "Parent/Caregiver"), "client")
    return notices.join(treated, ["client_system_id", "digits"], "left").join(kinds, F.col("client_system_id") == F.col("profile_id"), "left").select(
        "client_system_id", F.coalesce("provider_name", "listed_name").alias("provider_name"), format_provider_id(F.col("digits")).alias("provider_id"),
        "matched_by", "locations", addressee.alias("addressee"), F.coalesce("open", F.lit(False)).alias("in_treatment"))


def incident_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to tell about a data incident, and through which provider; saved as a table."""
    incidents, grantees, names, episodes, profiles = (
        read_table(spark, data_dir, name) for name in ("incident_clients", "grantees", "grantee_names", "episodes", "client_profiles"))
    return write_table(incident_notices_frame(incidents, grantees, names, clean_episodes_frame(episodes), profiles), "incident_notices")
