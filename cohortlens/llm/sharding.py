"""Weighted shards by rendezvous hashing of stable record keys.

Every record scores every shard from a hash of its key and the shard's number
and goes to the best one.  The choice depends on the key and the shards alone,
so a new shard takes records from the others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together; slots are numbered within blocks and then shifted.
BLOCK_ROWS = 200_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) with the best score for ``key``; a shard's share follows its weight."""
    scores = []
    for shard, weight in enumerate(weights):
        # A fraction inside (0, 1) from the hash's upper 53 bits.
        fraction = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(float(weight)) / -F.log(fraction)).alias("score"), F.lit(-shard).alias("shard")))
    return (-F.greatest(*scores)["shard"]).cast("int") if len(scores) > 1 else F.lit(0)


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Deal documents over shards and number them within each shard.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 1), ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps within
    the shard) and ``grown_shard`` (the shard if one more of mean weight joined).

    A null text counts as empty.  Rows with equal or null ``doc_id`` share a
    shard.  Slots are numbered by blocks of bounded size: counts of all blocks
    give each block's first slot, so no task has to order a whole shard.
    """
    grown = [*weights, sum(weights) / len(weights)]
    blocks = F.lit(1 + docs.count() // BLOCK_ROWS)
    place = {"shard": rendezvous_shard(F.col("doc_id"), weights), "block": F.pmod(F.xxhash64("doc_id", F.lit("block")), blocks)}
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        docs.select("doc_id").withColumns(place).groupBy("shard", "block").count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumns(place)
        .withColumn("place", F.row_number().over(within) - 1)
        .join(firsts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"),
            rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
        )
    )
