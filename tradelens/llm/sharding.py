"""Rendezvous hashing: documents spread over weighted shards by their key alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.numbering import numbered, read_documents

SHARDS = 8


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, in which a key scores best.

    Every shard draws an even random number u in (0, 1) from the key and its
    own number, and the smallest -ln(u) / weight wins. So a shard receives
    keys in proportion to its weight, and a shard added at the end changes no
    other shard's score: keys move only into it. Null keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    costs = [-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53))
             / F.lit(float(weight)) for shard, weight in enumerate(weights)]
    row = F.array(*costs)
    return (F.array_position(row, F.array_min(row)) - 1).cast("int")


def shard_documents(docs: DataFrame, weights: list[float], added_weight: float = 1.0) -> DataFrame:
    """Places every document in a shard and gives it a slot there.

    Adds to ``doc_id`` and ``text``'s measures: the shard, the slot (gapless
    from 0 in each shard, by ascending id, null ids first) and the shard after
    one more of ``added_weight`` joins. A null text has size 1, as an empty
    one. Repeated rows share their shard and take a slot each.
    """
    measured = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous(F.col("doc_id"), weights).alias("shard"),
        rendezvous(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"))
    placed = numbered(measured, [F.col("shard"), F.col("doc_id")])
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .withColumn("slot", F.col("number") - F.col("first")).drop("number", "first"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over eight equal shards, by document id."""
    return (shard_documents(read_documents(spark, sf_dir), [1.0] * SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    "grown_shard"))
