"""Keyed merges (upserts) of a batch of rows into a stored table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.joins import fits_broadcast, never_broadcast


def any_null(keys: list[str]) -> Column:
    """True when any key column is NULL (such a key never matches)."""
    return reduce(or_, [F.col(k).isNull() for k in keys])


def refuse_repeated_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raises if two rows of a batch have the same key, as either could win.

    Keys with a NULL match nothing, so they may repeat. Rows are counted per
    key before they are shuffled.
    """
    repeated = batch.filter(~any_null(keys)).groupBy(*keys).count().filter("count > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"several rows of the batch share a key {keys}, such as "
                         + ", ".join(str(tuple(row[key] for key in keys)) for row in repeated))


def with_kept_columns(updates: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows with the stored values of the columns that the batch lacks.

    A row whose key is not stored has NULL there. Only the keys and the
    lacking columns of the stored table are read.
    """
    lacking = [c for c in stored.columns if c not in updates.columns]
    if not lacking:
        return updates
    kept = stored.filter(~any_null(keys)).select(*keys, *lacking)
    return updates.join(never_broadcast(kept), keys, "left")


def merge_by_key(stored: DataFrame, updates: DataFrame, keys: list[str],
                 prune_by: list[str] | None = None) -> DataFrame:
    """Batch rows replace stored rows with an equal key; other stored rows stay.

    A batch may have the keys and some columns only: the others keep their
    stored values, and are NULL in new rows.

    A NULL in any key column never matches, so such stored rows are kept
    without taking part in the join: all NULL keys would otherwise hash to
    one shuffle partition and make it the hot task of the merge. ``updates``
    must already hold one row per key. The anti join shuffles both sides on
    the key columns, which are high-cardinality, so the batch keys never pass
    through Spark's driver.

    ``prune_by`` names low-cardinality key columns (a month, a year) whose
    batch values bound the matches: stored rows with other values bypass the
    join through a broadcast anti join, so only the stored rows of the
    batch's months are shuffled. The batch's values are counted first, so
    ``updates`` should be cheap to read twice (staged); when they are too many
    to broadcast, the merge does not prune.
    """
    updates = with_kept_columns(updates, stored, keys)
    batch_keys = updates.select(*keys).filter(~any_null(keys))
    keyed = stored.filter(~any_null(keys))
    untouched = None
    touched = updates.select(*prune_by).distinct() if prune_by else None
    if touched is not None and fits_broadcast(touched):
        untouched = keyed.join(F.broadcast(touched), prune_by, "left_anti")
        keyed = keyed.join(F.broadcast(touched), prune_by, "left_semi")
    kept = keyed.join(never_broadcast(batch_keys), keys, "left_anti").select(*stored.columns)
    if untouched is not None:
        kept = kept.unionByName(untouched.select(*stored.columns))
    unkeyed = stored.filter(any_null(keys)).select(*stored.columns)
    return kept.unionByName(unkeyed).unionByName(updates.select(*stored.columns))


# Stored events are partitioned by source and a hash bucket of the event key.
# Both are fixed by the key, so an event never changes partition (its time
# may change), and a merge rewrites only the buckets its keys fall in.
EVENT_PARTITIONS = ["source", "key_bucket"]
DEFAULT_EVENT_BUCKETS = 64


def with_key_bucket(events: DataFrame, buckets: int = DEFAULT_EVENT_BUCKETS) -> DataFrame:
    """Adds ``key_bucket``, a stable hash bucket of ``event_key``."""
    return events.withColumn("key_bucket",
                             F.pmod(F.xxhash64("event_key"), F.lit(buckets)).cast("int"))


# Groups in which new events are numbered; their sizes are added up in one task.
ID_BUCKETS = 4096


def with_event_ids(new_events: DataFrame, stored: DataFrame) -> DataFrame:
    """Gives events the id stored for their key, or one above the largest stored id.

    ``new_events`` holds one row per key. New keys are numbered within hash
    buckets, and each bucket starts where the ones before it end, so ids are
    unique without a pass of all events through one task. The same events
    over the same stored table get the same ids.
    """
    last = stored.agg(F.max("id")).first()[0] or 0
    known = (stored.filter(F.col("event_key").isNotNull())
             .groupBy("event_key").agg(F.min("id").alias("_known")))
    events = (new_events.drop("id").join(never_broadcast(known), "event_key", "left")
              .withColumn("_bucket", F.pmod(F.xxhash64("event_key"), F.lit(ID_BUCKETS)))
              .withColumn("_new", F.col("_known").isNull()))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (events.filter("_new").groupBy("_bucket").count()
              .select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_bucket", "_new").orderBy("event_key"))
    return (events.withColumn("_place", place)
            .join(F.broadcast(starts), "_bucket", "left")  # at most ID_BUCKETS rows
            .withColumn("id", F.coalesce("_known", F.lit(last) + F.col("_before") + F.col("_place")))
            .drop("_known", "_bucket", "_new", "_place", "_before"))


def merge_events(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert disruption events by ``event_key``; every stored key keeps its id."""
    fresh = with_event_ids(new_events, stored)
    return merge_by_key(stored, fresh.select(*stored.columns), ["event_key"])
