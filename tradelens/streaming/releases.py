"""Releases that count as a whole, although their rows may arrive in several batches.

What a release says can change with every row that still arrives: an invalid
row refuses all of it, a header gives its columns their meaning. So all rows
are kept as they came, and a batch works out anew what the releases that it
touches say. The published table is the one that was stored before any
release, with the latest release's values on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators.joins import broadcast_if_small
from tradelens.operators.merge import any_null, merge_by_key
from tradelens.operators.series import keep_last
from tradelens.sources.sinks import path_exists, read_table, recover_table, replace_table, upsert_table


def add_arrivals(spark: SparkSession, target: str, batch: DataFrame, release: str, keys: list[str]) -> DataFrame:
    """Keeps a batch's rows and gives all rows so far of the releases that it touches.

    ``keys`` tell the rows of a release apart; a row that arrives again counts once.
    """
    path = f"{target}-arrived"
    upsert_table(spark, path, batch.dropDuplicates([release, *keys]), [release, *keys], partition_by=[release])
    touched = broadcast_if_small(batch.select(release).distinct())
    return read_table(spark, path, batch.schema).join(touched, release, "left_semi")


def keep_baseline(spark: SparkSession, target: str, stored: DataFrame) -> None:
    """Copies the table as it was before any release, once."""
    path = f"{target}-baseline"
    for each in (path, target):
        recover_table(spark, each)
    if not path_exists(spark, path):
        replace_table(spark, stored, path)
    if not path_exists(spark, target):
        replace_table(spark, stored, target)


def publish(spark: SparkSession, target: str, said: DataFrame, release: str, touched: DataFrame,
            keys: list[str]) -> None:
    """Replaces what the touched releases say and publishes the table that follows from all of them.

    ``said`` has the release and the columns of the table, one row for a key
    of a release. A touched release without rows takes back what it said
    before. For each key the greatest release name wins, whenever it arrived.
    """
    path = f"{target}-said"
    recover_table(spark, path, [release])
    # A release without rows keeps one without a key, so that its part of the table is replaced.
    replace_table(spark, touched.select(release).distinct().join(said, release, "left"), path, [release])
    baseline = spark.read.parquet(f"{target}-baseline")
    valid = read_table(spark, path, said.schema).filter(~any_null(keys))
    latest = keep_last(valid, keys, release).select(*baseline.columns)
    replace_table(spark, merge_by_key(baseline, latest, keys), target)

