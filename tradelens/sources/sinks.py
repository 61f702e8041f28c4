"""Writing tables: a full merged table to a new folder, or an in-place upsert."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradelens.operators.joins import broadcast_if_small, never_broadcast
from tradelens.operators.merge import merge_by_key, refuse_repeated_keys, with_kept_columns
from tradelens.operators.series import keep_last
from tradelens.session import new_output_dir, shared_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None,
                max_records_per_file: int = 5_000_000) -> None:
    """Writes ``df`` as Parquet, optionally partitioned by columns.

    A partitioned write first rebalances the rows on the partition columns:
    adaptive execution gathers each value's rows into few tasks, so a task
    does not write one small file for every value it happens to hold, and it
    splits a value too large for one task (a hot month or source) into
    several of the advisory partition size. Files are also capped at
    ``max_records_per_file`` rows.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    order = list(partition_by or []) + list(sort_within or [])
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, name: str,
                     partition_by: list[str] | None = None, path: str | None = None,
                     ) -> DataFrame:
    """Writes a table (by default to a new folder below the shared folder) and reads it back.

    Reading the written files back cuts the lineage, so later actions never
    recompute the merge.
    """
    target = path or new_output_dir(spark, name)
    write_table(df, target, partition_by)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


@contextmanager
def staging(spark: SparkSession):
    """Stages intermediate tables for one job and removes them when it ends.

    Yields ``stage(df, name)``, which writes ``df`` to a new folder below the
    shared folder and reads it back. That cuts the lineage, instead of
    caching on executors that may be lost, so later steps (checks, the final
    write) read the staged rows rather than recomputing them. The folders
    are made by this run and deleted on exit, so whatever the job returns
    must read its final table, never a staged one.
    """
    made: list[str] = []

    def stage_df(df: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(spark, f"staged-{name}")
        made.append(path)
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    try:
        yield stage_df
    finally:
        for path in made:
            remove_dir(spark, path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created (a staged intermediate), on any file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, known: StructType) -> DataFrame:
    """A stored table, with the types of ``known`` for the columns named there.

    The type of a partition column is otherwise guessed from its folders.
    """
    found = spark.read.parquet(path).schema
    types = {field.name: field for field in known}
    schema = StructType([types.get(field.name, field) for field in found])
    order = [name for name in known.names if name in found.names]
    return (spark.read.schema(schema).parquet(path)
            .select(*order, *[name for name in found.names if name not in types]))


def _pending(spark: SparkSession, path: str) -> list[str]:
    """Complete replacements of the table at ``path`` that were never published in full."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.pending-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(str(status.getPath()) for status in fs.globStatus(pattern) or ())
    return [each for each in found if path_exists(spark, f"{each}/_SUCCESS")
            and not path_exists(spark, f"{each}/_PUBLISHED")]


def _publish(spark: SparkSession, pending: str, path: str, partition_by: list[str] | None) -> None:
    """Writes a pending replacement over the table, or over the partitions it has rows of."""
    rows = spark.read.parquet(pending)
    if not partition_by:
        write_table(rows, path)
        return
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(rows, path, partition_by)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def recover_table(spark: SparkSession, path: str, partition_by: list[str] | None = None) -> None:
    """Finishes a replacement that an earlier run could not publish.

    The replacement is marked as published and left for its owner to remove.
    """
    for pending in _pending(spark, path):
        _publish(spark, pending, path, partition_by)
        jvm = spark.sparkContext._jvm
        mark = jvm.org.apache.hadoop.fs.Path(f"{pending}/_PUBLISHED")
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def replace_table(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: list[str] | None = None) -> None:
    """Replaces a table, or the partitions ``df`` has rows of, so that no failure loses rows.

    An overwrite deletes before it writes. So the new rows are first written
    in full beside the table, and stay there if publishing them fails;
    ``recover_table`` then publishes them on the next start.
    """
    pending = f"{path.rstrip('/')}.pending-{uuid.uuid4().hex}"
    write_table(df, pending)
    _publish(spark, pending, path, partition_by)
    remove_dir(spark, pending)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 version: list[str] | None = None, partition_by: list[str] | None = None,
                 key_fixes_partition: bool | None = None) -> int:
    """Merges ``updates`` into the Parquet table at ``path``; returns rows submitted.

    Without ``version`` a batch row replaces the stored row of its key. With
    ``version`` columns, the row with the greatest version wins whichever
    arrived first, so replays and out-of-order batches converge to the same
    table. With ``partition_by``, only partitions the batch touches are
    rewritten, through dynamic partition overwrite; the partition columns
    must be fixed by the key (a month of the key, a day of its time, a hash
    bucket of it), so a row never moves to another partition and no stale
    copy can stay behind in an untouched one. Partition columns that are
    key columns are fixed by it; for derived ones (a day or hash bucket of a
    key column) the caller states it with ``key_fixes_partition=True``.
    The merged rows are written beside the table first (``replace_table``),
    because a table cannot be overwritten while it is being read and because
    a failed write must not lose them; a replacement that an earlier run left
    there is published before anything else. Empty input does nothing.
    Columns that ``updates`` lacks keep their stored values. A batch in which
    a key repeats is refused before anything is written.
    """
    if partition_by and not (key_fixes_partition or set(partition_by) <= set(keys)):
        raise ValueError(f"partition columns {partition_by} are not fixed by the key {keys}")
    recover_table(spark, path, partition_by)
    with staging(spark) as stage:
        return _upsert_staged(spark, stage, path, updates, keys, version, partition_by)


def _upsert_staged(spark: SparkSession, stage, path: str, updates: DataFrame, keys: list[str],
                   version: list[str] | None, partition_by: list[str] | None) -> int:
    batch = stage(updates, "batch")
    submitted = batch.count()
    if submitted == 0:
        return 0
    refuse_repeated_keys(batch, keys)
    if not path_exists(spark, path):
        replace_table(spark, batch, path, partition_by)
        return submitted
    stored = read_table(spark, path, batch.schema)
    if partition_by:
        # The touched partition values are few (months, days or sources); the
        # batch is already staged, so checking their number is a cheap read.
        touched = broadcast_if_small(batch.select(*partition_by).distinct())
        stored = stored.join(touched, partition_by, "left_semi")
    batch = with_kept_columns(batch, stored, keys).select(*stored.columns)
    if version:
        touched_keys = never_broadcast(batch.select(*keys))
        candidates = stored.join(touched_keys, keys, "left_semi").unionByName(batch)
        winners = keep_last(candidates, keys, version)
        merged = merge_by_key(stored, winners.select(*stored.columns), keys)
    else:
        merged = merge_by_key(stored, batch, keys)
    replace_table(spark, merged, path, partition_by)
    return submitted


__all__ = ["path_exists", "read_table", "recover_table", "remove_dir", "replace_table", "shared_dir", "staging", "upsert_table",
           "write_and_reload", "write_table"]
