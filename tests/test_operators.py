"""Generic operators: keyed merges, checked broadcasts, row folding and table writes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelens.operators.joins import broadcast_if_small
from tradelens.operators.merge import merge_by_key, merge_events, with_event_ids
from tradelens.operators.quality import combine_rows, constraint_report
from tradelens.plans import jobs
from tradelens.session import scale_conf, shared_dir
from tradelens.sources.sinks import upsert_table, write_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_keeps_null_keys_and_replaces_matches(spark):
    stored = spark.createDataFrame(
        [("a", 1, "old-a1"), ("a", 2, "old-a2"), (None, 1, "null-1"), (None, 1, "null-2"),
         ("b", None, "null-b"), ("c", 3, "old-c3")], "k string, n int, v string")
    updates = spark.createDataFrame(
        [("a", 1, "new-a1"), ("d", 4, "new-d4"), (None, 1, "new-null")],
        "k string, n int, v string")
    merged = merge_by_key(stored, updates, ["k", "n"])
    assert _rows(merged) == sorted([
        ("a", 1, "new-a1"), ("a", 2, "old-a2"), (None, 1, "null-1"), (None, 1, "null-2"),
        ("b", None, "null-b"), ("c", 3, "old-c3"), ("d", 4, "new-d4"), (None, 1, "new-null"),
    ], key=repr)


def test_merge_equals_brute_force_on_many_keys(spark):
    stored = spark.range(0, 2000).select(
        (F.col("id") % 700).cast("int").alias("k"), F.col("id").alias("v"))
    stored = stored.dropDuplicates(["k"])
    updates = spark.range(500, 900).select(F.col("id").cast("int").alias("k"),
                                           (-F.col("id")).alias("v"))
    merged = dict(map(tuple, merge_by_key(stored, updates, ["k"]).collect()))
    expected = dict(map(tuple, stored.collect()))
    expected.update(dict(map(tuple, updates.collect())))
    assert merged == expected


def test_merge_never_gathers_the_keys_to_broadcast_them(spark, capsys):
    stored = spark.range(0, 50).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.lit("kept").alias("w"))
    updates = spark.range(40, 60).select(F.col("id").alias("k"), F.lit("new").alias("v"))
    merged = merge_by_key(stored, updates, ["k"])
    merged.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert _rows(merged) == sorted([(k, "old", "kept") for k in range(40)] + [(k, "new", "kept") for k in range(40, 50)]
                                   + [(k, "new", None) for k in range(50, 60)], key=repr)


def test_broadcast_only_below_the_row_bound(spark, capsys):
    big = spark.range(0, 50).withColumnRenamed("id", "k")
    small = spark.range(0, 5).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(small, max_rows=10), "k")
    unhinted = big.join(broadcast_if_small(big.select("k"), max_rows=10), "k")

    def logical_plan(df):
        df.explain("extended")
        text = capsys.readouterr().out
        return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "strategy=broadcast" in logical_plan(hinted)
    assert "strategy=broadcast" not in logical_plan(unhinted)
    assert hinted.count() == 5 and unhinted.count() == 50


def test_combine_rows_fills_missing_with_zero(spark):
    a = spark.createDataFrame([(3,)], "x long")
    b = spark.range(0).agg(F.sum("id").alias("y"), F.count(F.lit(1)).alias("z"))
    row = combine_rows(a, b).collect()[0]
    assert (row.x, row.y, row.z) == (3, 0, 0)


def test_constraint_report_ignores_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2), ("a", 3), ("b", 4)],
                               "k string, v int")
    report = dict(map(tuple, constraint_report(df, ["k"], ["k"], "unique_k").collect()))
    assert report == {"not_null_k": 2, "unique_k": 2}


def test_partitioned_write_puts_each_value_in_few_files(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tradelens-write-"), "t")
    df = spark.range(0, 20000).select((F.col("id") % 5).alias("part"), "id").repartition(8)
    write_table(df, out, ["part"])
    for value in range(5):
        files = [f for f in os.listdir(os.path.join(out, f"part={value}"))
                 if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2
    assert spark.read.parquet(out).count() == 20000


def test_scale_conf_bounds_shuffle_partitions():
    small = scale_conf(10 * 2**20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    mid = scale_conf(2**40, 1000)
    assert mid["spark.sql.shuffle.partitions"] == str(2**40 // (128 * 2**20))
    huge = scale_conf(100 * 2**40, 8000)
    assert huge["spark.sql.shuffle.partitions"] == "80000"
    assert huge["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "80000"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(128 * 2**20)


def test_pruned_merge_equals_full_merge(spark):
    stored = spark.createDataFrame(
        [(m, k, f"old-{m}-{k}") for m in [None, 1, 2, 3, 4] for k in [None, "a", "b"]],
        "month int, k string, v string")
    updates = spark.createDataFrame(
        [(2, "a", "new-2-a"), (3, "c", "new-3-c"), (None, "a", "new-null-a")],
        "month int, k string, v string")
    full = merge_by_key(stored, updates, ["month", "k"])
    pruned = merge_by_key(stored, updates, ["month", "k"], prune_by=["month"])
    assert _rows(pruned) == _rows(full)
    assert len(_rows(full)) == 15 + 2


def test_ingests_leave_no_staged_folders(spark, small_dir):
    root = os.path.join(shared_dir(spark).removeprefix("file:"), "tradelens")
    out = tempfile.mkdtemp(prefix="tradelens-out-")
    flows = jobs.trade_ingest(spark, small_dir, out_dir=f"{out}/trade_flows")
    events = jobs.disruption_feed_build(spark, small_dir, out_dir=f"{out}/events")
    assert flows.count() > 0 and events.count() > 0
    assert [d for d in os.listdir(root) if d.startswith("staged-")] == []


def test_events_keep_their_stored_id_and_new_ones_follow(spark):
    stored = spark.createDataFrame([(5, "a"), (9, "b"), (7, None)], "id long, event_key string")
    new = spark.createDataFrame([(f"k{n}",) for n in range(500)] + [("a",)], "event_key string")
    first = {row["event_key"]: row["id"] for row in with_event_ids(new, stored).collect()}
    assert first["a"] == 5
    assert sorted(number for key, number in first.items() if key != "a") == list(range(10, 510))
    merged = merge_events(stored, new)
    again = merge_events(merged, new)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
    assert merged.count() == 503


def test_merge_of_some_columns_matches_a_dictionary(spark):
    """Columns that the batch lacks keep their stored values; a key with a NULL matches nothing."""
    stored = {("a", 1): [1, "x"], ("a", 2): [2, None], ("b", 1): [None, "y"]}
    batch = {("a", 2): 20, ("b", 1): None, ("c", 1): 30}
    rows = [(*key, *values) for key, values in stored.items()] + [(None, 1, 9, "z")]
    table = spark.createDataFrame(rows, "k string, n int, v int, kept string")
    updates = spark.createDataFrame([(*key, value) for key, value in batch.items()] + [(None, 1, 8)], "k string, n int, v int")
    want = {key: list(values) for key, values in stored.items()}
    for key, value in batch.items():
        want.setdefault(key, [None, None])[0] = value
    merged = [tuple(row) for row in merge_by_key(table, updates, ["k", "n"]).collect()]
    assert sorted(merged, key=repr) == sorted([(*key, *values) for key, values in want.items()]
                                              + [(None, 1, 9, "z"), (None, 1, 8, None)], key=repr)


def test_stored_table_takes_some_columns_and_refuses_repeated_keys(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "month date, k string, v int, kept string"
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    upsert_table(spark, path, spark.createDataFrame([(months[0], "1", 1, "x"), (months[1], "1", 2, "y")], schema),
                 ["month", "k"], partition_by=["month"])
    other = {file.name: file.stat().st_mtime_ns for file in (tmp_path / "table" / "month=2024-02-01").iterdir()}
    some = spark.createDataFrame([(months[0], "1", 10), (months[0], "2", 20)], "month date, k string, v int")
    assert upsert_table(spark, path, some, ["month", "k"], partition_by=["month"]) == 2
    stored = sorted((row.month.month, row.k, row.v, row.kept) for row in spark.read.parquet(path).collect())
    assert stored == [(1, "1", 10, "x"), (1, "2", 20, None), (2, "1", 2, "y")]
    assert {file.name: file.stat().st_mtime_ns for file in (tmp_path / "table" / "month=2024-02-01").iterdir()} == other

    with pytest.raises(ValueError, match="share a key"):
        upsert_table(spark, path, some.union(some), ["month", "k"], partition_by=["month"])
    assert sorted((row.month.month, row.k, row.v, row.kept) for row in spark.read.parquet(path).collect()) == stored
