"""Incremental ingests equal their batch counterparts, across restarts and replays."""

import base64
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tradelens import schemas
from tradelens.plans import disruptions, jobs, ports, prices, trade
from tradelens.session import new_output_dir
from tradelens.sources import sinks
from tradelens.sources.sinks import upsert_table
from tradelens.sources.tables import Tables
from tradelens.streaming import incremental
from tradelens.streaming.provider_files import follow_files, landed_files, pack_files


def _land(df, landing, by):
    df.write.mode("append").partitionBy(*by).parquet(landing)


def _early_late(df, by):
    cut = df.agg(F.max(by)).first()[0]
    return df.filter(F.col(by) < cut), df.filter(F.col(by) == cut)


def test_trade_stream_equals_batch_across_restart(spark, small_dir):
    t = Tables(spark, small_dir)
    months = trade.month_spine(spark)
    root = tempfile.mkdtemp(prefix="tradelens-stream-")
    first, last = _early_late(t.trade_records, "delivery")

    def run():
        return incremental.ingest_trade_incrementally(
            spark, f"{root}/landing", t.partner_areas, months, f"{root}/table",
            f"{root}/checkpoint", t.trade_flows, max_files_per_trigger=1)

    _land(last, f"{root}/landing", ["delivery"])
    run()
    _land(first, f"{root}/landing", ["delivery"])
    streamed = spark_rows(run())
    again = spark_rows(run())
    batch = spark_rows(trade.trade_ingest(t.trade_flows, t.trade_records, t.partner_areas,
                                          months))
    assert same_rows(streamed, batch)
    assert same_rows(again, batch)


def test_news_and_weather_streams_equal_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="tradelens-stream-")
    _land(t.news_articles, f"{root}/news", ["delivery"])
    news = incremental.ingest_news_incrementally(
        spark, f"{root}/news", f"{root}/events", f"{root}/ck-news", t.disruption_events)
    batch = disruptions.news_alert_ingest(t.disruption_events, t.news_articles)
    cols = [c for c in batch.columns if c != "id"]
    assert same_rows(spark_rows(news.select(*cols)), spark_rows(batch.select(*cols)))

    late, early = _early_late(t.weather_readings, "delivery")
    _land(early, f"{root}/weather", ["location"])
    incremental.ingest_weather_incrementally(
        spark, f"{root}/weather", f"{root}/obs", f"{root}/wevents", f"{root}/ck-weather",
        t.disruption_events)
    _land(late, f"{root}/weather", ["location"])
    obs = incremental.ingest_weather_incrementally(
        spark, f"{root}/weather", f"{root}/obs", f"{root}/wevents", f"{root}/ck-weather",
        t.disruption_events)
    assert same_rows(spark_rows(obs), spark_rows(disruptions.weather_obs_ingest(t.weather_readings)))
    events = incremental.read_versioned(spark, f"{root}/wevents")
    wbatch = disruptions.weather_alert_ingest(t.disruption_events, t.weather_readings)
    assert same_rows(spark_rows(events.select(*cols)), spark_rows(wbatch.select(*cols)))


def test_price_stream_greater_file_wins_even_if_earlier(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="tradelens-stream-")
    cells = t.price_cells
    newer = cells.withColumn("file", F.concat(F.col("file"), F.lit(".v2")))
    older_values = cells.withColumn("text", F.when(F.col("col") > 0, F.lit("1")).otherwise(F.col("text")))
    _land(newer, f"{root}/landing", ["file"])
    incremental.ingest_prices_incrementally(spark, f"{root}/landing", f"{root}/table",
                                            f"{root}/ck", t.commodity_prices)
    _land(older_values, f"{root}/landing", ["file"])
    streamed = incremental.ingest_prices_incrementally(spark, f"{root}/landing", f"{root}/table",
                                                       f"{root}/ck", t.commodity_prices)
    batch = prices.price_sheet_ingest(t.commodity_prices, newer.unionByName(older_values))
    assert same_rows(spark_rows(streamed), spark_rows(batch))


def test_workbook_cells_may_arrive_in_pieces(spark, small_dir):
    """The header comes last, after cells that mean nothing without it."""
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="tradelens-stream-")
    for part in (F.col("row") % 2 == 1, (F.col("row") > 5) & (F.col("row") % 2 == 0), (F.col("row") <= 5) & (F.col("row") % 2 == 0)):
        _land(t.price_cells.filter(part), f"{root}/landing", ["file"])
        streamed = incremental.ingest_prices_incrementally(spark, f"{root}/landing", f"{root}/table",
                                                           f"{root}/ck", t.commodity_prices)
    assert same_rows(spark_rows(streamed), spark_rows(prices.price_sheet_ingest(t.commodity_prices, t.price_cells)))


def test_port_releases_count_whole_or_not_at_all(spark):
    # Ports and figures made up for the test.
    port_table = spark.createDataFrame([("TEMA",), ("AXIM",)], "port_code string")
    stored = spark.createDataFrame([("TEMA", 2020, "vessel_calls", Decimal(1), None)], schemas.PORT_STATS)
    root = tempfile.mkdtemp(prefix="tradelens-stream-")

    def row(release, line, port, year, value):
        return release, line, port, year, "vessel_calls", value, None

    def arrive(*rows):
        _land(spark.createDataFrame(rows, schemas.PORT_STATS_CSV), f"{root}/landing", ["release"])
        table = incremental.ingest_port_stats_incrementally(spark, f"{root}/landing", port_table, f"{root}/stats",
                                                            f"{root}/ck", stored)
        return {(r.port_code, r.year): int(r.value) for r in table.collect()}

    assert arrive(row("r2", 2, "TEMA", "2020", "20"), row("r2", 3, "AXIM", "2021", "21")) == \
        {("TEMA", 2020): 20, ("AXIM", 2021): 21}
    # An earlier release does not replace a later one.
    assert arrive(row("r1", 2, "TEMA", "2020", "10"), row("r2", 2, "TEMA", "2020", "20")) == \
        {("TEMA", 2020): 20, ("AXIM", 2021): 21}
    # One invalid row takes all of r2 back, and r1 stands again.
    assert arrive(row("r2", 4, "TEMA", "99999999999", "1")) == {("TEMA", 2020): 10}
    # The same key twice refuses r1 too, and the stored value is back.
    assert arrive(row("r1", 9, " TEMA ", "02020", "10")) == {("TEMA", 2020): 1}
    refused = spark.read.parquet(f"{root}/stats-refused").filter("line is not null").collect()
    assert {(r.release, r.line, r.reason) for r in refused} == {
        ("r2", 4, "bad_year"), ("r1", 2, "repeated_key"), ("r1", 9, "repeated_key")}


def test_provider_files_are_followed_across_a_restart(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    files = {row.delivery: row.body.encode() for row in t.landed_files.filter("feed != 'trade'").collect()}
    files |= {row.file: base64.b64decode(row.content) for row in t.price_workbooks.collect()}
    files["prices/release=2099-01/damaged.xlsx"] = b"PK no workbook"
    for drop in (0, 1):
        for number, (name, content) in enumerate(sorted(files.items())):
            if number % 2 == drop:
                path = tmp_path / "landing" / name
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(content)
        tables = follow_files(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/checkpoints", t,
                              trade.month_spine(spark))
    events = [c for c in schemas.EVENT_COLUMNS if c != "id"]
    assert same_rows(spark_rows(tables["disruption_events"].select(*events)),
                     spark_rows(jobs.event_feed_refresh(spark, small_dir).select(*events)))
    assert tables["disruption_events"].groupBy("id").count().filter("count > 1").isEmpty()
    assert same_rows(spark_rows(tables["commodity_prices"]), spark_rows(jobs.workbook_price_load(spark, small_dir)))
    assert same_rows(spark_rows(ports.port_stats_latest(tables["port_stats"])),
                     spark_rows(jobs.port_bulletin_update(spark, small_dir)))
    assert same_rows(spark_rows(tables["trade_flows"]), spark_rows(t.trade_flows.select(*trade.TRADE_COLUMNS)))
    unread = {row.delivery for row in spark.read.parquet(f"{tmp_path}/tables/unreadable_files").collect()}
    assert "prices/release=2099-01/damaged.xlsx" in unread and len(unread) > 4


def test_packed_files_land_whole_in_few_files(spark, tmp_path):
    # Files made up for the test; each is given twice.
    files = spark.range(400).selectExpr("concat(if(id < 300, 'news', 'trade'), '/', id, '.json') AS delivery",
                                        "CAST(concat('{', id, '}') AS BINARY) AS content")
    pack_files(files.union(files), f"{tmp_path}/landing")
    assert len(list(tmp_path.glob("landing/news/*.parquet"))) < 100
    found = []
    incremental.run_to_end(landed_files(spark, f"{tmp_path}/landing", "news", packed=True),
                           lambda batch, _: found.extend(batch.collect()), f"{tmp_path}/checkpoint")
    assert {(row.delivery, bytes(row.content).decode()) for row in found} == {
        (f"news/{number}.json", f"{{{number}}}") for number in range(300)}
    assert len(found) == 300


def test_new_articles_are_classified_once(spark, tmp_path):
    # Articles made up for the test.
    seen = spark.sparkContext.accumulator(0)

    def headline(number):
        seen.add(1)
        return f"Strike {number} at Tema port"

    articles = spark.range(40).select(
        F.lit("news-1").alias("delivery"), F.col("id").cast("int").alias("pos"),
        F.concat(F.lit("https://example.test/"), "id").alias("url"),
        F.udf(headline, "string").asNondeterministic()("id").alias("title"),
        F.lit("20240101T080000Z").alias("seendate"), F.lit("English").alias("language"))
    incremental.merge_news(spark, f"{tmp_path}/events", articles)
    assert spark.read.parquet(f"{tmp_path}/events").select("id").distinct().count() == 40
    assert seen.value == 40


def test_streaming_throughput_counts_late_rows(spark, small_dir):
    events = Tables(spark, small_dir).port_events
    root = tempfile.mkdtemp(prefix="tradelens-stream-")
    early = F.second("ts") < 30
    events.filter(early).write.parquet(f"{root}/landing", mode="append")
    incremental.stream_port_throughput(spark, f"{root}/landing", f"{root}/t", f"{root}/ck")
    events.filter(~early).write.parquet(f"{root}/landing", mode="append")
    streamed = incremental.stream_port_throughput(spark, f"{root}/landing", f"{root}/t",
                                                  f"{root}/ck")
    assert same_rows(spark_rows(streamed), spark_rows(ports.port_throughput_daily(events)))


def test_news_event_with_a_new_date_keeps_one_row(spark):
    # Articles made up for the test: one URL seen twice, the second time later.
    root = tempfile.mkdtemp(prefix="tradelens-stream-")
    rows = [("news-2024-01-01", 0, "https://example.test/a", "Strike at Tema port",
             "20240101T080000Z", "English"),
            ("news-2024-01-01", 1, "https://example.test/b", "Queue at Takoradi port",
             "20240101T090000Z", "English"),
            ("news-2024-01-03", 0, "https://example.test/a", "Strike at Tema port ends",
             "20240103T100000Z", "English")]
    articles = spark.createDataFrame(rows, schemas.NEWS_ARTICLES)
    for delivery in ["news-2024-01-01", "news-2024-01-03"]:
        _land(articles.filter(F.col("delivery") == delivery), f"{root}/news", ["delivery"])
        events = incremental.ingest_news_incrementally(
            spark, f"{root}/news", f"{root}/events", f"{root}/ck", max_files_per_trigger=1)
    got = {r.event_key: (r.ts.isoformat(), r.headline) for r in events.collect()}
    assert got == {
        "gdelt:https://example.test/a": ("2024-01-03T10:00:00", "Strike at Tema port ends"),
        "gdelt:https://example.test/b": ("2024-01-01T09:00:00", "Queue at Takoradi port"),
    }
    buckets = {r.key_bucket for r in spark.read.parquet(f"{root}/events").collect()}
    assert buckets <= set(range(incremental.DEFAULT_EVENT_BUCKETS))


def test_upsert_refuses_partitions_the_key_does_not_fix(spark):
    root = tempfile.mkdtemp(prefix="tradelens-upsert-")
    rows = spark.createDataFrame([("k1", "2024-01-01", 1)], "k string, day string, v int")
    with pytest.raises(ValueError):
        upsert_table(spark, f"{root}/t", rows, ["k"], partition_by=["day"])
    assert upsert_table(spark, f"{root}/t", rows, ["k"], partition_by=["day"],
                        key_fixes_partition=True) == 1


@pytest.mark.parametrize("partition_by", [None, ["day"]])
def test_failed_write_loses_no_rows(spark, monkeypatch, partition_by):
    """The overwrite of the target fails after it has deleted the old rows; a rerun restores them."""
    target = new_output_dir(spark, "failing-upsert")
    schema = "k int, day int, v string"
    upsert_table(spark, target, spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], schema), ["k", "day"],
                 partition_by=partition_by)
    real = sinks.write_table

    def failing(df, path, *args, **kwargs):
        if path == target:
            sinks.remove_dir(spark, f"{target}/day=2" if partition_by else target)
            raise OSError("made up: the disk is full")
        real(df, path, *args, **kwargs)

    batch = spark.createDataFrame([(2, 2, "c"), (3, 2, "d")], schema)
    monkeypatch.setattr(sinks, "write_table", failing)
    with pytest.raises(OSError):
        upsert_table(spark, target, batch, ["k", "day"], partition_by=partition_by)
    monkeypatch.setattr(sinks, "write_table", real)
    late = spark.createDataFrame([(4, 1, "e")], schema)
    upsert_table(spark, target, late, ["k", "day"], partition_by=partition_by)
    rows = spark.read.schema(schema).parquet(target).select("k", "day", "v").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "a"), (2, 2, "c"), (3, 2, "d"), (4, 1, "e")]
