"""File-stream ingests of trade, news, weather and price deliveries, and a
stateful daily throughput count of vessel movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.plans import disruptions, ports, prices, trade
from tradelens.schemas import (
    EVENT_COLUMNS, NEWS_ARTICLES, PORT_EVENTS, PORT_STATS_CSV, PORT_STATS_KEY, PRICE_CELLS, PRICE_KEY, TRADE_KEY,
    TRADE_RECORDS, WEATHER_OBS_KEY, WEATHER_READINGS,
)
from tradelens.operators.merge import DEFAULT_EVENT_BUCKETS, EVENT_PARTITIONS, with_event_ids, with_key_bucket
from tradelens.operators.series import keep_last
from tradelens.sources.sinks import path_exists, recover_table, replace_table, staging, upsert_table
from tradelens.streaming.releases import add_arrivals, keep_baseline, publish

VERSION = ["_version_delivery", "_version_pos"]


def with_day(df: DataFrame) -> DataFrame:
    """Adds ``day``, the UTC date of ``ts``: the partition of observation tables."""
    return df.withColumn("day", F.to_date("ts"))


def landed_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over files landing below ``landing_dir``.

    Folder names of the form ``column=value`` become columns (for example the
    delivery name, or the location of a weather file).
    """
    reader = spark.readStream.schema(schema).format(fmt).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def run_to_end(stream: DataFrame, handle, checkpoint_dir: str) -> None:
    """Processes everything landed so far, then stops (resumable via the checkpoint)."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def seed(spark: SparkSession, target: str, stored: DataFrame | None,
          partition_by: list[str] | None = None) -> None:
    """Creates the target from the stored table once; stored rows have the lowest version."""
    recover_table(spark, target, partition_by)
    if stored is None or path_exists(spark, target):
        return
    replace_table(spark, stored.withColumn(VERSION[0], F.lit("")).withColumn(VERSION[1], F.lit(-1)),
                  target, partition_by)


def seed_events(spark: SparkSession, target: str, stored: DataFrame | None,
                buckets: int = DEFAULT_EVENT_BUCKETS) -> None:
    seed(spark, target, None if stored is None else with_key_bucket(stored, buckets), EVENT_PARTITIONS)


def read_versioned(spark: SparkSession, target: str) -> DataFrame:
    """The target table without its version columns."""
    df = spark.read.parquet(target)
    return df.select(*[c for c in df.columns if c not in VERSION])


def _versioned(df: DataFrame, pos_col: str | None, lowest_pos_wins: bool = False) -> DataFrame:
    pos = F.lit(0) if pos_col is None else F.col(pos_col)
    return (df.withColumn(VERSION[0], F.col("delivery"))
            .withColumn(VERSION[1], -pos if lowest_pos_wins else pos))


def _identified(spark: SparkSession, target: str, events: DataFrame) -> DataFrame:
    """Events with the ids of the target's rows, or new ones above them."""
    stored = (spark.read.parquet(target) if path_exists(spark, target)
              else spark.createDataFrame([], "id long, event_key string"))
    return with_event_ids(events, stored.select("id", "event_key"))


def merge_trade(spark: SparkSession, target: str, records: DataFrame, areas: DataFrame, months: DataFrame) -> None:
    """Merges the trade rows of new records into the months they belong to."""
    rows = _versioned(trade.scoped_normalized(records, areas, months), "pos")
    deduped = keep_last(rows, TRADE_KEY, VERSION)
    upsert_table(spark, target, deduped.select(*trade.TRADE_COLUMNS, *VERSION), TRADE_KEY, VERSION, ["period"])


def merge_news(spark: SparkSession, target: str, articles: DataFrame, buckets: int = DEFAULT_EVENT_BUCKETS) -> None:
    """Merges the events of new English articles into the event table."""
    events = disruptions.news_disruption_rows(articles.filter(disruptions.is_english()))
    _merge_event_rows(spark, target, _versioned(events, "pos", lowest_pos_wins=True), buckets)


def merge_weather(spark: SparkSession, obs_target: str, events_target: str, readings: DataFrame,
                  buckets: int = DEFAULT_EVENT_BUCKETS) -> None:
    """Merges new readings into the observation table, and their alerts into the event table."""
    obs = keep_last(_versioned(disruptions.weather_observations(readings), None), WEATHER_OBS_KEY, VERSION)
    upsert_table(spark, obs_target, with_day(obs.select(*disruptions.OBS_COLUMNS, *VERSION)),
                 WEATHER_OBS_KEY, VERSION, ["day"], key_fixes_partition=True)
    _merge_event_rows(spark, events_target, _versioned(disruptions.weather_disruption_rows(readings), None), buckets)


def _merge_event_rows(spark: SparkSession, target: str, rows: DataFrame, buckets: int) -> None:
    with staging(spark) as stage:  # numbering reads the events several times, but they are classified once
        events = _identified(spark, target, stage(keep_last(rows, ["event_key"], VERSION), "events"))
        upsert_table(spark, target, with_key_bucket(events.select(*EVENT_COLUMNS, *VERSION), buckets),
                     ["event_key"], VERSION, EVENT_PARTITIONS, key_fixes_partition=True)


def merge_prices(spark: SparkSession, target: str, cells: DataFrame) -> None:
    """Merges the prices of workbooks, which may still lack cells, into the price table."""
    cells = add_arrivals(spark, target, cells, "file", ["row", "col"])
    publish(spark, target, prices.extracted_prices(cells), "file", cells, PRICE_KEY)


def merge_port_releases(spark: SparkSession, target: str, rows: DataFrame, port_table: DataFrame) -> None:
    """Merges statistics releases, each whole or not at all, into the statistics.

    The rows for which releases are refused so far are in the table beside
    it whose name ends in ``-refused``.
    """
    rows = add_arrivals(spark, target, rows, "release", ["line"])
    with staging(spark) as stage:
        checked = stage(ports.with_repeated_keys(ports.checked_rows(rows, port_table)), "checked")
        refused = f"{target}-refused"
        recover_table(spark, refused, ["release"])
        # A release that is no longer refused, or not yet, has one row without a line.
        replace_table(spark, checked.select("release").distinct().join(ports.invalid_rows(checked), "release", "left"),
                      refused, ["release"])
        accepted = ports.typed_release_rows(ports.with_release_verdict(checked)).filter("release_ok")
        publish(spark, target, accepted.select("release", *ports.STATS_COLUMNS), "release", checked, PORT_STATS_KEY)


def ingest_trade_incrementally(spark: SparkSession, landing_dir: str, areas: DataFrame,
                               months: DataFrame, target: str, checkpoint_dir: str,
                               stored: DataFrame | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies the trade ingest to newly landed trade record files.

    Each micro-batch is normalized and deduplicated (latest delivery, then
    highest position) before it is merged into the month-partitioned target.
    """
    seed(spark, target, stored, ["period"])
    run_to_end(landed_stream(spark, landing_dir, TRADE_RECORDS, "parquet", max_files_per_trigger),
               lambda batch, _: merge_trade(spark, target, batch, areas, months), checkpoint_dir)
    return read_versioned(spark, target).select(*trade.TRADE_COLUMNS)


def ingest_news_incrementally(spark: SparkSession, landing_dir: str, target: str,
                              checkpoint_dir: str, stored: DataFrame | None = None,
                              max_files_per_trigger: int | None = None,
                              buckets: int = DEFAULT_EVENT_BUCKETS) -> DataFrame:
    """Applies the news ingest to newly landed article files, upserting by event key."""
    seed_events(spark, target, stored, buckets)
    run_to_end(landed_stream(spark, landing_dir, NEWS_ARTICLES, "parquet", max_files_per_trigger),
               lambda batch, _: merge_news(spark, target, batch, buckets), checkpoint_dir)
    return read_versioned(spark, target).select(*EVENT_COLUMNS)


def ingest_weather_incrementally(spark: SparkSession, landing_dir: str, obs_target: str,
                                 events_target: str, checkpoint_dir: str,
                                 stored_events: DataFrame | None = None,
                                 max_files_per_trigger: int | None = None,
                                 buckets: int = DEFAULT_EVENT_BUCKETS) -> DataFrame:
    """Applies the observation and alert ingests to newly landed weather files.

    Observations are upserted by (location, ts) into day partitions, events
    by event key; both keep the reading of the greatest delivery. Returns the
    observation table.
    """
    seed_events(spark, events_target, stored_events, buckets)
    run_to_end(landed_stream(spark, landing_dir, WEATHER_READINGS, "parquet", max_files_per_trigger),
               lambda batch, _: merge_weather(spark, obs_target, events_target, batch, buckets), checkpoint_dir)
    return read_versioned(spark, obs_target).select(*disruptions.OBS_COLUMNS)


def ingest_prices_incrementally(spark: SparkSession, landing_dir: str, target: str,
                                checkpoint_dir: str, stored: DataFrame,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies the price sheet ingest to newly landed workbook cells.

    The cells of a workbook may arrive in several batches. A workbook's file
    name is its version: a greater name wins even if it arrived earlier.
    """
    keep_baseline(spark, target, stored.select(*prices.PRICE_COLUMNS))
    run_to_end(landed_stream(spark, landing_dir, PRICE_CELLS, "parquet", max_files_per_trigger),
               lambda batch, _: merge_prices(spark, target, batch), checkpoint_dir)
    return spark.read.parquet(target)


def ingest_port_stats_incrementally(spark: SparkSession, landing_dir: str, port_table: DataFrame, target: str,
                                    checkpoint_dir: str, stored: DataFrame,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies statistics releases as their rows land, each release whole or not at all.

    A row that is invalid, or gives a key of its release again, refuses the
    release even if it arrives last; values that the release had replaced are
    then back.
    """
    keep_baseline(spark, target, stored.select(*ports.STATS_COLUMNS))
    run_to_end(landed_stream(spark, landing_dir, PORT_STATS_CSV, "parquet", max_files_per_trigger),
               lambda batch, _: merge_port_releases(spark, target, batch, port_table), checkpoint_dir)
    return spark.read.parquet(target)


def stream_port_throughput(spark: SparkSession, landing_dir: str, target: str,
                           checkpoint_dir: str, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Daily arrivals and departures maintained from vessel movements read as a stream.

    The streaming aggregation keeps one state row per port and day (no
    watermark, so late rows still count); every micro-batch emits the updated
    full counts, which replace the stored rows of those keys. Replaying a
    batch after a restart writes the same counts again.
    """
    counts = ports.port_throughput_daily(
        landed_stream(spark, landing_dir, PORT_EVENTS, "parquet", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_table(spark, target, batch, ["port_code", "day"], partition_by=["day"])

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return (spark.read.schema(counts.schema).parquet(target)
            .select("port_code", "day", "arrivals", "departures"))
