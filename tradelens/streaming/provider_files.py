"""Provider files (JSON, CSV, XLSX) followed as they land, and merged into the stored tables.

Files land below one folder, each feed in its own: ``trade``, ``news`` and
``weather`` responses, ``port_stats`` bulletins and ``prices`` workbooks. A
file is read whole in one batch. Its name below the folder is its delivery,
and the greatest name wins whenever it arrives, so batches, restarts and
files that arrive again do not change the outcome.

Spark lists every file on its own, which is what limits millions of small ones.
They may land packed instead: as rows (delivery, content) of a few Parquet files.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans import prices, trade
from tradelens.schemas import EVENT_COLUMNS
from tradelens.sources import landed
from tradelens.sources.sinks import path_exists, upsert_table
from tradelens.sources.tables import Tables
from tradelens.streaming import incremental
from tradelens.streaming.releases import keep_baseline

FILES = "path string, modificationTime timestamp, length long, content binary"
PACKED = "delivery string, content binary"
FEEDS = ("trade", "news", "weather", "port_stats", "prices")


def pack_files(files: DataFrame, landing_dir: str) -> None:
    """Lands files, given as rows (delivery, content), packed below the folder of their feed.

    A delivery that is given twice lands once.
    """
    once = files.dropDuplicates(["delivery"])
    for feed in FEEDS:
        (once.filter(F.col("delivery").startswith(f"{feed}/")).select("delivery", "content")
         .write.mode("append").parquet(f"{landing_dir.rstrip('/')}/{feed}"))


def landed_files(spark: SparkSession, landing_dir: str, feed: str,
                 max_files_per_trigger: int | None = None, packed: bool = False) -> DataFrame:
    """The files of one feed as a stream of (delivery, content)."""
    reader = (spark.readStream.format("parquet").schema(PACKED) if packed else
              spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if packed:
        return reader.load(f"{landing_dir.rstrip('/')}/{feed}")
    root = urlsplit(landing_dir).path.rstrip("/") + "/"
    name = F.substr("path", F.locate(root, F.col("path")) + len(root))
    return reader.load(f"{landing_dir.rstrip('/')}/{feed}").select(name.alias("delivery"), "content")


def _report(spark: SparkSession, tables_dir: str, files: DataFrame) -> None:
    """Keeps the names of files that gave nothing, with the reason."""
    upsert_table(spark, f"{tables_dir}/unreadable_files", files.select("delivery", "status"), ["delivery"])


def follow_files(spark: SparkSession, landing_dir: str, tables_dir: str, checkpoint_dir: str, stored: Tables,
                 months: DataFrame, max_files_per_trigger: int | None = None,
                 packed: bool = False) -> dict[str, DataFrame]:
    """Merges all files landed since the last call into the tables below ``tables_dir``.

    ``stored`` are the tables before the first file; ``packed`` says that files
    land as ``pack_files`` writes them. Returns trade_flows,
    disruption_events, commodity_prices, port_stats and, once a reading has
    landed, weather_obs. Files that cannot be read are listed in
    ``unreadable_files``, refused bulletins in ``port_stats-refused``; they
    add nothing and stop no other.
    """
    def at(table: str) -> str:
        return f"{tables_dir}/{table}"

    def from_json(merge: Callable[[DataFrame], None]) -> Callable[[DataFrame], None]:
        def handle(files: DataFrame) -> None:
            bodies = files.select("delivery", F.col("content").cast("string").alias("body"))
            status = bodies.select("delivery", landed.body_status("body").alias("status"))
            _report(spark, tables_dir, status.filter("status != 'ok'"))
            merge(bodies)
        return handle

    def merge_bulletins(files: DataFrame) -> None:
        rows = landed.port_stats_rows(files.select("delivery", F.col("content").cast("string").alias("body")))
        incremental.merge_port_releases(spark, at("port_stats"), rows, stored.ports)

    def merge_workbooks(files: DataFrame) -> None:
        books = files.withColumnRenamed("delivery", "file")
        cells = landed.price_cells(books)
        incremental.merge_prices(spark, at("commodity_prices"), cells)
        report = prices.price_ingest_report(cells, files=books)
        _report(spark, tables_dir, report.filter("status != 'loaded'").withColumnRenamed("file", "delivery"))

    feeds = {
        "trade": from_json(lambda bodies: incremental.merge_trade(
            spark, at("trade_flows"), landed.trade_records(bodies), stored.partner_areas, months)),
        "news": from_json(lambda bodies: incremental.merge_news(
            spark, at("disruption_events"), landed.news_articles(bodies))),
        "weather": from_json(lambda bodies: incremental.merge_weather(
            spark, at("weather_obs"), at("disruption_events"), landed.weather_readings(bodies))),
        "port_stats": merge_bulletins,
        "prices": merge_workbooks,
    }
    incremental.seed(spark, at("trade_flows"), stored.trade_flows, ["period"])
    incremental.seed_events(spark, at("disruption_events"), stored.disruption_events)
    keep_baseline(spark, at("commodity_prices"), stored.commodity_prices)
    keep_baseline(spark, at("port_stats"), stored.port_stats)
    for feed, handle in feeds.items():
        if path_exists(spark, f"{landing_dir.rstrip('/')}/{feed}"):  # a feed may not have begun
            incremental.run_to_end(landed_files(spark, landing_dir, feed, max_files_per_trigger, packed),
                                   lambda batch, _, handle=handle: handle(batch), f"{checkpoint_dir}/{feed}")
    tables = {
        "trade_flows": incremental.read_versioned(spark, at("trade_flows")).select(*trade.TRADE_COLUMNS),
        "disruption_events": incremental.read_versioned(spark, at("disruption_events")).select(*EVENT_COLUMNS),
        "commodity_prices": spark.read.parquet(at("commodity_prices")),
        "port_stats": spark.read.parquet(at("port_stats")),
    }
    if path_exists(spark, at("weather_obs")):
        tables["weather_obs"] = incremental.read_versioned(spark, at("weather_obs")).drop("day")
    return tables
