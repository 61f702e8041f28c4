"""Runnable jobs: each reads the tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, **params)``, where
``base_dir`` holds one ``<table>.parquet`` per table. Jobs that write a table
(the ingests and merges) put it in a fresh folder below the shared folder
named by ``spark.checkpoint.dir``, unless ``out_dir`` is given, and return the
written table. Trade rows and events are merged into the table that ``out_dir``
holds, if it does: then only the partitions that new rows fall in are written.
They stage the batch of new rows there first, so the merge
reads it twice (its keys and its rows) without deriving it twice from the
landed feed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import rules
from tradelens.operators.merge import (
    EVENT_PARTITIONS, merge_by_key, merge_events, with_event_ids, with_key_bucket,
)
from tradelens.operators.quality import assert_clean, constraint_report
from tradelens.operators.series import missing_steps
from tradelens.plans import disruptions, kpi, ports, prices, trade, views
from tradelens.schemas import EVENT_COLUMNS, PRICE_KEY, TRADE_KEY
from tradelens.session import new_output_dir
from tradelens.sources import landed
from tradelens.sources.sinks import (
    path_exists, read_table, staging, upsert_table, write_and_reload, write_table,
)
from tradelens.sources.tables import Tables, table_path


log = logging.getLogger(__name__)


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _write_report(spark: SparkSession, rows: DataFrame, name: str, out_dir: str | None) -> None:
    """Writes what a job could not load as a table beside its output, and logs its size."""
    path = f"{out_dir.rstrip('/')}-{name}" if out_dir else new_output_dir(spark, name)
    count = write_and_reload(spark, rows, name, None, path).count()
    log.log(logging.WARNING if count else logging.INFO, "%s: %d rows, in %s", name, count, path)


# Trade ------------------------------------------------------------------------

def partner_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade.partner_lookup(_t(spark, base_dir).partner_areas)


def canonical_trade_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade.canonical_trade_records(_t(spark, base_dir).trade_records)


def resolve_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return trade.resolve_partner(t.trade_records, trade.partner_lookup(t.partner_areas))


def scope_trade_records(spark: SparkSession, base_dir: str,
                        end: str = rules.DEFAULT_END_MONTH, months: int = rules.DEFAULT_MONTHS,
                        reporter_code: int | None = None) -> DataFrame:
    scoped = trade.scope_trade_records(_t(spark, base_dir).trade_records,
                                       trade.month_spine(spark, end, months), reporter_code)
    return scoped.select("delivery", "pos", "period", "partnerCode", "cmdCode", "pass")


def normalize_trade(spark: SparkSession, base_dir: str, hs_default: str = rules.TOTAL_HS,
                    allow_world: bool = False) -> DataFrame:
    t = _t(spark, base_dir)
    return trade.normalize_trade(t.trade_records, trade.partner_lookup(t.partner_areas),
                                 hs_default, allow_world)


def trade_flow_batch(spark: SparkSession, base_dir: str, end: str = rules.DEFAULT_END_MONTH,
                     months: int = rules.DEFAULT_MONTHS) -> DataFrame:
    t = _t(spark, base_dir)
    return trade.trade_flow_batch(t.trade_records, t.partner_areas,
                                  trade.month_spine(spark, end, months))


def trade_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 end: str = rules.DEFAULT_END_MONTH, months: int = rules.DEFAULT_MONTHS,
                 ) -> DataFrame:
    """Upserts the landed trade records into the stored trade table and writes it,
    partitioned by month."""
    t = _t(spark, base_dir)
    return merge_trade_records(spark, t, t.trade_records, out_dir, end, months)


def merge_trade_records(spark: SparkSession, t: Tables, records: DataFrame, out_dir: str | None = None,
                        end: str = rules.DEFAULT_END_MONTH, months: int = rules.DEFAULT_MONTHS,
                        ) -> DataFrame:
    """Merges trade records into the stored trade table, writes it and logs the ingest's counts."""
    with staging(spark) as stage:
        rows = trade.scoped_normalized(records, t.partner_areas, trade.month_spine(spark, end, months))
        batch = stage(trade.counted_trade_rows(rows), "trade_batch")
        kept, valid = batch.agg(F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))).first()
        read = records.count()
        log.info("trade ingest: %d records read, %d dropped, %d deduplicated, %d kept",
                 read, read - valid, valid - kept, kept)
        batch = batch.select(*trade.TRADE_COLUMNS)
        if out_dir and path_exists(spark, out_dir):
            upsert_table(spark, out_dir, batch, TRADE_KEY, partition_by=["period"])
            return read_table(spark, out_dir, batch.schema)
        merged = merge_by_key(t.trade_flows.select(*trade.TRADE_COLUMNS), batch, TRADE_KEY, prune_by=["period"])
        return write_and_reload(spark, merged, "trade_flows", ["period"], out_dir)


def trade_ingest_report(spark: SparkSession, base_dir: str, end: str = rules.DEFAULT_END_MONTH,
                        months: int = rules.DEFAULT_MONTHS) -> DataFrame:
    t = _t(spark, base_dir)
    return trade.trade_ingest_report(t.trade_records, t.partner_areas,
                                     trade.month_spine(spark, end, months))


def trade_data_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade.trade_data_window(_t(spark, base_dir).trade_flows)


def trade_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade.trade_constraint_check(_t(spark, base_dir).trade_flows)


def trade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade.trade_profile(_t(spark, base_dir).trade_flows)


def top_partners_trailing(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    return trade.top_partners_trailing(_t(spark, base_dir).trade_flows, months)


def top_partners_calendar_ytd(spark: SparkSession, base_dir: str,
                              as_of: str = rules.DEFAULT_AS_OF[:10]) -> DataFrame:
    return trade.top_partners_calendar_ytd(_t(spark, base_dir).trade_flows, as_of)


def top_partners_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade.top_partners_by_year(_t(spark, base_dir).trade_flows)


def top_n_partners(spark: SparkSession, base_dir: str, reporter: str = rules.DEFAULT_REPORTER,
                   year: int | None = None, n: int = 10) -> DataFrame:
    return trade.top_n_partners(_t(spark, base_dir).trade_flows, reporter, year, n)


def partner_years(spark: SparkSession, base_dir: str,
                  reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    return trade.partner_years(_t(spark, base_dir).trade_flows, reporter)


def commodity_trade(spark: SparkSession, base_dir: str, commodity: str = "cocoa",
                    reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    return trade.commodity_trade(_t(spark, base_dir).trade_flows, commodity, reporter)


def pivot_trade_flows(spark: SparkSession, base_dir: str, commodity: str = "cocoa",
                      reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    return trade.pivot_trade_flows(_t(spark, base_dir).trade_flows, commodity, reporter)


def kpi_trade_trailing(spark: SparkSession, base_dir: str,
                       reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    return trade.kpi_trade_trailing(_t(spark, base_dir).trade_flows, reporter)


def kpi_trade_calendar_ytd(spark: SparkSession, base_dir: str,
                           as_of: str = rules.DEFAULT_AS_OF[:10],
                           reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    return trade.kpi_trade_calendar_ytd(_t(spark, base_dir).trade_flows, as_of, reporter)


# Prices -----------------------------------------------------------------------

def sheet_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.sheet_layout(_t(spark, base_dir).price_cells)


def series_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.series_columns(_t(spark, base_dir).price_cells)


def extracted_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.extracted_prices(_t(spark, base_dir).price_cells)


def price_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_ingest_report(_t(spark, base_dir).price_cells)


def price_sheet_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Upserts workbook prices into the stored price table and writes it."""
    t = _t(spark, base_dir)
    return merge_price_cells(spark, t, t.price_cells, out_dir=out_dir)


def merge_price_cells(spark: SparkSession, t: Tables, cells: DataFrame, files: DataFrame | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Merges the prices of workbook cells into the stored price table and writes it.

    Workbooks without a header or data rows, and commodities without a column,
    are written to a report. ``files`` names the workbooks, so that those
    without any cell are reported too.
    """
    with staging(spark) as stage:
        extracted = stage(prices.extracted_prices(cells), "extracted_prices")
        report = prices.price_ingest_report(cells, extracted=extracted, files=files)
        _write_report(spark, report.filter((F.col("status") != "loaded") | (F.size("unmatched") > 0)),
                      "incomplete_workbooks", out_dir)
        merged = merge_by_key(t.commodity_prices.select(*prices.PRICE_COLUMNS),
                              prices.latest_release_prices(extracted), PRICE_KEY)
        return write_and_reload(spark, merged, "commodity_prices", None, out_dir)


def price_history(spark: SparkSession, base_dir: str,
                  commodities=tuple(rules.COMMODITY_KEYS)) -> DataFrame:
    return prices.price_history(_t(spark, base_dir).commodity_prices, commodities)


def price_range_years(spark: SparkSession, base_dir: str, years: int = 5) -> DataFrame:
    return prices.price_range_years(_t(spark, base_dir).commodity_prices, years)


def commodity_price_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.commodity_price_latest(_t(spark, base_dir).commodity_prices)


def kpi_commodity_price(spark: SparkSession, base_dir: str, commodity: str = "cocoa"
                        ) -> DataFrame:
    return prices.kpi_commodity_price(_t(spark, base_dir).commodity_prices, commodity)


def commodity_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.commodity_bundles(_t(spark, base_dir).commodity_prices)


def commodity_drilldown(spark: SparkSession, base_dir: str, commodity: str = "cocoa",
                        reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    t = _t(spark, base_dir)
    return prices.commodity_drilldown(
        t.commodity_prices, trade.pivot_trade_flows(t.trade_flows, commodity, reporter),
        commodity)


# Ports ------------------------------------------------------------------------

def port_stats_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ports.port_stats_validation(t.port_stats_csv, t.ports).select(
        "release", "line", "reason", "release_ok")


def port_stats_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Validates every landed row first, reports refused releases, then writes the merge."""
    t = _t(spark, base_dir)
    return merge_port_stats(spark, t, t.port_stats_csv, out_dir)


def merge_port_stats(spark: SparkSession, t: Tables, csv_rows: DataFrame, out_dir: str | None = None
                     ) -> DataFrame:
    """Merges the accepted releases into the stored statistics and writes them.

    Rows are checked once and staged. Those that make their release refused are
    written to a report.
    """
    with staging(spark) as stage:
        checked = stage(ports.checked_rows(csv_rows, t.ports), "checked_port_stats")
        _write_report(spark, ports.invalid_rows(checked), "refused_port_stats", out_dir)
        merged = ports.with_accepted_releases(t.port_stats, ports.with_release_verdict(checked))
        return write_and_reload(spark, merged, "port_stats", None, out_dir)


def port_stats_restatements(spark: SparkSession, base_dir: str, release: str | None = None
                            ) -> DataFrame:
    t = _t(spark, base_dir)
    return ports.port_stats_restatements(t.port_stats, t.port_stats_csv, t.ports, release)


def port_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ports.port_activity(_t(spark, base_dir).port_stats)


def port_stats_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ports.port_stats_latest(_t(spark, base_dir).port_stats)


def pivot_port_activity(spark: SparkSession, base_dir: str, metric: str = "vessel_calls",
                        min_year: int = 2018, port_codes=tuple(rules.PORTS)) -> DataFrame:
    return ports.pivot_port_activity(_t(spark, base_dir).port_stats, metric, min_year,
                                     port_codes)


def duplicated_metric_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return ports.duplicated_metric_values(_t(spark, base_dir).port_stats)


def port_throughput_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ports.port_throughput_daily(_t(spark, base_dir).port_events)


def weekly_arrivals(spark: SparkSession, base_dir: str, port: str = "TEMA") -> DataFrame:
    return ports.weekly_arrivals(_t(spark, base_dir).port_events, port)


def kpi_weekly_arrivals(spark: SparkSession, base_dir: str, port: str = "TEMA",
                        as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    return ports.kpi_weekly_arrivals(_t(spark, base_dir).port_events, as_of, port)


def port_badges(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF
                ) -> DataFrame:
    t = _t(spark, base_dir)
    return ports.port_badges(t.ports, t.port_stats,
                             disruptions.alerts_since(t.disruption_events, as_of))


def port_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return ports.port_turnaround(_t(spark, base_dir).port_events)


def port_day_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ports.port_day_log(t.ports, t.port_events, disruptions.weather_obs_ingest(t.weather_readings),
                              t.disruption_events)


# Weather, news and events ------------------------------------------------------

def weather_obs_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Writes the weather observation table keyed by location and ts."""
    obs = disruptions.weather_obs_ingest(_t(spark, base_dir).weather_readings)
    return write_and_reload(spark, obs, "weather_obs", None, out_dir)


def weather_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.weather_classification(_t(spark, base_dir).weather_readings)


def weather_disruption_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.weather_disruption_rows(_t(spark, base_dir).weather_readings)


def _stored_events(t: Tables) -> DataFrame:
    return t.disruption_events.select(*EVENT_COLUMNS)


def _weather_batch(stage, readings: DataFrame) -> DataFrame:
    """New weather events, staged so the merge reads them rather than re-deriving them."""
    return stage(disruptions.weather_events(readings), "weather_events")


def _news_batch(stage, articles: DataFrame) -> DataFrame:
    """New news events, staged so the merge reads them rather than re-deriving them."""
    return stage(disruptions.news_events(articles), "news_events")


def _checked_event_table(spark: SparkSession, stage, merged: DataFrame) -> DataFrame:
    """Stages merged events, checks key uniqueness and severity, then writes them."""
    staged = stage(merged, "disruption_events")
    assert_clean(disruptions.disruption_constraint_check(staged)
                 .unionByName(constraint_report(staged, [], ["id"], "unique_id")))
    return write_and_reload(spark, staged, "disruption_events", ["source"])


def _with_checked_batch(spark: SparkSession, t: Tables, batch: DataFrame, out_dir: str | None
                        ) -> DataFrame:
    """Checks a staged batch of events and merges it; stored rows are taken as they are."""
    assert_clean(disruptions.disruption_constraint_check(batch))
    if not out_dir:
        merged = merge_events(_stored_events(t), batch)
        return write_and_reload(spark, merged, "disruption_events", ["source"])
    if path_exists(spark, out_dir):
        stored = spark.read.parquet(out_dir).select("id", "event_key")
        events = with_key_bucket(with_event_ids(batch, stored).select(*EVENT_COLUMNS))
        upsert_table(spark, out_dir, events, ["event_key"], partition_by=EVENT_PARTITIONS, key_fixes_partition=True)
    else:
        write_table(with_key_bucket(merge_events(_stored_events(t), batch)), out_dir, EVENT_PARTITIONS)
    return read_table(spark, out_dir, t.disruption_events.schema).select(*EVENT_COLUMNS)


def weather_alert_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    t = _t(spark, base_dir)
    with staging(spark) as stage:
        return _with_checked_batch(spark, t, _weather_batch(stage, t.weather_readings), out_dir)


def news_alert_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Merges classified news into the event table; logs the ingest counts."""
    t = _t(spark, base_dir)
    report = disruptions.news_ingest_report(t.news_articles).first()
    log.info("news ingest: %s", report.asDict() if report else {})
    with staging(spark) as stage:
        return _with_checked_batch(spark, t, _news_batch(stage, t.news_articles), out_dir)


def disruption_feed_build(spark: SparkSession, base_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """The stored events after the weather merge and then the news merge."""
    t = _t(spark, base_dir)
    return merge_feeds(spark, t, t.weather_readings, t.news_articles, out_dir)


def merge_feeds(spark: SparkSession, t: Tables, readings: DataFrame, articles: DataFrame,
                out_dir: str | None = None) -> DataFrame:
    """Merges the events of weather readings and news articles into the stored events."""
    with staging(spark) as stage:
        # Keys start with their source, so the two batches never share one.
        batch = _weather_batch(stage, readings).unionByName(_news_batch(stage, articles))
        if out_dir:
            return _with_checked_batch(spark, t, stage(batch, "events"), out_dir)
        return _checked_event_table(spark, stage, merge_events(_stored_events(t), batch))


def headline_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.headline_classification(_t(spark, base_dir).news_articles)


def news_disruption_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.news_disruption_rows(_t(spark, base_dir).news_articles)


def news_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.news_ingest_report(_t(spark, base_dir).news_articles)


def relevant_news(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    return disruptions.relevant_news(_t(spark, base_dir).news_articles, as_of, days)


def active_alerts(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF
                  ) -> DataFrame:
    return disruptions.active_alerts(_t(spark, base_dir).disruption_events, as_of) \
        .select(*disruptions.ALERT_COLUMNS)


def alert_preview(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                  location: str | None = None, n: int = 6) -> DataFrame:
    return disruptions.alert_preview(_t(spark, base_dir).disruption_events, as_of, location, n)


def enrich_alerts(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF
                  ) -> DataFrame:
    return disruptions.enrich_alerts(_t(spark, base_dir).disruption_events, as_of)


def recent_weather(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    obs = disruptions.weather_obs_ingest(_t(spark, base_dir).weather_readings)
    return disruptions.recent_weather(obs, n)


def kpi_active_disruptions(spark: SparkSession, base_dir: str,
                           as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    return disruptions.kpi_active_disruptions(_t(spark, base_dir).disruption_events, as_of)


def recent_disruptions(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    return disruptions.recent_disruptions(_t(spark, base_dir).disruption_events, n)


def search_disruptions(spark: SparkSession, base_dir: str, source: str | None = None,
                       event_type: str | None = None, min_severity: int = 2,
                       text: str | None = None) -> DataFrame:
    return disruptions.search_disruptions(_t(spark, base_dir).disruption_events, source,
                                          event_type, min_severity, text)


def recent_disruption_search(spark: SparkSession, base_dir: str, n: int = 1000,
                             source: str | None = None, event_type: str | None = None,
                             min_severity: int = 2, text: str | None = None) -> DataFrame:
    return disruptions.recent_disruption_search(_t(spark, base_dir).disruption_events, n,
                                                source, event_type, min_severity, text)


def disruption_facets(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    return disruptions.disruption_facets(_t(spark, base_dir).disruption_events, n)


def disruption_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.disruption_constraint_check(_t(spark, base_dir).disruption_events)


def disruption_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.disruption_profile(_t(spark, base_dir).disruption_events)


# Overview -----------------------------------------------------------------------

def kpi_summary(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF
                ) -> DataFrame:
    t = _t(spark, base_dir)
    return kpi.kpi_summary(t.port_events, t.trade_flows, t.disruption_events,
                           t.commodity_prices, as_of)


def kpi_trends(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF
               ) -> DataFrame:
    return kpi.kpi_trends(kpi_summary(spark, base_dir, as_of))


def register_views(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF
                   ) -> DataFrame:
    t = _t(spark, base_dir)
    tables = {name: getattr(t, name) for name in views.STORED}
    return views.register_views(spark, tables, as_of)


# Table profiles used when checking a load -----------------------------------------

def price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and period range per commodity of the stored price table."""
    return prices.price_profile(_t(spark, base_dir).commodity_prices)


def port_stats_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and year range per port and metric of the stored statistics."""
    return ports.port_stats_profile(_t(spark, base_dir).port_stats)


def weather_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations and time range per location after the observation ingest."""
    return disruptions.weather_profile(
        disruptions.weather_obs_ingest(_t(spark, base_dir).weather_readings))


def wide_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long monthly prices from the landed wide sheets, whose series are their columns."""
    return prices.wide_price_history(spark.read.parquet(table_path(base_dir, "price_sheets")))


def wide_price_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored prices after merging those of landed wide sheets; stored units stay."""
    sheets = spark.read.parquet(table_path(base_dir, "price_sheets"))
    merged = prices.wide_price_load(_t(spark, base_dir).commodity_prices, sheets)
    return write_and_reload(spark, merged, "commodity_prices", None, out_dir)


def trade_revisions(spark: SparkSession, base_dir: str, end: str = rules.DEFAULT_END_MONTH,
                    months: int = rules.DEFAULT_MONTHS) -> DataFrame:
    t = _t(spark, base_dir)
    return trade.trade_revisions(t.trade_records, t.partner_areas, trade.month_spine(spark, end, months))


def weather_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.weather_event_report(_t(spark, base_dir).weather_readings)


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months and years that the stored price, trade and port series lack."""
    t = _t(spark, base_dir)

    def steps(table: DataFrame, name: str, entity: str, measure, step) -> DataFrame:
        return table.select(F.lit(name).alias("dataset"), F.col(entity).alias("entity"), measure.alias("measure"),
                            step.alias("step"))

    month, year = F.trunc("period", "month"), F.make_date("year", F.lit(1), F.lit(1))
    series = ["dataset", "entity", "measure"]
    return (missing_steps(steps(t.commodity_prices, "commodity_prices", "commodity", F.lit("price_usd"), month), series, "step")
            .unionByName(missing_steps(steps(t.trade_flows, "trade_flows", "reporter", F.col("hs_code"), month), series, "step"))
            .unionByName(missing_steps(steps(t.port_stats, "port_stats", "port_code", F.col("metric"), year), series, "step", 12)))


def disruption_incidents(spark: SparkSession, base_dir: str, gap_hours: int = 24) -> DataFrame:
    return disruptions.disruption_incidents(_t(spark, base_dir).disruption_events, gap_hours)


def disruption_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ports.disruption_impact(t.ports, t.port_events, t.disruption_events)


# Jobs that start from landed files --------------------------------------------------

def _landed(t: Tables, *feeds: str) -> DataFrame:
    return t.landed_files.filter(F.col("feed").isin(*feeds))


def _report_unreadable(spark: SparkSession, t: Tables, feeds: tuple[str, ...], out_dir: str | None) -> None:
    """Reports the files of JSON feeds whose body is empty or malformed."""
    status = _landed(t, *feeds).select("feed", "delivery", landed.body_status("body").alias("status"))
    _write_report(spark, status.filter(F.col("status") != "ok"), "unreadable_files", out_dir)


def raw_trade_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of all landed trade responses, unfiltered."""
    return landed.trade_records(_landed(_t(spark, base_dir), "trade"))


def news_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed.news_delivery_status(_landed(_t(spark, base_dir), "news"))


def event_feed_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored events after merging those of landed news and weather responses."""
    t = _t(spark, base_dir)
    _report_unreadable(spark, t, ("news", "weather"), out_dir)
    return merge_feeds(spark, t, landed.weather_readings(_landed(t, "weather")),
                       landed.news_articles(_landed(t, "news")), out_dir)


def workbook_price_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored prices after merging those of landed XLSX workbooks."""
    t = _t(spark, base_dir)
    books = t.price_workbooks.select("file", F.try_to_binary("content", F.lit("base64")).alias("content"))
    with staging(spark) as stage:  # workbooks are unpacked once
        cells = stage(landed.price_cells(books), "price_cells")
        return merge_price_cells(spark, t, cells, t.price_workbooks, out_dir)


def port_bulletin_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each port's latest figures after loading the landed statistics bulletins."""
    t = _t(spark, base_dir)
    rows = landed.port_stats_rows(_landed(t, "port_stats"))
    return ports.port_stats_latest(merge_port_stats(spark, t, rows, out_dir))


def dashboard_refresh(spark: SparkSession, base_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Loads all landed trade, price, news and weather files and returns the headline KPIs.

    Writes the merged trade, price and event tables and the weather
    observations (below ``out_dir`` if it is given) and reports the files that
    could not be read. Those add nothing and stop no other.
    """
    t = _t(spark, base_dir)

    def target(table):
        return table_path(out_dir, table) if out_dir else None

    _report_unreadable(spark, t, ("trade",), target("trade_flows"))
    with staging(spark) as stage:  # responses are parsed once
        records = stage(landed.trade_records(_landed(t, "trade")), "trade_records")
        flows = merge_trade_records(spark, t, records, target("trade_flows"))
    events = event_feed_refresh(spark, base_dir, target("disruption_events"))
    price_rows = workbook_price_load(spark, base_dir, target("commodity_prices"))
    write_and_reload(spark, disruptions.weather_obs_ingest(landed.weather_readings(_landed(t, "weather"))),
                     "weather_obs", None, target("weather_obs"))
    return kpi.kpi_summary(t.port_events, flows, events, price_rows, as_of)
