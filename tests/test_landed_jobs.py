"""Jobs over landed files, checked against a plain parse of the same files and hand-made rows."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tradelens.plans import jobs, ports, prices, trade
from tradelens.schemas import TRADE_FLOWS
from tradelens.sources import landed
from tradelens.sources.sinks import write_table
from tradelens.sources.tables import Tables


def _json_object(text):
    try:
        value = json.loads(text.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def files(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/landed_files.parquet").collect()


def test_trade_responses_equal_a_plain_parse(spark, small_dir, files):
    expected = {}
    for f in files:
        for pos, rec in enumerate((f.feed == "trade" and _json_object(f.body) or {}).get("data") or []):
            period = rec.get("period")
            expected[f.delivery, pos] = (None if period is None else str(period), rec.get("partnerCode"),
                                         rec.get("cmdCode"), rec.get("partnerISO"))
    rows = jobs.raw_trade_responses(spark, small_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.delivery, r.pos): (r.period, r.partnerCode, r.cmdCode, r.partnerISO) for r in rows} == expected


def test_news_status_equals_a_plain_parse(spark, small_dir, files):
    expected = {}
    for f in files:
        if f.feed == "news":
            parsed = _json_object(f.body)
            status = "empty" if not f.body.strip() else "malformed" if parsed is None else "ok"
            expected[f.delivery] = (status, len((parsed or {}).get("articles") or []))
    rows = jobs.news_delivery_status(spark, small_dir).collect()
    assert {r.delivery: (r.status, r.articles) for r in rows} == expected


def test_only_one_complete_object_is_readable(spark):
    # Deliberately damaged bodies, made up for the test.
    cases = {'{"articles": [1, null, {}]}': ("ok", 3), ' \n{"a":\n1}\t': ("ok", 0), '{"articles": null}': ("ok", 0),
             "{}": ("ok", 0), "": ("empty", 0), " \n\t": ("empty", 0), "[]": ("malformed", 0),
             '{"articles": [{"url": "x"}': ("malformed", 0), '{"articles": [1]} tail': ("malformed", 0),
             "{} {}": ("malformed", 0), "{}, {}": ("malformed", 0), "{}] x": ("malformed", 0),
             "{'a': 1}": ("malformed", 0), "<html></html>": ("malformed", 0), '{"a": "é", "b": 1e400}': ("ok", 0)}
    rows = landed.news_delivery_status(
        spark.createDataFrame([(body, body) for body in cases] + [("none", None)],
                              "delivery string, body string")).collect()
    assert {r.delivery: (r.status, r.articles) for r in rows} == {**cases, "none": ("empty", 0)}


def test_csv_columns_are_taken_by_name(spark):
    body = ('metric,note,"unit",year,value,port_code\r\nvessel_calls,"a, ""b""\r\nc",calls,2024,7,TEMA\r\n'
            "\r\ncargo_tonnes,,,2023,8.5, TEMA \r\n")
    rows = landed.port_stats_rows(spark.createDataFrame([("r1", body), ("r2", ""), ("r3", None)],
                                                        "delivery string, body string")).collect()
    assert [tuple(r)[2:] for r in sorted(rows, key=lambda r: r.line)] == [
        ("TEMA", "2024", "vessel_calls", "7", "calls"), (" TEMA ", "2023", "cargo_tonnes", "8.5", None)]


def test_unreadable_workbooks_are_reported(spark):
    books = spark.createDataFrame([("a", bytearray(b"no workbook")), ("b", None)], "file string, content binary")
    cells = landed.price_cells(books)
    assert cells.count() == 0
    report = prices.price_ingest_report(cells, files=books).collect()
    assert sorted((r.file, r.status, r.rows, r.series) for r in report) == [
        ("a", "no_header", 0, 0), ("b", "no_header", 0, 0)]


def test_refreshing_events_again_changes_nothing(spark, small_dir, tmp_path):
    events = jobs.event_feed_refresh(spark, small_dir).cache()
    stored = spark.read.parquet(f"{small_dir}/disruption_events.parquet")
    kept = stored.join(events, "id", "left_semi")
    assert kept.count() == stored.count() and events.select("id").distinct().count() == events.count()
    write_table(events, f"{tmp_path}/disruption_events.parquet")
    write_table(spark.read.parquet(f"{small_dir}/landed_files.parquet"), f"{tmp_path}/landed_files.parquet")
    again = jobs.event_feed_refresh(spark, str(tmp_path))
    assert again.exceptAll(events).count() == events.exceptAll(again).count() == 0


def _files(path) -> dict:
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in path.rglob("*.parquet")}


def test_ingests_write_only_the_months_and_events_they_touch(spark, small_dir, tmp_path):
    """The tables of a first run take the landed rows of one month, and then none, in place."""
    stored = Tables(spark, small_dir)
    trade_dir, event_dir = tmp_path / "trade", tmp_path / "events"
    want = spark_rows(jobs.trade_ingest(spark, small_dir, str(trade_dir)))
    before = _files(trade_dir)
    jobs.merge_trade_records(spark, stored, stored.trade_records.filter("period = '202306'"), str(trade_dir))
    changed = {name.split("/")[0] for name, _ in before.items() ^ _files(trade_dir).items()}
    assert changed == {"period=2023-06-01"}
    assert same_rows(spark_rows(jobs.trade_ingest(spark, small_dir, str(trade_dir))), want)

    events = spark_rows(jobs.news_alert_ingest(spark, small_dir, str(event_dir)))
    before = _files(event_dir)
    assert same_rows(spark_rows(jobs.news_alert_ingest(spark, small_dir, str(event_dir))), events)
    changed = {name.split("/")[0] for name, _ in before.items() ^ _files(event_dir).items()}
    assert changed == {"source=gdelt"}


def test_dashboard_uses_the_merged_tables(spark, small_dir, tmp_path):
    kpis = {r.metric: r for r in jobs.dashboard_refresh(spark, small_dir, out_dir=str(tmp_path)).collect()}
    latest = (spark.read.parquet(f"{tmp_path}/commodity_prices.parquet").filter(F.col("commodity") == "cocoa")
              .orderBy(F.desc("period")).first())
    assert len(kpis) == 4 and kpis["cocoa_price"].current_value == latest.price_usd
    assert spark.read.parquet(f"{tmp_path}/weather_obs.parquet").count() > 0


def _at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_turnaround_pairs_an_arrival_with_the_next_event(spark):
    rows = [("A", 1, "arrival", _at(2023, 1, 31, 22)), ("A", 1, "departure", _at(2023, 2, 1, 1)),  # over a month's end
            ("A", 1, "departure", _at(2023, 2, 1, 1)),  # repeated
            ("B", 1, "arrival", _at(2023, 2, 1, 1)), ("B", 1, "anchored", _at(2023, 2, 1, 2)),
            ("B", 1, "departure", _at(2023, 4, 1, 1)),  # no event in March
            ("A", 2, "arrival", _at(2023, 1, 5)), ("A", 2, "arrival", _at(2023, 1, 6)),
            ("A", 2, "departure", _at(2023, 1, 6, 12)),
            ("A", 3, "arrival", _at(2023, 1, 1)), ("B", 3, "departure", _at(2023, 1, 2)),  # another port
            ("A", None, "arrival", _at(2023, 1, 1)), ("A", None, "departure", _at(2023, 1, 2)),
            ("A", 4, "arrival", _at(2023, 1, 1))]
    events = spark.createDataFrame(rows, "port_code string, mmsi long, event_type string, ts timestamp")
    assert sorted(map(tuple, ports.port_turnaround(events).collect())) == [
        ("A", date(2023, 1, 1), 2, 7.5, 12.0), ("B", date(2023, 2, 1), 1, 1416.0, 1416.0)]


def test_day_log_keeps_the_sources_apart(spark):
    port_rows = spark.createDataFrame([("A",), ("B",)], "port_code string")
    moves = spark.createDataFrame([("A", 1, "arrival", _at(2023, 1, 1, 1)), ("A", 2, "arrival", _at(2023, 1, 1, 2)),
                                   ("A", 2, "moored", _at(2023, 1, 2)), ("X", 2, "arrival", _at(2023, 1, 2))],
                                  "port_code string, mmsi long, event_type string, ts timestamp")
    weather = spark.createDataFrame([("A", _at(2023, 1, 1, 3), 10.0, None), ("A", _at(2023, 1, 1, 4), 12.0, None),
                                     ("B", _at(2023, 1, 3), None, 1.5)],
                                    "location string, ts timestamp, wind_kph double, precip_mm double")
    alerts = spark.createDataFrame([("A", _at(2023, 1, 1, 5), 3), ("A", _at(2023, 1, 1, 6), 5),
                                    ("A", _at(2023, 1, 4), 2), ("GHANA", _at(2023, 1, 1), 5), (None, _at(2023, 1, 1), 5)],
                                   "location string, ts timestamp, severity short")
    log = ports.port_day_log(port_rows, moves, weather, alerts)
    assert sorted(map(tuple, log.collect())) == [
        ("A", date(2023, 1, 1), 2, 0, 12.0, None, 2, 5), ("A", date(2023, 1, 2), 0, 0, None, None, 0, None),
        ("B", date(2023, 1, 3), 0, 0, None, 1.5, 0, None)]


def test_trailing_values_are_read_for_the_wanted_months_only(spark, small_dir, tmp_path):
    flows = spark.read.parquet(f"{small_dir}/trade_flows.parquet")
    write_table(flows, f"{tmp_path}/trade_flows.parquet", ["period"])
    for job in (jobs.top_partners_trailing, jobs.kpi_trade_trailing, jobs.top_n_partners):
        by_month = job(spark, str(tmp_path))
        assert by_month.collect() == job(spark, small_dir).collect()
        plan = by_month._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "value_usd" in line]
        assert scans and all("period" in line.split("PartitionFilters: [")[1].split("]")[0].replace(
            "isnotnull(period", "") for line in scans)


def test_top_partners_of_the_latest_year(spark):
    rows = [(date(2023, 12, 1), "GHA", p, "import", "TOTAL", None, Decimal(v), None, None)
            for p, v in [("AAA", 10), ("BBB", 30), ("CCC", 10)]]
    rows += [(date(2022, 1, 1), "GHA", "DDD", "import", "TOTAL", None, Decimal(500), None, None),
             (date(2023, 5, 1), "GHA", "W00", "import", "1801", None, Decimal(900), None, None),
             (date(2024, 1, 1), "TGO", "AAA", "import", "TOTAL", None, Decimal(900), None, None)]
    flows = spark.createDataFrame(rows, TRADE_FLOWS)
    top = trade.top_n_partners(flows, n=2).collect()
    assert [(r["rank"], r.partner, r.share_pct) for r in top] == [(1, "BBB", Decimal("60.00")), (2, "AAA", Decimal("20.00"))]
