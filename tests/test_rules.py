"""Edge cases of the classification, normalization, window and KPI rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelens import schemas
from tradelens.plans import disruptions, kpi, ports, prices, trade
from tradelens.sources.tables import Tables

UTC = dt.timezone.utc


def _readings(spark, rows):
    return spark.createDataFrame(
        [(f"weather/location={loc}/{i:04d}.json", loc, t, 28.0, w, p, c)
         for i, (loc, t, c, w, p) in enumerate(rows)], schemas.WEATHER_READINGS)


@pytest.mark.parametrize("code,wind,precip,etype,sev", [
    (95, 80.0, 40.0, "thunderstorm", 4), (3, 70.0, 30.0, "high_wind", 4),
    (3, 69.9, 30.0, "heavy_rain", 4), (3, 50.0, 15.0, "high_wind", 3),
    (3, 49.9, 15.0, "heavy_rain", 3), (82, None, None, "heavy_rain", 3),
    (65, 50.0, 0.0, "high_wind", 3), (3, 49.9, 14.9, None, None),
    (None, 10.0, 1.0, None, None)])
def test_weather_rules(spark, code, wind, precip, etype, sev):
    df = _readings(spark, [("TEMA", "2024-01-05T10:15", code, wind, precip)])
    row = disruptions.weather_classification(df).collect()[0]
    assert (row.event_type, row.severity) == (etype, sev)


def test_weather_headline_and_key(spark):
    df = _readings(spark, [("TEMA", "2024-01-05T10:15", 42, 50.5, 15.35),
                           ("TEMA", "not a time", 95, 1.0, 0.0)])
    rows = disruptions.weather_disruption_rows(df).collect()
    assert len(rows) == 1
    assert rows[0].headline == "code 42 at Tema — wind 50 kph — precip 15.3 mm/h"
    assert rows[0].event_key == "weather:TEMA:2024-01-05T10:00:00+00:00:high_wind"
    assert rows[0].ts == dt.datetime(2024, 1, 5, 10, 15)


def test_later_calm_reading_keeps_alert_and_later_reading_overwrites(spark):
    stored = spark.createDataFrame([], schemas.DISRUPTION_EVENTS)
    df = _readings(spark, [("TEMA", "2024-01-05T10:15", 95, 10.0, 0.0),
                           ("TEMA", "2024-01-05T10:45", 95, 60.0, 0.0),
                           ("TEMA", "2024-01-05T10:50", 1, 1.0, 0.0)])
    events = disruptions.weather_alert_ingest(stored, df).collect()
    assert len(events) == 1
    assert events[0].ts == dt.datetime(2024, 1, 5, 10, 45)
    obs = disruptions.weather_obs_ingest(df).collect()
    assert len(obs) == 3 and {o.conditions for o in obs} == {"Thunderstorm", "Mainly clear"}


# Made-up headlines for the test.
HEADLINES = [
    ("Tema port reopens after strike", "strike", 4, "TEMA"),
    ("Takoradi port closed after fire", "closure", 4, "TAKORADI"),
    ("Walkout at Takoradi and Tema", "strike", 2, "TEMA"),
    ("Collision near Tema harbour", "accident", 2, "TEMA"),
    ("Backlog grows at Ghana ports", "congestion", 3, "GHANA"),
    ("Protest at Port of Takoradi", "protest", 3, "TAKORADI"),
    ("Bank funds new berth", "policy", 2, "GHANA"),
    ("Grain arrives from Guatemala", "weather", 2, "TEMA"),
    ("Results disclosed", "closure", 4, "GHANA"),
    ("Fatal fall on quay", "logistics", 4, "GHANA"),
    ("New cranes delivered", "logistics", 2, "GHANA"),
]


def _articles(spark, rows):
    return spark.createDataFrame(rows, schemas.NEWS_ARTICLES)


def test_headline_rules(spark):
    df = _articles(spark, [("d1", i, f"https://x.example/{i}", t, "20240105T101500Z", "English")
                           for i, (t, _, _, _) in enumerate(HEADLINES)])
    got = {r.pos: (r.event_type, r.severity, r.location)
           for r in disruptions.headline_classification(df).collect()}
    assert got == {i: (e, s, loc) for i, (_, e, s, loc) in enumerate(HEADLINES)}


def test_news_rows_dates_blanks_and_long_titles(spark):
    long_title = "x" * 510 + " strike"
    df = _articles(spark, [
        ("d1", 0, " https://x.example/a ", "Strike ", "20240105T101500Z", "English"),
        ("d1", 1, "https://x.example/b", "Delay", "20240105101500", None),
        ("d1", 2, "https://x.example/c", "Delay", "20241305101500", "English"),
        ("d1", 3, "  ", "Delay", "20240105101500", "English"),
        ("d1", 4, "https://x.example/d", " ", "20240105101500", "English"),
        ("d1", 5, "https://x.example/e", long_title, "20240105101500", "English")])
    rows = {r.pos: r for r in disruptions.news_disruption_rows(df).collect()}
    assert sorted(rows) == [0, 1, 5]
    assert rows[0].ts == rows[1].ts == dt.datetime(2024, 1, 5, 10, 15)
    assert rows[0].event_key == "gdelt:https://x.example/a" and rows[0].headline == "Strike"
    assert len(rows[5].headline) == 500 and rows[5].severity == 4


def test_news_dedupe_first_in_delivery_then_latest_delivery(spark):
    stored = spark.createDataFrame([
        (1, "gdelt", "strike", dt.datetime(2024, 1, 1, tzinfo=UTC), "TEMA", "Old", "https://x/a",
         4, "gdelt:https://x/a"),
        (2, "manual", "closure", dt.datetime(2024, 1, 1, tzinfo=UTC), "TEMA", "M1", None, 3, None),
        (3, "manual", "closure", dt.datetime(2024, 1, 2, tzinfo=UTC), "TEMA", "M2", None, 3, None)],
        schemas.DISRUPTION_EVENTS)
    df = _articles(spark, [
        ("d1", 0, "https://x/a", "First delay", "20240105101500", "English"),
        ("d1", 1, "https://x/a", "Second strike", "20240106101500", "English"),
        ("d2", 0, "https://x/b", "Protest", "20240107101500", "french"),
        ("d3", 5, "https://x/c", "Queue", "20240108101500", "ENGLISH"),
        ("d4", 0, "https://x/c", "Queue again", "20240209101500", "english")])
    merged = {(r.event_key or r.headline): r for r in
              disruptions.news_alert_ingest(stored, df).collect()}
    assert set(merged) == {"gdelt:https://x/a", "M1", "M2", "gdelt:https://x/c"}
    assert merged["gdelt:https://x/a"].headline == "First delay"
    assert merged["gdelt:https://x/c"].ts == dt.datetime(2024, 2, 9, 10, 15)
    assert merged["M1"].id == 2 and merged["M2"].id == 3
    report = disruptions.news_ingest_report(df).collect()[0]
    assert (report.rows_read, report.rows_dropped, report.rows_deduplicated,
            report.rows_kept) == (4, 0, 2, 2)


def _records(spark, rows):
    base = dict(delivery="f1", pos=0, period="202312", reporterCode=288, partnerCode=156,
                partnerISO=None, partner2Code=None, customsCode=None, motCode=None,
                flowCode="M", cmdCode="TOTAL", cmdDesc=None, primaryValue=Decimal(100),
                qty=None, qtyUnitAbbr=None)
    cols = [f.name for f in schemas.TRADE_RECORDS.fields]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows],
                                 schemas.TRADE_RECORDS)


def _areas(spark):
    return spark.createDataFrame(
        [(0, 156, "CHN", False), (1, 288, "GHA", False), (2, 0, "WLD", True),
         (3, 97, "EUR", True), (4, 899, "_X", False), (5, 156, "CHN", False)],
        schemas.PARTNER_AREAS)


@pytest.mark.parametrize("change,expect", [
    ({}, ("CHN", "import", "TOTAL", Decimal("100"))),
    ({"partnerISO": " USA "}, ("USA", "import", "TOTAL", Decimal("100"))),
    ({"partnerISO": ""}, ("CHN", "import", "TOTAL", Decimal("100"))),
    ({"partner2Code": 4}, None), ({"customsCode": "C01"}, None), ({"motCode": 1000}, None),
    ({"partnerCode": None}, None), ({"partnerCode": 12345}, None), ({"partnerCode": 97}, None),
    ({"partnerISO": "_X"}, None), ({"partnerCode": 0}, None), ({"flowCode": "RX"}, None),
    ({"period": None}, None), ({"period": "202313"}, None), ({"primaryValue": None}, None),
    ({"primaryValue": Decimal(0)}, ("CHN", "import", "TOTAL", Decimal("0"))),
    ({"cmdCode": "  1006 ", "partnerCode": 0}, None),
])
def test_trade_normalization(spark, change, expect):
    lookup = trade.partner_lookup(_areas(spark))
    rows = trade.normalize_trade(_records(spark, [change]), lookup).collect()
    got = None if not rows else (rows[0].partner, rows[0].flow, rows[0].hs_code,
                                 rows[0].value_usd)
    assert got == expect


def test_world_rows_with_default_hs(spark):
    lookup = trade.partner_lookup(_areas(spark))
    rows = trade.normalize_trade(_records(spark, [{"partnerCode": 0, "cmdCode": None}]), lookup,
                                 hs_default="1006", allow_world=True).collect()
    assert (rows[0].partner, rows[0].hs_code, rows[0].commodity_name) == ("W00", "1006", "Rice")


def test_trade_batch_last_delivery_wins_and_rerun_is_idempotent(spark):
    recs = _records(spark, [{}, {"delivery": "f2", "primaryValue": Decimal(120)},
                            {"delivery": "f2", "pos": 1, "partnerCode": 0, "cmdCode": "1801"}])
    months = trade.month_spine(spark)
    batch = trade.trade_flow_batch(recs, _areas(spark), months).collect()
    assert sorted((r.partner, r.hs_code, r.value_usd) for r in batch) == [
        ("CHN", "TOTAL", Decimal("120.000000")), ("W00", "1801", Decimal("100.000000"))]
    stored = spark.createDataFrame([], schemas.TRADE_FLOWS)
    once = trade.trade_ingest(stored, recs, _areas(spark), months)
    twice = trade.trade_ingest(once, recs, _areas(spark), months)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _flows(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(p), "GHA", partner, "import", hs, None,
          None if v is None else Decimal(v), None, None) for p, partner, hs, v in rows],
        schemas.TRADE_FLOWS)


def test_shares_round_half_away_and_zero_totals(spark):
    flows = _flows(spark, [("2023-12-01", "A", "TOTAL", "1"), ("2023-12-01", "B", "TOTAL", "2"),
                           ("2024-01-01", "W00", "1801", "5")])
    got = {r.partner: r.share_pct for r in trade.top_partners_trailing(flows).collect()}
    assert got == {"A": Decimal("33.33"), "B": Decimal("66.67")}
    flows = _flows(spark, [("2023-12-01", "A", "TOTAL", "1234496"),
                           ("2023-12-01", "B", "TOTAL", "8765504")])
    got = {r.partner: r.share_pct for r in trade.top_partners_trailing(flows).collect()}
    assert got["A"] == Decimal("12.34")
    zeros = _flows(spark, [("2023-12-01", "A", "TOTAL", "0"), ("2023-12-01", "B", "TOTAL", "0")])
    assert {r.share_pct for r in trade.top_partners_trailing(zeros).collect()} == {Decimal("0")}


def test_trailing_window_ignores_world_commodity_rows(spark):
    flows = _flows(spark, [("2022-01-01", "A", "TOTAL", "1"), ("2022-12-01", "A", "TOTAL", "2"),
                           ("2023-01-01", "A", "TOTAL", "4"), ("2023-12-01", "A", "TOTAL", "8"),
                           ("2024-01-01", "W00", "1801", "100")])
    k = trade.kpi_trade_trailing(flows).collect()[0]
    assert (k.current_value, k.prior_value) == (Decimal("12.000000"), Decimal("3.000000"))
    assert [p.period for p in k.sparkline] == [dt.date(2023, 1, 1), dt.date(2023, 12, 1)]


def _events(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "gdelt", "strike", ts, "TEMA", f"h{i}", None, sev, f"gdelt:{i}")
         for i, (ts, sev) in enumerate(rows)], schemas.DISRUPTION_EVENTS)


def test_active_disruption_windows(spark):
    as_of = dt.datetime(2024, 1, 30, 12, tzinfo=UTC)
    day = dt.timedelta(days=1)
    ev = _events(spark, [(as_of - 7 * day, 3), (as_of - 14 * day, 3), (as_of + day, 4),
                         (as_of - day, 2), (as_of - 10 * day, None)])
    k = disruptions.kpi_active_disruptions(ev).collect()[0]
    assert (k.current_value, k.prior_value) == (1, 1)
    assert [a.id for a in disruptions.active_alerts(ev).collect()] == [3]


def test_kpi_summary_on_empty_tables(spark):
    empty = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.TABLES}
    rows = kpi.kpi_summary(empty["port_events"], empty["trade_flows"],
                           empty["disruption_events"], empty["commodity_prices"]).collect()
    assert sorted(r.metric for r in rows) == ["active_disruptions", "cocoa_price",
                                              "trade_value_ytd", "weekly_arrivals_tema"]
    assert {(r.current_value, r.prior_value, r.pct_change, r.sparkline) for r in rows} == {
        (Decimal("0E-6"), Decimal("0E-6"), None, None)}


def test_weeks_start_on_monday(spark):
    events = spark.createDataFrame([
        ("TEMA", 1, "arrival", dt.datetime(2024, 1, 28, 23, 59, tzinfo=UTC)),
        ("TEMA", 2, "arrival", dt.datetime(2024, 1, 29, 0, 0, tzinfo=UTC)),
        ("TEMA", 2, "ARRIVAL", dt.datetime(2024, 1, 29, 1, 0, tzinfo=UTC)),
        ("TEMA", 3, "anchored", dt.datetime(2024, 1, 30, 1, 0, tzinfo=UTC))], schemas.PORT_EVENTS)
    weeks = [(r.week_start, r.arrivals) for r in ports.weekly_arrivals(events).collect()]
    assert weeks == [(dt.date(2024, 1, 22), 1), (dt.date(2024, 1, 29), 1)]
    daily = {r.day: (r.arrivals, r.departures)
             for r in ports.port_throughput_daily(events).collect()}
    assert daily[dt.date(2024, 1, 30)] == (0, 0)


def test_port_stats_change_and_validation(spark):
    stats = spark.createDataFrame([
        ("TEMA", 2023, "vessel_calls", Decimal(1618), "calls"),
        ("TEMA", 2024, "vessel_calls", Decimal(1736), "calls"),
        ("TEMA", 2023, "transit_tonnes", Decimal(5), "t"),
        ("TEMA", 2023, "transhipment_tonnes", Decimal(5), "t")], schemas.PORT_STATS)
    latest = {r.metric: r for r in ports.port_stats_latest(stats).collect()}
    assert latest["vessel_calls"].pct_change_yoy == Decimal("7.29")
    assert [p.period for p in latest["vessel_calls"].sparkline_10y] == [2023, 2024]
    pairs = ports.duplicated_metric_values(stats).collect()
    assert [(p.metric_a, p.metric_b) for p in pairs] == [("transhipment_tonnes", "transit_tonnes")]
    port_rows = spark.createDataFrame([("TEMA", "Tema", "GHA", 5.6, 0.0)], schemas.PORTS)
    csv = spark.createDataFrame([
        ("r1", 2, " TEMA ", "2024", "vessel_calls", "1736", " calls "),
        ("r2", 2, "tema", "2024", "vessel_calls", "1", ""),
        ("r2", 3, "TEMA", "2024.0", "vessel_calls", "1", ""),
        ("r3", 2, "TEMA", "2024", "bogus", "1", ""),
        ("r3", 3, "TEMA", "2024", "cargo_tonnes", "n/a", "")], schemas.PORT_STATS_CSV)
    checked = {(r.release, r.line): (r.reason, r.release_ok)
               for r in ports.port_stats_validation(csv, port_rows).collect()}
    assert checked == {("r1", 2): (None, True), ("r2", 2): ("bad_port", False),
                       ("r2", 3): ("bad_year", False), ("r3", 2): ("bad_metric", False),
                       ("r3", 3): ("bad_value", False)}
    loaded = ports.port_stats_load(stats, csv, port_rows).filter(F.col("year") == 2024).collect()
    assert [(r.metric, r.value, r.unit) for r in loaded] == [
        ("vessel_calls", Decimal("1736.000000"), "calls")]


def test_price_range_and_sparkline_lengths(spark):
    months = [dt.date(2021 + (m // 12), m % 12 + 1, 1) for m in range(30)]
    df = spark.createDataFrame([("cocoa", p, Decimal(i + 1), "$/kg") for i, p in enumerate(months)],
                               schemas.COMMODITY_PRICES)
    assert prices.price_range_years(df, 2).count() == 25
    latest = prices.commodity_price_latest(df).collect()[0]
    assert len(latest.sparkline_12m) == 12 and latest.prior_period_price == Decimal("29.000000")
    bundles = {r.commodity: r for r in prices.commodity_bundles(df).collect()}
    assert set(bundles) == {"cocoa", "gold", "crude_brent", "rice"}
    assert bundles["gold"].history == [] and bundles["gold"].price_usd is None
    assert len(bundles["cocoa"].history) == 25


def test_prices_from_a_wide_table(spark):
    """Column names may hold dots, commas, quotes and brackets."""
    wide = spark.createDataFrame(
        [("r1", "2024M01", "10.5", " 7 ", "1"), ("r1", "2024M02", "", None, ".."), ("r1", "2024M13", "1", "1", "1"),
         ("r1", "Note", "2", "2", "2"), ("r1", " 2024M03 ", "-1.25", "0", None)],
        "release string, period string, `Rock (U.S.)` string, `Rice, Thai 5%` string, `a``b` string")
    got = {(r.commodity, r.period.isoformat()): r.price_usd for r in prices.wide_price_history(wide).collect()}
    assert got == {
        ("Rock (U.S.)", "2024-01-01"): Decimal("10.5"), ("Rice, Thai 5%", "2024-01-01"): Decimal("7"),
        ("a`b", "2024-01-01"): Decimal("1"), ("Rock (U.S.)", "2024-03-01"): Decimal("-1.25"),
        ("Rice, Thai 5%", "2024-03-01"): Decimal("0")}


def test_wide_prices_keep_stored_units(spark):
    stored = spark.createDataFrame(
        [("gold", dt.date(2024, 1, 1), Decimal(5), "$/oz"), ("gold", dt.date(2024, 2, 1), Decimal(6), None),
         ("Gold", dt.date(2024, 1, 1), Decimal(7), "$/kg")], schemas.COMMODITY_PRICES)
    sheets = spark.createDataFrame([("r", "2024M01", "50"), ("r", "2024M02", "60"), ("r", "2024M03", "70"), ("r", "2024M04", "")],
                                   "release string, period string, gold string")
    once = prices.wide_price_load(stored, sheets)
    for merged in (once, prices.wide_price_load(once, sheets)):
        assert sorted((r.commodity, r.period.month, int(r.price_usd), r.unit) for r in merged.collect()) == [
            ("Gold", 1, 7, "$/kg"), ("gold", 1, 50, "$/oz"), ("gold", 2, 60, None), ("gold", 3, 70, None)]


def test_only_the_two_trade_grains_are_stored(spark):
    """Totals of single partners and tracked codes of World; an ISO outweighs the partner code."""
    areas = spark.createDataFrame([(0, 156, "CHN", False), (1, 288, "GHA", False)],
                                  "pos int, PartnerCode int, PartnerCodeIsoAlpha3 string, isGroup boolean")
    records = _records(spark, [
        {"pos": 1, "partnerCode": 0, "partnerISO": "KKP", "cmdCode": "1801"},
        {"pos": 2, "partnerCode": 0, "partnerISO": "KKP", "cmdCode": "TOTAL"},
        {"pos": 3, "partnerCode": 0, "partnerISO": " ", "cmdCode": "1801"},
        {"pos": 4, "partnerCode": 156, "partnerISO": "W00", "cmdCode": "7108"},
        {"pos": 5, "partnerCode": 156, "partnerISO": "W00", "cmdCode": "TOTAL"},
        {"pos": 6, "partnerCode": 156, "partnerISO": None, "cmdCode": ""},
        {"pos": 7, "partnerCode": 156, "partnerISO": None, "cmdCode": "1801"}])
    rows = trade.trade_flow_batch(records, areas, trade.month_spine(spark)).collect()
    assert sorted((row["partner"], row["hs_code"]) for row in rows) == [
        ("CHN", "TOTAL"), ("KKP", "TOTAL"), ("W00", "1801"), ("W00", "7108")]


def test_wide_sheets_keep_the_latest_price(spark):
    sheets = spark.createDataFrame([
        ("r1", " 2023M01 ", "10.5", "7"), ("r1", "2023M02", "11", ".."), ("r1", "Source: made up", "1", "1"),
        ("r2", "2023M01", "10.75", None), ("r2", "2023M13", "3", "3"), ("r2", "2023M02", " n.a. ", "8 ")],
        "release string, period string, cocoa string, gold string")
    rows = prices.wide_price_history(sheets).collect()
    assert sorted((r.commodity, str(r.period), float(r.price_usd), r.release) for r in rows) == [
        ("cocoa", "2023-01-01", 10.75, "r2"), ("cocoa", "2023-02-01", 11.0, "r1"),
        ("gold", "2023-01-01", 7.0, "r1"), ("gold", "2023-02-01", 8.0, "r2")]


def test_revised_trade_values(spark):
    areas = spark.createDataFrame([(0, 156, "CHN", False), (1, 288, "GHA", False)],
                                  "pos int, PartnerCode int, PartnerCodeIsoAlpha3 string, isGroup boolean")
    values = [("f1", 0, "202301", 100), ("f1", 1, "202301", 80), ("f2", 0, "202301", 90), ("f2", 0, "202301", 90),
              ("f1", 2, "202302", 5), ("f2", 1, "202302", 6), ("f3", 0, "202302", 5),
              ("f1", 3, "202303", 0), ("f2", 2, "202303", 4)]
    records = _records(spark, [dict(delivery=delivery, pos=pos, period=period, primaryValue=Decimal(value))
                               for delivery, pos, period, value in values])
    rows = trade.trade_revisions(records, areas, trade.month_spine(spark)).collect()
    assert sorted((str(r.period), r.first_value_usd, r.latest_value_usd, r.deliveries, r.pct_change) for r in rows) == [
        ("2023-01-01", 80, 90, 2, Decimal("12.50")), ("2023-03-01", 0, 4, 2, None)]


def test_tasks_that_compare_deliveries_grow_with_the_records(spark, monkeypatch):
    monkeypatch.setattr(trade, "RECORDS_PER_TASK", 4)
    areas = spark.createDataFrame([(0, 156, "CHN", False), (1, 288, "GHA", False)],
                                  "pos int, PartnerCode int, PartnerCodeIsoAlpha3 string, isGroup boolean")
    records = _records(spark, [dict(delivery=f"f{n % 5}", pos=n, period=f"2023{n // 5 + 1:02d}", primaryValue=Decimal(n + 1))
                               for n in range(50)])
    revised = trade.trade_revisions(records, areas, trade.month_spine(spark))
    assert revised.rdd.getNumPartitions() == 13
    assert sorted((r.period.month, r.first_value_usd, r.latest_value_usd, r.deliveries) for r in revised.collect()) == [
        (month, 5 * month - 4, 5 * month, 5) for month in range(1, 11)]


def test_weather_event_report_counts(spark, small_dir):
    readings = Tables(spark, small_dir).weather_readings
    row = disruptions.weather_event_report(readings.unionByName(readings)).first()
    keys = [r.event_key for r in disruptions.weather_disruption_rows(readings).collect()]
    assert tuple(row) == (2 * readings.count(), 2 * len(keys), 2 * len(keys) - len(set(keys)), len(set(keys)))
    assert tuple(disruptions.weather_event_report(readings.limit(0)).first()) == (0, 0, 0, 0)
