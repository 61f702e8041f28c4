"""Views over small hand-made tables, with expected rows worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal as D

from tradelens.plans import disruptions, kpi, ports, trade
from tradelens.schemas import (
    DISRUPTION_EVENTS, NEWS_ARTICLES, PARTNER_AREAS, PORT_EVENTS, PORT_STATS, PORT_STATS_CSV, PORTS, TRADE_FLOWS,
    TRADE_RECORDS, WEATHER_OBS,
)


def _flows(spark, *rows):
    """Trade rows given as (month, partner, flow, HS code, value) of reporter GHA."""
    return spark.createDataFrame(
        [(month, "GHA", partner, flow, hs, None, None if value is None else D(value), None, None)
         for month, partner, flow, hs, value in rows], TRADE_FLOWS)


def _at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _points(sparkline):
    return None if sparkline is None else [tuple(p) for p in sparkline]


def test_partners_by_year_and_since_january(spark):
    flows = _flows(spark, (date(2022, 12, 1), "AAA", "import", "TOTAL", 5),
                   (date(2023, 1, 1), "AAA", "import", "TOTAL", 1), (date(2023, 12, 1), "AAA", "export", "TOTAL", 1),
                   (date(2023, 2, 1), "BBB", "import", "TOTAL", 4), (date(2023, 2, 1), "CCC", "import", "TOTAL", None),
                   (date(2023, 2, 1), "W00", "import", "1801", 99))
    this_year = [("CCC", None, D("0.00")), ("BBB", D(4), D("66.67")), ("AAA", D(2), D("33.33"))]
    by_year = _rows(trade.top_partners_by_year(flows))
    assert by_year[1:] == [("GHA", 2023, *r) for r in this_year[1:]] + [("GHA", 2022, "AAA", D(5), D("100.00"))]
    assert by_year[0][:4] == ("GHA", 2023, "CCC", None)
    assert [r[1:3] for r in _rows(trade.top_partners_calendar_ytd(flows, "2023-06-30"))] == [r[:2] for r in this_year]
    assert _rows(trade.top_partners_calendar_ytd(flows, "2024-01-01")) == []


def test_calendar_year_against_the_whole_year_before(spark):
    flows = _flows(spark, (date(2021, 12, 1), "AAA", "import", "TOTAL", 100),
                   (date(2022, 1, 1), "AAA", "import", "TOTAL", 1), (date(2022, 12, 1), "AAA", "import", "TOTAL", 2),
                   (date(2023, 1, 1), "AAA", "import", "TOTAL", 4), (date(2023, 1, 1), "BBB", "export", "TOTAL", 8))
    row = trade.kpi_trade_calendar_ytd(flows, "2023-03-15").first()
    assert (row.current_value, row.prior_value) == (12, 3)
    assert _points(row.sparkline) == [(date(2022, 12, 1), 2), (date(2023, 1, 1), 12)]
    row = trade.kpi_trade_calendar_ytd(flows, "2030-01-01").first()
    assert (row.current_value, row.prior_value, row.sparkline) == (0, 0, None)


def test_trailing_year_ends_at_the_latest_month(spark):
    flows = _flows(spark, (date(2021, 5, 1), "AAA", "import", "TOTAL", 100),
                   (date(2021, 6, 1), "AAA", "import", "TOTAL", 1), (date(2022, 5, 1), "AAA", "import", "TOTAL", 2),
                   (date(2022, 6, 1), "AAA", "import", "TOTAL", 4), (date(2023, 5, 1), "BBB", "export", "TOTAL", 8),
                   (date(2023, 6, 1), "W00", "export", "1801", 99))
    row = trade.kpi_trade_trailing(flows).first()
    assert (row.current_value, row.prior_value) == (12, 3)
    assert _points(row.sparkline) == [(date(2022, 6, 1), 4), (date(2023, 5, 1), 8)]
    assert [r[1:3] for r in _rows(trade.top_partners_trailing(flows))] == [("BBB", 8), ("AAA", 4)]
    empty = trade.kpi_trade_trailing(flows, "TGO").first()
    assert (empty.current_value, empty.prior_value, empty.sparkline) == (0, 0, None)


def test_commodity_values_side_by_side(spark):
    flows = _flows(spark, (date(2023, 2, 1), "W00", "import", "1801", None), (date(2023, 1, 1), "W00", "export", "1801", 3),
                   (date(2023, 1, 1), "W00", "import", "1801", 2), (date(2023, 1, 1), "AAA", "import", "1801", 7))
    assert _rows(trade.pivot_trade_flows(flows, "cocoa")) == [(date(2023, 1, 1), 2, 3), (date(2023, 2, 1), 0, 0)]


def test_port_columns_and_restated_figures(spark):
    stats = spark.createDataFrame([("TEMA", 2017, "vessel_calls", D(1), None), ("TEMA", 2018, "vessel_calls", D(2), None),
                                   ("TAKORADI", 2019, "vessel_calls", D(3), None), ("X", 2020, "vessel_calls", D(4), None),
                                   ("TEMA", 2020, "cargo_tonnes", D(5), None)], PORT_STATS)
    assert _rows(ports.pivot_port_activity(stats)) == [(2018, 2, None), (2019, None, 3)]
    csv = spark.createDataFrame([("r1", 2, "TEMA", "2016", "vessel_calls", "9", ""),
                                 ("r2", 2, " TEMA ", "2018", "vessel_calls", "2.50", ""),
                                 ("r2", 3, "TEMA", "2017", "vessel_calls", "1.0", ""),
                                 ("r2", 4, "TEMA", "2021", "vessel_calls", "6", ""),
                                 ("r2", 5, "TEMA", "2022", "vessel_calls", "n/a", "")], PORT_STATS_CSV)
    known = spark.createDataFrame([("TEMA",)], "port_code string")
    assert sorted(_rows(ports.port_stats_restatements(stats, csv, known))) == [
        ("TEMA", 2018, "vessel_calls", D(2), D("2.5"), "revised"), ("TEMA", 2021, "vessel_calls", None, D(6), "added")]


def test_weeks_start_on_monday(spark):
    moves = [("TEMA", 1, "arrival", _at(2024, 1, 29)), ("TEMA", 1, "arrival", _at(2024, 1, 28, 23, 59)),
             ("TEMA", None, "arrival", _at(2024, 1, 22)), ("TEMA", 1, "ARRIVAL", _at(2024, 1, 29)),
             ("TEMA", 1, "arrival", _at(2024, 2, 5)), ("X", 1, "arrival", _at(2024, 1, 29))]
    row = ports.kpi_weekly_arrivals(spark.createDataFrame(moves, PORT_EVENTS), "2024-01-30 12:00:00").first()
    assert (row.current_value, row.prior_value) == (1, 2)
    assert _points(row.sparkline) == [(date(2024, 1, 22), 2), (date(2024, 1, 29), 1), (date(2024, 2, 5), 1)]


def test_alert_preview_and_facets(spark):
    now = _at(2024, 1, 30, 12)
    rows = [(1, "manual", "b", now, "TEMA", "one", None, 3, None), (2, "gdelt", "a", now, "TEMA", "two", None, 4, "k"),
            (3, "gdelt", "B", _at(2024, 2, 3), "GHANA", "later", None, 5, "m"),
            (4, "gdelt", "a", _at(2024, 1, 23, 12), "TEMA", "seven days old", None, 5, "n"),
            (5, "gdelt", "a", now, "TEMA", "mild", None, 2, "o"), (6, "gdelt", "a", now, "TEMA", "unrated", None, None, "p")]
    events = spark.createDataFrame(rows, DISRUPTION_EVENTS)
    as_of = "2024-01-30 12:00:00"
    assert [(r.id, r.match_count) for r in disruptions.alert_preview(events, as_of, n=2).collect()] == [(3, 3), (2, 3)]
    assert [(r.id, r.match_count) for r in disruptions.alert_preview(events, as_of, "TEMA").collect()] == [(2, 2), (1, 2)]
    assert _rows(disruptions.disruption_facets(events)) == [
        ("event_type", "B"), ("event_type", "a"), ("event_type", "b"), ("source", "gdelt"), ("source", "manual")]


def test_newest_weather_by_time_then_location(spark):
    obs = spark.createDataFrame([(port, _at(2024, 1, day), None, None, None, None)
                                 for port, day in [("B", 2), ("A", 2), ("C", 3), ("A", 1)]], WEATHER_OBS)
    assert [r.location for r in disruptions.recent_weather(obs, 3).collect()] == ["C", "A", "B"]


def _records(spark, *rows):
    """Trade records given as (position, month, partner code, ISO, HS code); values are the positions."""
    return spark.createDataFrame(
        [("f1", pos, month, 288, code, iso, 0, "C00", 0, "M", hs, None, D(pos), None, None)
         for pos, month, code, iso, hs in rows], TRADE_RECORDS)


def test_records_of_the_two_grains_and_their_counts(spark):
    records = _records(spark, (1, "202301", 156, None, "TOTAL"), (2, "202301", 156, " ", None), (3, "202301", 0, None, "TOTAL"),
                       (4, "202301", 0, None, " 1801"), (5, "202301", 156, "W00", "1801"), (6, "202301", 0, "KKP", "1801"),
                       (7, "202301", None, None, ""), (8, "202401", 156, None, "TOTAL"), (9, "202301", 0, None, "9999"))
    months = trade.month_spine(spark)
    scoped = trade.scope_trade_records(records, months)
    assert {r.pos: r["pass"] for r in scoped.collect()} == {1: 1, 2: 1, 4: 2, 5: 2, 7: 1}
    areas = spark.createDataFrame([(1, 156, "CHN", False), (2, 288, "GHA", False)], PARTNER_AREAS)
    # Records 1 and 2 share a key, as do 4 and 5; record 7 has no partner.
    assert _rows(trade.trade_ingest_report(records, areas, months)) == [(9, 5, 2, 2, 2, 2)]
    assert _rows(trade.trade_ingest_report(records.limit(0), areas, months)) == [(0, 0, 0, 0, 0, 0)]


def test_badges_show_the_newest_alerts_of_a_port(spark):
    known = spark.createDataFrame([("A", "Port A", "GH", 1.0, 2.0), ("B", "Port B", "GH", 3.0, 4.0)], PORTS)
    stats = spark.createDataFrame([("A", 2022, "vessel_calls", D(1), None), ("A", 2021, "vessel_calls", D(9), None),
                                   ("A", 2023, "cargo_tonnes", D(2), None), ("B", 2020, "cargo_tonnes", D(3), None)],
                                  "port_code string, year int, metric string, value decimal(22,6), unit string")
    alerts = spark.createDataFrame([(n, "gdelt", "a", _at(2024, 1, day), place, f"h{n}", None, 3, key) for n, day, place, key in
                                    [(1, 28, "A", "x"), (2, 29, "A", None), (3, 29, "A", "z"), (4, 29, "A", "y"),
                                     (5, 29, "GHANA", "g")]], DISRUPTION_EVENTS)
    assert _rows(ports.port_badges(known, stats, alerts)) == [
        ("A", "Port A", 1.0, 2.0, 1, 2, 2022, 4, ["h4", "h3", "h2"]), ("B", "Port B", 3.0, 4.0, None, 3, 2020, 0, [])]


def test_relevant_news_names_a_port_in_its_window(spark):
    # Made-up articles for the test.
    rows = [(1, "Strike at TEMA PORT.", "20240130T120000Z", "ENGLISH"), (2, "Tema portal opens", "20240120T000000Z", None),
            (3, "Ghana ports grow", "20231231T120000Z", None), (4, "Ghana ports grow", "20231231T120001Z", None),
            (5, "Tema port", "20240130T120001Z", None), (6, "Tema port", "20240120T000000Z", "French"),
            (7, None, "20240120T000000Z", None), (8, "Tema port", "20241320T000000Z", None)]
    articles = spark.createDataFrame([("f", pos, "u", title, seen, lang) for pos, title, seen, lang in rows], NEWS_ARTICLES)
    assert sorted(r.pos for r in disruptions.relevant_news(articles, "2024-01-30 12:00:00").collect()) == [1, 4]


def test_alert_labels_and_ages(spark):
    rows = [(1, "weather", _at(2024, 1, 30, 11, 59, 50), 3), (2, "gdelt", _at(2024, 1, 30, 11, 0, 20), 4),
            (3, "manual", _at(2024, 1, 30, 10, 30), 5), (4, "manual", _at(2024, 1, 29, 0), 3), (5, "manual", _at(2024, 2, 9), 3)]
    events = spark.createDataFrame([(n, source, "a", ts, "A", "h", None, sev, None) for n, source, ts, sev in rows],
                                   DISRUPTION_EVENTS)
    assert sorted(_rows(disruptions.enrich_alerts(events, "2024-01-30 12:00:00"))) == [
        (1, "elevated", "Open-Meteo", "1m ago"), (2, "severe", "GDELT", "1h ago"), (3, "critical", "manual", "2h ago"),
        (4, "elevated", "manual", "2d ago"), (5, "elevated", "manual", "1m ago")]


def test_trend_directions_and_scaled_points(spark):
    points = [(date(2024, 1, n), D(v)) for n, v in [(1, 2), (2, 6), (3, 3)]]
    summary = spark.createDataFrame([("a", D("0.01"), points), ("b", D(-1), points[:1]), ("c", D(0), [points[0]] * 2),
                                     ("d", None, None)],
                                    "metric string, pct_change decimal(22,2), sparkline array<struct<period:date,value:decimal(22,6)>>")
    assert _rows(kpi.kpi_trends(summary)) == [("a", "up", [0.0, 1.0, 0.25]), ("b", "down", None),
                                              ("c", "flat", [0.0, 0.0]), ("d", None, None)]


def test_search_takes_text_literally(spark):
    rows = [(1, 3, "Rates up 5% at Tema"), (2, 3, "Rates up 50 at Tema"), (3, 1, "up 5%"), (4, None, "up 5%"), (5, 2, None),
            (6, 2, "UP 5% again")]
    events = spark.createDataFrame([(n, "gdelt", "a", _at(2024, 1, n), "A", headline, None, sev, f"k{n}")
                                    for n, sev, headline in rows], DISRUPTION_EVENTS)
    assert [r.id for r in disruptions.search_disruptions(events, text=" up 5% ").collect()] == [6, 1]
    assert [r.id for r in disruptions.search_disruptions(events, source="gdelt", text=" ").collect()] == [6, 5, 2, 1]
    assert [r.id for r in disruptions.recent_disruption_search(events, 5, text="up 5%").collect()] == [6]
