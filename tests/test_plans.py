"""Physical plans: no Python evaluation and no pairing of all rows in any job."""

import pytest

from tradelens.plans import disruptions, jobs, ports, prices, trade
from tradelens.sources.tables import Tables

READ_ONLY_JOBS = [
    "partner_lookup", "canonical_trade_records", "resolve_partner", "scope_trade_records",
    "normalize_trade", "trade_flow_batch", "trade_ingest_report", "trade_data_window",
    "trade_constraint_check", "trade_profile", "top_partners_trailing",
    "top_partners_calendar_ytd", "top_partners_by_year", "top_n_partners", "partner_years",
    "commodity_trade", "pivot_trade_flows", "kpi_trade_trailing", "kpi_trade_calendar_ytd",
    "sheet_layout", "series_columns", "extracted_prices", "price_ingest_report",
    "price_history", "price_range_years", "commodity_price_latest", "kpi_commodity_price",
    "commodity_bundles", "commodity_drilldown", "port_stats_validation",
    "port_stats_restatements", "port_activity", "port_stats_latest", "pivot_port_activity",
    "duplicated_metric_values", "port_throughput_daily", "weekly_arrivals",
    "kpi_weekly_arrivals", "port_badges", "weather_classification", "weather_disruption_rows",
    "headline_classification", "news_disruption_rows", "news_ingest_report", "relevant_news",
    "active_alerts", "alert_preview", "enrich_alerts", "recent_weather",
    "kpi_active_disruptions", "recent_disruptions", "search_disruptions",
    "recent_disruption_search", "disruption_facets", "disruption_constraint_check",
    "disruption_profile", "kpi_summary", "kpi_trends", "price_profile", "port_stats_profile",
    "weather_profile", "wide_price_history", "trade_revisions", "weather_event_report",
]

# Operators that evaluate Python per row or batch, or pair every row of one
# side with every row of the other.
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _assert_clean(plan: str, name: str) -> None:
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}\n{plan}"


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_plan_has_no_python_or_all_pairs(spark, small_dir, capsys, name):
    _assert_clean(_physical_plan(getattr(jobs, name)(spark, small_dir), capsys), name)


def test_merge_plans_have_no_python_or_all_pairs(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    merges = {
        "trade": trade.trade_ingest(t.trade_flows, t.trade_records, t.partner_areas,
                                    trade.month_spine(spark)),
        "prices": prices.price_sheet_ingest(t.commodity_prices, t.price_cells),
        "port_stats": ports.port_stats_load(t.port_stats, t.port_stats_csv, t.ports),
        "events": disruptions.disruption_feed(t.disruption_events, t.weather_readings,
                                              t.news_articles),
        "observations": disruptions.weather_obs_ingest(t.weather_readings),
    }
    for name, df in merges.items():
        _assert_clean(_physical_plan(df, capsys), name)


def test_scans_read_only_the_columns_a_view_needs(spark, small_dir, capsys):
    plan = _physical_plan(jobs.weekly_arrivals(spark, small_dir), capsys)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<port_code:string,event_type:string,ts:timestamp>" in scan
    assert "PushedFilters: [IsNotNull(port_code), IsNotNull(event_type), " \
           "EqualTo(port_code,TEMA), EqualTo(event_type,arrival)]" in scan


def _before_first_exchange(plan: str) -> str:
    """The part of an indented physical plan below its first shuffle."""
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return "\n".join(lines[first:])


@pytest.mark.parametrize("name", ["commodity_price_latest", "port_badges"])
def test_newest_rows_are_limited_before_the_shuffle(spark, small_dir, capsys, name):
    plan = _physical_plan(getattr(jobs, name)(spark, small_dir), capsys)
    limits = [line for line in _before_first_exchange(plan).splitlines()
              if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)


LAST_WINS = {
    "trade rows": lambda spark, base: jobs.trade_flow_batch(spark, base),
    "news events": lambda spark, base: disruptions.news_events(
        Tables(spark, base).news_articles),
    "weather observations": lambda spark, base: disruptions.weather_obs_ingest(
        Tables(spark, base).weather_readings),
}


@pytest.mark.parametrize("name", sorted(LAST_WINS))
def test_last_wins_dedupe_reduces_rows_before_the_shuffle(spark, small_dir, capsys, name):
    plan = _physical_plan(LAST_WINS[name](spark, small_dir), capsys)
    assert "partial_max_by" in _before_first_exchange(plan)
