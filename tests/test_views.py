"""The commodity page and the named views, checked against direct computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import norm, same_rows, spark_rows
from tradelens.functions import rules
from tradelens.plans import jobs, prices, trade, views
from tradelens.sources.tables import Tables


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("commodity", ["cocoa", "rice"])
def test_drilldown_equals_months_merged_by_hand(spark, small_dir, odd_dir, which, commodity):
    base = small_dir if which == "small" else odd_dir
    t = Tables(spark, base)
    price_rows = [r for r in t.commodity_prices.collect() if r.commodity == commodity]
    latest = max((r.period for r in price_rows), default=None)
    start = None if latest is None else dt.date(latest.year - 5, latest.month, latest.day)
    by_month = {}
    for r in price_rows:
        if r.period >= start:
            by_month[r.period] = {"price_usd": r.price_usd, "unit": r.unit}
    hs = rules.COMMODITY_HS[commodity]
    flows = [r for r in t.trade_flows.collect()
             if r.partner == rules.WORLD_ISO and r.reporter == rules.DEFAULT_REPORTER
             and r.hs_code == hs]
    for r in flows:
        month = by_month.setdefault(r.period, {})
        side = "import_usd" if r.flow == "import" else "export_usd"
        month[side] = r.value_usd if r.value_usd is not None else 0
    expected = []
    for period, m in by_month.items():
        has_trade = any(r.period == period for r in flows)
        zero = 0 if has_trade else None
        expected.append((commodity, period, m.get("price_usd"), m.get("unit"),
                         m.get("import_usd", zero) if has_trade else None,
                         m.get("export_usd", zero) if has_trade else None))
    got = jobs.commodity_drilldown(spark, base, commodity)
    assert same_rows(spark_rows(got), [tuple(norm(x) for x in e) for e in expected])
    periods = [r.period for r in got.collect()]
    assert periods == sorted(periods)


def test_registered_views_answer_sql_like_their_frames(spark, small_dir):
    t = Tables(spark, small_dir)
    tables = {name: getattr(t, name) for name in views.STORED}
    counts = {r.name: r.rows for r in views.register_views(spark, tables).collect()}
    frames = views.view_frames(tables)
    for name, df in {**tables, **frames}.items():
        assert counts[name] == df.count(), name

    top = spark.sql("SELECT partner, share_pct FROM v_top_trade_partners_ytd "
                    "WHERE reporter = 'GHA' ORDER BY total_value_usd DESC, partner LIMIT 3")
    direct = (trade.top_partners_trailing(t.trade_flows).filter(F.col("reporter") == "GHA")
              .orderBy(F.desc("total_value_usd"), "partner").select("partner", "share_pct")
              .limit(3))
    assert spark_rows(top) == spark_rows(direct)

    cocoa = spark.sql("SELECT price_usd, prior_period_price FROM v_commodity_price_latest "
                      "WHERE commodity = 'cocoa'")
    direct = (prices.commodity_price_latest(t.commodity_prices)
              .filter(F.col("commodity") == "cocoa").select("price_usd", "prior_period_price"))
    assert same_rows(spark_rows(cocoa), spark_rows(direct))

    summary = spark.sql("SELECT metric FROM v_kpi_summary ORDER BY metric")
    assert [r.metric for r in summary.collect()] == sorted(
        ["weekly_arrivals_tema", "trade_value_ytd", "active_disruptions", "cocoa_price"])
