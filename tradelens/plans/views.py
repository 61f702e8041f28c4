"""Named access for ad-hoc SQL: the stored tables and the eight dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import rules
from tradelens.plans import disruptions, kpi, ports, prices, trade

STORED = ["trade_flows", "commodity_prices", "port_stats", "port_events", "disruption_events"]


def view_frames(tables: dict[str, DataFrame], as_of=rules.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The eight dashboard views as lazy DataFrames over the given tables."""
    t = tables
    return {
        "v_port_throughput_daily": ports.port_throughput_daily(t["port_events"]),
        "v_top_trade_partners_ytd": trade.top_partners_trailing(t["trade_flows"]),
        "v_top_trade_partners_by_year": trade.top_partners_by_year(t["trade_flows"]),
        "v_commodity_price_latest": prices.commodity_price_latest(t["commodity_prices"]),
        "v_port_stats_latest": ports.port_stats_latest(t["port_stats"]),
        "v_port_activity": ports.port_activity(t["port_stats"]),
        "v_active_alerts": disruptions.active_alerts(t["disruption_events"], as_of)
        .select(*disruptions.ALERT_COLUMNS),
        "v_kpi_summary": kpi.kpi_summary(t["port_events"], t["trade_flows"],
                                         t["disruption_events"], t["commodity_prices"], as_of),
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame],
                   as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Registers tables and views as temporary views; returns their names and row counts.

    Views stay lazy: each SQL read of a view re-plans it over the current
    tables, so select lists, equality filters, ordering and limits reach the
    scans.
    """
    frames = {**{name: tables[name] for name in STORED if name in tables},
              **view_frames(tables, as_of)}
    counts = None
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        kind = "view" if name.startswith("v_") else "table"
        row = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
