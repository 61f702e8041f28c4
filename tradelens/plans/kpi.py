"""The four headline KPIs of the overview page, and their trend display fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import rules
from tradelens.functions.columns import pct_change
from tradelens.functions.display import direction, scaled_values
from tradelens.plans import disruptions, ports, prices, trade
from tradelens.schemas import MONEY

POINTS = "array<struct<period:date,value:decimal(22,6)>>"


def _as_summary_row(metric: str, kpi: DataFrame) -> DataFrame:
    return kpi.select(
        F.lit(metric).alias("metric"),
        F.col("current_value").cast(MONEY).alias("current_value"),
        F.col("prior_value").cast(MONEY).alias("prior_value"),
        pct_change(F.col("current_value"), F.col("prior_value")).alias("pct_change"),
        F.col("sparkline").cast(POINTS).alias("sparkline"))


def kpi_summary(port_events: DataFrame, flows: DataFrame, events: DataFrame,
                price_rows: DataFrame, as_of=rules.DEFAULT_AS_OF, port: str = "TEMA",
                reporter: str = rules.DEFAULT_REPORTER, commodity: str = "cocoa") -> DataFrame:
    """Four rows, even on empty tables: weekly arrivals at the port, trailing trade
    value, active disruptions and the commodity price. Each KPI is a global
    aggregate, so each always yields exactly one row."""
    parts = [
        _as_summary_row("weekly_arrivals_tema", ports.kpi_weekly_arrivals(port_events, as_of, port)),
        _as_summary_row("trade_value_ytd", trade.kpi_trade_trailing(flows, reporter)),
        _as_summary_row("active_disruptions", disruptions.kpi_active_disruptions(events, as_of)),
        _as_summary_row("cocoa_price", prices.kpi_commodity_price(price_rows, commodity)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_trends(summary: DataFrame) -> DataFrame:
    """Direction of each KPI's change and its sparkline scaled to 0..1."""
    return summary.select("metric", direction("pct_change").alias("direction"),
                          scaled_values("sparkline").alias("scaled"))
