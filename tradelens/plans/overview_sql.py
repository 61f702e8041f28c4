"""DuckDB statements restating the overview queries (KPIs and port badges)."""

from tradelens.plans.disruptions_sql import KPI_ACTIVE_DISRUPTIONS
from tradelens.plans.ports_sql import KPI_WEEKLY_ARRIVALS, PORT_STATS_LATEST
from tradelens.plans.prices_sql import KPI_COMMODITY_PRICE
from tradelens.plans.sql_text import pct
from tradelens.plans.trade_sql import KPI_TRADE_TRAILING


def _row(metric: str, kpi: str) -> str:
    return f"""
SELECT '{metric}' AS metric, CAST(current_value AS DECIMAL(22,6)) AS current_value,
       CAST(prior_value AS DECIMAL(22,6)) AS prior_value,
       {pct("CAST(current_value AS DECIMAL(22,6))", "CAST(prior_value AS DECIMAL(22,6))")}
         AS pct_change,
       list_transform(sparkline, lambda p: struct_pack(period := CAST(p.period AS DATE),
                                                value := CAST(p.value AS DECIMAL(22,6))))
         AS sparkline
FROM ({kpi})"""


KPI_SUMMARY = " UNION ALL ".join([
    _row("weekly_arrivals_tema", KPI_WEEKLY_ARRIVALS),
    _row("trade_value_ytd", KPI_TRADE_TRAILING),
    _row("active_disruptions", KPI_ACTIVE_DISRUPTIONS),
    _row("cocoa_price", KPI_COMMODITY_PRICE),
])

KPI_TRENDS = f"""
WITH s AS ({KPI_SUMMARY}),
v AS (SELECT metric, pct_change,
        list_transform(sparkline, lambda p: CAST(p.value AS DOUBLE)) AS vals FROM s)
SELECT metric,
  CASE WHEN pct_change > 0 THEN 'up' WHEN pct_change < 0 THEN 'down'
       WHEN pct_change = 0 THEN 'flat' END AS direction,
  CASE WHEN len(vals) >= 2 THEN list_transform(vals, lambda x:
    (x - list_min(vals)) / CASE WHEN list_max(vals) - list_min(vals) = 0 THEN 1.0
                                ELSE list_max(vals) - list_min(vals) END) END AS scaled
FROM v
"""

PORT_BADGES = f"""
WITH l AS ({PORT_STATS_LATEST}),
p AS (SELECT port_code,
        max(CASE WHEN metric = 'vessel_calls' THEN value END) AS vessel_calls,
        max(CASE WHEN metric = 'cargo_tonnes' THEN value END) AS cargo_tonnes,
        max(CASE WHEN metric = 'vessel_calls' THEN year END) AS calls_year,
        max(CASE WHEN metric = 'cargo_tonnes' THEN year END) AS cargo_year
      FROM l GROUP BY port_code),
a AS (SELECT location AS port_code, count(*) AS alert_count,
        list(headline ORDER BY ts DESC, event_key ASC NULLS LAST, id) AS hl
      FROM (SELECT * FROM disruption_events
            WHERE ts > TIMESTAMPTZ '2024-01-30 12:00:00+00' - INTERVAL 7 DAY AND severity >= 3)
      GROUP BY location)
SELECT ports.port_code, ports.name, ports.lat, ports.lon,
       CAST(p.vessel_calls AS DECIMAL(22,6)) AS vessel_calls,
       CAST(p.cargo_tonnes AS DECIMAL(22,6)) AS cargo_tonnes,
       CAST(coalesce(p.calls_year, p.cargo_year) AS INTEGER) AS year,
       CAST(coalesce(a.alert_count, 0) AS BIGINT) AS alert_count,
       coalesce(a.hl[1:3], []) AS headlines
FROM ports LEFT JOIN p USING (port_code) LEFT JOIN a USING (port_code)
ORDER BY ports.port_code
"""

STATEMENTS = {
    "kpi_summary": KPI_SUMMARY,
    "kpi_trends": KPI_TRENDS,
    "port_badges": PORT_BADGES,
}
