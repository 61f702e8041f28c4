"""DuckDB statements restating the port queries, for comparison in tests."""

from tradelens.plans.sql_text import AS_OF, pct, points, strip, utc

_METRICS = ("'vessel_calls', 'cargo_tonnes', 'import_tonnes', 'export_tonnes', "
            "'transhipment_tonnes', 'transit_tonnes', 'container_teus'")

_VALIDATED = f"""
SELECT c.*, CASE
    WHEN {strip('c.port_code')} NOT IN (SELECT port_code FROM ports)
         OR c.port_code IS NULL THEN 'bad_port'
    WHEN {strip('c.metric')} NOT IN ({_METRICS}) OR c.metric IS NULL THEN 'bad_metric'
    WHEN NOT coalesce(regexp_matches({strip('c.year')}, '^[0-9]+$'), false)
         OR TRY_CAST({strip('c.year')} AS INTEGER) IS NULL THEN 'bad_year'
    WHEN TRY_CAST({strip('c.value')} AS DECIMAL(22,6)) IS NULL THEN 'bad_value'
  END AS reason
FROM port_stats_csv c
"""

PORT_STATS_VALIDATION = f"""
WITH v AS ({_VALIDATED})
SELECT release, line, reason,
       count(reason) OVER (PARTITION BY release) = 0 AS release_ok
FROM v
"""

_TYPED = f"""
SELECT release, line, release_ok, {strip('port_code')} AS port_code,
       TRY_CAST({strip('year')} AS INTEGER) AS year, {strip('metric')} AS metric,
       TRY_CAST({strip('value')} AS DECIMAL(22,6)) AS value,
       nullif({strip('unit')}, '') AS unit
FROM ({_VALIDATED}) v0
JOIN (SELECT release, count(reason) = 0 AS release_ok FROM ({_VALIDATED}) GROUP BY release)
  USING (release)
WHERE reason IS NULL
"""

PORT_STATS_LOAD = f"""
WITH b AS (
  SELECT port_code, year, metric, value, unit FROM ({_TYPED}) WHERE release_ok
  QUALIFY row_number() OVER (PARTITION BY port_code, year, metric
                             ORDER BY release DESC, line DESC) = 1)
SELECT s.port_code, s.year, s.metric, s.value, s.unit
FROM port_stats s ANTI JOIN b USING (port_code, year, metric)
UNION ALL SELECT * FROM b
"""

PORT_STATS_RESTATEMENTS = f"""
WITH n AS (
  SELECT port_code, year, metric, value FROM ({_TYPED})
  WHERE release = (SELECT max(release) FROM port_stats_csv)
  QUALIFY row_number() OVER (PARTITION BY port_code, year, metric ORDER BY line DESC) = 1)
SELECT n.port_code, n.year, n.metric, s.value AS old_value, n.value AS new_value,
       CASE WHEN s.value IS NULL THEN 'added' ELSE 'revised' END AS change
FROM n LEFT JOIN port_stats s USING (port_code, year, metric)
WHERE s.value IS NULL OR s.value <> n.value
"""

PORT_ACTIVITY = """
SELECT port_code, year, metric, value, unit FROM port_stats ORDER BY metric, port_code, year
"""

PORT_STATS_LATEST = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY port_code, metric ORDER BY year DESC) AS rn
           FROM port_stats),
sp AS (SELECT port_code, metric, {points("year", "value")} AS sparkline_10y
       FROM port_stats GROUP BY port_code, metric)
SELECT l.port_code, l.metric, l.year, l.value, l.unit, p.value AS prior_year_value,
       {pct("l.value", "p.value")} AS pct_change_yoy, sp.sparkline_10y
FROM (SELECT * FROM r WHERE rn = 1) l
LEFT JOIN (SELECT * FROM r WHERE rn = 2) p USING (port_code, metric)
JOIN sp USING (port_code, metric)
"""

PIVOT_PORT_ACTIVITY = """
SELECT year,
  CAST(max(CASE WHEN port_code = 'TEMA' THEN value END) AS DECIMAL(22,6)) AS TEMA,
  CAST(max(CASE WHEN port_code = 'TAKORADI' THEN value END) AS DECIMAL(22,6)) AS TAKORADI
FROM port_stats
WHERE metric = 'vessel_calls' AND year >= 2018 AND port_code IN ('TEMA', 'TAKORADI')
GROUP BY year ORDER BY year
"""

DUPLICATED_METRIC_VALUES = """
SELECT a.port_code, a.year, a.metric AS metric_a, b.metric AS metric_b, a.value
FROM port_stats a JOIN port_stats b
  ON a.port_code = b.port_code AND a.year = b.year AND a.value = b.value
WHERE a.metric < b.metric
"""

PORT_THROUGHPUT_DAILY = f"""
SELECT port_code, CAST({utc('ts')} AS DATE) AS day,
       CAST(count(*) FILTER (WHERE event_type = 'arrival') AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE event_type = 'departure') AS BIGINT) AS departures
FROM port_events GROUP BY 1, 2
"""

WEEKLY_ARRIVALS = f"""
SELECT CAST(date_trunc('week', {utc('ts')}) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS arrivals
FROM port_events WHERE port_code = 'TEMA' AND event_type = 'arrival'
GROUP BY 1 ORDER BY 1
"""

KPI_WEEKLY_ARRIVALS = f"""
WITH w AS ({WEEKLY_ARRIVALS}),
r AS (SELECT *, row_number() OVER (ORDER BY week_start DESC) AS rn FROM w),
this AS (SELECT CAST(date_trunc('week', {utc(AS_OF)}) AS DATE) AS wk)
SELECT CAST(coalesce(sum(arrivals) FILTER (WHERE week_start = (SELECT wk FROM this)), 0)
         AS BIGINT) AS current_value,
       CAST(coalesce(sum(arrivals) FILTER (
         WHERE week_start = CAST((SELECT wk FROM this) - INTERVAL 7 DAY AS DATE)), 0)
         AS BIGINT) AS prior_value,
       CASE WHEN count(*) > 0 THEN {points("week_start", "arrivals")} FILTER (WHERE rn <= 12)
       END AS sparkline
FROM r
"""

PORT_STATS_PROFILE = """
SELECT port_code, metric, CAST(count(*) AS BIGINT) AS rows, min(year) AS first_year,
       max(year) AS last_year
FROM port_stats GROUP BY port_code, metric
"""

STATEMENTS = {
    "port_stats_profile": PORT_STATS_PROFILE,
    "port_stats_validation": PORT_STATS_VALIDATION,
    "port_stats_load": PORT_STATS_LOAD,
    "port_stats_restatements": PORT_STATS_RESTATEMENTS,
    "port_activity": PORT_ACTIVITY,
    "port_stats_latest": PORT_STATS_LATEST,
    "pivot_port_activity": PIVOT_PORT_ACTIVITY,
    "duplicated_metric_values": DUPLICATED_METRIC_VALUES,
    "port_throughput_daily": PORT_THROUGHPUT_DAILY,
    "weekly_arrivals": WEEKLY_ARRIVALS,
    "kpi_weekly_arrivals": KPI_WEEKLY_ARRIVALS,
}
