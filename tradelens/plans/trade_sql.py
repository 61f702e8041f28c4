"""DuckDB statements restating the trade queries, for comparison in tests."""

from tradelens.plans.sql_text import pct, points, share, strip

_TOTALS = "SELECT * FROM trade_flows WHERE hs_code = 'TOTAL'"

TOP_PARTNERS_TRAILING = f"""
WITH t AS ({_TOTALS}),
m AS (SELECT reporter, max(period) AS mp FROM t GROUP BY reporter),
agg AS (
  SELECT t.reporter, t.partner, CAST(sum(t.value_usd) AS DECIMAL(22,6)) AS total_value_usd
  FROM t JOIN m USING (reporter)
  WHERE t.period > CAST(m.mp - INTERVAL 12 MONTH AS DATE) AND t.period <= m.mp
  GROUP BY t.reporter, t.partner),
g AS (SELECT reporter, sum(total_value_usd) AS grand FROM agg GROUP BY reporter)
SELECT agg.reporter, agg.partner, agg.total_value_usd,
       {share("agg.total_value_usd", "g.grand")} AS share_pct
FROM agg JOIN g USING (reporter)
"""

TOP_PARTNERS_CALENDAR_YTD = f"""
WITH agg AS (
  SELECT reporter, partner, CAST(sum(value_usd) AS DECIMAL(22,6)) AS total_value_usd
  FROM ({_TOTALS}) WHERE period >= DATE '2024-01-01' GROUP BY reporter, partner),
g AS (SELECT reporter, sum(total_value_usd) AS grand FROM agg GROUP BY reporter)
SELECT agg.reporter, agg.partner, agg.total_value_usd,
       {share("agg.total_value_usd", "g.grand")} AS share_pct
FROM agg JOIN g USING (reporter)
"""

TOP_PARTNERS_BY_YEAR = f"""
WITH agg AS (
  SELECT reporter, CAST(year(period) AS INTEGER) AS year, partner,
         CAST(sum(value_usd) AS DECIMAL(22,6)) AS total_value_usd
  FROM ({_TOTALS}) GROUP BY 1, 2, 3),
g AS (SELECT reporter, year, sum(total_value_usd) AS grand FROM agg GROUP BY 1, 2)
SELECT agg.reporter, agg.year, agg.partner, agg.total_value_usd,
       {share("agg.total_value_usd", "g.grand")} AS share_pct
FROM agg JOIN g USING (reporter, year)
"""

TOP_N_PARTNERS = f"""
WITH y AS ({TOP_PARTNERS_BY_YEAR}),
r AS (SELECT * FROM y WHERE reporter = 'GHA'
      AND year = (SELECT max(year) FROM y WHERE reporter = 'GHA'))
SELECT CAST(row_number() OVER (ORDER BY coalesce(total_value_usd, 0) DESC, partner) AS INTEGER)
         AS rank, partner, total_value_usd, share_pct
FROM r ORDER BY rank LIMIT 10
"""

TRADE_DATA_WINDOW = f"""
SELECT reporter, max(period) AS latest_period,
       CAST(max(period) - INTERVAL 11 MONTH AS DATE) AS window_start
FROM ({_TOTALS}) GROUP BY reporter
"""

PARTNER_YEARS = f"""
SELECT DISTINCT CAST(year(period) AS INTEGER) AS year FROM ({_TOTALS})
WHERE reporter = 'GHA' ORDER BY year DESC
"""

COMMODITY_TRADE = """
SELECT period, flow, value_usd, qty, qty_unit FROM trade_flows
WHERE partner = 'W00' AND reporter = 'GHA' AND hs_code = '1801'
ORDER BY period, flow
"""

PIVOT_TRADE_FLOWS = f"""
SELECT period,
  CAST(coalesce(max(CASE WHEN flow = 'import' THEN value_usd END), 0) AS DECIMAL(22,6))
    AS import_usd,
  CAST(coalesce(max(CASE WHEN flow = 'export' THEN value_usd END), 0) AS DECIMAL(22,6))
    AS export_usd
FROM ({COMMODITY_TRADE}) GROUP BY period ORDER BY period
"""

_MONTHLY = f"""SELECT period, CAST(sum(value_usd) AS DECIMAL(22,6)) AS value
  FROM ({_TOTALS}) WHERE reporter = 'GHA' GROUP BY period"""

KPI_TRADE_TRAILING = f"""
WITH mo AS ({_MONTHLY}),
m AS (SELECT max(period) AS mp FROM mo),
w AS (SELECT mo.*,
        mo.period > CAST(m.mp - INTERVAL 12 MONTH AS DATE) AND mo.period <= m.mp AS cur,
        mo.period > CAST(m.mp - INTERVAL 24 MONTH AS DATE)
          AND mo.period <= CAST(m.mp - INTERVAL 12 MONTH AS DATE) AS pri
      FROM mo, m)
SELECT CAST(coalesce(sum(value) FILTER (WHERE cur), 0) AS DECIMAL(22,6)) AS current_value,
       CAST(coalesce(sum(value) FILTER (WHERE pri), 0) AS DECIMAL(22,6)) AS prior_value,
       CASE WHEN count(*) FILTER (WHERE cur) > 0
            THEN {points("period", "value")} FILTER (WHERE cur) END AS sparkline
FROM w
"""

KPI_TRADE_CALENDAR_YTD = f"""
WITH mo AS ({_MONTHLY})
SELECT CAST(coalesce(sum(value) FILTER (WHERE period >= DATE '2024-01-01'), 0)
         AS DECIMAL(22,6)) AS current_value,
       CAST(coalesce(sum(value) FILTER (WHERE period >= DATE '2023-01-01'
                                         AND period < DATE '2024-01-01'), 0)
         AS DECIMAL(22,6)) AS prior_value,
       CASE WHEN count(*) FILTER (WHERE period >= DATE '2023-02-01') > 0
            THEN {points("period", "value")} FILTER (WHERE period >= DATE '2023-02-01')
       END AS sparkline
FROM mo
"""

TRADE_CONSTRAINT_CHECK = """
WITH d AS (
  SELECT sum(n) AS dups FROM (
    SELECT count(*) AS n FROM trade_flows
    WHERE period IS NOT NULL AND reporter IS NOT NULL AND partner IS NOT NULL
      AND flow IS NOT NULL AND hs_code IS NOT NULL
    GROUP BY period, reporter, partner, flow, hs_code HAVING count(*) > 1))
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'not_null_period' AS rule, count(*) FILTER (WHERE period IS NULL) AS violations
    FROM trade_flows
  UNION ALL SELECT 'not_null_reporter', count(*) FILTER (WHERE reporter IS NULL) FROM trade_flows
  UNION ALL SELECT 'not_null_partner', count(*) FILTER (WHERE partner IS NULL) FROM trade_flows
  UNION ALL SELECT 'not_null_flow', count(*) FILTER (WHERE flow IS NULL) FROM trade_flows
  UNION ALL SELECT 'not_null_hs_code', count(*) FILTER (WHERE hs_code IS NULL) FROM trade_flows
  UNION ALL SELECT 'unique_key', coalesce((SELECT dups FROM d), 0))
"""

TRADE_PROFILE = """
SELECT reporter, hs_code, CAST(count(*) AS BIGINT) AS rows,
       min(period) AS first_period, max(period) AS last_period
FROM trade_flows GROUP BY reporter, hs_code
"""

PARTNER_LOOKUP = """
WITH usable AS (
  SELECT PartnerCode AS partner_code, PartnerCodeIsoAlpha3 AS iso3, pos FROM partner_areas
  WHERE NOT coalesce(isGroup, false) AND PartnerCode IS NOT NULL
    AND PartnerCodeIsoAlpha3 IS NOT NULL AND PartnerCodeIsoAlpha3 <> '' AND PartnerCode <> 0)
SELECT partner_code, arg_max(iso3, pos) AS iso3 FROM usable GROUP BY partner_code
UNION ALL SELECT 0, 'W00'
"""

CANONICAL_TRADE_RECORDS = """
SELECT * FROM trade_records
WHERE coalesce(partner2Code, 0) = 0 AND coalesce(motCode, 0) = 0
  AND coalesce(customsCode, 'C00') = 'C00'
"""

_PARTNER = f"coalesce(nullif({strip('r.partnerISO')}, ''), lk.iso3)"

RESOLVE_PARTNER = f"""
WITH lk AS ({PARTNER_LOOKUP})
SELECT r.delivery, r.pos, r.partnerCode, {_PARTNER} AS partner
FROM trade_records r LEFT JOIN lk ON r.partnerCode = lk.partner_code
WHERE {_PARTNER} IS NOT NULL
"""

_MONTHS = ("SELECT strftime(m, '%Y%m') AS yyyymm FROM "
           "range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)")

_IS_WORLD = (f"coalesce(nullif({strip('r.partnerISO')}, '') = 'W00', r.partnerCode = 0, false)")

_SCOPED = f"""
SELECT r.*, CASE
    WHEN (r.cmdCode IS NULL OR r.cmdCode = '' OR {strip('r.cmdCode')} = 'TOTAL') AND NOT {_IS_WORLD} THEN 1
    WHEN {_IS_WORLD} AND {strip('r.cmdCode')} IN ('1801', '7108', '2709', '1006') THEN 2
  END AS pass
FROM trade_records r WHERE r.period IN ({_MONTHS})
"""

SCOPE_TRADE_RECORDS = f"""
SELECT delivery, pos, period, partnerCode, cmdCode, pass FROM ({_SCOPED}) WHERE pass IS NOT NULL
"""


def _normalized(source: str, allow_world: str, hs_default: str) -> str:
    hs = strip(f"coalesce(nullif(r.cmdCode, ''), {hs_default})")
    names = ("CASE {hs} WHEN '1801' THEN 'Cocoa beans, whole or broken, raw or roasted' "
             "WHEN '7108' THEN 'Gold (incl. gold plated with platinum), unwrought, semi-mfd, "
             "powder' WHEN '2709' THEN 'Petroleum oils and oils from bituminous minerals, "
             "crude' WHEN '1006' THEN 'Rice' END").format(hs=hs)
    return f"""
WITH lk AS ({PARTNER_LOOKUP}),
r AS (SELECT * FROM ({source}) c
      WHERE coalesce(partner2Code, 0) = 0 AND coalesce(motCode, 0) = 0
        AND coalesce(customsCode, 'C00') = 'C00'),
x AS (
  SELECT r.delivery, r.pos,
    try_strptime({strip('r.period')}, '%Y%m')::DATE AS period,
    rep.iso3 AS reporter,
    {_PARTNER} AS partner,
    CASE r.flowCode WHEN 'M' THEN 'import' WHEN 'X' THEN 'export' END AS flow,
    {hs} AS hs_code,
    coalesce(nullif(r.cmdDesc, ''), {names}) AS commodity_name,
    CAST(r.primaryValue AS DECIMAL(22,6)) AS value_usd,
    CAST(r.qty AS DECIMAL(22,6)) AS qty, r.qtyUnitAbbr AS qty_unit,
    {allow_world} AS allow_world
  FROM r LEFT JOIN lk ON r.partnerCode = lk.partner_code
  JOIN lk rep ON coalesce(r.reporterCode, 288) = rep.partner_code)
SELECT delivery, pos, period, reporter, partner, flow, hs_code, commodity_name, value_usd,
       qty, qty_unit
FROM x
WHERE partner IS NOT NULL AND partner <> '_X' AND (partner <> 'W00' OR allow_world)
  AND period IS NOT NULL AND flow IS NOT NULL AND hs_code <> '' AND value_usd IS NOT NULL
"""


NORMALIZE_TRADE = _normalized("SELECT * FROM trade_records", "false", "'TOTAL'")

_SCOPED_NORMALIZED = _normalized(
    f"SELECT * FROM ({_SCOPED}) WHERE pass IS NOT NULL", "(r.pass = 2)", "'TOTAL'")

TRADE_FLOW_BATCH = f"""
SELECT period, reporter, partner, flow, hs_code, commodity_name, value_usd, qty, qty_unit
FROM ({_SCOPED_NORMALIZED})
QUALIFY row_number() OVER (PARTITION BY period, reporter, partner, flow, hs_code
                           ORDER BY delivery DESC, pos DESC) = 1
"""

TRADE_INGEST = f"""
WITH b AS ({TRADE_FLOW_BATCH})
SELECT s.period, s.reporter, s.partner, s.flow, s.hs_code, s.commodity_name, s.value_usd,
       s.qty, s.qty_unit
FROM trade_flows s ANTI JOIN b USING (period, reporter, partner, flow, hs_code)
UNION ALL SELECT * FROM b
"""

TRADE_INGEST_REPORT = f"""
WITH n AS (SELECT count(*) AS c FROM ({_SCOPED_NORMALIZED})),
b AS (SELECT count(*) AS kept, count(DISTINCT partner) AS partners,
             count(DISTINCT hs_code) AS hs FROM ({TRADE_FLOW_BATCH})),
r AS (SELECT count(*) AS c FROM trade_records)
SELECT CAST(r.c AS BIGINT) AS rows_read, CAST(r.c - n.c AS BIGINT) AS rows_dropped,
       CAST(n.c - b.kept AS BIGINT) AS rows_deduplicated, CAST(b.kept AS BIGINT) AS rows_kept,
       CAST(b.partners AS BIGINT) AS distinct_partners, CAST(b.hs AS BIGINT) AS distinct_hs_codes
FROM r, n, b
"""

STATEMENTS = {
    "top_partners_trailing": TOP_PARTNERS_TRAILING,
    "top_partners_calendar_ytd": TOP_PARTNERS_CALENDAR_YTD,
    "top_partners_by_year": TOP_PARTNERS_BY_YEAR,
    "top_n_partners": TOP_N_PARTNERS,
    "trade_data_window": TRADE_DATA_WINDOW,
    "partner_years": PARTNER_YEARS,
    "commodity_trade": COMMODITY_TRADE,
    "pivot_trade_flows": PIVOT_TRADE_FLOWS,
    "kpi_trade_trailing": KPI_TRADE_TRAILING,
    "kpi_trade_calendar_ytd": KPI_TRADE_CALENDAR_YTD,
    "trade_constraint_check": TRADE_CONSTRAINT_CHECK,
    "trade_profile": TRADE_PROFILE,
    "partner_lookup": PARTNER_LOOKUP,
    "canonical_trade_records": CANONICAL_TRADE_RECORDS,
    "resolve_partner": RESOLVE_PARTNER,
    "scope_trade_records": SCOPE_TRADE_RECORDS,
    "normalize_trade": NORMALIZE_TRADE,
    "trade_flow_batch": TRADE_FLOW_BATCH,
    "trade_ingest": TRADE_INGEST,
    "trade_ingest_report": TRADE_INGEST_REPORT,
}
