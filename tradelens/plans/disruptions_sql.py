"""DuckDB statements restating the weather, news and event queries."""

from tradelens.functions import rules
from tradelens.plans.sql_text import AS_OF, pct, points, strip, utc


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_WMO = " ".join(f"WHEN {code} THEN '{label}'" for code, label in rules.WMO_LABELS.items())
_CODE = "coalesce(weather_code, 0)"
_CONDITIONS = f"CASE {_CODE} {_WMO} ELSE 'code ' || CAST({_CODE} AS VARCHAR) END"
_TIME = (f"date_trunc('minute', coalesce(try_strptime({strip('time')}, '%Y-%m-%dT%H:%M'), "
         f"try_strptime({strip('time')}, '%Y-%m-%dT%H:%M:%S')))")

WEATHER_OBS_INGEST = f"""
SELECT location, ts, temp_c, wind_kph, precip_mm, conditions FROM (
  SELECT delivery, location, {_TIME} AS ts, temperature_2m AS temp_c,
         wind_speed_10m AS wind_kph, precipitation AS precip_mm, {_CONDITIONS} AS conditions
  FROM weather_readings) o
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY delivery DESC) = 1
"""

_TYPE = """CASE
  WHEN coalesce(weather_code, 0) IN (95, 96, 99) THEN 'thunderstorm'
  WHEN wind_speed_10m >= 70 THEN 'high_wind'
  WHEN precipitation >= 30 THEN 'heavy_rain'
  WHEN wind_speed_10m >= 50 THEN 'high_wind'
  WHEN precipitation >= 15 THEN 'heavy_rain'
  WHEN coalesce(weather_code, 0) IN (65, 82) THEN 'heavy_rain' END"""
_SEVERITY = """CAST(CASE
  WHEN coalesce(weather_code, 0) IN (95, 96, 99) THEN 4
  WHEN wind_speed_10m >= 70 THEN 4
  WHEN precipitation >= 30 THEN 4
  WHEN wind_speed_10m >= 50 THEN 3
  WHEN precipitation >= 15 THEN 3
  WHEN coalesce(weather_code, 0) IN (65, 82) THEN 3 END AS SMALLINT)"""

WEATHER_CLASSIFICATION = f"""
SELECT delivery, {_TYPE} AS event_type, {_SEVERITY} AS severity FROM weather_readings
"""

WEATHER_DISRUPTION_ROWS = f"""
WITH r AS (
  SELECT delivery, location, wind_speed_10m, precipitation, {_TIME} AS ts,
         {_TYPE} AS event_type, {_SEVERITY} AS severity, {_CONDITIONS} AS conditions
  FROM weather_readings)
SELECT delivery, 'weather' AS source, event_type, ts, location,
  concat_ws(' — ',
    conditions || ' at ' || upper(substr(location, 1, 1)) || lower(substr(location, 2)),
    CASE WHEN wind_speed_10m >= 50 THEN 'wind ' || printf('%.0f', wind_speed_10m) || ' kph' END,
    CASE WHEN precipitation >= 15 THEN 'precip ' || printf('%.1f', precipitation) || ' mm/h' END
  ) AS headline,
  CAST(NULL AS VARCHAR) AS url, severity,
  'weather:' || location || ':' || strftime(ts, '%Y-%m-%dT%H') || ':00:00+00:00:' || event_type
    AS event_key
FROM r WHERE ts IS NOT NULL AND event_type IS NOT NULL
"""


def _any(terms) -> str:
    return " OR ".join(f"contains(t, '{x}')" for x in terms)


_T = f"lower({strip('title')})"
_SEV = "CAST(CASE " + " ".join(f"WHEN {_any(terms)} THEN {sev}"
                               for sev, terms in rules.SEVERITY_TIERS) + " ELSE 2 END AS SMALLINT)"
_ETYPE = "CASE " + " ".join(f"WHEN {_any(terms)} THEN '{etype}'"
                            for etype, terms in rules.EVENT_TYPE_RULES) + " ELSE 'logistics' END"
_LOC = "CASE WHEN contains(t, 'tema') THEN 'TEMA' WHEN contains(t, 'takoradi') THEN 'TAKORADI' " \
       "ELSE 'GHANA' END"
_SEEN = ("coalesce(try_strptime(seendate, '%Y%m%dT%H%M%SZ'), "
         "try_strptime(seendate, '%Y%m%d%H%M%S'))")

HEADLINE_CLASSIFICATION = f"""
SELECT delivery, pos, {_SEV} AS severity, {_ETYPE} AS event_type, {_LOC} AS location
FROM (SELECT *, {_T} AS t FROM news_articles) a
WHERE coalesce({strip('title')}, '') <> ''
"""

NEWS_DISRUPTION_ROWS = f"""
SELECT delivery, pos, 'gdelt' AS source, {_ETYPE} AS event_type, {_SEEN} AS ts,
       {_LOC} AS location, substr({strip('title')}, 1, 500) AS headline,
       {strip('url')} AS url, {_SEV} AS severity, 'gdelt:' || {strip('url')} AS event_key
FROM (SELECT *, {_T} AS t FROM news_articles) a
WHERE coalesce({strip('url')}, '') <> '' AND coalesce({strip('title')}, '') <> ''
  AND {_SEEN} IS NOT NULL
"""

_ENGLISH = "(language IS NULL OR lower(language) = 'english')"

_NEWS_EVENTS = f"""
SELECT * FROM ({NEWS_DISRUPTION_ROWS.replace('FROM news_articles)',
                                             f'FROM news_articles WHERE {_ENGLISH})')}) n
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY delivery DESC, pos ASC) = 1
"""

NEWS_INGEST_REPORT = f"""
WITH e AS (SELECT count(*) AS n FROM news_articles WHERE {_ENGLISH}),
v AS (SELECT count(*) AS n, count(DISTINCT event_key) AS k FROM
      ({NEWS_DISRUPTION_ROWS.replace('FROM news_articles)', f'FROM news_articles WHERE {_ENGLISH})')})),
k AS (SELECT count(*) FILTER (WHERE severity = 2) AS s2,
             count(*) FILTER (WHERE severity >= 3) AS s3 FROM ({_NEWS_EVENTS}))
SELECT CAST(e.n AS BIGINT) AS rows_read, CAST(e.n - v.n AS BIGINT) AS rows_dropped,
       CAST(v.n - v.k AS BIGINT) AS rows_deduplicated, CAST(v.k AS BIGINT) AS rows_kept,
       CAST(k.s2 AS BIGINT) AS severity_2, CAST(k.s3 AS BIGINT) AS severity_3_plus
FROM e, v, k
"""

_PHRASES = "|".join(rules.NEWS_PHRASES)

RELEVANT_NEWS = f"""
SELECT delivery, pos, url, title, seendate, language FROM news_articles
WHERE {_ENGLISH}
  AND {_SEEN} > {utc(AS_OF)} - INTERVAL 30 DAY AND {_SEEN} <= {utc(AS_OF)}
  AND coalesce(regexp_matches(title, '(?i)(^|[^\\w])({_PHRASES})([^\\w]|$)'), false)
"""

_ALERT_COLS = "id, source, event_type, " + utc("ts") + " AS ts, location, headline, url, severity"
_ACTIVE = f"""SELECT * FROM disruption_events
WHERE ts > {AS_OF} - INTERVAL 7 DAY AND severity >= 3"""

ACTIVE_ALERTS = f"""
SELECT {_ALERT_COLS} FROM ({_ACTIVE}) ORDER BY ts DESC, event_key ASC NULLS LAST, id
"""

ALERT_PREVIEW = f"""
SELECT id, {utc('ts')} AS ts, location, headline, severity,
       CAST((SELECT count(*) FROM ({_ACTIVE})) AS BIGINT) AS match_count
FROM ({_ACTIVE}) ORDER BY ts DESC, event_key ASC NULLS LAST, id LIMIT 6
"""

_MINUTES = (f"greatest(floor((epoch_ms({AS_OF}) - epoch_ms(ts)) / 60000.0 + 0.5), 1)")

ENRICH_ALERTS = f"""
WITH a AS (SELECT id, severity, source, CAST({_MINUTES} AS BIGINT) AS m FROM ({_ACTIVE})),
b AS (SELECT *, CAST(floor(m / 60.0 + 0.5) AS BIGINT) AS h FROM a),
c AS (SELECT *, CAST(floor(h / 24.0 + 0.5) AS BIGINT) AS d FROM b)
SELECT id,
  CASE severity WHEN 4 THEN 'severe' WHEN 5 THEN 'critical' ELSE 'elevated' END
    AS severity_label,
  CASE source WHEN 'weather' THEN 'Open-Meteo' WHEN 'gdelt' THEN 'GDELT' ELSE source END
    AS source_label,
  CASE WHEN m < 60 THEN CAST(m AS VARCHAR) || 'm ago'
       WHEN h < 24 THEN CAST(h AS VARCHAR) || 'h ago'
       ELSE CAST(d AS VARCHAR) || 'd ago' END AS age
FROM c
"""

RECENT_WEATHER = f"""
SELECT * FROM ({WEATHER_OBS_INGEST}) ORDER BY ts DESC, location LIMIT 4
"""

KPI_ACTIVE_DISRUPTIONS = f"""
WITH e AS (SELECT ts FROM disruption_events
           WHERE severity >= 3 AND ts > {AS_OF} - INTERVAL 14 DAY),
d AS (SELECT CAST({utc('ts')} AS DATE) AS day, count(*) AS n FROM e GROUP BY 1)
SELECT CAST((SELECT count(*) FROM e WHERE ts > {AS_OF} - INTERVAL 7 DAY) AS BIGINT)
         AS current_value,
       CAST((SELECT count(*) FROM e WHERE ts <= {AS_OF} - INTERVAL 7 DAY) AS BIGINT)
         AS prior_value,
       (SELECT CASE WHEN count(*) > 0 THEN {points("day", "CAST(n AS BIGINT)")} END FROM d)
         AS sparkline
"""

_EVENT_COLS = ("id, source, event_type, " + utc("ts") +
               " AS ts, location, headline, url, severity, event_key")
_RECENT = """SELECT * FROM disruption_events
ORDER BY ts DESC, event_key ASC NULLS LAST, id LIMIT 1000"""

RECENT_DISRUPTIONS = f"SELECT {_EVENT_COLS} FROM ({_RECENT})"

SEARCH_DISRUPTIONS = f"""
SELECT {_EVENT_COLS} FROM disruption_events WHERE severity >= 2 ORDER BY ts DESC, id
"""

RECENT_DISRUPTION_SEARCH = f"""
SELECT {_EVENT_COLS} FROM ({_RECENT}) WHERE severity >= 2
ORDER BY ts DESC, event_key ASC NULLS LAST, id
"""

DISRUPTION_FACETS = f"""
SELECT DISTINCT facet, value FROM (
  SELECT 'source' AS facet, source AS value FROM ({_RECENT})
  UNION ALL SELECT 'event_type', event_type FROM ({_RECENT}))
WHERE value IS NOT NULL ORDER BY facet, value
"""

DISRUPTION_CONSTRAINT_CHECK = """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'not_null_source' AS rule, count(*) FILTER (WHERE source IS NULL) AS violations
    FROM disruption_events
  UNION ALL SELECT 'not_null_event_type', count(*) FILTER (WHERE event_type IS NULL)
    FROM disruption_events
  UNION ALL SELECT 'not_null_ts', count(*) FILTER (WHERE ts IS NULL) FROM disruption_events
  UNION ALL SELECT 'unique_event_key', coalesce((SELECT sum(n) FROM (
      SELECT count(*) AS n FROM disruption_events WHERE event_key IS NOT NULL
      GROUP BY event_key HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'severity_range',
    count(*) FILTER (WHERE severity IS NOT NULL AND (severity < 1 OR severity > 5))
    FROM disruption_events)
"""

DISRUPTION_PROFILE = """
SELECT source, severity, CAST(count(*) AS BIGINT) AS rows FROM disruption_events
GROUP BY source, severity
"""

_STORED = ("SELECT source, event_type, " + utc("ts") +
           " AS ts, location, headline, url, severity, event_key FROM ")

_WEATHER_NEW = f"""
SELECT source, event_type, ts, location, headline, url, severity, event_key
FROM ({WEATHER_DISRUPTION_ROWS})
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY delivery DESC) = 1
"""

_NEWS_NEW = f"""
SELECT source, event_type, ts, location, headline, url, severity, event_key
FROM ({_NEWS_EVENTS})
"""


def _merge(stored: str, new: str) -> str:
    return f"""
SELECT * FROM ({stored}) s WHERE s.event_key IS NULL
  OR s.event_key NOT IN (SELECT event_key FROM ({new}))
UNION ALL SELECT * FROM ({new})
"""


_STORED_EVENTS = _STORED + "disruption_events"

# Event merges without the id column (ids of new rows are hashes of the key).
WEATHER_ALERT_INGEST = _merge(_STORED_EVENTS, _WEATHER_NEW)
NEWS_ALERT_INGEST = _merge(_STORED_EVENTS, _NEWS_NEW)
DISRUPTION_FEED_BUILD = _merge(_merge(_STORED_EVENTS, _WEATHER_NEW), _NEWS_NEW)

EVENT_MERGES = {
    "weather_alert_ingest": WEATHER_ALERT_INGEST,
    "news_alert_ingest": NEWS_ALERT_INGEST,
    "disruption_feed_build": DISRUPTION_FEED_BUILD,
}

WEATHER_PROFILE = f"""
SELECT location, CAST(count(*) AS BIGINT) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({WEATHER_OBS_INGEST}) GROUP BY location
"""

STATEMENTS = {
    "weather_profile": WEATHER_PROFILE,
    "weather_obs_ingest": WEATHER_OBS_INGEST,
    "weather_classification": WEATHER_CLASSIFICATION,
    "weather_disruption_rows": WEATHER_DISRUPTION_ROWS,
    "headline_classification": HEADLINE_CLASSIFICATION,
    "news_disruption_rows": NEWS_DISRUPTION_ROWS,
    "news_ingest_report": NEWS_INGEST_REPORT,
    "relevant_news": RELEVANT_NEWS,
    "active_alerts": ACTIVE_ALERTS,
    "alert_preview": ALERT_PREVIEW,
    "enrich_alerts": ENRICH_ALERTS,
    "recent_weather": RECENT_WEATHER,
    "kpi_active_disruptions": KPI_ACTIVE_DISRUPTIONS,
    "recent_disruptions": RECENT_DISRUPTIONS,
    "search_disruptions": SEARCH_DISRUPTIONS,
    "recent_disruption_search": RECENT_DISRUPTION_SEARCH,
    "disruption_facets": DISRUPTION_FACETS,
    "disruption_constraint_check": DISRUPTION_CONSTRAINT_CHECK,
    "disruption_profile": DISRUPTION_PROFILE,
}
