"""Disruption events: weather and news classification, keyed event merges,
active alerts, search and the KPI of severe disruptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import rules
from tradelens.functions.classify import (
    classify_weather, headline_event_type, headline_location, headline_severity,
    parse_seendate, phrase_pattern, weather_headline, wmo_label,
)
from tradelens.functions.columns import is_blank, points_or_null, strip
from tradelens.functions.display import age_text, severity_label, source_label
from tradelens.operators.merge import merge_events
from tradelens.operators.quality import combine_rows, constraint_report, profile
from tradelens.operators.series import keep_last
from tradelens.schemas import EVENT_COLUMNS

ALERT_COLUMNS = ["id", "source", "event_type", "ts", "location", "headline", "url", "severity"]
OBS_COLUMNS = ["location", "ts", "temp_c", "wind_kph", "precip_mm", "conditions"]


def _as_of(as_of) -> F.Column:
    return F.to_timestamp(F.lit(as_of))


# Weather ----------------------------------------------------------------------

def reading_time(time_col="time"):
    """Reading time (UTC, no zone in the feed) to the minute; NULL when it does not parse."""
    t = strip(time_col)
    parsed = F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm")),
                        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    return F.date_trunc("minute", parsed)


def weather_observations(readings: DataFrame) -> DataFrame:
    """Typed observations, one per reading whose time parses, with ``delivery``."""
    return (readings.select(
        "delivery", "location", reading_time().alias("ts"),
        F.col("temperature_2m").alias("temp_c"), F.col("wind_speed_10m").alias("wind_kph"),
        F.col("precipitation").alias("precip_mm"),
        wmo_label("weather_code").alias("conditions"))
        .filter(F.col("ts").isNotNull()))


def weather_obs_ingest(readings: DataFrame) -> DataFrame:
    """One observation per (location, ts): the greatest delivery name wins."""
    return keep_last(weather_observations(readings), ["location", "ts"], "delivery") \
        .select(*OBS_COLUMNS)


def weather_classification(readings: DataFrame) -> DataFrame:
    """Event type and severity of each reading by the ordered threshold rules."""
    cls = classify_weather("weather_code", "wind_speed_10m", "precipitation")
    return readings.select("delivery", cls["event_type"].alias("event_type"),
                           cls["severity"].alias("severity"))


def weather_disruption_rows(readings: DataFrame) -> DataFrame:
    """Zero or one event per reading, with headline and hourly event key."""
    cls = classify_weather("weather_code", "wind_speed_10m", "precipitation")
    ts = reading_time()
    rows = readings.select(
        "delivery", "location", "wind_speed_10m", "precipitation",
        ts.alias("ts"), cls.alias("cls"), wmo_label("weather_code").alias("conditions"))
    rows = rows.filter(F.col("ts").isNotNull() & F.col("cls.event_type").isNotNull())
    key = F.concat(F.lit("weather:"), F.col("location"), F.lit(":"),
                   F.date_format("ts", "yyyy-MM-dd'T'HH"), F.lit(":00:00+00:00:"),
                   F.col("cls.event_type"))
    return rows.select(
        "delivery", F.lit("weather").alias("source"),
        F.col("cls.event_type").alias("event_type"), "ts", "location",
        weather_headline("conditions", "location", "wind_speed_10m", "precipitation")
        .alias("headline"),
        F.lit(None).cast("string").alias("url"),
        F.col("cls.severity").alias("severity"), key.alias("event_key"))


def weather_events(readings: DataFrame) -> DataFrame:
    """New weather events, one per key: the reading of the greatest delivery wins.

    Events come from every reading, before observations are deduplicated, so a
    later calm reading never retracts an alert.
    """
    return keep_last(weather_disruption_rows(readings), "event_key", "delivery") \
        .select(*[c for c in EVENT_COLUMNS if c != "id"])


def weather_alert_ingest(stored: DataFrame, readings: DataFrame) -> DataFrame:
    return merge_events(stored.select(*EVENT_COLUMNS), weather_events(readings))


# News -------------------------------------------------------------------------------

def is_english(language="language"):
    lang = F.col(language) if isinstance(language, str) else language
    return lang.isNull() | (F.lower(lang) == "english")


def headline_classification(articles: DataFrame) -> DataFrame:
    """Severity, event type and location of each non-blank title."""
    return (articles.filter(~is_blank("title"))
            .select("delivery", "pos", headline_severity("title").alias("severity"),
                    headline_event_type("title").alias("event_type"),
                    headline_location("title").alias("location")))


def news_disruption_rows(articles: DataFrame) -> DataFrame:
    """Events from articles with a URL, a title and a parseable date (no language test).

    The full title is classified; the stored headline keeps its first 500
    characters.
    """
    url, title = strip("url"), strip("title")
    ts = parse_seendate("seendate")
    rows = articles.filter(~is_blank("url") & ~is_blank("title") & ts.isNotNull())
    return rows.select(
        "delivery", "pos", F.lit("gdelt").alias("source"),
        headline_event_type("title").alias("event_type"), ts.alias("ts"),
        headline_location("title").alias("location"),
        F.substring(title, 1, rules.HEADLINE_MAX_CHARS).alias("headline"),
        url.alias("url"), headline_severity("title").alias("severity"),
        F.concat(F.lit("gdelt:"), url).alias("event_key"))


def _news_arrival_rank():
    """Greater is later: the greatest delivery, then the lowest position in it."""
    return F.struct(F.col("delivery"), (-F.col("pos")).alias("neg_pos"))


def news_events(articles: DataFrame) -> DataFrame:
    """New news events, one per key: the greatest delivery, then the lowest position, wins."""
    rows = news_disruption_rows(articles.filter(is_english()))
    return (keep_last(rows, "event_key", _news_arrival_rank())
            .select(*[c for c in EVENT_COLUMNS if c != "id"]))


def news_alert_ingest(stored: DataFrame, articles: DataFrame) -> DataFrame:
    return merge_events(stored.select(*EVENT_COLUMNS), news_events(articles))


def news_ingest_report(articles: DataFrame) -> DataFrame:
    """Articles read, dropped, deduplicated and kept, and kept events by severity.

    The kept events are one per event key, so every figure after the read
    comes from one aggregate per key (the copies and the winning row's
    severity, partially aggregated before the shuffle).
    """
    english = articles.filter(is_english())
    per_key = (news_disruption_rows(english).groupBy("event_key")
               .agg(F.count(F.lit(1)).alias("_copies"),
                    F.max_by("severity", _news_arrival_rank()).alias("_severity")))
    counts = combine_rows(
        english.agg(F.count(F.lit(1)).alias("rows_read")),
        per_key.agg(F.sum("_copies").alias("valid"),
                    F.count(F.lit(1)).alias("rows_kept"),
                    F.count_if(F.col("_severity") == 2).alias("severity_2"),
                    F.count_if(F.col("_severity") >= 3).alias("severity_3_plus")))
    return counts.select(
        "rows_read", (F.col("rows_read") - F.col("valid")).alias("rows_dropped"),
        (F.col("valid") - F.col("rows_kept")).alias("rows_deduplicated"),
        "rows_kept", "severity_2", "severity_3_plus")


def relevant_news(articles: DataFrame, as_of=rules.DEFAULT_AS_OF, days: int = 30,
                  phrases: Sequence[str] = tuple(rules.NEWS_PHRASES)) -> DataFrame:
    """English articles of the last ``days`` whose title names a tracked phrase."""
    ts = parse_seendate("seendate")
    now = _as_of(as_of)
    return articles.filter(
        is_english() & (ts > now - F.expr(f"INTERVAL {int(days)} DAYS")) & (ts <= now)
        & F.coalesce(F.col("title").rlike(phrase_pattern(phrases)), F.lit(False)))


def disruption_feed(stored: DataFrame, readings: DataFrame, articles: DataFrame) -> DataFrame:
    """The stored events after the weather merge and then the news merge."""
    return news_alert_ingest(weather_alert_ingest(stored, readings), articles)


# Views over the stored events ------------------------------------------------------

def alerts_since(events: DataFrame, as_of=rules.DEFAULT_AS_OF, days: int = 7,
                 min_severity: int = 3) -> DataFrame:
    """Severity of at least ``min_severity`` after ``as_of - days``; future rows count."""
    start = _as_of(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return events.filter((F.col("ts") > start) & (F.col("severity") >= min_severity))


def active_alerts(events: DataFrame, as_of=rules.DEFAULT_AS_OF, days: int = 7,
                  min_severity: int = 3) -> DataFrame:
    """The alerts of ``alerts_since``, newest first."""
    return (alerts_since(events, as_of, days, min_severity)
            .orderBy(F.desc("ts"), F.asc_nulls_last("event_key"), "id"))


def alert_preview(events: DataFrame, as_of=rules.DEFAULT_AS_OF, location: str | None = None,
                  n: int = 6, days: int = 7, min_severity: int = 3) -> DataFrame:
    """The newest ``n`` active alerts (optionally of one location) with the full match count."""
    matches = active_alerts(events, as_of, days, min_severity)
    if location is not None:
        matches = matches.filter(F.col("location") == location)
    total = matches.select(F.count(F.lit(1))).scalar()
    return (matches.limit(n)
            .select("id", "ts", "location", "headline", "severity",
                    total.cast("long").alias("match_count")))


def enrich_alerts(events: DataFrame, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Active alerts with severity label, source label and rounded age text."""
    return active_alerts(events, as_of).select(
        "id", severity_label("severity").alias("severity_label"),
        source_label("source").alias("source_label"),
        age_text(F.col("ts"), _as_of(as_of)).alias("age"))


def recent_disruptions(events: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` events of any severity (a top-k, not a full sort)."""
    return (events.select(*EVENT_COLUMNS)
            .orderBy(F.desc("ts"), F.asc_nulls_last("event_key"), "id").limit(n))


def search_conditions(source: str | None = None, event_type: str | None = None,
                      min_severity: int = 2, text: str | None = None):
    """Filter of the disruptions search: optional equalities, a severity floor and a
    literal, case-insensitive headline substring."""
    cond = F.coalesce(F.col("severity") >= min_severity, F.lit(False))
    if source is not None:
        cond = cond & (F.col("source") == source)
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    needle = (text or "").strip()
    if needle:
        cond = cond & F.coalesce(F.lower(F.col("headline")).contains(needle.lower()),
                                 F.lit(False))
    return cond


def search_disruptions(events: DataFrame, source: str | None = None,
                       event_type: str | None = None, min_severity: int = 2,
                       text: str | None = None) -> DataFrame:
    return (events.select(*EVENT_COLUMNS)
            .filter(search_conditions(source, event_type, min_severity, text))
            .orderBy(F.desc("ts"), "id"))


def recent_disruption_search(events: DataFrame, n: int = 1000, source: str | None = None,
                             event_type: str | None = None, min_severity: int = 2,
                             text: str | None = None) -> DataFrame:
    """The search applied after taking the newest ``n`` events, in their order."""
    return (recent_disruptions(events, n)
            .filter(search_conditions(source, event_type, min_severity, text))
            .orderBy(F.desc("ts"), F.asc_nulls_last("event_key"), "id"))


def disruption_facets(events: DataFrame, n: int = 1000) -> DataFrame:
    """Distinct sources and event types among the newest ``n`` events, sorted."""
    recent = recent_disruptions(events, n)
    stacked = recent.select(F.explode(F.array(
        F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
        F.struct(F.lit("event_type").alias("facet"), F.col("event_type").alias("value"))))
        .alias("f")).select("f.facet", "f.value")
    return (stacked.filter(F.col("value").isNotNull()).distinct()
            .orderBy("facet", F.col("value").cast("binary")))


def disruption_constraint_check(events: DataFrame) -> DataFrame:
    """NOT NULL, unique event key and severity range violations of the event table."""
    return constraint_report(events, ["source", "event_type", "ts"], ["event_key"],
                             "unique_event_key", {"severity_range": ("severity", 1, 5)})


def disruption_profile(events: DataFrame) -> DataFrame:
    """Row counts per source and severity (NULL severity is its own group)."""
    return profile(events, ["source", "severity"])


def kpi_active_disruptions(events: DataFrame, as_of=rules.DEFAULT_AS_OF,
                           min_severity: int = 3) -> DataFrame:
    """Severe events of the last 7 days versus the 7 before, with a daily sparkline.

    Events are first counted per UTC day (a small table), then folded into
    one row.
    """
    now = _as_of(as_of)
    week_ago = now - F.expr("INTERVAL 7 DAYS")
    two_weeks_ago = now - F.expr("INTERVAL 14 DAYS")
    daily = (events.filter((F.col("severity") >= min_severity) & (F.col("ts") > two_weeks_ago))
             .groupBy(F.to_date("ts").alias("day"))
             .agg(F.count_if(F.col("ts") > week_ago).alias("cur"),
                  F.count_if(F.col("ts") <= week_ago).alias("pri"),
                  F.count(F.lit(1)).alias("n")))
    point = F.struct(F.col("day").alias("period"), F.col("n").cast("long").alias("value"))
    return daily.agg(
        F.coalesce(F.sum("cur"), F.lit(0)).cast("long").alias("current_value"),
        F.coalesce(F.sum("pri"), F.lit(0)).cast("long").alias("prior_value"),
        points_or_null(F.array_sort(F.collect_list(point))).alias("sparkline"))


def recent_weather(obs: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` newest observations, ties by location."""
    return obs.select(*OBS_COLUMNS).orderBy(F.desc("ts"), "location").limit(n)


def weather_profile(obs: DataFrame) -> DataFrame:
    """Observations, first and last reading time per location."""
    return (obs.groupBy("location")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def weather_event_report(readings: DataFrame) -> DataFrame:
    """Readings read, events derived from them, and events kept with one per key."""
    per_key = weather_disruption_rows(readings).groupBy("event_key").agg(F.count(F.lit(1)).alias("_copies"))
    counts = combine_rows(
        readings.agg(F.count(F.lit(1)).alias("readings_read")),
        per_key.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("events_derived"),
                    F.count("event_key").alias("events_kept")))
    return counts.select("readings_read", "events_derived",
                         (F.col("events_derived") - F.col("events_kept")).alias("events_deduplicated"),
                         "events_kept")


def disruption_incidents(events: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Severe events of one type and place that follow each other, joined into incidents.

    An event belongs to the incident of the one before it if no more than
    ``gap_hours`` lie between them. Sessions are merged within each map task
    before they are shuffled.
    """
    # A session ends before its gap does, so the gap is a microsecond longer.
    session = F.session_window("ts", f"{gap_hours} hours 1 microsecond")
    return (events.filter(F.col("severity") >= 3).groupBy("location", "event_type", session)
            .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("events"),
                 F.array_sort(F.collect_set("source")).alias("sources"), F.max("severity").alias("max_severity"),
                 F.min_by(F.struct("headline"), F.struct("ts", "id"))["headline"].alias("headline"))
            .drop("session_window"))
