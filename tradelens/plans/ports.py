"""Port statistics and vessel movements: validation, loads, latest values,
pivots, daily and weekly throughput, and map badges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tradelens.functions import rules
from tradelens.functions.columns import blank_to_null, pct_change, strip
from tradelens.operators.joins import broadcast_if_small
from tradelens.operators.merge import merge_by_key
from tradelens.operators.series import keep_last, latest_with_history
from tradelens.schemas import MONEY, PORT_STATS_KEY, point_type

STATS_COLUMNS = ["port_code", "year", "metric", "value", "unit"]


# Landed statistics releases --------------------------------------------------

def checked_rows(csv_rows: DataFrame, ports: DataFrame,
                 metrics: Sequence[str] = tuple(rules.PORT_METRICS)) -> DataFrame:
    """Landed rows with the first check that each fails, values judged after stripping.

    The port dimension holds one row per port, so after its size is checked it
    is broadcast.
    """
    known = broadcast_if_small(ports.select(F.col("port_code").alias("_port")).distinct())
    port = strip("port_code")
    checked = csv_rows.join(known, port == F.col("_port"), "left")
    reason = (F.when(F.col("_port").isNull(), F.lit("bad_port"))
              .when(~F.coalesce(strip("metric").isin(*metrics), F.lit(False)), F.lit("bad_metric"))
              .when(~F.coalesce(strip("year").rlike(r"^[0-9]+$") & strip("year").try_cast("int").isNotNull(),
                                F.lit(False)), F.lit("bad_year"))
              .when(strip("value").try_cast(MONEY).isNull(), F.lit("bad_value")))
    return checked.select("release", "line", reason.alias("reason"), "port_code", "year",
                          "metric", "value", "unit")


def with_repeated_keys(checked: DataFrame) -> DataFrame:
    """Marks valid rows that give the same port, year and metric as another row of their release.

    A release has one row for each key, so a key's rows are few; releases
    that repeat one key many times are summed up before they are shuffled.
    """
    key = [strip("port_code").alias("_port"), strip("year").try_cast("int").alias("_year"),
           strip("metric").alias("_metric")]
    keyed = checked.select("*", *key)
    repeated = (keyed.filter(F.col("reason").isNull()).groupBy("release", "_port", "_year", "_metric").count()
                .filter("count > 1").drop("count").withColumn("_again", F.lit("repeated_key")))
    return (keyed.join(repeated, ["release", "_port", "_year", "_metric"], "left")
            .withColumn("reason", F.coalesce("reason", "_again")).select(*checked.columns))


def with_release_verdict(rows: DataFrame) -> DataFrame:
    """Adds whether a row's whole release passes.

    Releases are few and can be large, so their verdicts are broadcast once
    their number is checked, and the rows stay where they are.
    """
    verdict = rows.groupBy("release").agg((F.count_if(F.col("reason").isNotNull()) == 0)
                                          .alias("release_ok"))
    return rows.join(broadcast_if_small(verdict), "release")


def port_stats_validation(csv_rows: DataFrame, ports: DataFrame,
                          metrics: Sequence[str] = tuple(rules.PORT_METRICS)) -> DataFrame:
    """First failing check of each landed row, and whether its whole release passes."""
    return with_release_verdict(checked_rows(csv_rows, ports, metrics))


def typed_release_rows(validated: DataFrame) -> DataFrame:
    """Valid landed rows trimmed and typed as stored statistics, with release and line."""
    return validated.filter(F.col("reason").isNull()).select(
        "release", "line", "release_ok",
        strip("port_code").alias("port_code"),
        strip("year").try_cast("int").alias("year"),
        strip("metric").alias("metric"),
        strip("value").try_cast(MONEY).alias("value"),
        blank_to_null("unit").alias("unit"))


def accepted_release_batch(validated: DataFrame) -> DataFrame:
    """Rows of accepted releases, one per key: the greatest release, then line, wins."""
    accepted = typed_release_rows(validated).filter(F.col("release_ok"))
    return keep_last(accepted, PORT_STATS_KEY, ["release", "line"]).select(*STATS_COLUMNS)


def with_accepted_releases(stored: DataFrame, validated: DataFrame) -> DataFrame:
    """Stored statistics after applying every accepted release in release-name order."""
    return merge_by_key(stored.select(*STATS_COLUMNS), accepted_release_batch(validated), PORT_STATS_KEY)


def port_stats_load(stored: DataFrame, csv_rows: DataFrame, ports: DataFrame) -> DataFrame:
    """Stored statistics after validating landed rows and applying the accepted releases."""
    return with_accepted_releases(stored, port_stats_validation(csv_rows, ports))


def invalid_rows(validated: DataFrame) -> DataFrame:
    """The rows for which the load refuses their releases, with the reason."""
    return (validated.filter(F.col("reason").isNotNull())
            .select("release", "line", "reason", "port_code", "year", "metric", "value", "unit"))


def port_stats_restatements(stored: DataFrame, csv_rows: DataFrame, ports: DataFrame,
                            release: str | None = None) -> DataFrame:
    """Keys a release adds to, or revises in, the stored statistics, with old and new values.

    By default the release with the greatest name is compared.
    """
    typed = typed_release_rows(port_stats_validation(csv_rows, ports))
    if release is None:
        newest = csv_rows.agg(F.max("release").alias("release"))
        typed = typed.join(newest, "release", "left_semi")
    else:
        typed = typed.filter(F.col("release") == release)
    new = keep_last(typed, PORT_STATS_KEY, "line").select(*PORT_STATS_KEY, "value")
    old = stored.select(*PORT_STATS_KEY, F.col("value").alias("old_value"))
    joined = new.join(old, PORT_STATS_KEY, "left")
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("old_value") != F.col("value"), F.lit("revised")))
    return (joined.select(*PORT_STATS_KEY, "old_value", F.col("value").alias("new_value"),
                          change.alias("change"))
            .filter(F.col("change").isNotNull()))


# Stored statistics views -------------------------------------------------------

def port_activity(stats: DataFrame) -> DataFrame:
    """Flat yearly rows ordered by metric, port and year."""
    return stats.select(*STATS_COLUMNS).orderBy("metric", "port_code", "year")


def port_stats_latest(stats: DataFrame) -> DataFrame:
    """Per port and metric: latest year, the prior row's value, change and all years.

    A series holds one row per year, so the full history is a bounded array.
    """
    latest = latest_with_history(stats.select(*STATS_COLUMNS), ["port_code", "metric"], "year",
                                 "value", None, "sparkline_10y")
    return latest.select(
        "port_code", "metric", "year", "value", "unit",
        F.col("_prior_value").alias("prior_year_value"),
        pct_change("value", "_prior_value").alias("pct_change_yoy"),
        F.col("sparkline_10y").cast(ArrayType(point_type(IntegerType()))))


def pivot_port_activity(stats: DataFrame, metric: str = "vessel_calls", min_year: int = 2018,
                        ports: Sequence[str] = tuple(rules.PORTS)) -> DataFrame:
    """One row per year with one column per listed port; NULL where a port has no row."""
    rows = stats.filter((F.col("metric") == metric) & (F.col("year") >= min_year)
                        & F.col("port_code").isin(*ports))
    return (rows.groupBy("year")
            .agg(*[F.max(F.when(F.col("port_code") == p, F.col("value"))).cast(MONEY).alias(p)
                   for p in ports])
            .orderBy("year"))


def duplicated_metric_values(stats: DataFrame) -> DataFrame:
    """Pairs of different metrics with an identical value for one port and year.

    The self-join is an equi-join on (port, year, value); a port-year holds
    at most one row per metric of the allow-list, so pairs per group are few.
    """
    a = stats.select("port_code", "year", "value", F.col("metric").alias("metric_a"))
    b = stats.select("port_code", "year", "value", F.col("metric").alias("metric_b"))
    return (a.join(b, ["port_code", "year", "value"])
            .filter(F.col("metric_a") < F.col("metric_b"))
            .select("port_code", "year", "metric_a", "metric_b", "value"))


# Vessel movements ---------------------------------------------------------------

def port_throughput_daily(events: DataFrame) -> DataFrame:
    """Arrivals and departures per port and UTC day (exact, case-sensitive types)."""
    return (events.groupBy("port_code", F.to_date("ts").alias("day"))
            .agg(F.count_if(F.col("event_type") == "arrival").cast("long").alias("arrivals"),
                 F.count_if(F.col("event_type") == "departure").cast("long")
                 .alias("departures")))


def weekly_arrivals(events: DataFrame, port: str = "TEMA") -> DataFrame:
    """Arrivals per Monday-start UTC week at one port; empty weeks are absent."""
    return (events.filter((F.col("port_code") == port) & (F.col("event_type") == "arrival"))
            .groupBy(F.date_trunc("week", "ts").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).cast("long").alias("arrivals"))
            .orderBy("week_start"))


def kpi_weekly_arrivals(events: DataFrame, as_of=rules.DEFAULT_AS_OF, port: str = "TEMA",
                        points: int = 12) -> DataFrame:
    """This calendar week versus last at one port, with the 12 latest non-empty weeks.

    Works on weekly counts (one row per week, so a few thousand at most); the
    sparkline is the tail of their week-ordered points.
    """
    weeks = weekly_arrivals(events, port)
    this_week = F.date_trunc("week", F.to_timestamp(F.lit(as_of))).cast("date")
    point = F.struct(F.col("week_start").alias("period"), F.col("arrivals").alias("value"))
    all_points = F.array_sort(F.collect_list(point))
    spark_points = F.slice(all_points, F.greatest(F.size(all_points) - F.lit(points - 1),
                                                  F.lit(1)), points)
    return weeks.agg(
        F.coalesce(F.sum(F.when(F.col("week_start") == this_week, F.col("arrivals"))), F.lit(0))
        .cast("long").alias("current_value"),
        F.coalesce(F.sum(F.when(F.col("week_start") == F.date_sub(this_week, 7),
                                F.col("arrivals"))), F.lit(0)).cast("long").alias("prior_value"),
        F.when(F.size(spark_points) > 0, spark_points).alias("sparkline"))


def port_turnaround(events: DataFrame) -> DataFrame:
    """Stays per port and month of arrival, with their mean and greatest length in hours.

    A stay is an arrival that the vessel's next event ends by leaving the same
    port. Rows without a vessel and repeated rows do not count. Events are put
    in order per vessel and month, so one busy vessel does not fill one task;
    the last event of a month is then compared with the vessel's next one in a
    later month.
    """
    # At one instant a vessel leaves before it arrives elsewhere.
    event = F.struct("ts", (F.col("event_type") == "arrival").alias("arrives"), "port_code")
    moves = (events.filter(F.col("event_type").isin("arrival", "departure") & F.col("mmsi").isNotNull())
             .select("mmsi", F.trunc("ts", "month").alias("month"), event.alias("event"))
             .repartition("mmsi", "month").distinct())
    months = moves.groupBy("mmsi", "month").agg(F.min("event").alias("_first"), F.max("event").alias("event"))
    across = months.withColumn("next", F.lead("_first").over(Window.partitionBy("mmsi").orderBy("month")))
    within = moves.withColumn("next", F.lead("event").over(Window.partitionBy("mmsi", "month").orderBy("event")))
    stays = (within.unionByName(across.drop("_first"))
             .filter(F.col("event.arrives") & ~F.col("next.arrives")
                     & (F.col("event.port_code") == F.col("next.port_code")))
             .select("event.port_code", "month",
                     (F.unix_micros("next.ts") - F.unix_micros("event.ts")).alias("_micros")))
    hour = F.lit(3_600_000_000)
    return stays.groupBy("port_code", "month").agg(
        F.count(F.lit(1)).alias("stays"), (F.avg("_micros") / hour).alias("avg_hours"),
        (F.max("_micros") / hour).alias("longest_hours"))


def port_day_log(ports: DataFrame, events: DataFrame, observations: DataFrame,
                 disruptions: DataFrame, min_severity: int = 3) -> DataFrame:
    """One row per port and day with vessel traffic, weather or a severe disruption.

    Each source is first reduced to its own rows per port and day, so none of
    them multiplies the figures of another.
    """
    def day_of(location):
        return [F.col(location).alias("port_code"), F.to_date("ts").alias("day")]

    weather = observations.groupBy(*day_of("location")).agg(
        F.max("wind_kph").alias("max_wind_kph"), F.max("precip_mm").alias("max_precip_mm"))
    severe = (disruptions.filter(F.col("severity") >= min_severity).groupBy(*day_of("location"))
              .agg(F.count(F.lit(1)).alias("severe_events"), F.max("severity").alias("max_severity")))
    days = (port_throughput_daily(events).unionByName(weather, allowMissingColumns=True)
            .unionByName(severe, allowMissingColumns=True)
            .join(ports.select("port_code"), "port_code", "left_semi"))

    def count_of(name):
        return F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name)

    return days.groupBy("port_code", "day").agg(
        count_of("arrivals"), count_of("departures"), F.max("max_wind_kph").alias("max_wind_kph"),
        F.max("max_precip_mm").alias("max_precip_mm"), count_of("severe_events"),
        F.max("max_severity").alias("max_severity"))


def port_badges(ports: DataFrame, stats: DataFrame, alerts: DataFrame,
                headlines: int = 3) -> DataFrame:
    """Per port: latest vessel calls and cargo, their year, active alert count and the
    newest alert headlines.

    ``alerts`` are the active alerts; each is matched to a port by exact
    location code, so national alerts match no port.
    """
    latest = port_stats_latest(stats).filter(F.col("metric").isin("vessel_calls", "cargo_tonnes"))
    per_port = latest.groupBy("port_code").agg(
        F.max(F.when(F.col("metric") == "vessel_calls", F.col("value"))).alias("vessel_calls"),
        F.max(F.when(F.col("metric") == "cargo_tonnes", F.col("value"))).alias("cargo_tonnes"),
        F.max(F.when(F.col("metric") == "vessel_calls", F.col("year"))).alias("_calls_year"),
        F.max(F.when(F.col("metric") == "cargo_tonnes", F.col("year"))).alias("_cargo_year"))
    newest = Window.partitionBy("location").orderBy(F.col("ts").desc(),
                                                    F.col("event_key").asc_nulls_last(), F.col("id"))
    ranked = alerts.withColumn("_rn", F.row_number().over(newest))
    alert_agg = (alerts.groupBy(F.col("location").alias("port_code"))
                 .agg(F.count(F.lit(1)).alias("alert_count")))
    top = (ranked.filter(F.col("_rn") <= headlines)
           .groupBy(F.col("location").alias("port_code"))
           .agg(F.array_sort(F.collect_list(F.struct("_rn", "headline"))).alias("_top")))
    return (ports.join(per_port, "port_code", "left").join(alert_agg, "port_code", "left")
            .join(top, "port_code", "left")
            .select("port_code", "name", "lat", "lon",
                    F.col("vessel_calls").cast(MONEY), F.col("cargo_tonnes").cast(MONEY),
                    F.coalesce("_calls_year", "_cargo_year").cast("int").alias("year"),
                    F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"),
                    F.coalesce(F.transform("_top", lambda r: r["headline"]),
                               F.array().cast("array<string>")).alias("headlines"))
            .orderBy("port_code"))


def port_stats_profile(stats: DataFrame) -> DataFrame:
    """Rows, first and last year per port and metric."""
    return (stats.groupBy("port_code", "metric")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


def disruption_impact(port_table: DataFrame, port_events: DataFrame, disruption_events: DataFrame) -> DataFrame:
    """Mean daily arrivals at each port on days with and without a severe disruption of each type.

    A port's days run from its first to its last movement. Days without a
    disruption follow from the port's totals, so no calendar is built.
    """
    daily = (port_throughput_daily(port_events).join(port_table.select("port_code").distinct(), "port_code")
             .select("port_code", "day", "arrivals"))
    totals = daily.groupBy("port_code").agg(F.min("day").alias("_first"), F.max("day").alias("_last"),
                                            F.sum("arrivals").alias("_arrivals"))
    hit = (disruption_events.filter(F.col("severity") >= 3)
           .select(F.col("location").alias("port_code"), "event_type", F.to_date("ts").alias("day")).distinct())
    figures = (hit.join(totals, "port_code").filter(F.col("day").between(F.col("_first"), F.col("_last")))
               .join(daily, ["port_code", "day"], "left")
               .groupBy("port_code", "event_type", "_first", "_last", "_arrivals")
               .agg(F.count(F.lit(1)).alias("disrupted_days"), F.coalesce(F.sum("arrivals"), F.lit(0)).alias("_hit"))
               .withColumn("other_days", F.datediff("_last", "_first") + 1 - F.col("disrupted_days")))
    disrupted, other = F.col("disrupted_arrivals"), F.col("other_arrivals")
    return (figures.withColumn("disrupted_arrivals", F.col("_hit") / F.col("disrupted_days"))
            .withColumn("other_arrivals", F.try_divide(F.col("_arrivals") - F.col("_hit"), F.col("other_days")))
            .select("port_code", "event_type", "disrupted_days", F.col("other_days").cast("long").alias("other_days"),
                    "disrupted_arrivals", "other_arrivals",
                    F.try_divide((disrupted - other) * 100, other).alias("change_pct")))
