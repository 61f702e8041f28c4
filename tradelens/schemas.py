"""Fixed schemas of the stored tables and of the landed feeds.

Every reader applies one of these explicitly, so a job never depends on
schema inference and a file with missing columns reads them as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, ShortType, StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(22, 6)
PCT = DecimalType(22, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Stored tables -------------------------------------------------------------

TRADE_FLOWS = _schema(
    ("period", DateType()), ("reporter", StringType()), ("partner", StringType()),
    ("flow", StringType()), ("hs_code", StringType()), ("commodity_name", StringType()),
    ("value_usd", MONEY), ("qty", MONEY), ("qty_unit", StringType()),
)
TRADE_KEY = ["period", "reporter", "partner", "flow", "hs_code"]

COMMODITY_PRICES = _schema(
    ("commodity", StringType()), ("period", DateType()), ("price_usd", MONEY),
    ("unit", StringType()),
)
PRICE_KEY = ["commodity", "period"]

PORTS = _schema(
    ("port_code", StringType()), ("name", StringType()), ("country", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()),
)

PORT_STATS = _schema(
    ("port_code", StringType()), ("year", IntegerType()), ("metric", StringType()),
    ("value", MONEY), ("unit", StringType()),
)
PORT_STATS_KEY = ["port_code", "year", "metric"]

PORT_EVENTS = _schema(
    ("port_code", StringType()), ("mmsi", LongType()), ("event_type", StringType()),
    ("ts", TimestampType()),
)

WEATHER_OBS = _schema(
    ("location", StringType()), ("ts", TimestampType()), ("temp_c", DoubleType()),
    ("wind_kph", DoubleType()), ("precip_mm", DoubleType()), ("conditions", StringType()),
)
WEATHER_OBS_KEY = ["location", "ts"]

DISRUPTION_EVENTS = _schema(
    ("id", LongType()), ("source", StringType()), ("event_type", StringType()),
    ("ts", TimestampType()), ("location", StringType()), ("headline", StringType()),
    ("url", StringType()), ("severity", ShortType()), ("event_key", StringType()),
)
EVENT_COLUMNS = [f.name for f in DISRUPTION_EVENTS.fields]

# Landed feeds, one row per delivered record --------------------------------

TRADE_RECORDS = _schema(
    ("delivery", StringType()), ("pos", IntegerType()), ("period", StringType()),
    ("reporterCode", IntegerType()), ("partnerCode", IntegerType()),
    ("partnerISO", StringType()), ("partner2Code", IntegerType()),
    ("customsCode", StringType()), ("motCode", IntegerType()),
    ("flowCode", StringType()), ("cmdCode", StringType()), ("cmdDesc", StringType()),
    ("primaryValue", MONEY), ("qty", MONEY), ("qtyUnitAbbr", StringType()),
)

PARTNER_AREAS = _schema(
    ("pos", IntegerType()), ("PartnerCode", IntegerType()),
    ("PartnerCodeIsoAlpha3", StringType()), ("isGroup", BooleanType()),
)

PRICE_CELLS = _schema(
    ("file", StringType()), ("row", IntegerType()), ("col", IntegerType()),
    ("text", StringType()),
)

PORT_STATS_CSV = _schema(
    ("release", StringType()), ("line", IntegerType()), ("port_code", StringType()),
    ("year", StringType()), ("metric", StringType()), ("value", StringType()),
    ("unit", StringType()),
)

WEATHER_READINGS = _schema(
    ("delivery", StringType()), ("location", StringType()), ("time", StringType()),
    ("temperature_2m", DoubleType()), ("wind_speed_10m", DoubleType()),
    ("precipitation", DoubleType()), ("weather_code", IntegerType()),
)

NEWS_ARTICLES = _schema(
    ("delivery", StringType()), ("pos", IntegerType()), ("url", StringType()),
    ("title", StringType()), ("seendate", StringType()), ("language", StringType()),
)

# Landed files, one row per file ----------------------------------------------

LANDED_FILES = _schema(("delivery", StringType()), ("feed", StringType()), ("body", StringType()))

# ``content`` is an XLSX file as Base64 text.
PRICE_WORKBOOKS = _schema(("file", StringType()), ("content", StringType()))

# Raw JSON bodies as the providers deliver them ------------------------------

TRADE_RESPONSE = StructType([StructField("data", ArrayType(_schema(
    ("period", StringType()), ("reporterCode", IntegerType()),
    ("partnerCode", IntegerType()), ("partnerISO", StringType()),
    ("partner2Code", IntegerType()), ("customsCode", StringType()),
    ("motCode", IntegerType()), ("flowCode", StringType()), ("cmdCode", StringType()),
    ("cmdDesc", StringType()), ("primaryValue", MONEY), ("qty", MONEY),
    ("qtyUnitAbbr", StringType()),
)))])

AREAS_RESPONSE = StructType([StructField("results", ArrayType(_schema(
    ("PartnerCode", IntegerType()), ("PartnerCodeIsoAlpha3", StringType()),
    ("isGroup", BooleanType()),
)))])

WEATHER_RESPONSE = StructType([StructField("current", _schema(
    ("time", StringType()), ("temperature_2m", DoubleType()),
    ("wind_speed_10m", DoubleType()), ("precipitation", DoubleType()),
    ("weather_code", IntegerType()),
))])

NEWS_RESPONSE = StructType([StructField("articles", ArrayType(_schema(
    ("url", StringType()), ("title", StringType()), ("seendate", StringType()),
    ("language", StringType()),
)))])

TABLES = {
    "trade_flows": TRADE_FLOWS,
    "commodity_prices": COMMODITY_PRICES,
    "ports": PORTS,
    "port_stats": PORT_STATS,
    "port_events": PORT_EVENTS,
    "disruption_events": DISRUPTION_EVENTS,
    "weather_obs": WEATHER_OBS,
    "trade_records": TRADE_RECORDS,
    "partner_areas": PARTNER_AREAS,
    "price_cells": PRICE_CELLS,
    "port_stats_csv": PORT_STATS_CSV,
    "weather_readings": WEATHER_READINGS,
    "news_articles": NEWS_ARTICLES,
    "landed_files": LANDED_FILES,
    "price_workbooks": PRICE_WORKBOOKS,
}


def point_type(period_type=DateType(), value_type=MONEY) -> StructType:
    """Element type of a sparkline: ``struct<period, value>``."""
    return StructType([StructField("period", period_type, True),
                       StructField("value", value_type, True)])
