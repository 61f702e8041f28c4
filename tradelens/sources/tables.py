"""Typed access to a folder of Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.schemas import TABLES


UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Universal", "Zulu", "Z", "+00:00")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one table with its fixed schema; filters and projections reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy, named access to the tables of one folder: ``Tables(spark, d).trade_flows``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        if spark.conf.get("spark.sql.session.timeZone") not in UTC_NAMES:
            raise ValueError("days and windows are in UTC: set spark.sql.session.timeZone to UTC")
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
