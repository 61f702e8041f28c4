"""Gapless numbers in a global order, without passing the rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.sinks import write_and_reload


def documents(docs: DataFrame) -> DataFrame:
    """The id and the text of every document; other columns are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def read_documents(spark, sf_dir: str) -> DataFrame:
    return documents(spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"))


def running_total(parts: DataFrame, part: str, amount: str, name: str) -> DataFrame:
    """For every partition number, the sum of ``amount`` over the partitions before it.

    ``parts`` has one row per partition of a written table, so the single
    task that adds them up sees as many rows as that write had tasks.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(part, F.coalesce(F.sum(amount).over(before), F.lit(0)).alias(name))


def numbered(df: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """Adds a gapless number from 0 in the given order; rows equal in it are numbered in any order.

    The rows are sorted into ranges and written to the shared folder, so their
    places hold even if a task runs again. Each range then starts where the
    ones before it end. Rows that share every order column still spread over
    ranges, because their place in the input breaks the tie.
    """
    spark = df.sparkSession
    columns = df.columns
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranges = (tied.repartitionByRange(tasks, *order, F.col("_tie"))
              .sortWithinPartitions(*order, F.col("_tie"))
              .select(*columns, F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")))
    stored = write_and_reload(spark, ranges, "numbered")
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = running_total(sizes, "_part", "_rows", "_before")
    return (stored.join(F.broadcast(starts), "_part")
            .select(*columns, (F.col("_before") + F.col("_row")).alias(name)))
