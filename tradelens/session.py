"""Spark session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (all timestamps are UTC), adaptive
# execution for runtime partition coalescing and skew handling, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_conf(input_bytes: int, total_cores: int,
               target_partition_bytes: int = 128 * 1024 * 1024,
               max_waves: int = 10) -> dict[str, str]:
    """Shuffle and scan sizing for a cluster reading ``input_bytes`` in total.

    The initial shuffle partition count aims at one partition per
    ``target_partition_bytes`` of input, at least two waves of tasks over
    the cores and at most ``max_waves`` waves: shuffles carry far less than
    the input once scans are pruned and aggregates are partial, and the
    bookkeeping of a shuffle grows with map tasks times partitions. Adaptive
    execution then coalesces the partitions of small shuffles to the
    advisory size and splits skewed ones. Scan splits use the target size.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = min(max(2 * total_cores, by_size), max_waves * total_cores)
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
    }


def build_session(master: str | None = None, app_name: str = "tradelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and streaming checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), else the session's SQL warehouse
    folder; both are read from the session and are meant to be reachable
    from every executor, so written tables survive the loss of any of them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir", None)
        if configured and configured.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("the warehouse is on one machine's disk; "
                               "set spark.checkpoint.dir to a folder every executor can reach")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one written table."""
    return f"{shared_dir(spark)}/tradelens/{name}-{uuid.uuid4().hex}"
