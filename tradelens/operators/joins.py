"""Join helpers: broadcasting a side only after its size is checked, or never."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup or dimension side may hold and still be broadcast. A few
# hundred thousand narrow rows are a few MB on every executor.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` hinted for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for
    the small lookup and dimension tables it is meant for. A larger side is
    returned unhinted: the join then shuffles both sides on the key, and
    adaptive execution still broadcasts it at run time if its measured size
    is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    return F.broadcast(side) if fits_broadcast(side, max_rows) else side


def fits_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``side`` holds at most ``max_rows`` rows (reads at most one more)."""
    return side.limit(max_rows + 1).count() <= max_rows


def never_broadcast(side: DataFrame) -> DataFrame:
    """``side`` for a join that shuffles both sides, however small Spark takes it to be.

    For sides that grow with the data, such as the keys of a batch. Spark
    estimates them by their compressed files, so it would gather millions of
    rows in the driver to broadcast a few MB of Parquet.
    """
    return side.hint("merge")
