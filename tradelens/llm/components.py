"""Connected components of nodes that share groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sources.sinks import staging, write_and_reload


def components(members: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for every node that shares a group.

    ``members`` has ``node`` and ``group`` (longs). Each round gives a group
    the least label of its nodes and a node the least one of its groups, both
    summed up before they are shuffled, until no label changes. Nodes that are
    alone in all their groups are left out. Rounds are as many as the longest
    chain of groups needs.
    """
    spark = members.sparkSession
    with staging(spark) as stage:
        ends = members.groupBy("group").agg(F.min("node").alias("label"), F.max("node").alias("last"))
        shared = ends.where(F.col("label") < F.col("last")).select("group", "label")
        linked = stage(members.join(shared, "group"), "groups")
        labels = stage(linked.groupBy("node").agg(F.min("label").alias("label")), "labels")
        while True:
            groups = (linked.select("node", "group").join(labels, "node")
                      .groupBy("group").agg(F.min("label").alias("least")))
            least = linked.select("node", "group").join(groups, "group").groupBy("node").agg(F.min("least").alias("least"))
            moved = stage(labels.join(least, "node").select("node", "least", (F.col("least") < F.col("label")).alias("_new")),
                          "labels")
            labels = moved.select("node", F.col("least").alias("label"))
            if moved.where("_new").isEmpty():
                return write_and_reload(spark, labels, "components")
