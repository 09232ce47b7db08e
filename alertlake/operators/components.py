"""Connected components of a graph given as an edge table, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node that it reaches.

    ``edges`` has two columns of one orderable type; direction, order and repeats do
    not matter, and edges with a null end are ignored. Returns ``node`` and
    ``component`` for every node that has an edge to another one.

    Each pass links the larger neighbours of a node, then the smaller ones, to the
    smallest neighbour, until every edge leads straight to its component's smallest
    node. A node's neighbours are only ever reduced to their minimum, so a hub with
    many edges is no burden to one task. Each pass is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint())
    seen = _digest(now)
    while True:
        now = _to_smallest_of_smaller(_to_smallest_of_all(now)).checkpoint()
        before, seen = seen, _digest(now)
        if seen == before:
            roots = now.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return now.select("node", F.col("to").alias("component")).unionAll(roots)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _to_smallest_of_all(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
    return (both.where(F.col("to") > F.col("node")).join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())


def _to_smallest_of_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    linked = edges.join(least, "node").where(F.col("to") != F.col("least"))
    return least.toDF("node", "to").unionAll(linked.select(F.col("to").alias("node"), F.col("least").alias("to"))).distinct()
