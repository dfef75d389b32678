"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node under its smallest
    neighbour, then all smaller ones. Paths shrink to stars in about
    log(n) rounds, the number of edges never grows, and a node with very many
    neighbours is only ever reduced to a minimum.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least")).select(
            F.col("node").alias("at"), F.least("node", "least").alias("least"))
        # The larger neighbour of a node goes under the node's smallest neighbour.
        large = links.join(smallest, F.col("root") == F.col("at")).select("node", F.col("least").alias("root")).distinct()
        large = materialize(large)
        lowest = large.groupBy("node").agg(F.min("root").alias("least")).select(F.col("node").alias("at"), "least")
        small = large.join(lowest, F.col("node") == F.col("at"))
        links = materialize(
            small.select("node", F.col("least").alias("root"))
            .unionByName(small.select(F.col("root").alias("node"), F.col("least").alias("root")))
            .where("node <> root").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
