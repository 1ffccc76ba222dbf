"""Connected components of an undirected graph held as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal for equal edge lists."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every node with a neighbour and the smallest node of its component: ``(node, root)``.

    Alternates large-star and small-star steps: each node hangs its larger
    neighbours, then its smaller ones, below the smallest node it knows.
    Components become stars after a number of steps that grows with the
    logarithm of the graph's size, also on long chains.  A step is two
    aggregations and two joins over the edge list, which never grows; each
    step is checkpointed, so a lost executor repeats one step at most.
    Loops (an edge from a node to itself) and edges with a null end are
    ignored, and so is the order of an edge's ends.
    """
    a, b = F.col(src), F.col(dst)
    stars = (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        stars = (
            large.join(lowest, "node")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                        F.struct(F.col("node"), F.col("low").alias("root")),
                    )
                ).alias("edge")
            )
            .select("edge.node", "edge.root")
            .where(F.col("node") != F.col("root"))
            .distinct()
            .checkpoint()
        )
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    tops = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(tops)
