"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour to its larger neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.least("node", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(lowest.select("high", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that is not the smallest of its component.

    ``links`` has two long columns naming the linked nodes, in either order.
    Null ends, self links and repeated links are ignored.  ``component`` is the
    smallest node reachable; nodes without a row are their own component.
    Large-star / small-star contraction: each round is two aggregations with
    map-side minima, whatever the size of a component, and the number of
    rounds grows with the logarithm of its diameter.  Each round is written to
    the checkpoint folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low and " f"`{a}` is not null and `{b}` is not null")
    edges = materialize(edges.distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.toDF("node", "component")
        seen = mark
        edges = materialize(_small_star(_large_star(edges)))
