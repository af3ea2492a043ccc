"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.tables import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    `links` has the columns a and b of one orderable type. Returns (node,
    component) for every node with a link to another one, except for the
    components' smallest nodes themselves. An empty graph gives an empty result.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest neighbour it knows. The number of links never grows and the
    graph turns into one star per component after few rounds. Minima are
    combined before the shuffle, so a node with very many links is no burden.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before, now = None, _signature(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        upward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        star = (
            upward.join(lowest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = stored(star, "links")
        before, now = now, _signature(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
