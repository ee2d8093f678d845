"""Connected components of an edge table, by alternating star contractions.

The edges are kept as a forest of links from larger to smaller nodes. Each round
first hangs every larger neighbour of a node under the node's smallest neighbour,
then hangs a node's smaller neighbours under the smallest of them. Paths shrink by
a constant factor per round, so even long chains settle in a few rounds, and the
result is one star around the smallest node of each component. Minima are combined
before the shuffle, so a hub node costs one partial minimum per task. Each round's
edges are materialized to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civlink.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node of the node's component.

    `edges` are undirected; nodes are the ends of the edges, and edges with a
    NULL end are ignored. Runs until the links no longer change.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    links = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops = links.where(F.col("a") == F.col("b")).select("a")
    links = links.where(F.col("a") != F.col("b"))
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(larger.distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = smaller.unionByName(lowest.select("a", F.col("m").alias("b")))
        links = materialize(smaller.where(F.col("a") != F.col("b")).distinct())
    roots = links.select(F.col("b").alias("node")).unionByName(loops.select(F.col("a").alias("node"))).distinct()
    return (
        links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(roots.select("node", F.col("node").alias("component")))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
