"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of node ids; direction, repeated links, loops and
    links with a NULL end do not matter. Returns ``node`` and ``component`` for
    every node other than the smallest of its component. Each pass hangs nodes
    under their smallest neighbour, first the larger neighbours of each node and
    then the smaller ones, until every component is a star around its smallest
    node. A pass only groups and joins, so a node with many links is no problem.
    """
    a, b = links.columns
    node, least = F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    stars = stored(links.where(f"`{a}` <> `{b}`").select(node, least).distinct(), "links")
    before = _fingerprint(stars)
    while before[0]:
        stars = stored(_hang_smaller(_hang_larger(stars)), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _hang_larger(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("component")).distinct()


def _hang_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = stars.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.union(least).distinct()
