"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the least of u and its neighbours."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node and component, its smallest node.

    ``links`` has the integer columns a and b; order, repeats and loops don't matter.  Each
    round ties the neighbours of a node to the smallest of them, first the larger and then
    the smaller neighbours, which takes a number of rounds that grows with the logarithm of the nodes.  The
    edges stay distributed, and each round starts from a written table.  NULL ends are ignored.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(down, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        small = small.select("u", F.col("m").alias("v")).unionByName(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        edges = stored(small.distinct(), "edges")
