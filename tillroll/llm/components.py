"""Connected components of a large graph by alternating star contractions.

Each round hangs every node below the smallest node it knows of, first from
its larger neighbours and then from its smaller ones, until only stars are
left. Rounds grow with the logarithm of the graph, not with its longest
chain, and a node with very many neighbours is only ever summed and joined,
never gathered into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("high"), F.least("least", "u").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, component)`` for every linked node; a component is its smallest node.

    ``a`` and ``b`` are the columns of ``links`` holding the two ends. Links in
    either direction, repeated links and links of a node to itself are fine;
    links with a null end are left out. A node without links to others has no row.
    """
    edges = written(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = _mark(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "stars")
        now = _mark(edges)
        if now == before:
            break
        before = now
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(roots)
