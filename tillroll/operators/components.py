"""Connected components of a graph given as an edge table.

Two steps alternate until the edges stop changing. The large step links each
node's larger neighbours to its smallest neighbour, the small step links each
node and its smaller neighbours to the smallest of them. Every step keeps
the components as they are and shortens all paths, so chains of any shape
settle in a number of rounds that grows with the logarithm of the graph's
size. What is left is one star per component around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    return both.join(least, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has two integer columns, in any order and with any repeats; rows
    with a null or with two equal nodes are ignored. ``component`` is the
    smallest node of the component.
    """
    a, b = edges.columns
    current = stored(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low")).distinct(),
        "edges",
    )
    before = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "edges")
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
