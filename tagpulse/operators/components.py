"""Connected components of an edge list, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest one (large
star), then its smaller neighbours (small star).  Long paths shrink
geometrically, so rounds grow with the logarithm of the longest path, and the
loop ends only when a round changes nothing.  A round is an aggregate, a join
and a distinct; its edges are checkpointed, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.workspace import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    arcs = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(nearest, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(nearest, "u").filter(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(nearest.withColumnRenamed("m", "v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two columns) with the smallest node of its component.

    Returns ``node, component``.  Edges with a null end and loops are ignored,
    so a node that has no other edge has no row.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = materialize(
        edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = None
    while True:
        summary = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        stars = materialize(_small_star(_large_star(stars)))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
