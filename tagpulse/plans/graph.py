"""The tag co-occurrence graph: pair counts, connected components and PageRank.

Pairs are generated inside each post from its own distinct tags, so the
work per post is bounded by the post's tag list.  The graph algorithms are
iterative DataFrame jobs (one join and one aggregate per round) whose
state is checkpointed every round, so lineage stays short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.tags import tag_set
from tagpulse.operators.compaction import latest_tags
from tagpulse.operators.components import connected_components
from tagpulse.sources.tables import read_master
from tagpulse.sources.workspace import materialize


def tag_pairs(posts: DataFrame) -> DataFrame:
    """One row per unordered pair of different tags within a post (tag_a < tag_b by code point)."""
    tags = F.col("tags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.size(tags)), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    with_tags = posts.select(tag_set(F.col("hashtag")).alias("tags")).filter(F.size("tags") > 1)
    return with_tags.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")


def cooccurrence(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    counts = tag_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    return counts.filter(F.col("posts") >= min_posts)


def tag_cooccurrence(spark: SparkSession, folder: str, min_posts: int = 2) -> DataFrame:
    """Posts carrying each pair of distinct tags together, for pairs in at least ``min_posts`` posts."""
    return cooccurrence(latest_tags(read_master(spark, folder)), min_posts)


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "posts").unionByName(
        edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "posts")
    )


def tag_clusters(spark: SparkSession, folder: str, min_posts: int = 2) -> DataFrame:
    """Connected components of the co-occurrence graph: each tag's cluster (smallest tag) and size."""
    labels = connected_components(tag_cooccurrence(spark, folder, min_posts))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("hashtag"), F.col("component").alias("cluster"), "size")


def core_numbers(edges: DataFrame, k: int) -> DataFrame:
    """``node, core`` for the nodes of the k-core of ``edges`` (two columns, each edge once).

    A node's core number is the greatest j for which at least j neighbours have
    core numbers of j or more.  Starting from degrees, each round lowers a node to what
    its neighbours allow, and drops it below ``k``, until nothing changes.
    """
    a, b = edges.columns[:2]
    arcs = materialize(edges.select(F.col(a).alias("node"), F.col(b).alias("other")).unionByName(edges.select(F.col(b).alias("node"), F.col(a).alias("other"))))
    cores = arcs.groupBy("node").agg(F.count("*").cast("int").alias("core"))
    downwards = Window.partitionBy("node").orderBy(F.desc("level"))
    while True:
        kept = materialize(cores.filter(F.col("core") >= k))
        near = kept.select(F.col("node").alias("other"), F.col("core").alias("other_core"))
        levels = arcs.join(kept, "node").join(near, "other").groupBy("node", "core", F.least("core", "other_core").alias("level")).agg(F.count("*").alias("n"))
        reached = levels.withColumn("reach", F.least("level", F.sum("n").over(downwards)))
        cores = materialize(reached.groupBy("node", F.col("core").alias("was")).agg(F.max("reach").cast("int").alias("core")))
        if cores.count() == kept.count() and cores.filter("core < was").isEmpty():
            return cores.select("node", "core")
        cores = cores.select("node", "core")


def dense_tag_groups(spark: SparkSession, folder: str, min_posts: int = 2, k: int = 3) -> DataFrame:
    """Tags in the k-core of the co-occurrence graph, with core number and the connected group each belongs to."""
    edges = materialize(tag_cooccurrence(spark, folder, min_posts).select("tag_a", "tag_b"))
    cores = core_numbers(edges, k)
    ends = [cores.select(F.col("node").alias(end)) for end in edges.columns]
    groups = connected_components(edges.join(ends[0], "tag_a", "left_semi").join(ends[1], "tag_b", "left_semi").select("tag_a", "tag_b"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return cores.join(groups, "node").join(sizes, "component").select(
        F.col("node").alias("hashtag"), "core", F.col("component").alias("dense_group"), "size"
    )


def _pagerank_round(moves: DataFrame, scores: DataFrame, damping: float, n: int) -> DataFrame:
    """One power-iteration round; reads the previous scores once, so lineage grows linearly."""
    joined = moves.join(scores, moves.src == scores.node)
    sent = F.struct(F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("c"), F.lit(None).cast("double").alias("prev"))
    kept = F.struct(F.col("src").alias("node"), F.lit(0.0).alias("c"), F.col("score").alias("prev"))
    rows = joined.select(F.explode(F.array(sent, kept)).alias("r")).select("r.*")
    return rows.groupBy("node").agg(
        (F.lit((1 - damping) / n) + F.lit(damping) * F.sum("c")).alias("score"), F.max("prev").alias("previous")
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, block: int = 10) -> DataFrame:
    """Stationary PageRank of an undirected weighted graph, by power iteration.

    Rounds run in blocks of ``block`` joins; after each block the scores are
    checkpointed and iteration stops once no score moved by more than
    ``tol`` relative to its value during the block's last round.
    """
    arcs = _both_directions(edges)
    weight = arcs.groupBy("src").agg(F.sum("posts").alias("w_out"))
    moves = materialize(arcs.join(weight, "src").select("src", "dst", (F.col("posts") / F.col("w_out")).alias("p")))
    nodes = weight.select(F.col("src").alias("node"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("hashtag"), F.lit(0.0).alias("score"))
    scores = nodes.withColumn("score", F.lit(1.0 / n)).withColumn("previous", F.lit(0.0))
    while True:
        for _ in range(block):
            scores = _pagerank_round(moves, scores, damping, n)
        scores = materialize(scores)
        change = scores.select(F.max(F.abs(F.col("score") - F.col("previous")) / F.col("score"))).first()[0]
        if change is None or change < tol:
            break
    return scores.select(F.col("node").alias("hashtag"), "score")


def tag_pagerank(spark: SparkSession, folder: str, min_posts: int = 2, damping: float = 0.85) -> DataFrame:
    """Tags ranked by PageRank centrality in the weighted co-occurrence graph."""
    return pagerank(tag_cooccurrence(spark, folder, min_posts), damping)
