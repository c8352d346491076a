"""Counting tag occurrences, merging views and ranking tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.tags import explode_tags
from tagpulse.sources.workspace import materialize


def count_tags(posts: DataFrame, hashtag: str = "hashtag", by=()) -> DataFrame:
    """Occurrences per lower-cased tag (and per ``by`` columns) as a 64-bit ``count``.

    A hash aggregate with a map-side partial count, so a hot tag is combined
    inside each task before the shuffle on the tag.
    """
    tags = explode_tags(posts, hashtag=hashtag, out="hashtag", keep=by)
    return tags.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("count"))


def merge_views(*views: DataFrame) -> DataFrame:
    """Concatenate views (equal rows kept) and sum the counts per tag as 64-bit integers."""
    union = views[0].select("hashtag", "count")
    for v in views[1:]:
        union = union.unionByName(v.select("hashtag", "count"))
    return union.groupBy("hashtag").agg(F.sum(F.col("count").cast("bigint")).cast("bigint").alias("count"))


def tag_order(count: str = "count", tag: str = "hashtag"):
    """Count descending, then tag ascending in code-point order (binary string order)."""
    return [F.col(count).desc(), F.col(tag).asc()]


def global_rank(df: DataFrame, order, rank: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without gathering them into one task.

    The rows are range-partitioned and sorted, checkpointed so the layout is
    fixed, then each row's rank is its partition's offset (a running sum over
    per-partition sizes, one small row per partition) plus its position in
    the partition.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = (F.col("_rid") / F.lit(1 << 33)).cast("bigint")
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    pos = F.col("_rid") - F.col("_part") * F.lit(1 << 33)
    ranked = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank, (F.col("_off") + pos + 1).cast("int")).drop("_rid", "_part", "_off")


def rank_tags(view: DataFrame) -> DataFrame:
    """The served ranking: value, count, rank (1 = most used), in rank order."""
    shaped = view.select(F.col("hashtag").alias("value"), F.col("count").cast("bigint").alias("count"))
    return global_rank(shaped, tag_order(tag="value")).orderBy("rank")


def top_k_tags(view: DataFrame, k: int, tag: str = "hashtag") -> DataFrame:
    """The k first tags in ranking order with their rank (a bounded top-k per task)."""
    top = view.orderBy(*tag_order(tag=tag)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*tag_order(tag=tag)))).orderBy("rank")


def top_k_per_group(counts: DataFrame, group, k: int, tag: str = "hashtag") -> DataFrame:
    """Ranks 1..k of tags within each group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*tag_order(tag=tag))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
