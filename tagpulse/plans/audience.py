"""Who posts and where: authors, locations, shared texts and tag spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.config import DEFAULT_HORIZON, DEFAULT_TICK_MS, to_millis
from tagpulse.functions.tags import explode_tags, has_tags, tag_tokens
from tagpulse.operators.compaction import latest_fields, latest_tags, latest_writes, latest_writes_between
from tagpulse.operators.counting import count_tags, top_k_per_group
from tagpulse.sources.tables import read_master


def _window_posts(spark, folder, as_of, horizon) -> DataFrame:
    return latest_writes_between(read_master(spark, folder), as_of - to_millis(horizon), as_of)


def tag_reach(spark: SparkSession, folder: str, as_of: int = DEFAULT_TICK_MS, horizon=DEFAULT_HORIZON) -> DataFrame:
    """Per tag in the horizon: occurrences, distinct posts and distinct authors.

    Distinct counts are taken level by level (post, then author, then tag),
    each with a map-side partial aggregate, so a hot tag or a bot author is
    combined inside every task before its shuffle.
    """
    tags = explode_tags(_window_posts(spark, folder, as_of, horizon), keep=("tweet_id", "user_id"), out="hashtag")
    per_post = tags.groupBy("hashtag", "user_id", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    per_author = per_post.groupBy("hashtag", "user_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("p"))
    return per_author.groupBy("hashtag").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.sum("p").cast("bigint").alias("posts"),
        F.count(F.lit(1)).alias("authors"),
    )


def poster_activity(spark: SparkSession, folder: str, as_of: int = DEFAULT_TICK_MS, horizon=DEFAULT_HORIZON) -> DataFrame:
    """Per author in the horizon: posts, tag occurrences and share of all posts."""
    posts = _window_posts(spark, folder, as_of, horizon)
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.size(tag_tokens(F.col("hashtag")))).cast("bigint").alias("tag_occurrences"),
    )
    total = per_user.select(F.sum("posts"))
    return per_user.withColumn("share", F.col("posts") / total.scalar())


def location_top_tags(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most used tags per author location, as typed."""
    posts = latest_fields(read_master(spark, folder), "user_loc").filter(F.col("user_loc").isNotNull())
    top = top_k_per_group(count_tags(posts, by=("user_loc",)), ["user_loc"], k)
    return top.select("user_loc", F.col("rank").cast("int"), "hashtag", "count")


def latest_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's latest name and location, activity span and post count."""
    posts = latest_fields(read_master(spark, folder), "created_date", "user_id", "user_name", "user_loc")
    agg = posts.groupBy("user_id").agg(
        F.max(F.struct("created_date", "tweet_id", "user_name", "user_loc")).alias("last"),
        F.count(F.lit(1)).alias("posts"),
        F.min("created_date").alias("first_seen"),
        F.max("created_date").alias("last_seen"),
    )
    return agg.select(
        "user_id",
        F.col("last.user_name").alias("user_name"),
        F.col("last.user_loc").alias("user_loc"),
        "posts",
        "first_seen",
        "last_seen",
    )


def shared_content(spark: SparkSession, folder: str) -> DataFrame:
    """Texts carried by two or more posts, with their spread over posts, authors and time."""
    posts = latest_writes(read_master(spark, folder))
    per_author = posts.groupBy("content", "user_id").agg(
        F.count(F.lit(1)).alias("p"), F.min("created_date").alias("lo"), F.max("created_date").alias("hi")
    )
    agg = per_author.groupBy("content").agg(
        F.sum("p").cast("bigint").alias("posts"),
        F.count(F.lit(1)).alias("authors"),
        F.min("lo").alias("first_created"),
        F.max("hi").alias("last_created"),
    )
    return agg.filter(F.col("posts") >= 2)


def tag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings per lower-cased tag: how many, the most used one, and total occurrences."""
    posts = latest_tags(read_master(spark, folder)).filter(has_tags(F.col("hashtag")))
    tokens = posts.select(F.explode(tag_tokens(F.col("hashtag"), lower=False)).alias("token"))
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).withColumn("hashtag", F.lower("token"))
    agg = per_token.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("token"))).alias("top"),
        F.sum("n").cast("bigint").alias("occurrences"),
    )
    return agg.select("hashtag", "spellings", F.col("top.token").alias("top_spelling"), "occurrences")
