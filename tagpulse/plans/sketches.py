"""Cheap estimates at any scale: distinct counts, quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.tags import explode_tags
from tagpulse.functions.timecols import utc_day
from tagpulse.operators.compaction import latest_fields, latest_tags, latest_writes
from tagpulse.operators.counting import count_tags, top_k_tags
from tagpulse.sources.tables import read_master

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketches (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per tag (HyperLogLog++, fixed-size state per tag)."""
    tags = explode_tags(latest_fields(read_master(spark, folder), "user_id"), keep=("user_id",), out="hashtag")
    return tags.groupBy("hashtag").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("authors_estimate"))


def approx_distinct_tags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tags per UTC day of creation."""
    posts = latest_fields(read_master(spark, folder), "created_date").withColumn("day", utc_day(F.col("created_date")))
    tags = explode_tags(posts, keep=("day",), out="hashtag")
    return tags.groupBy("day").agg(F.approx_count_distinct("hashtag", DISTINCT_RSD).cast("bigint").alias("tags_estimate"))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation day: rows, and approximate median, p90 and p99 of the archive delay (ms)."""
    master = read_master(spark, folder).filter(F.col("created_day").isNotNull())
    lag = (F.col("seq") / F.lit(1000) - F.col("created_date")).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = master.groupBy("created_day").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("created_day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_tags(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most used tags over the whole history with their counts.

    Counts come from a partial (map-side) aggregate whose per-task state is
    one row per distinct tag and spills when needed, and the top k from a
    bounded per-task top-k; the estimates are therefore exact.
    """
    top = top_k_tags(count_tags(latest_tags(read_master(spark, folder))), k)
    return top.select("hashtag", F.col("count").alias("count_estimate"))


def sample_fraction_filter(key: str, fraction: float, seed: int):
    """Keep a row when a seeded 64-bit hash of ``key`` falls below ``fraction``: a Bernoulli draw per key."""
    unit = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return unit < F.lit(fraction)


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of posts (latest writes), each kept with probability ``fraction``.

    The draw depends only on the seed and the tweet_id, so every write of a
    post is kept or dropped together and the master is sampled before it is
    compacted: only the sample is shuffled.
    """
    master = read_master(spark, folder).filter(sample_fraction_filter("tweet_id", fraction, seed))
    return latest_writes(master)
