"""Tag trends over the master archive: totals, time series, windows and movers.

Every job reduces the master to the latest write of each post first.  Jobs
over one horizon read only that horizon's rows whole (see
``latest_writes_between``); whole-history jobs compact the full master.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.config import DEFAULT_HORIZON, DEFAULT_INTERVAL, DEFAULT_TICK_MS, to_millis
from tagpulse.functions.tags import explode_tags
from tagpulse.functions.timecols import utc_day, utc_hour_of_millis
from tagpulse.operators.compaction import latest_fields, latest_tags, latest_writes_between
from tagpulse.operators.counting import count_tags, top_k_per_group, top_k_tags
from tagpulse.sources.tables import read_master
from tagpulse.sources.workspace import materialize
from tagpulse.streaming.windows import slot_end, spread_slots


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Tags and creation time of every post's latest write."""
    return latest_fields(read_master(spark, folder), "created_date")


def tag_counts_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Tag occurrences over the whole history, one latest write per post."""
    return count_tags(latest_tags(read_master(spark, folder)))


def hourly_counts(posts: DataFrame) -> DataFrame:
    hourly = posts.withColumn("hour", utc_hour_of_millis(F.col("created_date")))
    return count_tags(hourly, by=("hour",)).select("hour", "hashtag", "count")


def hourly_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag occurrences per UTC hour of creation: the series behind trend charts."""
    return hourly_counts(latest_posts(spark, folder))


def daily_top_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most used tags of each UTC day of creation."""
    daily = latest_posts(spark, folder).withColumn("day", utc_day(F.col("created_date")))
    top = top_k_per_group(count_tags(daily, by=("day",)), ["day"], k)
    return top.select("day", F.col("rank").cast("int"), "hashtag", "count")


def slot_counts(posts: DataFrame, interval_ms: int) -> DataFrame:
    """Occurrences per tag and interval slot (the slot ending at the first tick not before the post)."""
    slotted = posts.filter(F.col("created_date").isNotNull()).withColumn(
        "slot_end", slot_end(F.col("created_date"), interval_ms)
    )
    return count_tags(slotted, by=("slot_end",))


def trailing_counts(posts: DataFrame, horizon_ms: int, interval_ms: int) -> DataFrame:
    """Tag counts of every window (T - horizon, T] for ticks T on the interval grid."""
    windows = spread_slots(slot_counts(posts, interval_ms), horizon_ms, interval_ms)
    return windows.select(F.timestamp_millis("window_end_ms").alias("window_end"), "hashtag", "count")


def trailing_tag_counts(spark: SparkSession, folder: str, horizon=DEFAULT_HORIZON, interval=DEFAULT_INTERVAL) -> DataFrame:
    """The batch view at every tick: 3-hour windows sliding by 30 minutes over the whole master."""
    return trailing_counts(latest_posts(spark, folder), to_millis(horizon), to_millis(interval))


def tag_rank_history(spark: SparkSession, folder: str, k: int = 20, horizon=DEFAULT_HORIZON, interval=DEFAULT_INTERVAL) -> DataFrame:
    """Top k tags and their ranks in the batch view at every tick."""
    trailing = trailing_tag_counts(spark, folder, horizon, interval)
    top = top_k_per_group(trailing, ["window_end"], k)
    return top.select("window_end", F.col("rank").cast("int"), "hashtag", "count")


def trend_episodes(spark: SparkSession, folder: str, k: int = 20, horizon=DEFAULT_HORIZON, interval=DEFAULT_INTERVAL) -> DataFrame:
    """When each tag trended: its unbroken runs of ticks in the top k, with best rank and greatest count.

    Within a run, a tick's number minus its position among the tag's ticks
    stays the same, which names the run.
    """
    ranked = tag_rank_history(spark, folder, k, horizon, interval)
    position = F.row_number().over(Window.partitionBy("hashtag").orderBy("window_end"))
    run = F.unix_millis("window_end") - position * F.lit(to_millis(interval))
    runs = ranked.withColumn("run", run).groupBy("hashtag", "run").agg(
        F.min("window_end").alias("start_tick"), F.max("window_end").alias("end_tick"), F.count("*").alias("ticks"),
        F.min("rank").alias("best_rank"), F.max("count").alias("peak_count"),
    )
    return runs.drop("run")


def rising_tags(spark: SparkSession, folder: str, as_of: int = DEFAULT_TICK_MS, horizon=DEFAULT_HORIZON) -> DataFrame:
    """Each tag's count in the horizon before ``as_of`` against the horizon before that."""
    h = to_millis(horizon)
    posts = latest_writes_between(read_master(spark, folder), as_of - 2 * h, as_of)
    tags = explode_tags(posts, keep=("created_date",), out="hashtag")
    current = F.col("created_date") > F.lit(as_of - h)
    counts = tags.groupBy("hashtag").agg(
        F.count(F.when(current, 1)).alias("current"), F.count(F.when(~current, 1)).alias("previous")
    )
    return counts.withColumn("delta", F.col("current") - F.col("previous"))


def emerging_tags(spark: SparkSession, folder: str, as_of: int = DEFAULT_TICK_MS, horizon=DEFAULT_HORIZON) -> DataFrame:
    """Tags first used within the horizon before ``as_of``, with their count in it."""
    lo = as_of - to_millis(horizon)
    posts = latest_posts(spark, folder).filter(F.col("created_date") <= F.lit(as_of))
    tags = explode_tags(posts, keep=("created_date",), out="hashtag")
    firsts = tags.groupBy("hashtag").agg(
        F.min("created_date").alias("first_seen"),
        F.count(F.when(F.col("created_date") > F.lit(lo), 1)).alias("count"),
    )
    return firsts.filter(F.col("first_seen") > F.lit(lo))


def tag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When and in which post each tag first appeared, and how much it was used overall."""
    tags = explode_tags(latest_posts(spark, folder), keep=("tweet_id", "created_date"), out="hashtag")
    per_post = tags.groupBy("hashtag", "tweet_id", "created_date").agg(F.count(F.lit(1)).alias("n"))
    agg = per_post.groupBy("hashtag").agg(
        F.min(F.struct("created_date", "tweet_id")).alias("first"),
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
    )
    return agg.select(
        "hashtag",
        F.col("first.created_date").alias("first_seen"),
        F.col("first.tweet_id").alias("first_tweet_id"),
        "occurrences",
        "posts",
    )


def _ranked_top(view: DataFrame, k: int, rank: str) -> DataFrame:
    return top_k_tags(view, k).select("hashtag", F.col("rank").cast("int").alias(rank))


def ranking_diff(
    spark: SparkSession,
    folder: str,
    as_of: int = DEFAULT_TICK_MS,
    interval=DEFAULT_INTERVAL,
    k: int = 20,
    horizon=DEFAULT_HORIZON,
) -> DataFrame:
    """Top-k movement of the batch view between the previous tick and ``as_of``."""
    h, step = to_millis(horizon), to_millis(interval)
    before_tick = as_of - step
    posts = latest_writes_between(read_master(spark, folder), before_tick - h, as_of)
    c = F.col("created_date")
    before = count_tags(posts.filter((c > before_tick - h) & (c <= before_tick)))
    after = count_tags(posts.filter(c > as_of - h))
    tops = _ranked_top(before, k, "rank_before").join(_ranked_top(after, k, "rank_after"), "hashtag", "full")
    out = tops.join(before.withColumnRenamed("count", "count_before"), "hashtag", "left").join(
        after.withColumnRenamed("count", "count_after"), "hashtag", "left"
    )
    return out.select(
        "hashtag",
        "rank_before",
        "rank_after",
        F.coalesce("count_before", F.lit(0)).cast("bigint").alias("count_before"),
        F.coalesce("count_after", F.lit(0)).cast("bigint").alias("count_after"),
    )


def tag_burst_alerts(
    spark: SparkSession, folder: str, min_count: int = 10, factor: float = 3, interval=DEFAULT_INTERVAL
) -> DataFrame:
    """Tags whose use in a slot is at least ``min_count`` and ``factor`` times the slot before."""
    step = to_millis(interval)
    slots = slot_counts(latest_posts(spark, folder), step)
    prev = slots.select(
        "hashtag", (F.col("slot_end") + F.lit(step)).alias("slot_end"), F.col("count").alias("previous")
    )
    joined = slots.join(prev, ["hashtag", "slot_end"], "left").withColumn(
        "previous", F.coalesce("previous", F.lit(0)).cast("bigint")
    )
    alerts = joined.filter(
        (F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("previous"))
    )
    return alerts.select(
        F.timestamp_millis("slot_end").alias("window_end"), "hashtag", F.col("count").alias("current"), "previous"
    )


def tag_share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's share of all tag occurrences in its UTC hour."""
    hourly = hourly_counts(latest_posts(spark, folder))
    totals = hourly.groupBy("hour").agg(F.sum("count").alias("total"))
    return hourly.join(totals, "hour").withColumn("share", F.col("count") / F.col("total")).select(*hourly.columns, "share")


def forecast_tag_counts(
    spark: SparkSession,
    folder: str,
    as_of: int = DEFAULT_TICK_MS,
    history: int = 12,
    min_recent: int = 5,
    interval=DEFAULT_INTERVAL,
) -> DataFrame:
    """Forecast each popular tag's count in the slot after ``as_of`` from its last slots.

    Fits a least-squares line to the tag's counts in the ``history`` slots
    ending at ``as_of`` (slots without posts count as zero) and extends it
    one slot, floored at zero.  Popular tags have at least ``min_recent``
    occurrences in those slots.  The sums the fit needs are aggregates, so
    no dense tag-by-slot grid is built.
    """
    step = to_millis(interval)
    lo = as_of - history * step
    posts = latest_writes_between(read_master(spark, folder), lo, as_of)
    slots = slot_counts(posts, step).withColumn("x", ((F.col("slot_end") - F.lit(lo)) / F.lit(step)).cast("double"))
    n = float(history)
    sx = n * (n + 1) / 2
    sxx = n * (n + 1) * (2 * n + 1) / 6
    stats = slots.groupBy("hashtag").agg(
        F.sum("count").cast("double").alias("sy"),
        F.sum(F.col("x") * F.col("count")).alias("sxy"),
        F.sum(F.when(F.col("slot_end") == F.lit(as_of), F.col("count")).otherwise(0)).cast("bigint").alias("last_count"),
    ).filter(F.col("sy") >= min_recent)
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(n + 1))
    return stats.select(
        "hashtag",
        F.timestamp_millis(F.lit(as_of + step)).alias("slot_end"),
        "last_count",
        (F.col("sy") / F.lit(n)).alias("mean_count"),
        slope.alias("trend_per_slot"),
        forecast.alias("forecast"),
    )


def horizon_backtest(
    spark: SparkSession, folder: str, horizons=tuple(timedelta(hours=h) for h in (1, 3, 6, 12, 24)), interval=DEFAULT_INTERVAL, k: int = 10
) -> DataFrame:
    """How many of the top ``k`` tags used until the next tick each horizon's batch view shows, over all ticks."""
    step = to_millis(interval)
    slots = materialize(slot_counts(latest_posts(spark, folder), step))
    used = materialize(top_k_per_group(slots, ["slot_end"], k).select((F.col("slot_end") - F.lit(step)).alias("window_end_ms"), "hashtag"))
    totals = used.agg(F.count_distinct("window_end_ms").alias("ticks"), F.count("*").alias("used_tags"))
    results = []
    for horizon in map(to_millis, horizons):
        shown = top_k_per_group(spread_slots(slots, horizon, step), ["window_end_ms"], k)
        hits = used.join(shown, ["window_end_ms", "hashtag"], "left_semi").agg(F.count("*").alias("hits"))
        results.append(totals.crossJoin(hits).select(F.lit(horizon).cast("long").alias("horizon_ms"), "ticks", "used_tags", "hits"))
    return reduce(DataFrame.unionByName, results).withColumn("hit_rate", F.try_divide("hits", "used_tags"))
