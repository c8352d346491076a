"""The collector: which landed statuses match the tracked phrases, and what they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.config import LANGUAGE
from tagpulse.functions.phrases import load_phrases, matched_phrase_ids, text_words
from tagpulse.functions.posts import joined_entity_tags
from tagpulse.functions.tags import tag_set
from tagpulse.functions.timecols import utc_hour
from tagpulse.operators.counting import count_tags, top_k_per_group
from tagpulse.sources.tables import read_phrases, read_statuses


def statuses_with_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Landed statuses with ``phrase_ids``: the tracked phrases their own text matches."""
    phrases = load_phrases(read_phrases(spark, folder))
    statuses = read_statuses(spark, folder)
    return statuses.withColumn("phrase_ids", matched_phrase_ids(text_words(F.col("text")), phrases))


def kept(statuses: DataFrame) -> DataFrame:
    """Statuses the collector keeps: language exactly as configured and at least one phrase."""
    return statuses.filter((F.col("lang") == F.lit(LANGUAGE)) & (F.size("phrase_ids") > 0))


def phrase_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of status id and matched phrase id, for statuses of every language."""
    s = statuses_with_matches(spark, folder)
    pairs = s.select("id", F.explode("phrase_ids").alias("phrase_id"), "lang")
    return pairs.dropDuplicates(["id", "phrase_id"])


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses per UTC hour and language as sent, and how many match a tracked phrase."""
    s = statuses_with_matches(spark, folder).withColumn("hour", utc_hour(F.col("created_at")))
    per_id = s.groupBy("hour", "lang", "id").agg(F.max((F.size("phrase_ids") > 0).cast("int")).alias("tracked"))
    return per_id.groupBy("hour", "lang").agg(
        F.count(F.lit(1)).alias("statuses"), F.sum("tracked").cast("bigint").alias("tracked")
    )


def retweet_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, collected posts and how many are retweets carrying an original's text."""
    s = kept(statuses_with_matches(spark, folder)).withColumn("hour", utc_hour(F.col("created_at")))
    per_id = s.groupBy("hour", "id").agg(F.max(F.col("retweeted_status").isNotNull().cast("int")).alias("rt"))
    agg = per_id.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"), F.sum("rt").cast("bigint").alias("retweets"))
    return agg.withColumn("share", F.col("retweets") / F.col("posts"))


def phrase_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Collected posts per tracked phrase and UTC hour."""
    s = kept(statuses_with_matches(spark, folder)).withColumn("hour", utc_hour(F.col("created_at")))
    pairs = s.select("hour", "id", F.explode("phrase_ids").alias("phrase_id")).dropDuplicates(["hour", "phrase_id", "id"])
    return pairs.groupBy("hour", "phrase_id").agg(F.count(F.lit(1)).alias("posts"))


def top_tags_per_phrase(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k tags most used together with each tracked phrase among collected posts."""
    s = kept(statuses_with_matches(spark, folder)).dropDuplicates(["id"])
    tagged = s.select(F.explode("phrase_ids").alias("phrase_id"), joined_entity_tags(F.col("hashtag_entities")).alias("hashtag"))
    top = top_k_per_group(count_tags(tagged, by=("phrase_id",)), ["phrase_id"], k)
    return top.select("phrase_id", F.col("rank").cast("int"), "hashtag", "count")


def tracking_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: the English statuses that the tracked phrases collect and those they miss, for tags with any missed."""
    own = statuses_with_matches(spark, folder).filter(F.col("lang") == F.lit(LANGUAGE))
    each = own.select("id", (F.size("phrase_ids") > 0).alias("kept"), joined_entity_tags(F.col("hashtag_entities")).alias("hashtag")).dropDuplicates(["id"])
    tags = each.select("kept", F.explode(tag_set(F.col("hashtag"))).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count_if("kept").alias("collected"), F.count_if(~F.col("kept")).alias("missed"))
    return counts.filter("missed > 0").withColumn("on_topic", F.col("collected") / (F.col("collected") + F.col("missed")))
