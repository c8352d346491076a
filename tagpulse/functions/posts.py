"""Turning statuses into posts, posts into topic messages, and messages back into posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.config import TAG_DELIMITER
from tagpulse.functions.timecols import epoch_micros, epoch_millis, utc_day
from tagpulse.schemas import POST, POST_FIELDS


def post_text(text: Column, retweeted_status: Column) -> Column:
    """A retweet carries its original's full text; other statuses their own text."""
    return F.when(retweeted_status.isNotNull(), retweeted_status.getField("text")).otherwise(text)


def joined_entity_tags(entities: Column) -> Column:
    """Entity texts joined by ", " in order, case and repeats kept.

    A null entity text is rendered as "null"; a missing or empty list gives "".
    """
    texts = F.transform(entities, lambda e: F.coalesce(e.getField("text"), F.lit("null")))
    return F.coalesce(F.array_join(texts, TAG_DELIMITER), F.lit(""))


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """Project nested statuses onto the seven post fields."""
    return statuses.select(
        F.col("id").alias("tweet_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("user_loc"),
        post_text(F.col("text"), F.col("retweeted_status")).alias("content"),
        joined_entity_tags(F.col("hashtag_entities")).alias("hashtag"),
        epoch_millis(F.col("created_at")).alias("created_date"),
    )


def encode_post() -> Column:
    """One JSON object with exactly the seven post fields, nulls written as null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in POST_FIELDS]), {"ignoreNullFields": "false"}
    )


def payload_text(value: Column) -> Column:
    """A message payload as UTF-8 text (payloads may arrive as bytes or strings)."""
    return value.cast("string")


def _as_only_item(text: Column) -> Column:
    """The post in a payload that is one JSON object and nothing else, or null.

    Put into a list, a payload with more than one value gives more items, and
    one with anything after the object gives none.  A payload that closes the
    list itself is no value of an object either.
    """
    strict = {"allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(POST), strict)
    closes = text.rlike(r"\}\s*\]")
    value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)["v"]
    whole = (F.size(items) == 1) & text.rlike(r"^\s*\{") & (~closes | value.isNotNull())
    return F.when(whole, items[0])


def is_single_object(text: Column) -> Column:
    """True when the payload is one JSON object and nothing follows it."""
    return _as_only_item(text).isNotNull()


def decode_payload(value: Column) -> Column:
    """Parse a payload with the fixed post schema; a struct of the seven fields.

    Integer fields need a JSON integer within 64 bits, otherwise that field is
    null and the others survive; a text field given another JSON value keeps
    that value's JSON text.  An empty, null, cut-off or non-object payload
    decodes to all-null fields.
    """
    return _as_only_item(payload_text(value))


def decode_topic(topic: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Topic records with their publish order (``seq``) and the decoded post fields.

    ``inline`` keeps later filters on the fields from parsing the payload again.
    """
    return topic.select(
        *keep,
        epoch_micros(F.col("timestamp")).alias("seq"),
        F.inline(F.array(decode_payload(F.col("value")))),
    )


def with_created_day(posts: DataFrame) -> DataFrame:
    """Add the UTC creation day that partitions the master (null without a creation time)."""
    return posts.withColumn("created_day", utc_day(F.col("created_date")))
