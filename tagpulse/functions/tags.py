"""Tag occurrences of a post's tag string.

A post stores its tags joined by ", ".  Its tag occurrences are: none when
the string is SQL NULL or exactly "null"; otherwise the whole string is
lower-cased (full Unicode mapping) and split on the exact two characters
", ", and empty tokens are dropped.  No trimming is done, so " ai" and "a,b"
are tags of their own, and a tag repeated in a post counts each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.config import NO_TAG_SENTINEL, TAG_DELIMITER


def has_tags(hashtag: Column) -> Column:
    """False for a missing tag string or the no-tag sentinel (tested before lower-casing)."""
    return hashtag.isNotNull() & (hashtag != F.lit(NO_TAG_SENTINEL))


def tag_tokens(hashtag: Column, lower: bool = True) -> Column:
    """Array of a post's tags in order, repeats kept, empty tokens removed.

    Gives an empty array when the post has no tags.  With ``lower=False`` the
    tokens keep their case (used to audit spellings).
    """
    text = F.lower(hashtag) if lower else hashtag
    tokens = F.array_remove(F.split(text, TAG_DELIMITER, -1), "")
    return F.when(has_tags(hashtag), tokens).otherwise(F.array().cast("array<string>"))


def tag_set(hashtag: Column) -> Column:
    """Distinct lower-cased tags of a post, sorted by code point."""
    return F.array_sort(F.array_distinct(tag_tokens(hashtag)))


def explode_tags(df: DataFrame, hashtag: str = "hashtag", out: str = "tag", keep=()) -> DataFrame:
    """One row per tag occurrence: the columns in ``keep`` plus the tag as ``out``.

    Filters before exploding so the sentinel and NULL never reach the generator;
    stays inside whole-stage codegen (split, lower and explode are built-ins).
    """
    h = F.col(hashtag)
    return (
        df.filter(has_tags(h))
        .select(*keep, F.explode(F.split(F.lower(h), TAG_DELIMITER, -1)).alias(out))
        .filter(F.col(out) != "")
    )
