"""Latest write per post: the master table's primary-key semantics.

The master is append-only: a post may be written several times.  The row
that counts is the one with the greatest ``seq`` (publish order); ties are
broken by the greatest hashtag, then content, user_name, user_loc, user_id
and created_date, strings compared by code point and null lowest.  Exact
repeated rows therefore collapse to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.timecols import utc_day
from tagpulse.schemas import MASTER_FIELDS
from tagpulse.sources.workspace import materialize

# Order in which writes of one post are compared; the greatest wins.
WRITE_ORDER = ("seq", "hashtag", "content", "user_name", "user_loc", "user_id", "created_date", "created_day")


def _write_key() -> Column:
    return F.struct(*[F.col(c) for c in WRITE_ORDER])


def latest_writes(master: DataFrame, key: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """One row per tweet_id, or per ``key`` columns, tweet_id included: its latest write (the whole row of that write).

    ``max`` over a struct is a partial + final aggregate: repeated writes
    collapse map-side before the shuffle on tweet_id, and the sort-based
    aggregate spills instead of holding groups in memory.
    """
    best = master.groupBy(*key).agg(F.max(_write_key()).alias("w"))
    return best.select(
        "tweet_id", *[F.col("w").getField(c).alias(c) for c in MASTER_FIELDS if c != "tweet_id"]
    )


def latest_tags(master: DataFrame) -> DataFrame:
    """``tweet_id, hashtag`` of each post's latest write, reading no other column but seq.

    The tags come right after seq in the order of writes, so nothing else is
    needed to settle a tie.
    """
    best = master.groupBy("tweet_id").agg(F.max(F.struct("seq", "hashtag")).alias("w"))
    return best.select("tweet_id", F.col("w.hashtag").alias("hashtag"))


def latest_fields(master: DataFrame, *fields: str, key: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """``key``, ``hashtag`` and ``fields`` of each post's latest write, without reading the other columns.

    With the key ``tweet_id, seq`` (neither null), the winner of each publish
    time is kept, so that a post's history can be followed.

    Writes that tie on seq and hashtag but differ in ``fields`` are rare; only
    the posts that have some are settled by the full order of writes.  Stores
    the narrow result once.
    """
    mark = F.shiftright(F.xxhash64(*(x for f in fields for x in (F.col(f).isNull(), F.col(f)))), 1)
    marked = master.select("tweet_id", "seq", "hashtag", *fields, mark.alias("_mark"))
    best = materialize(marked.groupBy(*key).agg(
        F.max(F.struct("seq", "hashtag", "_mark", *fields)).alias("w"),
        F.max(F.struct("seq", "hashtag", (-F.col("_mark")).alias("_mark"))).alias("other"),
    ))
    columns = [*key, "hashtag", *fields]
    clear = F.col("w._mark") == -F.col("other._mark")
    settled = best.filter(clear).select(*key, "w.hashtag", *(f"w.{f}" for f in fields))
    unclear = best.filter(~clear).select(*key)
    if unclear.isEmpty():
        return settled
    return settled.unionByName(latest_writes(master.join(unclear, list(key), "left_semi"), key).select(*columns))


def latest_writes_between(
    master: DataFrame, lo: int, hi: int, column: str = "created_date", day_column: str | None = None
) -> DataFrame:
    """Latest writes whose ``column`` lies in ``(lo, hi]``.

    Equal to ``latest_writes(master).filter(lo < column <= hi)``.  A write
    older than every write inside the interval can't beat any of them, so only
    rows from the interval's smallest seq on are read.  Where a row inside has
    no seq (as after a backfill), all rows are compared.

    With ``day_column`` (a partition column holding the UTC date of
    ``column``, as the archive writes it) finding that seq also prunes whole
    day partitions.  Runs one small job eagerly.
    """
    c = F.col(column)
    inside = (c > F.lit(lo)) & (c <= F.lit(hi))
    interval = master.filter(inside)
    if day_column is not None:
        interval = interval.filter(F.col(day_column).between(utc_day(F.lit(lo + 1)), utc_day(F.lit(hi))))
    rows, numbered, first = interval.agg(F.count("*"), F.count("seq"), F.min("seq")).first()
    if rows == 0:
        return latest_writes(interval)
    rivals = master.filter(F.col("seq") >= F.lit(first)) if numbered == rows else master
    return latest_writes(rivals).filter(inside)
