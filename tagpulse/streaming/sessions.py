"""Author posting sessions, followed live with bounded memory.

Each micro-batch joins its posts with those of the sessions still open, cuts them into
sessions again, and closes every session that no record on time can extend any more.
Closed sessions go to a sink and their posts are forgotten; late records go to a
table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.posts import decode_topic
from tagpulse.functions.timecols import MS_PER_HOUR, floor_to
from tagpulse.sources.parts import Parts
from tagpulse.streaming.runner import start

EVENT = T.StructType([T.StructField(c, T.LongType()) for c in ("user_id", "created_date", "tweet_id")])
SESSION = T.StructType([T.StructField(c, T.LongType()) for c in ("user_id", "session_start", "session_end", "posts")])
LATE = T.StructType([*EVENT.fields, T.StructField("published", T.LongType())])


def _runs(events: DataFrame, by: list[str], begin: str, end: str, pause_ms: int) -> DataFrame:
    """``events`` with ``run``: the begin of the first one that at most ``pause_ms`` separate it from, within ``by``."""
    order = Window.partitionBy(*by).orderBy(begin, end)
    new = F.when(F.coalesce(F.col(begin) - F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)) > pause_ms, F.lit(True)), F.col(begin))
    return events.withColumn("run", F.last(new, ignorenulls=True).over(order))


def with_sessions(events: DataFrame, pause_ms: int) -> DataFrame:
    """``events`` (user_id, created_date, tweet_id) with ``session_start, session_end``.

    An author's posts are first joined within stretches of six hours, so that a
    very busy one is spread over many tasks, and the few pieces then with each other.
    """
    stretch = floor_to(F.col("created_date"), 6 * MS_PER_HOUR)
    pieces = _runs(events.withColumn("stretch", stretch), ["user_id", "stretch"], "created_date", "created_date", pause_ms).withColumnRenamed("run", "piece")
    spans = pieces.groupBy("user_id", "piece").agg(F.max("created_date").alias("piece_end"))
    joined = _runs(spans, ["user_id"], "piece", "piece_end", pause_ms)
    whole = joined.withColumn("session_end", F.max("piece_end").over(Window.partitionBy("user_id", "run"))).select(
        "user_id", "piece", F.col("run").alias("session_start"), "session_end"
    )
    return pieces.join(whole, ["user_id", "piece"]).select(*events.columns, "session_start", "session_end")


def summed_sessions(events: DataFrame) -> DataFrame:
    posts = events.select("user_id", "session_start", "session_end", "tweet_id").distinct()
    return posts.groupBy("user_id", "session_start", "session_end").agg(F.count("*").alias("posts"))


class SessionLog:
    """Closed sessions, posts of open ones and late records of one streaming query."""

    def __init__(self, spark: SparkSession, path: str, pause_ms: int, horizon_ms: int, join_after: int = 20):
        self.spark, self.pause_ms, self.horizon_ms, self.join_after = spark, pause_ms, horizon_ms, join_after
        self.parts = Parts(spark, path)

    def _read(self, kind: str, schema: T.StructType) -> DataFrame:
        return self.parts.read([path for name, path in self.parts.current()[1].items() if name.startswith(kind)], schema)

    def late_records(self) -> DataFrame:
        """Records published more than the horizon after their post was created."""
        return self._read("late", LATE)

    def open_posts(self) -> DataFrame:
        """The posts remembered because their sessions may go on."""
        return self._read("open", EVENT)

    def sessions(self) -> DataFrame:
        """All sessions up to now, open ones included."""
        return self._read("closed", SESSION).unionByName(summed_sessions(with_sessions(self.open_posts(), self.pause_ms)))

    def write(self, records: DataFrame, batch_id: int) -> None:
        version, parts = self.parts.current()
        if batch_id <= version:
            return
        records = records.persist()
        folder = self.parts.new_folder()
        late = F.col("published") - F.col("created_date") > self.horizon_ms
        records.filter(late).write.parquet(f"{folder}/late")
        newest = max(int(parts.get("published", 0)), records.agg(F.coalesce(F.max("published"), F.lit(0))).first()[0])
        events = with_sessions(records.filter(~late).select(*EVENT.names).unionByName(self.open_posts()).distinct(), self.pause_ms).persist()
        # Records come in order of publishing, so one on time was created a horizon before the newest at most.
        over = F.col("session_end") + self.pause_ms < newest - self.horizon_ms
        summed_sessions(events.filter(over)).write.parquet(f"{folder}/closed")
        events.filter(~over).select(*EVENT.names).write.parquet(f"{folder}/open")
        events.unpersist()
        records.unpersist()
        for kind, schema in (("late", LATE), ("closed", SESSION)):
            parts = self.parts.added(parts, kind, f"{folder}/{kind}", batch_id, schema, self.join_after)
        self.parts.publish(batch_id, parts | {"open": f"{folder}/open", "published": str(newest)})


def start_sessions(topic: DataFrame, log: SessionLog, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Follow the sessions of the authors in a topic that arrives in order of publishing."""
    posts = decode_topic(topic, keep=()).dropna(subset=["tweet_id", "user_id", "created_date"])
    records = posts.select(*EVENT.names, F.floor(F.col("seq") / 1000).alias("published"))
    return start(records.writeStream.foreachBatch(log.write), checkpoint, trigger)
