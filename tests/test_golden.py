"""Golden posts: tag rules, the two views, their merge and the next refresh."""

from pyspark.sql import functions as F

from tagpulse.functions.posts import encode_post
from tagpulse.functions.tags import explode_tags
from tagpulse.operators.counting import merge_views
from tagpulse.schemas import MASTER, TOPIC

AS_OF = 1706572800000
H3 = 3 * 3600 * 1000

# (seq, tweet_id, hashtag, created_date): made-up posts around one tick.
GOLDEN = [
    (1, 1, "Spark, AI", 1706572799000),
    (2, 2, "spark, SPARK", 1706572798000),
    (3, 3, "null", 1706572797000),
    (4, 4, "NULL", 1706572796000),
    (5, 5, "null, ai", 1706572795000),
    (6, 6, None, 1706572794000),
    (7, 7, "", 1706572793000),
    (8, 8, "a,b", 1706572792000),
    (9, 9, "ml, ", 1706572791000),
    (10, 10, "old", 1706562000000),
    (11, 11, "edge", 1706562000001),
    (12, 12, "draft", 1706572800000),
    (13, 12, "Final", 1706572800000),
    (14, 13, "AI, new", 1706572800001),
    (15, 14, "ai", 1706572800002),
    (16, 14, "ai", 1706572800002),
]


def _master(spark, rows):
    data = [(t, None, None, None, None, h, c, s, None) for s, t, h, c in rows]
    return spark.createDataFrame(data, MASTER).withColumn(
        "created_day", F.date_from_unix_date(F.floor(F.col("created_date") / 86400000).cast("int"))
    )


def _topic(spark, rows):
    posts = spark.createDataFrame([(t, None, None, None, None, h, c, s) for s, t, h, c in rows],
                                  "tweet_id bigint, user_id bigint, user_name string, user_loc string, content string, hashtag string, created_date bigint, seq bigint")
    recs = posts.select(
        F.lit(None).cast("binary").alias("key"), encode_post().cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.timestamp_micros(F.col("seq") + AS_OF * 1000).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    return recs.select(*TOPIC.fieldNames())


def _pairs(df, key="hashtag"):
    return [[r[key], r["count"]] for r in df.orderBy(F.col("count").desc(), F.col(key)).collect()]


def test_unicode_lowercase_and_split(spark):
    df = spark.createDataFrame([("ΚΟΣΜΟΣ, İstasyon, Straße, a,b,  x, , y",)], "hashtag string")
    tags = sorted(r.tag for r in explode_tags(df).collect())
    assert tags == sorted(["κοσμος", "i̇stasyon", "straße", "a,b", " x", "y"])


def test_counts_are_64_bit(spark):
    batch = spark.createDataFrame([("x", 2147483647)], "hashtag string, count bigint")
    speed = spark.createDataFrame([("x", 1)], "hashtag string, count bigint")
    assert merge_views(batch, speed).collect()[0]["count"] == 2147483648
