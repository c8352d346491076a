"""Fixed schemas of the pipeline's tables, streams and views."""

from __future__ import annotations

from pyspark.sql import types as T

POST_FIELDS = ("tweet_id", "user_id", "user_name", "user_loc", "content", "hashtag", "created_date")

POST = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_loc", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("created_date", T.LongType()),
    ]
)

# The master archive: a post, its write order (publish time in epoch microseconds)
# and the UTC day of creation, which partitions the table.
MASTER = T.StructType(
    list(POST.fields)
    + [T.StructField("seq", T.LongType()), T.StructField("created_day", T.DateType())]
)
MASTER_FIELDS = tuple(f.name for f in MASTER.fields)

# Records of the post topic as a stream source returns them.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "hashtag_entities", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))
        ),
        T.StructField("retweeted_status", T.StructType([T.StructField("text", T.StringType())])),
    ]
)

PHRASES = T.StructType(
    [T.StructField("phrase_id", T.LongType()), T.StructField("phrase", T.StringType())]
)

# Batch and speed views: one count per lower-cased tag.
VIEW = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType())])

# The served ranking, with its position.
RANKING = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

# Exported ranking records.
EXPORT = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
