"""Collector filters, flattening, encoding and decoding of topic messages."""

import random
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.phrases import load_phrases, matched_phrase_ids, text_words
from tagpulse.functions.posts import decode_payload, decode_topic
from tagpulse.schemas import PHRASES, POST_FIELDS, STATUS, TOPIC


def _ts(s):
    return datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(timezone.utc)


# Made-up statuses covering the collector's filters.
STATUSES = [
    (1, _ts("2024-01-30T00:00:00Z"), "en", "Big Data rocks", (7, "u7", "Oslo"), [("Spark",), ("AI",)], None),
    (2, _ts("2024-01-30T00:00:01Z"), "en", "RT deep learning is", (8, "u8", None), [], ("deep learning is fun #dl",)),
    (3, _ts("2024-01-30T00:00:02Z"), "en", "LEARNING, by machine", (7, "u7", "Oslo"), [("ml",)], None),
    (4, _ts("2024-01-30T00:00:03Z"), "en", "a bigger database", None, None, None),
    (5, _ts("2024-01-30T00:00:04Z"), "EN", "big data", None, None, None),
    (6, _ts("2024-01-30T00:00:05Z"), None, "big data", None, None, None),
    (7, _ts("2024-01-30T00:00:06Z"), "en", "data-mining", None, [(None,), ("x",)], None),
]
DEFAULT = [(1, "Big Data"), (2, "Data mining"), (3, "Machine Learning"), (4, "Deep Learning"), (5, "   ")]


def test_phrases_are_split_like_texts_and_may_be_many(spark):
    rows = [(1, "  deep   LEARNING "), (2, "   "), *((i, f"word{i} other") for i in range(3, 404))]
    phrases = load_phrases(spark.createDataFrame(rows, "phrase_id long, phrase string"))
    assert phrases[0] == (1, ["deep", "learning"]) and phrases[1] == (2, []) and len(phrases) == 403
    texts = spark.createDataFrame([("Learning, deep word403 OTHER",), ("other",), ("deep\u00b2 learning",), (None,)], "text string")
    found = texts.select(matched_phrase_ids(text_words(F.col("text")), phrases).alias("ids")).collect()
    assert [r.ids for r in found] == [[1, 403], [], [1], []]


# Made-up payloads that are more or less than one JSON object.
@pytest.mark.parametrize("payload", [
    '{"tweet_id":1}{"tweet_id":2}', '{"tweet_id":4} x}', "{'tweet_id':5}", '{"tweet_id":1}],[{"tweet_id":2}', '{"tweet_id":1},{"tweet_id":2}',
    '[{"tweet_id":1}]', "1", "",
])
def test_payloads_that_are_not_one_object_decode_to_nulls(spark, payload):
    row = spark.createDataFrame([(payload,)], "value string").select(decode_payload(F.col("value")).alias("p")).first()
    assert row.p is None or set(row.p) == {None}


# Made-up payloads: broken, mistyped and odd messages.
BAD = [
    ("{oops", [None] * 7),
    ("", [None] * 7),
    (None, [None] * 7),
    ('{"tweet_id":"x","hashtag":"A"}', [None, None, None, None, None, "A", None]),
    ('{"tweet_id":1,"extra":2}', [1] + [None] * 6),
    ('{"tweet_id":2,"hashtag":["a","b"]}', [2, None, None, None, None, '["a","b"]', None]),
    ('{"tweet_id":1.5,"created_date":"7"}', [None] * 7),
    ('{"tweet_id":99999999999999999999}', [None] * 7),
    ('[{"tweet_id":3}]', [None] * 7),
    ('{"tweet_id":4} trailing', [None] * 7),
    (' {"tweet_id":5,"hashtag":"\\u00e9"} ', [5, None, None, None, None, "é", None]),
]


def test_decode_bad_messages(spark):
    df = spark.createDataFrame([(v,) for v, _ in BAD], "value string")
    got = df.select(decode_payload(F.col("value")).alias("p")).select(*[f"p.{c}" for c in POST_FIELDS]).collect()
    assert [list(r) for r in got] == [want for _, want in BAD]


def test_a_thousand_phrases_match_like_a_plain_search(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    phrases = [(i, rng.sample(vocabulary, rng.randrange(4))) for i in range(1000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(15))) for _ in range(50)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", F.sort_array(matched_phrase_ids(text_words(F.col("text")), phrases)).alias("ids")
    )
    for text, ids in rows.collect():
        assert ids == [i for i, words in phrases if words and set(words) <= set(text.split())]


def test_a_filter_on_decoded_posts_does_not_parse_again(spark):
    topic = spark.createDataFrame([(None, b'{"tweet_id": 1}', "t", 0, 0, None, 0), (None, b"", "t", 0, 1, None, 0)], TOPIC)
    found = decode_topic(topic).filter("tweet_id IS NOT NULL")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and not any("from_json" in line for line in plan.splitlines() if "Filter" in line)
    assert [r.tweet_id for r in found.collect()] == [1] and decode_topic(topic).count() == 2
