"""Learned views of the posts: tag topics and missing languages."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.phrases import WORD_SEPARATOR
from tagpulse.functions.tags import explode_tags
from tagpulse.operators import topics
from tagpulse.operators.compaction import latest_fields
from tagpulse.sources.tables import read_master, read_statuses

WORD_BUCKETS = 1 << 16


def numbered_words(posts: DataFrame) -> DataFrame:
    """``hashtag``, the ``words`` of each post (content plus tags) and the ``buckets`` they are hashed into.

    Every word counts, and the model's size doesn't grow with the vocabulary.
    """
    text = posts.select("hashtag", F.concat_ws(" ", F.coalesce("content", F.lit("")), F.coalesce("hashtag", F.lit(""))).alias("text"))
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_SEPARATOR, minTokenLength=2).transform(text)
    words = StopWordsRemover(inputCol="tokens", outputCol="words").transform(tokens)
    return words.select("hashtag", "words", F.transform("words", lambda w: F.pmod(F.hash(w), F.lit(WORD_BUCKETS))).alias("buckets"))


def tag_topics(posts: DataFrame, k: int = 8, max_iter: int = 30, seed: int = 11, top_terms: int = 8) -> DataFrame:
    """Each tag's most likely topic: the topic with the highest mean weight over its posts."""
    texts = numbered_words(posts)
    counts, prior = topics.fit(texts.filter(F.size("buckets") > 0).select("buckets"), WORD_BUCKETS, k, max_iter, seed)
    # A bucket is shown by its most frequent word.
    words = texts.select(F.explode(F.arrays_zip("words", "buckets")).alias("w")).select("w.words", "w.buckets").groupBy("buckets", "words").count()
    top = [(topic, place, int(i)) for topic in range(k) for place, i in enumerate(np.argsort(-counts[:, topic], kind="stable")[:top_terms])]
    buckets = posts.sparkSession.createDataFrame(top, "topic int, place int, bucket int")
    shown = words.groupBy("buckets").agg(F.max_by("words", F.struct("count", "words")).alias("term"))
    terms = buckets.join(shown, buckets.bucket == shown.buckets).groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda t: t["term"]).alias("top_terms")
    )
    weights = topics.topic_shares(texts.select("hashtag", "buckets"), "buckets", counts, prior, out="w")
    tags = explode_tags(weights, keep=("w",), out="tag")
    per_topic = tags.select("tag", F.posexplode("w").alias("topic", "weight")).groupBy("tag", "topic").agg(
        F.avg("weight").alias("weight"), F.count(F.lit(1)).alias("occurrences")
    )
    best = per_topic.groupBy("tag").agg(F.max(F.struct("weight", (-F.col("topic")).alias("neg"), "topic", "occurrences")).alias("b"))
    out = best.select(
        F.col("tag").alias("hashtag"), F.col("b.topic").cast("int").alias("topic"), F.col("b.weight").alias("weight"),
        F.col("b.occurrences").alias("occurrences"),
    )
    return out.join(terms, "topic", "left")


def tag_topic_model(spark: SparkSession, folder: str, k: int = 8, max_iter: int = 30, seed: int = 11) -> DataFrame:
    """Learn topics from post content and tags; assign every tag its most likely topic."""
    return tag_topics(latest_fields(read_master(spark, folder), "content"), k=k, max_iter=max_iter, seed=seed)


def _language_known(lang):
    return lang.isNotNull() & lang.rlike("^[a-z]{2,3}$") & (lang != F.lit("und"))


def language_pipeline(n: int = 3, features: int = 1 << 18) -> Pipeline:
    """Character n-grams of the lower-cased text, hashed, into a multinomial Naive Bayes."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="lang", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, minTokenLength=1),
            NGram(n=n, inputCol="chars", outputCol="grams"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=features),
            NaiveBayes(modelType="multinomial", smoothing=0.5, labelCol="label", featuresCol="features"),
        ]
    )


def guess_languages(statuses: DataFrame) -> DataFrame:
    """Train on statuses with a proper language code; guess it for null, odd or undetermined codes."""
    texts = statuses.dropDuplicates(["id"]).select("id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.filter(_language_known(F.col("lang")))
    model = language_pipeline().fit(known)
    labels = model.stages[0].labels
    unknown = texts.filter(~_language_known(F.col("lang")) | F.col("lang").isNull())
    guessed = model.transform(unknown.withColumn("lang_sent", F.col("lang")).withColumn("lang", F.lit(labels[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="guessed_lang", labels=labels)
    out = to_label.transform(guessed)
    return out.select(
        "id",
        F.col("lang_sent").alias("lang"),
        "guessed_lang",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def infer_missing_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Guess the language of statuses sent with a null, odd or undetermined language code."""
    return guess_languages(read_statuses(spark, folder))
