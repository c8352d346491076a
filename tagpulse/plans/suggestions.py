"""Tags suggested for posts sent without any, learned from the texts of tagged posts.

A word speaks for a tag when the two share clearly more posts than chance would
give.  A tag starts from the logarithm of its share of the tagged posts, and each such
word adds that of how much likelier it makes the tag.  Common words speak for no tag,
so they drop out before texts are compared.  As no word counts against a tag, only
the most used tags can be best without any such word.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.phrases import text_words
from tagpulse.functions.tags import tag_set
from tagpulse.operators.compaction import latest_fields
from tagpulse.operators.counting import top_k_per_group
from tagpulse.sources.tables import read_master
from tagpulse.sources.workspace import materialize

SLICE_POSTS = 100_000  # posts that one task compares at a time
BLOCK_PAIRS = 2_000_000  # pairs of a word and a tag that it compares them with
STEP_PAIRS = 2_000_000  # weights added up in one step


@dataclass
class TagModel:
    """Words that speak for tags (``word, hashtag, prior, weight``), and the most used tags with their priors."""

    evidence: DataFrame
    popular: list[dict]


def learn_tags(posts: DataFrame, k: int = 3, min_posts: int = 5, deviations: float = 3.0) -> TagModel:
    """Learn from tagged posts (``content, hashtag``) to suggest up to ``k`` tags.

    A word and a tag must share at least ``min_posts`` posts, and exceed the number expected
    by chance by ``deviations`` standard deviations.
    """
    tagged = posts.select(text_words(F.col("content")).alias("words"), tag_set(F.col("hashtag")).alias("tags")).filter(F.size("tags") > 0)
    tagged = materialize(tagged)
    total = tagged.count()
    words = tagged.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("with_word")).filter(F.col("with_word") >= min_posts)
    tags = tagged.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count("*").alias("with_tag")).filter(F.col("with_tag") >= min_posts)
    pairs = tagged.select("words", F.explode("tags").alias("hashtag")).select("hashtag", F.explode("words").alias("word"))
    both = pairs.groupBy("word", "hashtag").agg(F.count("*").alias("both")).filter(F.col("both") >= min_posts)
    expected = F.col("with_word") * F.col("with_tag") / F.lit(max(total, 1))
    clear = both.join(words, "word").join(tags, "hashtag").filter(F.col("both") - expected >= deviations * F.sqrt(expected))
    prior = F.log(F.col("with_tag") / F.lit(max(total, 1))).alias("score")
    popular = tags.orderBy(F.desc("with_tag"), "hashtag").limit(k).select("hashtag", prior).collect()
    evidence = clear.select("word", "hashtag", prior.alias("prior"), F.log(F.col("both") / expected).alias("weight"))
    return TagModel(materialize(evidence), [r.asDict() for r in popular])


def _likeliest(posts: pa.Table, evidence: pa.Table, k: int) -> pa.Table:
    """The ``k`` best tags of each post among those of ``evidence`` that any of its words speaks for."""
    names = pc.unique(evidence["hashtag"])
    names = names.take(pc.sort_indices(names))  # in code-point order, by which equal scores are settled
    words = pc.unique(evidence["word"])
    tag, word = (pc.index_in(evidence[c], value_set=v).to_numpy() for c, v in (("hashtag", names), ("word", words)))
    order = np.argsort(word, kind="stable")
    first = np.searchsorted(word[order], np.arange(len(words) + 1))
    prior = np.zeros(len(names))
    prior[tag] = evidence["prior"].to_numpy()
    tag, weight = tag[order].astype(np.int64), evidence["weight"].to_numpy()[order]

    texts = posts["words"].combine_chunks()
    said = pc.fill_null(pc.index_in(pc.list_flatten(texts), value_set=words), -1).to_numpy(zero_copy_only=False)
    post = pc.list_parent_indices(texts).to_numpy()[said >= 0].astype(np.int64)
    said = said[said >= 0]
    ends = np.cumsum(first[said + 1] - first[said])
    found, start = [], 0
    while start < len(said):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + STEP_PAIRS, side="right")))
        # whole posts only
        stop = int(np.searchsorted(post, post[stop])) if stop < len(post) else stop
        stop = stop if stop > start else int(np.searchsorted(post, post[start], side="right"))
        part, base = said[start:stop], post[start]
        sizes = first[part + 1] - first[part]
        at = np.arange(sizes.sum()) + np.repeat(first[part] - np.cumsum(sizes) + sizes, sizes)
        key = np.repeat(post[start:stop] - base, sizes) * len(names) + tag[at]
        if (post[stop - 1] - base + 1) * len(names) <= 8 * len(key):
            total = np.bincount(key, weight[at])
            key = np.flatnonzero(total)
            total = total[key]
        else:
            key, place = np.unique(key, return_inverse=True)
            total = np.bincount(place, weight[at])
        owner, named = np.divmod(key, len(names))
        score = total + prior[named]
        begin = np.flatnonzero(np.diff(owner, prepend=-1))
        length = np.diff(begin, append=len(owner))
        for _ in range(k):
            score = np.round(score, 9)
            best = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, begin), length))
            best = best[np.diff(owner[best], prepend=-1) > 0]
            best = best[score[best] > -np.inf]
            found.append((owner[best] + base, named[best], score[best]))
            score[best] = -np.inf
        start = stop
    rows, tags, scores = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pa.table({"tweet_id": posts["tweet_id"].take(pa.array(rows)), "hashtag": names.take(pa.array(tags)), "score": scores})


def suggest(posts: DataFrame, model: TagModel, k: int = 3) -> DataFrame:
    """The ``k`` likeliest tags for each of ``posts`` (``tweet_id, content``): tweet_id, rank, hashtag, score.

    ``k`` is at most that of ``learn_tags``.  Without tagged posts to learn from, there are no suggestions.
    """
    # Slices of the posts meet blocks of the tags, so that a score is added up inside one task.
    slices, blocks = (df.count() // size + 1 for df, size in ((posts, SLICE_POSTS), (model.evidence, BLOCK_PAIRS)))
    pieces = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    texts = posts.select("tweet_id", text_words(F.col("content")).alias("words"), pieces("tweet_id", slices).alias("slice"), every(blocks).alias("block"))
    evidence = model.evidence.select("*", pieces("hashtag", blocks).alias("block"), every(slices).alias("slice"))
    schema = T.StructType([posts.schema["tweet_id"], *T.StructType.fromDDL("hashtag string, score double").fields])
    spoken_for = texts.groupBy("slice", "block").cogroup(evidence.groupBy("slice", "block")).applyInArrow(lambda p, e: _likeliest(p, e, k), schema)
    popular = F.from_json(F.lit(json.dumps(model.popular)), "array<struct<hashtag string, score double>>")
    anyway = posts.select("tweet_id", F.explode(popular).alias("tag")).select("tweet_id", "tag.*")
    scores = spoken_for.unionByName(anyway).groupBy("tweet_id", "hashtag").agg(F.round(F.max("score"), 9).alias("count"))
    top = top_k_per_group(scores, ["tweet_id"], k)
    return top.select("tweet_id", F.col("rank").cast("int").alias("rank"), "hashtag", F.col("count").alias("score"))


def suggest_tags(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Suggest up to ``k`` tags for every post of the master that has none."""
    posts = latest_fields(read_master(spark, folder), "content")
    return suggest(posts.filter(F.size(tag_set(F.col("hashtag"))) == 0), learn_tags(posts, k), k)
