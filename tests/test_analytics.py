"""Ranking, graph, sketch and model jobs against brute-force or held-out checks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.functions.tags import explode_tags
from tagpulse.functions.timecols import utc_day
from tagpulse.operators.compaction import latest_writes
from tagpulse.operators.components import connected_components
from tagpulse.operators.counting import rank_tags, top_k_tags
from tagpulse.plans.graph import cooccurrence, pagerank
from tagpulse.plans.models import guess_languages, tag_topics
from tagpulse.plans.sketches import (
    approx_distinct_authors_per_tag,
    approx_distinct_tags_per_day,
    approx_ingest_lag_quantiles,
    approx_top_tags,
    sample_posts,
)
from tagpulse.plans.trends import forecast_tag_counts, ranking_diff, tag_counts_all_time
from tagpulse.schemas import MASTER, STATUS
from tagpulse.sources.tables import read_master


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(f"t{rnd.randrange(10**6)}", rnd.randrange(20)) for _ in range(3000)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "value string, count bigint").repartition(7)
    got = [(r.value, r["count"], r["rank"]) for r in rank_tags(df.withColumnRenamed("value", "hashtag")).collect()]
    want = [(v, c, i + 1) for i, (v, c) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want
    top = [(r.hashtag, r["rank"]) for r in top_k_tags(df.withColumnRenamed("value", "hashtag"), 5).collect()]
    assert top == [(v, i) for v, _, i in want[:5]]


def test_cooccurrence_pairs(spark):
    posts = spark.createDataFrame([("a, B, b",), ("b, a",), ("c, a, d",), ("null",), (None,)], "hashtag string")
    got = {(r.tag_a, r.tag_b): r.posts for r in cooccurrence(posts, 1).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("a", "d"): 1, ("c", "d"): 1}


def _edges(spark, edges):
    return spark.createDataFrame(edges, "tag_a string, tag_b string, posts bigint")


def test_components_match_union_find(spark):
    edges = [("a", "b", 2), ("b", "c", 3), ("d", "e", 2), ("f", "g", 5), ("g", "h", 2), ("h", "f", 1)]
    labels = {r.node: r.component for r in connected_components(_edges(spark, edges)).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "f", "h": "f"}


def test_pagerank_matches_power_method(spark):
    edges = [("a", "b", 2), ("b", "c", 3), ("a", "c", 1), ("c", "d", 4), ("e", "f", 1)]
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, p in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = p
    p = w / w.sum(axis=1, keepdims=True)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        s = 0.15 / len(nodes) + 0.85 * p.T @ s
    got = {r.hashtag: r.score for r in pagerank(_edges(spark, edges)).collect()}
    for n in nodes:
        assert got[n] == pytest.approx(s[idx[n]], rel=1e-5)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_sketches_within_bounds(spark, data_dir):
    folder = f"{data_dir}/odd"
    exact = {r.hashtag: r["count"] for r in tag_counts_all_time(spark, folder).collect()}
    n = sum(exact.values())
    top = approx_top_tags(spark, folder, 20).collect()
    kth = sorted(exact.values(), reverse=True)[19]
    for r in top:
        assert exact[r.hashtag] <= r.count_estimate <= exact[r.hashtag] + 0.001 * n
    assert {t for t, c in exact.items() if c > kth + 0.001 * n} <= {r.hashtag for r in top}
    from tagpulse.functions.tags import explode_tags
    from tagpulse.operators.compaction import latest_writes
    from tagpulse.sources.tables import read_master

    tags = explode_tags(latest_writes(read_master(spark, folder)), keep=("user_id",), out="hashtag")
    authors = {r.hashtag: r.n for r in tags.groupBy("hashtag").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.hashtag: r.authors_estimate for r in approx_distinct_authors_per_tag(spark, folder).collect()}
    errs = [abs(est[t] - a) / a for t, a in authors.items()]
    assert len(est) == len(authors) and max(errs) <= 0.2 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    lags = read_master(spark, folder).filter(F.col("created_day").isNotNull()).select(
        "created_day", (F.col("seq") / 1000 - F.col("created_date")).alias("lag")
    )
    per_day = {}
    for r in lags.collect():
        per_day.setdefault(r.created_day, []).append(r.lag)
    for r in approx_ingest_lag_quantiles(spark, folder).collect():
        v = sorted(per_day[r.created_day])
        assert r.rows == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_sample_is_reproducible_and_sized(spark, data_dir):
    folder = f"{data_dir}/odd"
    a = sorted(r.tweet_id for r in sample_posts(spark, folder, 0.2, seed=3).collect())
    b = sorted(r.tweet_id for r in sample_posts(spark, folder, 0.2, seed=3).collect())
    posts = spark.read.parquet(f"{folder}/master_posts.parquet").select("tweet_id").distinct().count()
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 0.2 * posts) <= 5 * (posts * 0.2 * 0.8) ** 0.5


def test_forecast_extends_the_fitted_line(spark):
    as_of, step = 1772323200000, 1800000
    counts = [0, 1, 1, 2, 3, 3, 4, 5, 5, 6, 7, 8]
    rows = []
    tid = 0
    for i, c in enumerate(counts):
        created = as_of - (len(counts) - 1 - i) * step - 1000
        for _ in range(c):
            tid += 1
            rows.append((tid, 1, None, None, "x", "Trend", created, tid, None))
    import tempfile

    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    spark.createDataFrame(rows, MASTER).write.parquet(f"{folder}/master_posts.parquet")
    got = forecast_tag_counts(spark, folder, as_of=as_of).collect()[0]
    slope, intercept = np.polyfit(np.arange(1, 13), counts, 1)
    assert got.forecast == pytest.approx(intercept + slope * 13, rel=1e-9)
    assert got.last_count == 8


# Made-up texts in three languages for training and held-out checks.
WORDS = {
    "en": "the data model is fast and the team ships new results every week with open source tools",
    "fr": "les données du modèle sont rapides et l'équipe publie des résultats chaque semaine avec des outils",
    "de": "die daten des modells sind schnell und das team liefert jede woche neue ergebnisse mit werkzeugen",
}


def test_language_guess_held_out(spark):
    rnd = random.Random(9)
    rows, truth = [], {}
    for i in range(600):
        lang = rnd.choice(sorted(WORDS))
        words = WORDS[lang].split()
        text = " ".join(rnd.choice(words) for _ in range(12))
        sent = lang if i % 5 else rnd.choice([None, "und", lang.upper()])
        truth[i] = lang
        rows.append((i, None, sent, text, None, None, None))
    guessed = guess_languages(spark.createDataFrame(rows, STATUS)).collect()
    assert len(guessed) == sum(1 for r in rows if r[2] not in WORDS)
    hits = sum(truth[r.id] == r.guessed_lang for r in guessed)
    assert hits >= 0.9 * len(guessed)


def test_topics_separate_vocabularies(spark):
    rnd = random.Random(4)
    a = "spark cluster shuffle partition executor driver stage task".split()
    b = "guitar drums melody chorus concert stage singer album".split()
    rows = []
    for i in range(400):
        words, tag = (a, "Compute") if i % 2 else (b, "Music")
        rows.append((i, 1, None, None, " ".join(rnd.choice(words) for _ in range(20)), tag, i, i, None))
    topics = {r.hashtag: r.topic for r in tag_topics(spark.createDataFrame(rows, MASTER), k=2, max_iter=40).collect()}
    assert topics["compute"] != topics["music"]


def test_distinct_tags_per_day_are_near_the_exact_number(spark, data_dir):
    folder = f"{data_dir}/odd"
    posts = latest_writes(read_master(spark, folder)).withColumn("day", utc_day(F.col("created_date")))
    exact = explode_tags(posts, keep=("day",), out="hashtag").groupBy("day").agg(F.count_distinct("hashtag").alias("n"))
    expected = {r.day: r.n for r in exact.collect()}
    found = {r.day: r.tags_estimate for r in approx_distinct_tags_per_day(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(abs(found[d] - n) <= max(2, 0.1 * n) for d, n in expected.items())
