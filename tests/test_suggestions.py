"""Suggested tags: found again on posts whose tags were hidden."""

import random

from tagpulse.plans import suggestions
from tagpulse.plans.suggestions import suggest, suggest_tags, learn_tags


def test_hidden_tags_are_found_again(spark):
    # Made-up posts: three subjects with words of their own between words that all share.
    subjects = {"cats": ["whisker", "purr", "paw"], "ships": ["harbour", "mast", "anchor"], "bread": ["flour", "yeast", "crust"]}
    rows = []
    for i in range(600):
        tag, words = list(subjects.items())[i % 3]
        text = f"The {words[i % 7 % 3]} and a {words[i % 5 % 3]} of today number {i % 50}"
        rows.append((i, text, f"{tag.title()}, news" if i % 2 else tag))
    posts = spark.createDataFrame(rows, "tweet_id long, content string, hashtag string")
    found = suggest(posts.filter("tweet_id >= 500"), learn_tags(posts.filter("tweet_id < 500")), k=1).collect()
    right = sum(r.hashtag == list(subjects)[r.tweet_id % 3] for r in found)
    assert len(found) == 100 and right >= 95


def test_a_post_without_telling_words_gets_the_most_used_tags(spark):
    posts = spark.createDataFrame([(i, "plain words", "a" if i % 3 else "b, c" if i % 2 else "b") for i in range(60)], "tweet_id long, content string, hashtag string")
    found = suggest(spark.createDataFrame([(1, None)], "tweet_id long, content string"), learn_tags(posts, k=2), k=2)
    assert [(r["rank"], r.hashtag) for r in found.orderBy("rank").collect()] == [(1, "a"), (2, "b")]


def test_nothing_to_learn_from(spark):
    posts = spark.createDataFrame([(1, "some words", None), (2, None, "null"), (3, "", "")], "tweet_id long, content string, hashtag string")
    assert suggest(posts, learn_tags(posts)).collect() == []


def test_only_untagged_posts_get_suggestions(spark, data_dir):
    rows = suggest_tags(spark, f"{data_dir}/odd").collect()
    per_post = {}
    for r in rows:
        per_post.setdefault(r.tweet_id, []).append(r["rank"])
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 3 for ranks in per_post.values())


def test_scores_are_those_of_a_plain_sum_in_any_slices(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=4)), ", ".join(rng.sample(["x", "y", "z", "w", "v"], 2))) for i in range(900)]
    rows = [(i, text + (" telling" if "x" in tags else " other" if "v" in tags else ""), tags) for i, text, tags in rows]
    posts = spark.createDataFrame(rows, "tweet_id long, content string, hashtag string")
    model = learn_tags(posts, deviations=0.5)
    weights, scores = {}, {}
    for r in model.evidence.collect():
        weights.setdefault(r.word, []).append(r)
    for i, text, _ in rows:
        tags = {p["hashtag"]: p["score"] for p in model.popular}
        own = {}
        for word in set(text.split()):
            for r in weights.get(word, []):
                own[r.hashtag] = own.get(r.hashtag, r.prior) + r.weight
        scores[i] = sorted((-round(s, 6), t) for t, s in (tags | own).items())[:3]
    for name, size in (("SLICE_POSTS", 200), ("BLOCK_PAIRS", 7), ("STEP_PAIRS", 50)):
        monkeypatch.setattr(suggestions, name, size)
    found = {}
    plan = suggest(posts, model)
    for r in plan.orderBy("tweet_id", "rank").collect():
        found.setdefault(r.tweet_id, []).append((-round(r.score, 6), r.hashtag))
    assert found == scores
    assert "FlatMapCoGroupsInArrow" in plan._jdf.queryExecution().toString()  # no row per post, word and tag is shuffled
