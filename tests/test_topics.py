import numpy as np

from tagpulse.operators.topics import fit, settle, topic_shares


def test_weights_go_on_from_where_a_pass_left_them():
    rng = np.random.default_rng(3)
    topics, alpha = rng.gamma(1, 1, (50, 4)), np.full(4, 0.25)
    lengths = rng.integers(1, 30, 200)
    words, start = rng.integers(0, 50, lengths.sum()), np.ones((200, 4))
    whole = settle(words, lengths, start, topics, alpha, 40)
    halves = settle(words, lengths, settle(words, lengths, start, topics, alpha, 20), topics, alpha, 20)
    assert np.abs(whole - halves).max() < 0.05
    assert np.allclose(whole.sum(axis=1), lengths + 1)  # every word is shared out


def test_topics_are_learnt_from_every_text(spark):
    # texts made up for the test: even ones use the words 0 to 9, odd ones 10 to 19, and one has none
    rng = np.random.default_rng(5)
    rows = [(i, [int(w) for w in rng.integers(0, 10, 12) + 10 * (i % 2)]) for i in range(200)]
    texts = spark.createDataFrame([*rows, (200, [])], "id int, words array<int>")
    counts, alpha = fit(texts.filter("size(words) > 0").select("words"), 20, 2, 15, 1)
    assert np.isclose(counts.sum() - counts.size / 2, 200 * 12, rtol=1e-3)
    found = {r.id: r.topics for r in topic_shares(texts, "words", counts, alpha).collect()}
    assert found[200] == [0, 0]
    even = np.argmax(found[0])
    assert all(found[i][even if i % 2 == 0 else 1 - even] > 0.8 for i in range(200))
