"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tagpulse.llm.spelling import group_variants, near_words, word_occurrences


def _one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def _words(seed, count, letters="abcé"):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randrange(5, 9))) for _ in range(count)}


@pytest.mark.parametrize("index_words", [7, 50_000])
def test_near_words_equal_all_pairs(spark, index_words):
    words = _words(1, 300) | {"b" + "a" * n for n in range(4, 12)} | {"x" * 3000, "x" * 2999 + "y"}
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string"), index_words).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if _one_letter_apart(a, b))


def test_forms_and_roots(spark):
    n = Counter({w: random.Random(w).choice([1, 3, 4, 8, 17, 40]) for w in _words(2, 250)}) | Counter({"word": 9, "lonely": 3})
    rows = [(w, "own") for w, times in n.items() for _ in range(times)] + [(None, "own")]
    got = {r.word: tuple(r) for r in group_variants(spark.createDataFrame(rows, "word string, n string")).collect()}
    known = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in known if _one_letter_apart(w, x)] for w in known}
    form = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: f if f and known[f] >= 2 * known[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (w, form[w], root(w), c, len(near[w]), known.get(form[w])) for w, c in known.items()}
    assert any(form[f] for f in form.values() if f)


def test_occurrences_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ-abC 12x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in word_occurrences(docs).collect()] == [(1, "Été"), (1, "ÉtÉ"), (1, "abc"), (1, "x")]
    assert group_variants(word_occurrences(docs)).collect() == []
