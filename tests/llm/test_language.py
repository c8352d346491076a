"""Scores of letter runs of any length, against a plain sum over all segmentations."""

import random

import numpy as np
import pytest

from tagpulse.llm import language

PIECES = ["▁a", "▁ab", "a", "b", "ab", "ba", "abba", "baab", "bbbb"]


def _plain_score(word: str, p: np.ndarray) -> np.ndarray:
    signs = language.START + word
    sums = [np.zeros(p.shape[1])]
    for end in range(1, len(signs) + 1):
        ways = [sums[end - 1] + np.log(p[-1])]
        ways += [sums[end - len(piece)] + np.log(p[i]) for i, piece in enumerate(PIECES) if signs[:end].endswith(piece)]
        sums.append(np.logaddexp.reduce(ways))
    return sums[-1]


def test_runs_of_any_length_are_summed_over_all_segmentations(monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abx", [5, 5, 1], k=k)) for k in (1, 2, 7, 8, 9, 31, 33, 64, 500, 3000)] + ["x" * 900]
    p = np.random.default_rng(3).uniform(1e-6, 0.1, (len(PIECES) + 1, 3))
    p[-1] = language.STRANGE
    model = language.LanguageModel(["a", "b", "c"], PIECES, p)
    expected = np.array([_plain_score(w, p) for w in words])
    assert model.word_scores(words) == pytest.approx(expected)
    monkeypatch.setattr(language, "LETTERS_AT_ONCE", 40)  # longer runs go sign by sign
    assert language.LanguageModel(["a", "b", "c"], PIECES, p).word_scores(words) == pytest.approx(expected)


def test_each_language_keeps_words_of_its_own(spark, monkeypatch):
    rows = [("common words of a large language " * 3, "en")] * 40 + [("wenige", "de")] * 3
    seen = {}
    monkeypatch.setattr(language, "fit_pieces", lambda pieces, words, counts: seen.update(words=words, counts=counts[0:len(words)]) or np.ones((len(pieces) + 1, 2)))
    language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), language.tokenizer_path(), max_words=2)
    assert "wenige" in seen["words"] and len(seen["words"]) == 3
    assert seen["counts"][seen["words"].index("wenige")].tolist() == [3, 0]
