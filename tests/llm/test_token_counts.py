"""Token counts equal those of the vocabularies' own libraries over whole texts."""

import random

import pytest

from tagpulse.llm import token_counts
from tagpulse.llm.bpe import tokenizer_file

PARTS = ["hello", "don't", " ", "  ", "\n", "\t", "1", "42", "é", "́", "中文，你好。世界", "が", "<|endoftext|>", "'s", "ΑΣ", "!?", " ", "　", "👍🏽", "٣"]


def _library_count(name):
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(pieces.encode(text))
    from tokenizers import Tokenizer

    words = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(words.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_pieces_cut_anywhere_add_up(name):
    rng, count = random.Random(5), _library_count(name)
    border, of_pieces = token_counts.load_counter(tokenizer_file(name))
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(14)))
        assert sum(of_pieces(token_counts.cut_text(text, border, 1))) == count(text), text


def test_counts_of_odd_and_long_texts(spark):
    texts = [None, "", " \n", "one two", "one two", "word " * 60_000, "x" * 70_000, "é" * 40_000 + " 12"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    count = _library_count("word_bpe_49k.json")
    got = sorted(map(tuple, token_counts.count_tokens(docs).collect()))
    assert got == [(i, len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)]
    assert token_counts.count_tokens(docs.limit(0)).collect() == []
