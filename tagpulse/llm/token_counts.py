"""Token counts without the tokens.

Texts are cut into pieces at places where no token can reach across, and the
pieces are encoded in batches of about equal size in bytes.  A very long text
thus never becomes one huge encoding, and only lengths leave a batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tagpulse.llm.bpe import tokenizer_file
from tagpulse.llm.texts import map_texts

PIECE_CHARS = 1 << 11
BATCH_BYTES = 1 << 18

# Word-end BPE drops white space and takes every digit as a word, so a text may be cut before
# either; also between a mark of ideographic punctuation and a letter of these scripts.
WORD_BORDER = re.compile(r"(?=[ \t\n\r0-9])|(?<=[。！？，、；：])(?=[ぁ-ゖァ-ヺ一-鿿])")
# A sentence-piece model puts a space before every text, which stands for the one cut out here.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def cut_text(text: str, border: re.Pattern, size: int = PIECE_CHARS) -> list[str]:
    """Pieces of at least ``size`` characters, each ending at the next border; what the border matches is left out."""
    pieces, start = [], 0
    while len(text) - start > size and (found := border.search(text, start + size)):
        pieces.append(text[start : found.start()])
        start = found.end()
    return [*pieces, text[start:]]


@lru_cache(maxsize=2)
def load_counter(path: str) -> tuple[re.Pattern, Callable[[list[str]], list[int]]]:
    """Where texts may be cut for a vocabulary file, and a function that counts the tokens of each piece."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return LONE_SPACE, lambda batch: [len(ids) for ids in pieces.encode(batch, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    words = Tokenizer.from_file(path)
    words.no_truncation()
    words.no_padding()
    return WORD_BORDER, lambda batch: [len(e) for e in words.encode_batch_fast(batch, add_special_tokens=False)]


def token_lengths(texts: list[str], path: str) -> np.ndarray:
    """Number of tokens of each text, as the vocabulary's own library gives them for the whole text."""
    border, count = load_counter(path)
    totals = np.zeros(len(texts), np.int64)
    batch, owners, held = [], [], 0

    def flush() -> None:
        np.add.at(totals, owners, count(batch))

    for owner, text in enumerate(texts):
        for piece in cut_text(text, border):
            batch.append(piece)
            owners.append(owner)
            held += len(piece) if piece.isascii() else len(piece.encode())
            if held >= BATCH_BYTES:
                flush()
                batch, owners, held = [], [], 0
    if batch:
        flush()
    return totals


def count_tokens(docs: DataFrame, key: str = "doc_id", vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, without begin, end or added special tokens.

    ``vocabulary`` is a file name in TOKENIZER_DIR: ``.json`` of word-end BPE,
    or a sentence-piece ``.model``.  The strings of special tokens inside a text
    are read as the library does by default.  A null text counts as empty; a
    repeated row stays repeated; other columns are left out.
    """

    def make(texts: list[str]) -> dict[str, list]:
        return {
            "n_bytes": [len(t) if t.isascii() else len(t.encode()) for t in texts],
            "n_tokens": token_lengths(texts, tokenizer_file(vocabulary)),
        }

    return map_texts(docs, [key], "n_bytes long, n_tokens long", make)
