"""Byte-pair encoding by backtracking over longest token matches.

Running merges one by one costs more than linear time in a word's length.
Here an Aho-Corasick automaton finds the longest vocabulary token starting at
every position, and a token is accepted after another only if no merge would
have crossed the border between them.  A rejected token gives way to its
longest prefix that is a token; a position from which nothing fits is marked
dead and never tried again.  The result equals the merges exactly.

Decoding reads one offset table: all token strings in one byte array.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tagpulse.llm.texts import map_texts

WORD_END = "</w>"
CACHED_WORDS = 200_000
NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class OffsetTable:
    """Byte strings laid end to end; ``join`` gathers any sequence of them, separated by spaces."""

    def __init__(self, entries: list[bytes]):
        self.blob = np.frombuffer(b"".join(b" " + e for e in entries), dtype=np.uint8)
        self.offsets = np.cumsum([0, *(len(e) + 1 for e in entries)])

    def join(self, ids: np.ndarray, block: int = 1 << 18) -> bytes:
        parts = []
        for at in range(0, len(ids), block):
            some = ids[at : at + block]
            start, size = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(size)
            parts.append(self.blob[np.repeat(start - ends + size, size) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)[1:]


class WordBpe(dict):
    """Encoder for a ``tokenizers`` file of word-end BPE; also the cache of encoded words."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        # A symbol is one byte, or 256 + the byte where the word ends.
        symbols = {c: chr(b) for c, b in letters.items()} | {c + WORD_END: chr(256 + b) for c, b in letters.items()}
        self.bytes_inside = [chr(b) for b in range(256)]
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for i, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = symbols[left], symbols[right]
            symbols.setdefault(left + right, a + b)
            self.rank.setdefault((a, b), i)
            self.parts.setdefault(a + b, (a, b, i))
        self.ids = {s: vocab[t] for t, s in symbols.items() if t in vocab}
        self.shorter = {s: next((s[:k] for k in range(len(s) - 1, 0, -1) if s[:k] in self.ids), None) for s in self.ids}
        self.matcher = ahocorasick.Automaton()
        for s in self.ids:
            self.matcher.add_word(s, s)
        self.matcher.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}

        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: np.int32(i).tobytes() for t, i in added.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        strings = {i: t for t, i in (vocab | added).items()}
        self.tokens = OffsetTable([strings.get(i, "").encode() for i in range(max(strings) + 1)])

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that stood at one edge while ``token`` was being merged, each with the merge that absorbed it."""
        pieces, absorbed = [], NEVER
        while token:
            pieces.append((token, absorbed))
            made = self.parts.get(token)
            token, absorbed = (made[side], made[2]) if made else ("", 0)
        return pieces

    def compatible(self, a: str, b: str) -> bool:
        """True if merging the bytes of ``a`` and ``b`` together leaves these two tokens."""
        known = self.fits.get((a, b))
        if known is None:
            known = not any(
                (r := self.rank.get((x, y))) is not None and r < x_gone and r <= y_gone
                for x, x_gone in self._edge(a, 1)
                for y, y_gone in self._edge(b, 0)
            )
            if len(self.fits) >= CACHED_WORDS:
                self.fits.clear()
            self.fits[a, b] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        raw = word.encode()
        text = raw[:-1].decode("latin-1") + chr(256 + raw[-1])
        longest: list[str | None] = [None] * len(text)
        for end, token in self.matcher.iter(text):
            start = end - len(token) + 1
            if longest[start] is None or len(longest[start]) < len(token):
                longest[start] = token
        out: list[str] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < len(text):
            while token and (at + len(token) in dead or (out and not self.compatible(out[-1], token))):
                token = self.shorter[token]
            if token:
                out.append(token)
                at += len(token)
                token = longest[at] if at < len(text) else None
            else:
                dead.add(at)
                last = out.pop()
                at -= len(last)
                token = self.shorter[last]
        return [self.ids[t] for t in out]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.encode_word(word), dtype=np.int32).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without added special tokens; their strings in the text count as tokens."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found: list[bytes] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(self.special[part])
            elif part:
                # Sigma is lowered letter by letter, without the form that ends a word.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(map(self.__getitem__, self.words.findall(lowered)))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokens.join(ids).decode()


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordBpe:
    return WordBpe(path)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    docs: DataFrame, keep: list[str], vocabulary: str = "word_bpe_49k.json", decode: bool = True, text: str = "text"
) -> DataFrame:
    """``keep`` columns with ``token_ids`` and, if wanted, ``decoded`` (the ids turned back into text).

    ``vocabulary`` is a file name in TOKENIZER_DIR.  A null or blank text has
    no tokens and decodes to "".
    """

    def make(texts: list[str]) -> dict[str, list]:
        encoder = load_encoder(tokenizer_file(vocabulary))
        ids = [encoder.encode(t) for t in texts]
        return {"token_ids": ids, "decoded": [encoder.decode(i) for i in ids] if decode else []}

    return map_texts(docs, keep, "token_ids array<int>" + ", decoded string" * decode, make, text)
