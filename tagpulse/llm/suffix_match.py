"""Benchmark decontamination by suffix arrays over the training texts.

Every shard of training text becomes a suffix array: its word positions sorted
by the words that follow.  Every benchmark suffix is binary-searched in it,
which gives the places where at least a window of its words occurs verbatim.
Neighbouring places on one diagonal are joined into the longest matches.

Positions whose following words cannot hold a window of benchmark words are
left out of the array; no search could end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import map_texts, numbered, restored, text_column
from tagpulse.sources.workspace import materialize

BLOCK_WORDS = 2_000_000
_NOT_WORD = bytes(32 if b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in range(256))
MATCHES = "array<struct<start:long,length:long,item_id:string,item_start:long>>"


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.encode().lower().translate(_NOT_WORD).split()


class BenchmarkBlock:
    """The suffixes of some benchmark items, ready to be searched for in any shard."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        windows: dict[bytes, list[tuple[int, int]]] = {}
        self.items = [i for i, _ in items]
        self.lengths: dict[bytes, int] = {}
        for k, (_, words) in enumerate(items):
            codes = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], dtype=">u4")
            size = min(window, len(codes))
            for at in range(len(codes) - size + 1 if size else 0):
                key = codes[at : at + size].tobytes()
                windows.setdefault(key, []).append((k, at))
                self.lengths[key] = size
        self.keys = sorted(windows)
        self.where = [windows[k] for k in self.keys]
        self.size = np.array([self.lengths[k] for k in self.keys], dtype=np.int64)
        width = 4 * window
        self.low = np.array([k.ljust(width, b"\0") for k in self.keys], dtype=f"S{width}")
        self.high = np.array([k.ljust(width, b"\xff") for k in self.keys], dtype=f"S{width}")
        self.least = int(self.size.min()) if self.keys else 0

    def find(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Every ``(position, window number)`` at which a benchmark window occurs in ``words``."""
        if not self.keys or len(words) < self.least:
            return []
        padded = np.zeros(len(words) + self.window, dtype=">u4")  # big-endian, so that bytes sort as numbers do
        padded[: len(words)] = np.fromiter(map(self.ids.get, words, [0] * len(words)), np.uint32, len(words))
        # Known words from each position on, up to the next unknown one.
        unknown = np.flatnonzero(padded == 0)
        run = unknown[np.searchsorted(unknown, np.arange(len(words)))] - np.arange(len(words))
        starts = np.flatnonzero(run >= self.least)
        found: list[tuple[int, int]] = []
        for some in np.array_split(starts, len(starts) // 500_000 + 1):
            suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.window)[some]).view(self.low.dtype)[:, 0]
            order = np.argsort(suffixes, kind="stable")
            suffixes = suffixes[order]
            first, last = np.searchsorted(suffixes, self.low, "left"), np.searchsorted(suffixes, self.high, "right")
            for k in np.flatnonzero(last > first):
                found.extend((int(some[i]), int(k)) for i in order[first[k] : last[k]])
        return found

    def matches(self, hits: list[tuple[int, int]]) -> list[dict]:
        """Longest verbatim matches: window hits of one item that continue each other, joined."""
        places = sorted((item, at - start, at, int(self.size[k])) for at, k in hits for item, start in self.where[k])
        out: list[dict] = []
        before = None
        for item, diagonal, at, size in places:
            if before == (item, diagonal, at - 1):
                out[-1]["length"] += 1
            else:
                out.append({"start": at, "length": size, "item_id": self.items[item], "item_start": at - diagonal})
            before = (item, diagonal, at)
        return out


def benchmark_blocks(items: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """The benchmark's items in blocks of about ``block_words`` words, whatever its size."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        words = words_of(row.text or "")
        if words:
            block.append((row.item_id, words))
            size += len(words)
        if size >= block_words:
            yield BenchmarkBlock(block, window)
            block, size = [], 0
    if block:
        yield BenchmarkBlock(block, window)


def _search(docs: DataFrame, keep: list[str], block: BenchmarkBlock | None, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def make(texts: list[str]) -> dict[str, list]:
        block = shared.value
        split = [words_of(t) for t in texts]
        # One array for the shard; the empty word between documents is in no benchmark.
        ends = np.cumsum([len(w) + 1 for w in split])
        hits: list[list] = [[] for _ in texts]
        if block is not None:
            for at, k in block.find([w for words in split for w in (*words, b"")]):
                doc = int(np.searchsorted(ends, at, side="right"))
                hits[doc].append((at - int(ends[doc]) + len(split[doc]) + 1, k))
        return {"n_words": [len(w) for w in split], "found": [block.matches(h) if h else [] for h in hits]}

    return map_texts(docs, keep, f"n_words long, found {MATCHES}", make, text)


def _covered(found) -> object:
    """Words inside any match: matches in order of their start, each adding what lies beyond the last end."""
    spans = F.array_sort(F.transform(found, lambda m: F.struct(m["start"].alias("s"), (m["start"] + m["length"]).alias("e"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("e"))
    return F.aggregate(
        spans, zero,
        lambda acc, m: F.struct(
            (acc["n"] + F.greatest(m["e"] - F.greatest(m["s"], acc["e"]), F.lit(0).cast("long"))).alias("n"),
            F.greatest(acc["e"], m["e"]).alias("e"),
        ),
        lambda acc: acc["n"],
    )


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = 10, block_words: int = BLOCK_WORDS, text: str = "text"
) -> DataFrame:
    """Longest verbatim matches of benchmark items in every document.

    ``benchmark`` has ``item_id, text``.  Returns the ``keep`` columns of
    ``docs`` with ``n_words``, ``n_hit`` (words inside a match) and ``matches``
    (start, length, item_id, item_start, in words).  Items without an id are
    searched for too; their matches have a null item_id.  A match has at least
    ``window`` words, or all words of a shorter item.  Null and empty texts have
    no words.  A benchmark beyond ``block_words`` words is searched for in
    blocks, one pass over the documents each.
    """
    blocks = benchmark_blocks(benchmark, window, block_words)
    block = next(blocks, None)
    columns = list(dict.fromkeys([*keep, text]))
    source, before = docs.select(*columns), []
    while True:
        following = next(blocks, None)
        done = _search(source, [*(columns if following else keep), *before], block, text)
        matches = F.concat("matches", "found") if before else F.col("found")
        done = done.withColumn("matches", matches).drop("found")
        if following is None:
            return done.select(*keep, "n_words", _covered(F.col("matches")).alias("n_hit"), "matches")
        source, block, before = materialize(done.drop("n_words")), following, ["matches"]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark match, all columns unchanged."""
    rows = numbered(docs)
    return restored(match_benchmark(rows, benchmark, rows.columns, window, text=text_column(docs)).filter(F.col("n_hit") == 0), docs)
