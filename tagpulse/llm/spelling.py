"""Spelling variants: words one letter apart, found by search schemes over suffix ranks.

Two words one letter apart agree on the whole first or the whole second half of
the shorter one.  A search therefore matches one half exactly and extends across
the other, allowing one letter more, less or other.  It reads leftwards through
an FM-index of the words laid end to end between delimiters: every step narrows an
interval of suffix ranks.  For the mirrored search the words are reversed.

Words are dealt out by the half they must share, so an index holds only words that
can be near each other; a half that very many words share is split into blocks,
each searched by all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.workspace import materialize

INDEX_WORDS = 50_000
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters, with A-Z in lower case; a null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("run"))
    # translate is slow, so words already in lower case pass by it
    return runs.select("doc_id", F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and where each word starts (one entry more than words)."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters, np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])


class SuffixRanks:
    """FM-index of different words; letters are numbered from 1, and 0 delimits words."""

    def __init__(self, words: list[str]):
        self.known = dict.fromkeys(words)
        self.words = list(self.known)
        points, starts = _codes(self.words)
        self.letters = np.unique(points)
        text = np.append(np.insert(np.searchsorted(self.letters, points) + 1, starts[:-1], 0), 0)
        self.size = len(text)
        order = self._sorted_suffixes(text)
        before = text[order - 1]
        rows = np.argsort(before, kind="stable")
        self.steps = before[rows] * self.size + rows  # the rows that each letter precedes, letter by letter
        self.word_at = np.searchsorted(starts[:-1] + np.arange(len(self.words)), order[: len(self.words) + 1])

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Start positions in order of the suffixes, comparing twice as many letters in every round."""
        rank, width = text, 1
        while True:
            following = np.zeros_like(rank)
            following[:-width] = rank[width:] + 1
            key = rank * (len(text) + 2) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            if rank[order[-1]] == len(text) - 1:
                return order
            width *= 2

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with ``letter`` followed by what the given intervals begin with."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries and of indexed words whose one difference lies in the query's first half."""
        points, starts = _codes(queries)
        at = np.searchsorted(self.letters, points)
        found = self.letters[np.minimum(at, len(self.letters) - 1)] == points
        text = np.append(np.where(found, at + 1, len(self.letters) + 1), 0)
        own = np.fromiter((q in self.known for q in queries), np.int64, len(queries))
        length = np.diff(starts)
        free = (length + 1) // 2
        everywhere = np.arange(1, len(self.letters) + 1)

        low, high = self.extend(0, np.zeros(len(queries), np.int64), np.full(len(queries), self.size))
        # query, letters still to read, interval, and whether the difference has been used
        state = np.stack([np.arange(len(queries)), length, low, high, np.zeros(len(queries), np.int64)])
        hits: list[np.ndarray] = []
        while state.shape[1]:
            q, left, low, high, used = state
            letter = text[starts[q] + left - 1]
            done = (left == 0) & (used == 1)
            first, last = self.extend(0, low[done], high[done])
            hits.append(np.stack([q[done], first])[:, last > first])

            reads = (left > 0) & ((used == 1) | (left > free[q]))
            first, last = self.extend(letter[reads], low[reads], high[reads])
            parts = [np.stack([q[reads], left[reads] - 1, first, last, used[reads]])]

            q, left, low, high, letter = (x[~reads & ~done] for x in (q, left, low, high, letter))
            rest = left > 0
            parts.append(np.stack([q, left - 1, low, high, np.ones_like(q)])[:, rest])  # the other word lacks this letter
            first, last = (x.ravel() for x in self.extend(everywhere, low[:, None], high[:, None]))
            some = last > first
            q, left, letter = (np.repeat(x, len(everywhere))[some] for x in (q, left, letter))
            first, last, read = first[some], last[some], np.tile(everywhere, len(low))[some]
            parts.append(np.stack([q, left, first, last, np.ones_like(q)]))  # it has one more
            parts.append(np.stack([q, left - 1, first, last, (read != letter).astype(np.int64)])[:, left > 0])
            state = np.concatenate(parts, axis=1)
            # without a difference so far, an interval that holds only the query itself leads nowhere
            state = state[:, state[3] - state[2] > np.where(state[4] == 0, own[state[0]], 0)]
        query, row = np.concatenate(hits, axis=1)
        return query, self.word_at[row]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an index of a partition's first rows and search it for the words of the others."""
    words: list[str] = []
    index = None
    for batch in batches:
        some, searched = batch.column("word").to_pylist(), batch.column("searched").to_numpy(zero_copy_only=False)
        split = int(np.searchsorted(searched, True))
        words += some[:split]
        if split < len(some) and words:
            index = index or SuffixRanks(words)
            query, match = index.near(some[split:])
            pairs = {(some[split + q], index.words[m]) for q, m in zip(query.tolist(), match.tolist())}
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (zip(*pairs) if pairs else ([], []))], names=["word", "near"])


def _near_by_first_half(words: DataFrame, total: int, index_words: int) -> DataFrame:
    """Pairs ``word, near`` that differ in the first half of ``word``."""
    size = F.length("word")
    ending = lambda n: F.expr(f"right(word, {n})")
    shared = F.array_distinct(F.array(ending("length(word) div 2"), ending("(length(word) - 1) div 2")))
    indexed = words.select("word", F.explode(shared).alias("half"))
    crowded = indexed.groupBy("half").agg(F.ceil(F.count("*") / index_words).alias("blocks")).filter(F.col("blocks") > 1)
    blocks = F.coalesce("blocks", F.lit(1))
    stored = indexed.join(crowded, "half", "left").select("half", F.pmod(F.xxhash64("word"), blocks).alias("block"), F.lit(False).alias("searched"), "word")
    queries = words.select("word", ending("length(word) div 2").alias("half")).join(crowded, "half", "left").select(
        "half", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.lit(True).alias("searched"), "word"
    )
    dealt = stored.unionByName(queries).repartition(2 * total // index_words + 1, "half", "block").sortWithinPartitions("searched")
    return dealt.select("searched", "word").mapInArrow(_search, "word string, near string")


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """All ordered pairs ``word, near`` of different words one inserted, deleted or replaced letter apart.

    ``words`` has one column ``word`` of distinct strings of two or more letters.
    """
    total = words.count()
    mirrored = words.select(F.reverse("word").alias("word"))
    pairs = _near_by_first_half(words, total, index_words).unionByName(
        _near_by_first_half(mirrored, total, index_words).select(F.reverse("word").alias("word"), F.reverse("near").alias("near"))
    )
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def group_variants(occurrences: DataFrame, min_chars: int = 5, min_count: int = 3, index_words: int = INDEX_WORDS) -> DataFrame:
    """Group the words of a corpus with the spelling that each is probably meant for.

    Takes one row per occurrence with a column ``word``; other columns and null
    words are ignored.  Words of at least ``min_chars`` letters and ``min_count``
    occurrences are returned as ``word, form, root, n, n_near, form_n``:
    ``form`` is the most frequent near word (ties: the first in code-point order)
    if it occurs at least twice as often, else null; ``root`` is where the forms lead.
    """
    counts = occurrences.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counts.filter(F.col("n") >= min_count))
    pairs = near_words(words.select("word"), index_words)
    best = pairs.join(words.select(F.col("word").alias("near"), "n"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    )
    clear = -F.col("best.less") >= 2 * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, -F.col("best.less")).alias("form_n"),
    ))
    # Every form occurs twice as often as its word, so chains are short; each round doubles the distance covered.
    links = formed.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            break
        links = links.drop("moved")
    return formed.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
