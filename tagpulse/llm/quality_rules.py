"""Quality filtering with thresholds that adapt to each language and source.

Every document gets a few measures.  Mergeable quantile sketches hold their
distribution per language and source; merged over sources, they hold it per
language, which serves groups too small to speak for themselves.  A document
is kept if each measure lies within a fence around its group's quartiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import map_texts
from tagpulse.sources.workspace import materialize

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Measures with the smallest spread that counts as normal variation.
MEASURES = {"word_length": 0.4, "symbol_ratio": 0.04, "repeat_ratio": 0.07, "dup_line_ratio": 0.1}

_WEIGHTS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[str]) -> int:
    """Words inside windows of 8 words that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    if len(numbers) == len(words):
        return 0
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    keys = sum(mixed[k : k + n] * _WEIGHTS[k] for k in range(WINDOW))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(starts, at, 1)
    np.add.at(starts, at + WINDOW, -1)
    return int((np.cumsum(starts) > 0).sum())


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, repeated words and lines with a word."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
    )


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    return map_texts(
        docs, keep, ", ".join(f"{n} long" for n in names), lambda texts: dict(zip(names, map(list, zip(*map(measure, texts)))))
    )


def _ratios(measured: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return measured.withColumns({
        "word_length": F.col("word_chars") / words, "symbol_ratio": F.col("n_symbols") / words,
        "repeat_ratio": F.col("n_repeat_words") / words, "dup_line_ratio": F.col("n_dup_lines") / lines,
    })


def _fence(measure: str, least: float, width: float, own: Column) -> Column:
    """Accepted range from the quartiles of a group and of its language, the group's weighing ``own``."""
    low, high = (
        own * F.kll_sketch_get_quantile_double(measure, F.lit(q)) + (1 - own) * F.kll_sketch_get_quantile_double(f"all_{measure}", F.lit(q))
        for q in (0.25, 0.75)
    )
    spread = width * F.greatest(high - low, F.lit(least))
    return F.struct((low - spread).alias("low"), (high + spread).alias("high"))


def adaptive_fences(measured: DataFrame, width: float = 4.0, language_docs: int = 200) -> DataFrame:
    """One row per ``lang, source`` with the accepted range of every measure.

    A group's own quartiles are blended with those of its whole language, which
    weigh as much as ``language_docs`` documents; so ranges change smoothly as a
    group grows.  Null languages and sources are groups like any other.
    """
    sketches = materialize(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    ))
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    both = sketches.join(merged.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
    own = F.col("n") / (F.col("n") + language_docs)
    return both.select("lang", "source", *(_fence(m, s, width, own).alias(m) for m, s in MEASURES.items()))


def apply_quality_rules(docs: DataFrame, keep: list[str], width: float = 4.0, language_docs: int = 200) -> DataFrame:
    """Measures and verdict of every document (``text, lang, source``).

    Returns ``keep``, the counts of ``measure``, ``base_failed`` (fewer than 20
    words, or over 30 % of them repeated) and ``kept``.  A null text has no words.
    """
    columns = [*keep, "lang", "source"]
    source = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(columns)), "text")
    names = [f"k{i}" for i in range(len(columns))]
    measured = measure_texts(source, names).withColumnsRenamed({names[-2]: "lang", names[-1]: "source"})
    measured = materialize(_ratios(measured))
    fences = adaptive_fences(measured, width, language_docs).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(F.col(m).alias(f"fence_{m}") for m in MEASURES)
    )
    judged = measured.join(
        fences, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col(f"fence_{m}.low"), F.col(f"fence_{m}.high"))
    return judged.select(
        *(F.col(n).alias(c) for n, c in zip(names, keep)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"),
    )
