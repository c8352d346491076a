"""Matching status texts against tracked phrases.

A text matches a phrase when every word of the phrase occurs as a whole word
of the text, in any order, case ignored.  Words are maximal runs of Unicode
letters, decimal digits and underscores.  A phrase with no words matches nothing.

The tracked phrases are a settings table.  They are read once and held as a
constant hash table, each phrase under its rarest word.  A text looks up its own
words there and compares only the phrases it finds, so the cost hardly depends on
the number of phrases, and matching is a narrow pass with no join and no shuffle.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.config import LANGUAGE

# Separator between words: anything that is not a letter, a digit or an underscore.
WORD_SEPARATOR = r"[^\p{L}\p{Nd}_]+"


def text_words(text: Column) -> Column:
    """Distinct lower-cased words of a text (empty for a null text)."""
    tokens = F.split(F.coalesce(text, F.lit("")), WORD_SEPARATOR, -1)
    return F.array_distinct(F.transform(F.array_remove(tokens, ""), lambda w: F.lower(w)))


def load_phrases(phrases: DataFrame) -> list[tuple[int, list[str]]]:
    """Read all tracked phrases as (phrase_id, words), split like the texts."""
    rows = phrases.select("phrase_id", text_words(F.col("phrase")).alias("words")).collect()
    return [(int(r.phrase_id), list(r.words)) for r in rows]


def _phrase_table(phrases: list[tuple[int, list[str]]]) -> list[list[dict]]:
    """Every phrase filed under its rarest word: the one that the fewest phrases share, at the place its hash gives."""
    uses = Counter(w for _, words in phrases for w in words)
    table: list[list[dict]] = [[] for _ in range(1 << (2 * len(phrases)).bit_length())]
    for phrase_id, words in phrases:
        if words:
            rarest = min(words, key=lambda w: (uses[w], -len(w), w))
            table[zlib.crc32(rarest.encode()) % len(table)].append({"id": phrase_id, "words": words})
    return table


def matched_phrase_ids(words: Column, phrases: list[tuple[int, list[str]]]) -> Column:
    """Array of the distinct ids of the phrases a text's words match."""
    table = _phrase_table(phrases)
    places = F.from_json(F.lit(json.dumps(table)), "array<array<struct<id bigint, words array<string>>>>")

    def matching(words: Column) -> Column:
        filed = F.flatten(F.transform(words, lambda w: F.get(places, (F.crc32(w) % len(table)).cast("int"))))
        found = F.filter(filed, lambda p: F.forall(p["words"], lambda w: F.array_contains(words, w)))
        return F.array_distinct(F.transform(found, lambda p: p["id"]))

    return F.transform(F.array(words), matching)[0]  # as a list's only item, the words are split once a text


def matches_any(words: Column, phrases: list[tuple[int, list[str]]]) -> Column:
    return F.size(matched_phrase_ids(words, phrases)) > 0


def is_collected(statuses_lang: Column, words: Column, phrases) -> Column:
    """The collector keeps statuses in its language (exact match) that match a phrase."""
    return (statuses_lang == F.lit(LANGUAGE)) & matches_any(words, phrases)
