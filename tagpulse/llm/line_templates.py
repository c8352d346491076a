"""Removal of lines whose template recurs across documents.

A log-template tree of fixed depth sorts lines by their number of tokens and
their leading tokens.  Tokens with a digit are variable fields.  Below the
leading tokens, a longer line belongs to one template per stretch of its
remaining tokens, in which that stretch is the variable field; so lines that
differ in one place meet under a common template, and counting templates needs
no order of arrival and no list of a leaf's lines.

A template found in enough documents is recurring: two are enough where its
lines are long and nearly the same, as chance doesn't repeat those; short or
mostly variable templates need more.  The document with the smallest doc_id
keeps its lines; all others lose them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagpulse.llm.texts import map_texts
from tagpulse.sources.workspace import materialize

FIELD = "<*>"
DIGIT = re.compile(r"\d")
# Scripts without spaces between words: about two Chinese or Japanese letters make a word, about four Thai, Lao, Tibetan, Burmese or Khmer ones.
DENSE = "\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"
LONG = "\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf"
UNSPACED = re.compile(f"[{DENSE}{LONG}]")
PIECES = re.compile(f"[{DENSE}]{{1,2}}|[{LONG}]{{1,4}}|[^\\s{DENSE}{LONG}]+")


def line_tokens(line: str) -> list[str]:
    """Words of a line; where a script has no spaces, pieces of about a word's length."""
    return line.split() if line.isascii() or not UNSPACED.search(line) else PIECES.findall(line)


def line_templates(tokens: list[str], depth: int, stretches: int, min_constants: int) -> list[tuple[str, int]]:
    """Templates of a line with their number of constant tokens: all tokens, then one template per variable stretch."""
    leaf = f"{len(tokens)} {' '.join(tokens[:depth])}"
    rest = tokens[depth:]
    size = -(-len(rest) // stretches)
    spans = [rest[i : i + size] for i in range(0, len(rest), size)] if rest else []
    parts = [" ".join(span) for span in spans]
    constant = len(tokens) - tokens.count(FIELD)
    out = [("\n".join([leaf, *parts]), constant)]
    if len(tokens) - size >= min_constants:
        for i, span in enumerate(spans):
            out.append(("\n".join([leaf, *parts[:i], FIELD, *parts[i + 1 :]]), constant - len(span) + span.count(FIELD)))
    return out


def template_keys(line: str, depth: int, stretches: int, min_tokens: int, min_constants: int) -> Iterator[int]:
    """Signed 64-bit keys of the templates that a line belongs to.

    A key is odd if the template's lines are long and nearly the same: at least
    ``min_constants`` tokens and three quarters of all are constant.  Where
    numbers as variable fields leave too few, the numbers themselves also count.
    """
    tokens = line_tokens(line)
    if len(tokens) < min_tokens:
        return
    enough = max(min_constants, 0.75 * len(tokens))
    numbers = DIGIT.search(line)
    masked = [FIELD if DIGIT.search(t) else t for t in tokens] if numbers else tokens
    found = [(template, n >= enough) for template, n in line_templates(masked, depth, stretches, min_constants)]
    if numbers and len(tokens) >= min_constants and not all(close for _, close in found):
        exact = line_templates(tokens, depth, stretches, min_constants)
        found += [(template, True) for (template, n), (_, close) in zip(exact, found) if n >= enough and not close]
    for template, close in found:
        key = xxhash.xxh64_intdigest(template) & ~1 | close
        yield key - (1 << 64) if key >= 1 << 63 else key


def recurring_lines(
    docs: DataFrame, min_docs: int = 3, depth: int = 3, stretches: int = 4, min_tokens: int = 3, min_constants: int = 8,
    close_docs: int = 2,
) -> DataFrame:
    """Lines to drop: ``doc_id, text_hash, lines`` (numbers from 0) for each document that has any.

    ``min_docs`` documents make a template recurring (a repeated row counts as
    one more), or ``close_docs`` if its lines are long and nearly the same.
    Lines of fewer than ``min_tokens`` tokens are never dropped, and a stretch is
    variable only if ``min_constants`` tokens of the line are not.
    """

    def make(texts: list[str]) -> dict[str, list]:
        out = []
        for text in texts:
            seen: set[int] = set()
            found = []
            for number, line in enumerate(text.split("\n")):
                for key in template_keys(line, depth, stretches, min_tokens, min_constants):
                    found.append({"line": number, "key": key, "first": int(key not in seen)})
                    seen.add(key)
            out.append(found)
        return {"found": out}

    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    keyed = map_texts(source, ["doc_id", "text_hash"], "found array<struct<line:int,key:long,first:int>>", make)
    keyed = keyed.select("doc_id", "text_hash", F.explode("found").alias("f")).select("doc_id", "text_hash", "f.*")
    support = keyed.groupBy("key").agg(F.sum("first").alias("n_docs"), F.min("doc_id").alias("first_id"))
    needed = F.when(F.col("key").bitwiseAND(1) == 1, close_docs).otherwise(min_docs)
    recurring = materialize(support.filter(F.col("n_docs") >= needed).select("key", "first_id"))
    dropped = keyed.join(recurring, "key").filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    def clean(t: str | None, drop) -> str | None:
        if t is None or drop is None:
            return t
        gone = set(drop)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([clean(t, d) for t, d in zip(text, lines)], dtype=object)


def drop_recurring_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; every row and all other columns stay.

    ``settings`` are those of ``recurring_lines``.  A text may end up empty; a
    null text stays null.
    """
    lines = recurring_lines(docs, **settings).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("lines")
    )
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = whole.join(lines, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return joined.select(
        *((_without_lines("row.text", "lines") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns)
    )
