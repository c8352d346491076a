"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

A fingerprint has eight bytes.  Two fingerprints within ``max_bits`` differing
bits share at least ``8 - max_bits`` bytes in place.  Split into
``max_bits + 2`` runs of positions, they agree on at least two whole runs, so
the inverted index lists fingerprints under the bytes of every two runs.
Pairs within a list are tallied by the bytes they share in place, those that
reach the guaranteed count are kept, and the differing bits are verified.

A list longer than ``list_limit`` would give too many pairs.  Its members are
linked exactly by another way: each is filed under every value within
``max_bits / 2`` flips, and those that meet under one value are linked to the
smallest.  Only different fingerprints are indexed; copies share one entry.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import map_texts, numbered, restored, text_column
from tagpulse.operators.components import connected_components
from tagpulse.sources.workspace import materialize

SEED = 42


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
    ones = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_texts(docs: DataFrame, keep: list[str], shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``keep`` columns with ``fingerprint`` (long); a null text counts as empty."""
    return map_texts(
        docs, keep, "fingerprint long", lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}, text
    )


def _list_keys(fp: Column, max_bits: int) -> Column:
    """One value for every two runs of byte positions, with the other bytes cleared."""
    runs = np.array_split(np.arange(8), max_bits + 2)
    masks = [sum(0xFF << (8 * int(p)) for p in (*a, *b)) for a, b in combinations(runs, 2)]
    return F.array(*(F.struct(F.lit(i).alias("runs"), fp.bitwiseAND(F.lit(_signed(m))).alias("bytes")) for i, m in enumerate(masks)))


def _shared_bytes(a: Column, b: Column) -> Column:
    differing = a.bitwiseXOR(b)
    return sum(F.when(differing.bitwiseAND(F.lit(_signed(0xFF << (8 * p)))) == 0, 1).otherwise(0) for p in range(8))


def _flips(max_bits: int) -> list[int]:
    return [_signed(sum(1 << b for b in bits)) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2, list_limit: int = 16) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits`` (0, 2 or 4) differing bits of each other.

    ``fingerprints`` has one column of distinct longs.  Every edge is a true
    link; links inside a dense list may be given by way of its smallest member.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    fps = fingerprints.toDF("fp")
    lists = fps.select("fp", F.explode(_list_keys(F.col("fp"), max_bits)).alias("key")).select("fp", "key.*")
    sizes = lists.groupBy("runs", "bytes").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    sized = materialize(lists.join(sizes, ["runs", "bytes"]))

    short = sized.filter(F.col("size") <= list_limit).drop("size")
    a, b = F.col("a"), F.col("b")
    pairs = (
        short.withColumnRenamed("fp", "a").join(short.withColumnRenamed("fp", "b"), ["runs", "bytes"])
        .filter((a < b) & (_shared_bytes(a, b) >= 8 - max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
        .select("a", "b")
    )

    dense = sized.filter(F.col("size") > list_limit).select("fp").distinct()
    flips = F.array(*(F.lit(m) for m in _flips(max_bits)))
    met = (
        dense.select("fp", F.explode(F.transform(flips, lambda m: F.col("fp").bitwiseXOR(m))).alias("near"))
        .groupBy("near").agg(F.collect_set("fp").alias("members"))  # at most one member a flip
        .filter(F.size("members") > 1)
    )
    stars = met.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).filter(a != b)
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, list_limit: int = 16) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id, text`` and returns ``doc_id, fingerprint, component_id``
    for every row; ``component_id`` is the smallest doc_id of the group.  Null
    and blank texts have fingerprint 0.  A repeated row stays repeated, and a
    null doc_id names a group only if the group has no other.
    """
    rows = materialize(fingerprint_texts(docs, ["doc_id"], shingle_words))
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = materialize(classes)
    groups = connected_components(link_fingerprints(classes.select("fingerprint"), max_bits, list_limit))
    rooted = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Among rows that share this id, the smallest fingerprint wins and repeats
    go.  All columns of ``docs`` stay as they are.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
    chosen = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("lone")).agg(
        F.min(order).alias("kept")
    ).select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.fingerprint").alias("kept_fp"))
    rows = numbered(docs)
    key = F.col(text_column(docs, "doc_id"))
    marked = fingerprint_texts(rows, rows.columns, shingle_words, text_column(docs))
    kept = marked.join(chosen, key.eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("kept_fp")), "left_semi")
    return restored(kept.dropDuplicates([text_column(docs, "doc_id"), "fingerprint"]), docs)
