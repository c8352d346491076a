"""Hard negatives: vectors that score nearly as high as an anchor's true partners but carry another label.

Every task streams its share of the vectors past a slice of the anchors.  Vectors
are sorted into buckets of similar length.  An anchor's current threshold, divided
by its length and the bucket's, bounds the cosine a partner must reach: beyond 1 the
whole bucket is skipped, otherwise it gives the range in which the partner's value
of each coordinate must lie.  The anchor's strongest coordinates look up their ranges
in the bucket's sorted lists; where a range is narrow, only vectors inside all of
them are scored, else the whole bucket is, by one matrix product.

Anchors are handled ``slice_rows`` at a time, so what tasks hold and what is
broadcast stays bounded however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 50_000
BUCKET_ROWS = 4096
SCORED_AT_ONCE = 1 << 22
FOCUS = 3


@dataclass
class Vectors:
    """Rows with a label and whole-number components."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], self.lengths[rows])


def read_vectors(rows: pa.Table, scale: int, width: int | None = None) -> Vectors:
    """The usable rows, each component multiplied by ``scale`` and rounded down.

    Rows with a component that is null or isn't finite are left out.  Shorter
    vectors count as followed by zeros; components beyond ``width`` don't matter.
    """
    lists = rows["embedding"]
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    flat = pc.list_flatten(lists).to_numpy().astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    usable = np.ones(len(sizes), bool)
    usable[row[~np.isfinite(flat)]] = False
    width = int(sizes.max(initial=0)) if width is None else width
    inside = (place < width) & usable[row]
    values = np.zeros((len(sizes), width))
    values[row[inside], place[inside]] = np.floor(scale * flat[inside])
    return Vectors(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), values, np.sqrt((values**2).sum(1))).take(usable)


@dataclass
class Searches:
    """What is looked for: ``k`` best partners per search, with scores from ``least`` to ``most``."""

    anchors: Vectors
    anchor: np.ndarray  # row of each search's anchor
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    k: int


class Best:
    """The ``k`` best partners found so far for every search; ties go to the smaller id."""

    def __init__(self, searches: Searches):
        self.k = searches.k
        self.search = self.score = self.partner = np.zeros(0, np.int64)
        self.threshold = searches.least.copy()

    def add(self, search: np.ndarray, score: np.ndarray, partner: np.ndarray) -> None:
        search, score, partner = (np.concatenate(x) for x in ((self.search, search), (self.score, score), (self.partner, partner)))
        order = np.lexsort((partner, -score, search))
        search, score, partner = search[order], score[order], partner[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.k
        self.search, self.score, self.partner = search[kept], score[kept], partner[kept]
        full = place == self.k - 1
        self.threshold[search[full]] = np.maximum(self.threshold[search[full]], score[full])


def _feasible(bucket: Vectors, anchors: Vectors, cosine: np.ndarray, focus: int = FOCUS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Searches whose coordinate ranges are narrow, with the pairs (search, row) that lie in all of them."""
    units = bucket.values / np.maximum(bucket.lengths, 1)[:, None]
    order = np.argsort(units, axis=0)
    sorted_units = np.take_along_axis(units, order, axis=0)
    own = anchors.values / np.maximum(anchors.lengths, 1)[:, None]
    strongest = np.argsort(-np.abs(own), axis=1)[:, :focus]
    angle = np.arccos(np.clip(np.take_along_axis(own, strongest, axis=1), -1, 1))
    reach = np.arccos(np.clip(cosine, -1, 1))[:, None]
    low = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9
    high = np.cos(np.maximum(angle - reach, 0)) + 1e-9
    first, last = np.zeros_like(strongest), np.zeros_like(strongest)
    for c in np.unique(strongest):
        here = strongest == c
        first[here] = np.searchsorted(sorted_units[:, c], low[here], side="left")
        last[here] = np.searchsorted(sorted_units[:, c], high[here], side="right")
    narrowest = np.argmin(last - first, axis=1)
    pick = np.arange(len(cosine)), narrowest
    counts = (last - first)[pick]
    narrow = np.flatnonzero(counts * 8 < len(units))
    counts = counts[narrow]
    search = np.repeat(narrow, counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[pick][narrow], counts)
    row = order[at, np.repeat(strongest[pick][narrow], counts)]
    for f in range(strongest.shape[1]):
        value = units[row, strongest[search, f]]
        inside = (value >= low[search, f]) & (value <= high[search, f])
        search, row = search[inside], row[inside]
    return narrow, search, row


def _exact_type(anchors: Vectors, bucket: Vectors) -> type:
    """The fastest number type in which no sum of products is rounded."""
    bound = anchors.lengths.max(initial=0) * bucket.lengths.max(initial=0)
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def search_bucket(bucket: Vectors, wanted: Searches, best: Best) -> None:
    """Add the bucket's partners that can still enter the best of each search."""
    anchors, number = wanted.anchors, _exact_type(wanted.anchors, bucket)
    limit = anchors.lengths[wanted.anchor] * bucket.lengths.max()
    # A threshold of zero or less bounds nothing.
    cosine = np.where(best.threshold > 0, best.threshold / np.maximum(limit, 1e-300), -1.0)
    open_searches = np.flatnonzero(cosine <= 1 + 1e-9)
    if not len(open_searches):
        return
    narrow, search, row = _feasible(bucket, anchors.take(wanted.anchor[open_searches]), cosine[open_searches])
    values, partners = anchors.values.astype(number), bucket.values.astype(number)

    def keep(search: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        own = wanted.anchor[search]
        fits = (score >= best.threshold[search]) & (score <= wanted.most[search])
        fits &= ((anchors.labels[own] == bucket.labels[row]) == wanted.same_label) & (anchors.ids[own] != bucket.ids[row])
        best.add(search[fits], score[fits], bucket.ids[row[fits]])

    search = open_searches[search]
    step = max(1, SCORED_AT_ONCE // max(1, values.shape[1]))
    for i in range(0, len(search), step):
        s, r = search[i : i + step], row[i : i + step]
        keep(s, r, np.einsum("ij,ij->i", values[wanted.anchor[s]], partners[r]).astype(np.int64))
    rest = np.delete(open_searches, narrow)
    step = max(1, SCORED_AT_ONCE // len(partners))
    for i in range(0, len(rest), step):
        some = rest[i : i + step]
        rows, of = np.unique(wanted.anchor[some], return_inverse=True)
        scores = (values[rows] @ partners.T)[of]
        at, row = np.nonzero((scores >= best.threshold[some, None]) & (scores <= wanted.most[some, None]))
        keep(some[at], row, scores[at, row].astype(np.int64))


def _find_partners(vectors: DataFrame, wanted: Searches, scale: int) -> DataFrame:
    """``search, score, partner``: the best partners of every search within each task's share of the vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        best, size = Best(wanted), 64  # small buckets first, which soon give useful thresholds
        for batch in batches:
            share = read_vectors(pa.Table.from_batches([batch]), scale, wanted.anchors.values.shape[1])
            share = share.take(np.argsort(-share.lengths, kind="stable"))
            start = 0
            while start < len(share.ids):
                search_bucket(share.take(np.arange(start, min(start + size, len(share.ids)))), wanted, best)
                start, size = start + size, min(2 * size, BUCKET_ROWS)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.search, best.score, best.partner)], names=["search", "score", "partner"])

    found = vectors.mapInArrow(run, "search long, score long, partner long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "partner")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted.k)


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down, without products beyond 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _mine_slice(vectors: DataFrame, anchors: Vectors, positives: int, negatives: int, low: int, high: int, scale: int) -> DataFrame:
    count = len(anchors.ids)
    lowest, highest = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max
    wanted = Searches(anchors, np.arange(count), np.full(count, lowest), np.full(count, highest), True, positives)
    pairs = _find_partners(vectors, wanted, scale).select("search", "score", "partner").toArrow()
    anchor, score, partner = (pairs[c].to_numpy() for c in ("search", "score", "partner"))
    windows = Searches(anchors, anchor, -_percent(-score, low), _percent(score, high), False, negatives)
    known = vectors.sparkSession.createDataFrame(
        pa.table({"search": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": partner, "positive_score": score})
    )
    return _find_partners(vectors, windows, scale).join(known, "search").select(
        "anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """The best-scoring rows of another label within ``low`` to ``high`` percent of each positive's score.

    Takes ``vec_id`` (long), ``label`` (whole number) and ``embedding``; other columns are
    ignored.  A score is the inner product of the components after scaling and
    rounding down, and must fit 63 bits; ties go to the smaller vec_id.  An anchor's
    positives are its ``positives`` best other rows of the same label.  Rows with
    anything null or not finite take no part.  Of a vec_id given more than once, each row is a partner.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    given = whole.dropna(subset=["vec_id", "label", "embedding"])
    rows, anchors = given.drop("anchor"), given.filter("anchor").drop("anchor").dropDuplicates(["vec_id"])
    slices = max(1, math.ceil(anchors.count() / slice_rows))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(slices))
    found = (
        _mine_slice(rows, read_vectors(anchors.filter(part == i).toArrow(), scale), positives, negatives, low, high, scale) for i in range(slices)
    )
    return reduce(DataFrame.unionByName, found)
