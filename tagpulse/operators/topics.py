"""Latent Dirichlet allocation by variational Bayes, where every pass goes on from the last one's topic weights.

Texts are held as blocks of numbered words beside the topic weights found for them so
far.  A pass improves the weights of all texts under the current topics, then learns the
topics anew from all of them.  As the weights start where the last pass left them, a few
steps a pass are enough, and no pass makes the fit worse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_WORDS = 1 << 17
STEPS_A_PASS = 5  # the next pass goes on from there
MAX_STEPS = 100
SETTLED = 1e-3


def _psi(x: np.ndarray) -> np.ndarray:
    """Digamma."""
    y = x + 3
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _psi_slope(x: np.ndarray) -> np.ndarray:
    """Trigamma."""
    y = x + 3
    z = 1 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42)) + 1 / x**2 + 1 / (x + 1) ** 2 + 1 / (x + 2) ** 2


def settle(
    words: np.ndarray, lengths: np.ndarray, weights: np.ndarray, topics: np.ndarray, alpha: np.ndarray, steps: int = MAX_STEPS
) -> np.ndarray:
    """The topic weights of texts of ``lengths`` words (none empty), starting from ``weights``; ``topics`` has a row per word."""
    weights, left, likely = weights.copy(), np.arange(len(lengths)), topics[words]
    for _ in range(steps):
        theta = np.exp(_psi(weights[left]))
        share = likely / np.einsum("nk,nk->n", likely, np.repeat(theta, lengths, axis=0))[:, None]
        new = alpha + theta * np.add.reduceat(share, np.cumsum(lengths) - lengths, axis=0)
        moving = np.abs(new - weights[left]).mean(axis=1) > SETTLED
        weights[left] = new
        if not moving.any():
            break
        if moving.mean() < 0.8:
            likely, left, lengths = likely[np.repeat(moving, lengths)], left[moving], lengths[moving]
    return weights


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of about ``BLOCK_WORDS`` words: all words in a row, and the length of each text."""
    for batch in batches:
        texts = batch.column(0)
        ends = texts.offsets.to_numpy()
        words, lengths = texts.flatten().to_numpy(zero_copy_only=False), np.diff(ends)
        cuts = np.flatnonzero(np.diff((ends[:-1] - ends[0]) // BLOCK_WORDS)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(lengths)]):
            inside = words[ends[first] - ends[0] : ends[last] - ends[0]]
            yield pa.RecordBatch.from_pydict({"words": [inside.astype("i4").tobytes()], "lengths": [lengths[first:last].astype("i4").tobytes()]})


def _pass(blocks: Iterator[tuple], model) -> Iterator[tuple]:
    """Blocks with their new weights, then what the topics are learnt from: word shares, sum of log weights, number of texts."""
    topics, alpha = model.value
    shares, logs, texts = np.zeros(topics.shape), np.zeros(len(alpha)), 0
    for words, lengths, weights in blocks:
        weights = settle(words, lengths, weights, topics, alpha, STEPS_A_PASS)
        theta = np.repeat(np.exp(_psi(weights)), lengths, axis=0)
        theta /= np.einsum("nk,nk->n", topics[words], theta)[:, None]
        for k in range(len(alpha)):
            shares[:, k] += np.bincount(words, theta[:, k], len(topics))
        logs += (_psi(weights) - _psi(weights.sum(axis=1, keepdims=True))).sum(axis=0)
        texts += len(lengths)
        yield words, lengths, weights
    yield shares * topics, logs, texts


def _learnt(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (row for row in rows if isinstance(row[2], int))


def _texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (row for row in rows if not isinstance(row[2], int))


def _start(row, k: int) -> tuple:
    words, lengths = np.frombuffer(row.words, "i4"), np.frombuffer(row.lengths, "i4")
    return words, lengths, np.ones((len(lengths), k), "f4")


def _likely(counts: np.ndarray) -> np.ndarray:
    """exp(E[log p(word | topic)]) of topics given by their Dirichlet parameters, a row per word."""
    return np.exp(_psi(counts) - _psi(counts.sum(axis=0))).astype("f4")


def _fitted_alpha(alpha: np.ndarray, logs: np.ndarray, texts: int) -> np.ndarray:
    """One Newton step towards the prior weights that suit the texts' mean log weights; unchanged where it would leave them negative."""
    slope = texts * (_psi(alpha.sum()) - _psi(alpha)) + logs
    curve, common = -texts * _psi_slope(alpha), texts * _psi_slope(alpha.sum())
    shift = (slope / curve).sum() / (1 / common + (1 / curve).sum())
    new = alpha - (slope - shift) / curve
    return new if (new > 0).all() else alpha


def fit(texts: DataFrame, vocabulary: int, k: int, passes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Learn ``k`` topics from all ``texts`` (one column: an array of word numbers below ``vocabulary``, not empty).

    Returns the topics' Dirichlet parameters, a row per word, and the prior weight of each topic.
    """
    sc = texts.sparkSession.sparkContext
    packed = texts.mapInArrow(_blocks, "words binary, lengths binary")
    state: RDD = packed.rdd.coalesce(sc.defaultParallelism).map(partial(_start, k=k)).persist(StorageLevel.MEMORY_AND_DISK)
    counts, alpha = np.random.default_rng(seed).gamma(100, 0.01, (vocabulary, k)), np.full(k, 1 / k)
    for _ in range(passes):
        model = sc.broadcast((_likely(counts), alpha.astype("f4")))
        new = state.mapPartitions(_texts).mapPartitions(partial(_pass, model=model)).persist(StorageLevel.MEMORY_AND_DISK)
        shares, logs, number = new.mapPartitions(_learnt).treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b)))
        state.unpersist()
        state = new
        if not number:
            break
        counts, alpha = shares + 1 / k, _fitted_alpha(alpha, logs, number)
    state.unpersist()
    return counts, alpha


def topic_shares(texts: DataFrame, words: str, counts: np.ndarray, alpha: np.ndarray, out: str = "topics") -> DataFrame:
    """``texts`` with the share of each topic in them, all zero for a text without ``words``."""
    model = texts.sparkSession.sparkContext.broadcast((_likely(counts), alpha.astype("f4")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = model.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(words))
            lengths, numbers = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
            filled = lengths > 0
            shares = np.zeros((len(lengths), len(prior)))
            if filled.any():
                found = settle(numbers, lengths[filled], np.ones((filled.sum(), len(prior)), "f4"), topics, prior)
                shares[filled] = found / found.sum(axis=1, keepdims=True)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), len(prior)).cast(pa.list_(pa.float64()))
            others = [n for n in batch.schema.names if n != words]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), flat], [*others, out])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields if f.name != words)
    return texts.mapInArrow(run, f"{kept}, {out} array<double>")
