"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class in context times that of the
word in its class.  A softmax over classes adds up weights found by hashing the
previous word, the one before it (a skip feature) and both together.  Words
that are frequent enough have a class by frequency; all others have one by
their ending, which also gives unseen words a place.

Word counts cover all training texts.  Class weights are trained in rounds:
each round's tasks sum up, over their share of the texts, how often each
feature met each class and how often the model expected it; the driver moves
the weights by the scaled gradient and sends them out again.  Their size is a
parameter and doesn't grow with the data.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagpulse.llm.texts import map_texts, text_slices
from tagpulse.sources.workspace import materialize

END = "\n"  # can't be a word
HEAD_WORDS, HEAD_COUNT = 150_000, 3  # frequent words: at most so many, each seen so often
HEAD_CLASSES, TAIL_CLASSES = 20, 12
CLASSES = HEAD_CLASSES + TAIL_CLASSES
BUCKETS = 1 << 14
CHUNK = 1 << 12  # places at a time, so that their class scores stay in the processor's cache


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lowered, and the end token."""
    return [*text.encode().lower().split(), END.encode()]


def _tail_class(word: Column) -> Column:
    return F.crc32(F.substring(word.cast("binary"), -2, 2)) % TAIL_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, summed per slice of texts before the shuffle."""

    def make(texts: list[str]) -> dict[str, list]:
        counts: Counter = Counter()
        for text in texts:
            counts.update(words_of(text))
        none = [None] * (len(texts) - 1)  # the slice's counts stand in its first row
        return {"word": [b" ".join(counts).decode(), *none], "n": [list(counts.values()), *none]}

    counts = map_texts(docs, [], "word string, n array<long>", make).select(F.split("word", " ").alias("word"), "n")
    return counts.select(F.explode(F.arrays_zip("word", "n")).alias("c")).groupBy("c.word").agg(F.sum("c.n").alias("n"))


@dataclass
class HashedModel:
    """Frequent words with their classes and counts, class masses, and the hashed weights."""

    words: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    unseen: np.ndarray  # mass of unseen words, by tail class

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Word numbers of all texts in a row, each text's length, and the words outside the frequent ones."""
        split = [words_of(t) for t in texts]
        flat = [w for words in split for w in words]
        ids = np.fromiter(map(self.words.get, flat, [-1] * len(flat)), np.int64, len(flat))
        rare = [flat[i] for i in np.flatnonzero(ids < 0)]
        ids[ids < 0] = len(self.counts) + np.fromiter((zlib.crc32(w[-2:]) % TAIL_CLASSES for w in rare), np.int64, len(rare))
        return ids, np.array([len(w) for w in split]), rare

    def features(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Buckets of the previous word, the word before it and the pair; texts don't see each other."""
        place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        one, two = np.roll(ids, 1) + 1, np.roll(ids, 2) + 1
        one[place < 1] = 0
        two[place < 2] = 0
        mix = np.stack([one * 3, two * 3 + 1, (one * 1_000_003 + two) * 3 + 2]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix >> np.uint64(50)).astype(np.int64) % BUCKETS

    def class_scores(self, features: np.ndarray) -> np.ndarray:
        """Natural log-probability of every class at every place."""
        logits = self.bias + self.weights[features[0]]
        for f in features[1:]:
            logits += self.weights[f]
        logits -= logits.max(1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(1, keepdims=True))
        return logits

    def gradient(self, texts: list[str]) -> np.ndarray:
        """Seen and expected class counts of every bucket, summed over the texts: (2, BUCKETS, CLASSES)."""
        ids, lengths, _ = self.encode(texts)
        features, classes = self.features(ids, lengths), self.classes[ids]
        seen = sum(np.bincount(f * CLASSES + classes, minlength=BUCKETS * CLASSES) for f in features)
        expected = np.zeros((BUCKETS, CLASSES), np.float32)
        for at in range(0, len(ids), CHUNK):
            some = features[:, at : at + CHUNK]
            p = np.exp(self.class_scores(some))
            for f in some:
                order = np.argsort(f, kind="stable")
                ordered = f[order]
                heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                expected[ordered[heads]] += np.add.reduceat(p[order], heads, axis=0)
        return np.stack([seen.reshape(BUCKETS, CLASSES).astype(np.float32), expected])


def _level(count: Column) -> Column:
    """Word counts on a logarithmic scale of quarter doublings."""
    return F.floor(F.log2(count) * 4)


def _frequent_level(vocabulary: DataFrame) -> int:
    """The lowest level from which on there are at most HEAD_WORDS words."""
    sizes = vocabulary.filter(F.col("n") >= HEAD_COUNT).groupBy(_level(F.col("n")).alias("level")).count()
    level, words = 1 << 30, 0
    for row in sizes.orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > HEAD_WORDS:
            break
        level = row.level
    return level


def _start_model(frequent: DataFrame) -> HashedModel:
    top = frequent.toPandas().sort_values(["n", "word"], ascending=[False, True])
    counts = top.n.to_numpy(dtype=float)
    share = np.cumsum(np.sqrt(counts)) / max(np.sqrt(counts).sum(), 1)
    classes = np.minimum((share * HEAD_CLASSES).astype(int), HEAD_CLASSES - 1)
    mass = np.bincount(classes, counts + 0.5, CLASSES).astype(float)
    words = {w.encode(): i for i, w in enumerate(top.word)}
    classes = np.concatenate([classes, HEAD_CLASSES + np.arange(TAIL_CLASSES)])
    return HashedModel(words, counts, classes, mass, np.zeros((BUCKETS, CLASSES), np.float32), np.zeros(CLASSES, np.float32), np.full(TAIL_CLASSES, 0.5))


def _rounds(model: HashedModel, docs: DataFrame, rounds: int, step: float, prior: float) -> None:
    """Each round reads another share of the documents; together they read all of them once."""
    schema = StructType.fromDDL("bucket int, " + ", ".join(f"s{c} float, e{c} float" for c in range(CLASSES)))
    spark = docs.sparkSession
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, BUCKETS, CLASSES), np.float32)
            for part in text_slices(batches, "text"):
                total += shared.value.gradient([t or "" for t in part.column("text").to_pylist()])
            met = np.flatnonzero(total[0].any(1))
            columns = [pa.array(met.astype(np.int32))]
            columns += [pa.array(np.ascontiguousarray(total[k, met, c])) for c in range(CLASSES) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        share = docs.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select(F.col("text").cast("string"))
        sums = share.mapInArrow(run, schema).groupBy("bucket").agg(*(F.sum(n).cast("float").alias(n) for n in schema.names[1:]))
        table = sums.toPandas()
        shared.unpersist()
        if table.empty:
            continue
        seen, expected = (table[[f"{k}{c}" for c in range(CLASSES)]].to_numpy() for k in "se")
        level = prior * np.maximum(model.mass / model.mass.sum(), 1e-6)
        model.weights[table.bucket] += np.clip(step * np.log((seen + level) / (expected + level)), -3, 3).astype(np.float32)


def train(docs: DataFrame, rounds: int = 4, step: float = 0.5, prior: float = 20.0) -> tuple[HashedModel, DataFrame, int, int]:
    """Fit the model on ``docs`` (``text``); also returns the word counts, their sum and their number."""
    vocabulary = materialize(count_words(docs))
    total, different = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_frequent = (F.col("n") >= HEAD_COUNT) & (_level(F.col("n")) >= _frequent_level(vocabulary))
    model = _start_model(vocabulary.filter(is_frequent))
    rare = materialize(vocabulary.filter(~is_frequent))
    by_class = rare.groupBy(_tail_class(F.col("word")).alias("k")).agg(
        F.sum(F.col("n") + 0.5).alias("mass"), F.sum(F.when(F.col("n") == 1, 1.0).otherwise(0.0)).alias("once")
    )
    for row in by_class.collect():
        model.mass[HEAD_CLASSES + row.k] = row.mass
        model.unseen[row.k] += row.once  # unseen words are as likely as those seen once
    model.mass[HEAD_CLASSES:] += model.unseen
    model.bias = np.log(np.maximum(model.mass, 0.5) / np.maximum(model.mass, 0.5).sum()).astype(np.float32)
    _rounds(model, docs, rounds, step, prior)
    return model, rare, int(total), int(different)


def score_texts(docs: DataFrame, keep: list[str], training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model trained on the texts of ``training``.

    Returns ``keep``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (smoothed unigrams) and
    ``score``, both log10 probabilities.  A null text is only its end.
    """
    model, rare, total, different = train(training)
    floor = np.log10(total + 0.5 * (different + 1))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts: list[str]) -> dict[str, list]:
        model = shared.value
        ids, lengths, words = model.encode(texts)
        features, classes = model.features(ids, lengths), model.classes[ids]
        score = np.concatenate([
            model.class_scores(features[:, at : at + CHUNK])[np.arange(len(classes[at : at + CHUNK])), classes[at : at + CHUNK]]
            for at in range(0, len(ids), CHUNK)
        ]) / np.log(10) - np.log10(model.mass)[classes]
        frequent = ids < len(model.counts)
        own = np.zeros(len(ids))
        own[frequent] = np.log10(model.counts[ids[frequent]] + 0.5)
        starts = np.cumsum(lengths) - lengths
        ends = np.cumsum(np.add.reduceat(~frequent, starts, dtype=np.int64))
        return {
            "n_tokens": lengths, "n_frequent": np.add.reduceat(frequent, starts, dtype=np.int64),
            "own": np.add.reduceat(own, starts), "placed": np.add.reduceat(score, starts),
            "tail": [b" ".join(words[a:b]).decode() if b > a else None for a, b in zip([0, *ends[:-1]], ends)],
        }

    schema = "n_tokens long, n_frequent long, own double, placed double, tail string"
    columns = docs.select(F.struct(*keep).alias("row"), "text")
    scored = materialize(map_texts(columns, ["row"], schema, make).withColumn("number", F.monotonically_increasing_id()))

    looked_up = scored.select("number", F.explode(F.split("tail", " ")).alias("word")).join(
        rare.withColumnRenamed("n", "seen"), "word", "left"
    )
    unseen = F.array(*(F.lit(float(np.log10(u))) for u in model.unseen))
    seen = F.col("seen")
    tails = looked_up.groupBy("number").agg(
        F.count("seen").alias("tail_known"),
        F.sum(F.log10(F.coalesce(seen, F.lit(0)) + 0.5)).alias("tail_own"),
        F.sum(F.when(seen.isNotNull(), F.log10(seen + 0.5)).otherwise(unseen[_tail_class(F.col("word")).cast("int")])).alias("tail_placed"),
    )
    both = scored.drop("tail").join(tails, "number", "left").na.fill(0, ["tail_known", "tail_own", "tail_placed"])
    return both.select(
        *(F.col("row").getField(c).alias(c) for c in keep), "n_tokens", (F.col("n_frequent") + F.col("tail_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own") + F.col("tail_own") - F.col("n_tokens") * F.lit(float(floor))).alias("base_score"),
        (F.col("placed") + F.col("own") + F.col("tail_placed")).alias("score"),
    )
