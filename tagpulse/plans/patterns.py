"""Patterns in tag use over the whole master: audiences of any period, bursts, and tags that go together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.config import DEFAULT_INTERVAL, DEFAULT_TICK_MS, to_millis
from tagpulse.functions.tags import explode_tags, tag_set
from tagpulse.operators.compaction import latest_fields, latest_tags
from tagpulse.plans.trends import latest_posts, slot_counts
from tagpulse.sources.tables import read_master
from tagpulse.sources.workspace import materialize, run_folder
from tagpulse.streaming.windows import slot_end

HOUR = 3_600_000
# Base-2 logarithm of the number of registers in an audience sketch: errors of about 1.3 %.
SKETCH_SIZE = 13


def audience_slots(posts: DataFrame, interval_ms: int) -> DataFrame:
    """``slot_end, hashtag, authors``: a sketch of the authors who used each tag in each slot."""
    slotted = posts.filter(F.col("created_date").isNotNull()).withColumn("slot_end", slot_end(F.col("created_date"), interval_ms))
    tags = explode_tags(slotted, keep=("slot_end", "user_id"), out="hashtag")
    return tags.groupBy("slot_end", "hashtag").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("authors"))


def audience(slots: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Estimated authors per tag in each period (start, end], from stored slots alone; a slot never straddles a period's ends."""
    given = F.array(*(F.struct(F.lit(a).cast("long").alias("period_start"), F.lit(b).cast("long").alias("period_end")) for a, b in periods))
    inside = F.filter(given, lambda p: (F.col("slot_end") > p["period_start"]) & (F.col("slot_end") <= p["period_end"]))
    merged = slots.select(F.explode(inside).alias("p"), "hashtag", "authors").groupBy("p", "hashtag").agg(F.hll_union_agg("authors").alias("authors"))
    return merged.select("p.*", "hashtag", F.hll_sketch_estimate("authors").alias("authors"))


def tag_audience(spark: SparkSession, folder: str, periods: list[tuple[int, int]] | None = None, interval=DEFAULT_INTERVAL) -> DataFrame:
    """Distinct authors of each tag in any periods, by default the 3 hours, day and week before the default tick."""
    step = to_millis(interval)
    periods = periods or [(DEFAULT_TICK_MS - hours * HOUR, DEFAULT_TICK_MS) for hours in (3, 24, 168)]
    if any(t % step for period in periods for t in period):
        raise ValueError("periods must start and end at whole multiples of the interval")
    path = f"{run_folder(spark, 'tag_audience')}/slots"
    audience_slots(latest_fields(read_master(spark, folder), "created_date", "user_id"), step).write.parquet(path)
    return audience(spark.read.parquet(path), periods)


def _best_runs(slots: Column, cost: float) -> Column:
    """The runs of a tag's slots with the greatest total strength, by a two-state automaton.

    ``slots`` are the tag's used slots in order, each with its gain and that of the
    unused slots before it.  After each slot the best way to end inside a run and the best way to
    end outside are kept; entering a run costs ``cost``.  Ways are compared by
    strength, then by fewer slots.
    """
    period = "struct<start: bigint, end: bigint, occurrences: bigint, strength: double>"
    way = f"struct<strength: double, unused: bigint, runs: array<{period}>>"
    outside = F.struct(F.lit(0.0).alias("strength"), F.lit(0).cast("long").alias("unused"), F.array().cast(f"array<{period}>").alias("runs"))
    start = F.struct(F.lit(None).cast(way).alias("inside"), outside.alias("outside"))

    def run(begin: Column, slot: Column, uses: Column, strength: Column) -> Column:
        return F.array(F.struct(begin.alias("start"), slot["slot"].alias("end"), uses.alias("occurrences"), strength.alias("strength")))

    def step(state: Column, slot: Column) -> Column:
        inside, outside = state["inside"], state["outside"]
        last, more = F.element_at(inside["runs"], -1), slot["gap_gain"] + slot["gain"]
        longer = run(last["start"], slot, last["occurrences"] + slot["uses"], last["strength"] + more)
        stay = F.when(inside.isNotNull(), F.struct(
            (inside["strength"] + more).alias("strength"), (inside["unused"] - slot["gap"] - 1).alias("unused"),
            F.concat(F.slice(inside["runs"], 1, F.size(inside["runs"]) - 1), longer).alias("runs"),
        ))
        gain = slot["gain"] - F.lit(cost)
        enter = F.struct(
            (outside["strength"] + gain).alias("strength"), (outside["unused"] - 1).alias("unused"),
            F.concat(outside["runs"], run(slot["slot"], slot, slot["uses"], gain)).alias("runs"),
        )
        now = F.greatest(stay.cast(way), enter.cast(way))
        return F.struct(now.alias("inside"), F.greatest(outside, now).alias("outside"))

    return F.aggregate(slots, start.cast(f"struct<inside: {way}, outside: {way}>"), step, lambda state: state["outside"]["runs"])


def burst_periods(counts: DataFrame, interval_ms: int, cost: float = 3.0) -> DataFrame:
    """``hashtag, start_slot, end_slot, occurrences, strength`` from ``slot_end, hashtag, count``.

    A slot speaks for a burst as far as the tag's share in it fits twice its usual share better than the usual one.
    """
    counts = materialize(counts)
    before = Window.orderBy("slot_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a slot
    slots = counts.groupBy("slot_end").agg(F.sum("count").alias("all")).withColumn("so_far", F.sum("all").over(before))
    total = F.broadcast(counts.agg(F.sum("count").alias("total")))
    share = counts.groupBy("hashtag").agg(F.sum("count").alias("n")).join(total).select("hashtag", (F.col("n") / F.col("total")).alias("p"))
    used = counts.join(slots, "slot_end").join(share.filter("p < 0.5"), "hashtag")
    p, last = F.col("p"), Window.partitionBy("hashtag").orderBy("slot_end")
    other = F.log((1 - 2 * p) / (1 - p))
    gap = F.coalesce((F.col("slot_end") - F.lag("slot_end").over(last)) / interval_ms - 1, F.lit(0)).cast("long")
    scored = used.select(
        "hashtag", F.col("slot_end").alias("slot"), F.col("count").alias("uses"), gap.alias("gap"),
        (F.col("count") * math.log(2) + (F.col("all") - F.col("count")) * other).alias("gain"),
        (F.coalesce(F.col("so_far") - F.col("all") - F.lag("so_far").over(last), F.lit(0)) * other).alias("gap_gain"),
    )
    runs = scored.groupBy("hashtag").agg(F.sort_array(F.collect_list(F.struct("slot", "uses", "gap", "gain", "gap_gain"))).alias("slots"))
    found = runs.select("hashtag", F.explode(_best_runs(F.col("slots"), cost)).alias("r"))
    return found.select("hashtag", F.col("r.start").alias("start_slot"), F.col("r.end").alias("end_slot"), "r.occurrences", "r.strength")


def tag_burst_periods(spark: SparkSession, folder: str, cost: float = 3.0, interval=DEFAULT_INTERVAL) -> DataFrame:
    """Periods in which a tag was used unusually much for its own level, with their strength."""
    step = to_millis(interval)
    found = burst_periods(slot_counts(latest_posts(spark, folder), step), step, cost)
    ticks = (F.timestamp_millis(f"{end}_slot").alias(f"{end}_tick") for end in ("start", "end"))
    return found.select("hashtag", *ticks, "occurrences", "strength")


def rules_between(posts: DataFrame, one_in: int = 500, min_posts: int = 3, min_confidence: float = 0.2) -> DataFrame:
    """``antecedent, consequent, posts, confidence, lift`` for the frequent sets of tags in ``hashtag``.

    A set is frequent in at least ``min_posts`` posts and one in ``one_in`` of those with tags; frequent-pattern trees find them all.
    """
    tagged = materialize(posts.select(tag_set(F.col("hashtag")).alias("items")).filter(F.size("items") > 0))
    total = tagged.count()
    least = max(min_posts, -(-total // one_in))
    support = min(1.0, (least - 0.5) / max(total, 1))  # half a post less, so that rounding can't exclude a set
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(tagged).freqItemsets
    sets = materialize(frequent.filter(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq"))
    split = sets.filter(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("rest"), "consequent", "freq"
    )
    given = sets.select(F.col("items").alias("rest"), F.col("freq").alias("rest_posts"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("tag_posts"))
    confidence = F.col("freq") / F.col("rest_posts")
    rules = split.join(given, "rest").filter(confidence >= min_confidence).join(alone, "consequent")
    return rules.select(
        F.array_join("rest", ", ").alias("antecedent"), "consequent", F.col("freq").alias("posts"), confidence.alias("confidence"),
        (confidence / (F.col("tag_posts") / F.lit(total))).alias("lift"),
    )


def tag_rules(spark: SparkSession, folder: str, one_in: int = 500, min_posts: int = 3, min_confidence: float = 0.2) -> DataFrame:
    """Which further tag a set of tags implies, over all posts."""
    return rules_between(latest_tags(read_master(spark, folder)), one_in, min_posts, min_confidence)
