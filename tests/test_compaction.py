"""Latest write per post, whole and within an interval, against a brute-force reference."""

import contextlib
import io
import random

from pyspark.sql import functions as F

from tagpulse.operators.compaction import WRITE_ORDER, latest_fields, latest_tags, latest_writes, latest_writes_between
from tagpulse.operators.counting import count_tags
from tagpulse.sources.tables import read_master
from tagpulse.schemas import MASTER, MASTER_FIELDS


def _brute(rows):
    def key(r):
        d = dict(zip(MASTER_FIELDS, r))
        return tuple((d[c] is not None, d[c]) for c in WRITE_ORDER)

    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return best


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        tid = rnd.randrange(60)
        rows.append((
            tid, rnd.choice([1, 2, None]), rnd.choice(["a", "b", None]), rnd.choice(["x", None]),
            rnd.choice(["c1", "c2", "c0"]), rnd.choice(["A, b", "null", None, "", "B"]),
            rnd.randrange(0, 100), rnd.randrange(5), None,
        ))
    return rows


def test_latest_writes_matches_brute_force(spark):
    rows = _rows(1)
    got = {r.tweet_id: tuple(r) for r in latest_writes(spark.createDataFrame(rows, MASTER)).collect()}
    assert got == {k: tuple(v) for k, v in _brute(rows).items()}


def test_interval_compaction_equals_full_compaction(spark):
    for seed in (2, 3, 4):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, MASTER)
        got = sorted(tuple(r) for r in latest_writes_between(df, 30, 70).collect())
        want = sorted(tuple(v) for v in _brute(rows).values() if v[6] is not None and 30 < v[6] <= 70)
        assert got == want


def test_tie_on_seq_across_the_interval(spark):
    # Two writes with one seq: the greater hashtag wins even though it lies outside the interval.
    rows = [(1, 1, None, None, "c", "a", 50, 9, None), (1, 1, None, None, "c", "b", 500, 9, None),
            (2, 1, None, None, "c", "z", 50, 9, None), (2, 1, None, None, "c", "a", 500, 9, None)]
    df = spark.createDataFrame(rows, MASTER)
    got = [(r.tweet_id, r.hashtag) for r in latest_writes_between(df, 0, 100).collect()]
    assert got == [(2, "z")]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_window_filter_reaches_the_scan(spark, data_dir):
    master = read_master(spark, f"{data_dir}/sf0.001")
    inside = master.filter((F.col("created_date") > 1) & (F.col("created_date") <= 2))
    assert "PushedFilters: [IsNotNull(created_date), GreaterThan(created_date,1), LessThanOrEqual(created_date,2)]" in _plan(inside)


def test_tag_counts_stay_in_the_jvm(spark, data_dir):
    plan = _plan(count_tags(latest_writes(read_master(spark, f"{data_dir}/sf0.001"))))
    assert "EvalPython" not in plan and "partial_count" in plan and "partial_max" in plan


def test_narrow_results_equal_whole_writes_and_read_less(spark, data_dir):
    master = read_master(spark, f"{data_dir}/odd")
    tied = master.limit(20).withColumn("created_date", F.col("created_date") + 5).withColumn("content", F.lit("zzz"))
    both = master.unionByName(tied)
    columns = ["tweet_id", "hashtag", "created_date"]
    whole = latest_writes(both).select(*columns)
    assert sorted(map(str, latest_fields(both, "created_date").select(*columns).collect())) == sorted(map(str, whole.collect()))
    assert sorted(map(str, latest_tags(both).collect())) == sorted(map(str, whole.select("tweet_id", "hashtag").collect()))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        latest_tags(master).explain("formatted")
    assert "ReadSchema: struct<tweet_id:bigint,hashtag:string,seq:bigint>" in plan.getvalue()
