"""Streaming queries over topic files cut into many micro-batches, with restarts."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from tagpulse.schemas import TOPIC, VIEW
from tagpulse.sources.tables import read_topic
from tagpulse.sources.parts import ChangeLog


def _cut_topic(spark, data_dir, parts):
    """The odd topic, numbered into ``parts`` publish-ordered slices."""
    topic = read_topic(spark, f"{data_dir}/odd")
    return topic, topic.withColumn("_b", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))


def _land(cut, out, slices):
    """Land the given slices as one file each, as a collector would over time."""
    for b in slices:
        cut.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(out)


def _as_dict(df, key="hashtag"):
    return {r[key]: r["count"] for r in df.collect()}


def test_change_logs_keep_the_newest_rows_in_few_files(spark, tmp_path):
    root = tmp_path / "log"
    expected, files = {}, []
    for first, last in ((0, 30), (29, 36)):  # the second run goes on after a restart, and replays a micro-batch
        log = ChangeLog(spark, str(root), VIEW, ("hashtag",), fold_every=4)
        for n in range(first, last):
            rows = {f"t{(n * k) % 7}": n for k in range(3)}
            log.write(spark.createDataFrame(list(rows.items()), VIEW).coalesce(1), n)
            expected |= rows
            files.append(len(list(root.rglob("*.parquet"))))
        assert _as_dict(log.read()) == expected
    assert max(files[20:30]) <= max(files[:20]) and len(list((root / "_versions").iterdir())) <= 2 * 10
