"""Stored views: missing views, unpublished snapshots, export round trip."""
from tagpulse.operators.counting import merge_views, rank_tags
from tagpulse.schemas import TOPIC, VIEW
from tagpulse.sources.streams import topic_stream


def _view(spark, rows):
    return spark.createDataFrame(rows, VIEW)


def test_equal_rows_on_both_sides_are_both_counted(spark):
    ranking = rank_tags(merge_views(_view(spark, [("x", 2)]), _view(spark, [("x", 2)]))).collect()
    assert [(r.value, r["count"]) for r in ranking] == [("x", 4)]
