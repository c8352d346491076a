"""The ranges of quality measures follow a group smoothly as it grows."""

from pyspark.sql import functions as F

from tagpulse.llm.quality_rules import MEASURES, adaptive_fences


def test_one_more_document_hardly_moves_a_range(spark):
    # made-up measures: a source with values of its own inside a language
    rows = [("en", "rest", 5.0 + n % 3) for n in range(400)] + [("en", "own", 9.0 + n % 3) for n in range(202)]
    measured = spark.createDataFrame(rows, "lang string, source string, value double").select("lang", "source", *(F.col("value").alias(m) for m in MEASURES))
    name, order = next(iter(MEASURES)), F.monotonically_increasing_id()
    highs = []
    for size in (20, 199, 200, 201):
        group = measured.filter("source = 'own'").coalesce(1).orderBy(order).limit(size)
        fences = adaptive_fences(measured.filter("source = 'rest'").unionByName(group))
        highs.append(fences.filter("source = 'own'").first()[name].high)
    assert max(abs(a - b) for a, b in zip(highs[1:], highs[2:])) < 0.1 < abs(highs[0] - highs[1])
