"""Hard negatives against a plain comparison of every anchor with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def _expected(rows, positives=5, negatives=3):
    usable = [(i, label, np.array([int(x) for x in np.floor(256 * np.array(e))], object)) for i, label, e, _ in rows if label is not None and e and None not in e and np.isfinite(e).all()]
    out = set()
    for a, label, vector in (r for r in usable if r[0] % 10 == 0):
        scored = sorted((-int(vector @ v), i, other) for i, other, v in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("slice_rows, size", [(50_000, 1), (7, 1), (50_000, 400), (50_000, 2e5)])
def test_equals_comparing_all(spark, slice_rows, size):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(700):
        vector = centres[i % 6] * rng.uniform(0.2, 1) + rng.normal(size=12) * rng.choice([0.01, 0.5, 2])
        rows.append((i, int(rng.integers(4)), (size * vector).tolist(), "own"))
    rows += [(1000 + i, 1, rows[3][2], "own") for i in range(20)]  # ties
    rows += [(2000, None, rows[0][2], "own"), (2010, 1, None, "own"), (2020, 1, [1.0, None], "own"), (2030, 1, [float("nan")] * 12, "own")]
    rows += [(2040, 2, [0.0] * 12, "own"), (2050, 3, [float("inf")] + [0.0] * 11, "own")]
    got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, slice_rows=slice_rows).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == _expected(rows)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
