from tagpulse.operators.components import connected_components


def _components(spark, edges):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_long_path_is_one_component(spark):
    path = [(i, i + 1) for i in range(150)]
    assert set(_components(spark, path).values()) == {0}


def test_loops_nulls_repeats_and_no_edges(spark):
    assert _components(spark, [(5, 5), (None, 3), (9, 7), (7, 9), (9, 8)]) == {7: 7, 8: 7, 9: 7}
    assert _components(spark, []) == {}
