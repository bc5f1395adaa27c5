"""Tests that the cells probed by a query span few tiles, regardless of the total tile count."""

import numpy as np

from starloom.operators.vector_search import CellIndex


def test_query_probes_span_few_cell_groups(spark):
    angles = np.random.default_rng(1).uniform(0, 2 * np.pi, 900)
    rows = [
        (f"m{n}", vector)
        for n, vector in enumerate(
            np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
        )
    ]
    candidates = spark.createDataFrame(rows, ["match_id", "vector"])
    queries = candidates.selectExpr("match_id AS query_id", "vector", "0D AS offset")
    visits = CellIndex.build(candidates, len(rows)).visits(
        queries, n_probes=6, n_members=1, n_groups=8
    )
    assert visits.selectExpr("sum(size(cells))").first()[0] == 6 * len(rows)
    assert visits.count() < 2.5 * len(rows)
    assert visits.select("cluster").distinct().count() == 8
