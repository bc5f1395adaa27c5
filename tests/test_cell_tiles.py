"""Tests that approximate search replicates a query once per tile rather than once per probed cell."""

import numpy as np

from starloom.kernels.geometry import TopNRanking
from starloom.operators import vector_search
from starloom.operators.blocks import by_block
from starloom.operators.vector_search import CellIndex, exact_top_k, approx_top_k
from tests.support import assert_same_rows


def test_probing_all_cells_matches_exact_search_without_duplicating_queries(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).integers(-3, 4, (240, 4)).astype(float).tolist()
    block_inputs = []
    queries = [(f"q{n}", vector, 0.5) for n, vector in enumerate(vectors[:40])]
    queries = spark.createDataFrame(queries, ["query_id", "vector", "offset"])
    candidates = spark.createDataFrame(
        [(f"m{n}", vec) for n, vec in enumerate(vectors[40:])], ["match_id", "vector"]
    )
    excluded = [(f"q{q}", f"m{m}") for q in range(40) for m in range(2, 200, q + 1)]
    excluded = spark.createDataFrame(excluded, ["query_id", "match_id"])
    ranking = TopNRanking(5, 9, (-2.0, 15.0))
    expected = exact_top_k(queries, candidates, ranking, excluded).drop("cluster")

    monkeypatch.setattr(CellIndex, "probes_needed", lambda *_: 200)
    monkeypatch.setattr(
        vector_search,
        "by_block",
        lambda df, n: block_inputs.append(df) or by_block(df, n),
    )
    assert_same_rows(
        approx_top_k(queries, candidates, ranking, 0.05, excluded).drop("cluster"),
        expected,
    )
    assert block_inputs[0].count() == 40
