"""Tests that a large exact search shuffles each vector once per bucket rather than once per tile."""

import numpy as np
import pytest

from starloom.kernels.geometry import TopNRanking
from starloom.operators import vector_search
from starloom.operators.blocks import CAPACITY_SETTING
from tests.support import assert_same_rows, measure_shuffle_bytes, settings
from tests.test_vectors import CATALOGUE, QUERIES, reference_top_n

VECTOR_DIM = 64


def make_query_and_member_dfs(spark, queries: np.ndarray, members: np.ndarray) -> tuple:
    return (
        spark.createDataFrame(
            [(f"q{q}", vector, 0.0) for q, vector in enumerate(queries.tolist())],
            QUERIES,
        ),
        spark.createDataFrame(
            [(f"m{m:04}", vector) for m, vector in enumerate(members.tolist())],
            CATALOGUE,
        ),
    )


@pytest.mark.parametrize("n_skipped", [0, 3])
def test_vectors_are_not_replicated_per_tile(spark, n_skipped):
    queries, members = np.random.default_rng(1).normal(size=(2, 200, VECTOR_DIM))
    scores, results = queries @ members.T, []
    excluded_indices = np.argsort(-scores, axis=1)[:, :n_skipped]
    np.put_along_axis(scores, excluded_indices, -np.inf, axis=1)
    pairs = [
        (f"q{q}", f"m{m:04}")
        for q, indices in enumerate(excluded_indices)
        for m in indices
    ]
    edge_case_pairs = [*pairs[:9], (None, "m0001"), ("gone", "m0001"), ("q1", None)]
    excluded = (
        spark.createDataFrame(
            pairs + edge_case_pairs, "query_id string, match_id string"
        )
        if pairs
        else None
    )

    def run_search():
        results.append(
            vector_search.exact_top_k(
                *make_query_and_member_dfs(spark, queries, members),
                TopNRanking(2, 9),
                excluded,
            )
        )
        return results[0]

    with settings(spark, {CAPACITY_SETTING: str(8 * VECTOR_DIM * 40)}):
        assert measure_shuffle_bytes(run_search) < 4 * (queries.nbytes + members.nbytes)
    assert_same_rows(results[0].drop("cluster", "rounded"), reference_top_n(scores, 2))
