"""Tests that single-precision prefiltering skips nearly all exact scoring without changing top-N results."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.kernels.arrays import rounded
from starloom.kernels.geometry import TopNRanking, SearchTile


def search(
    queries, candidates, ranking, offset=0.0, bar=-np.inf, skipped=None
) -> list[tuple]:
    n_queries = len(queries)
    candidate_ids = np.char.mod("%04d", np.arange(len(candidates)))
    excluded_ids = pa.array(
        [[]] * n_queries if skipped is None else candidate_ids[skipped].tolist(),
        pa.list_(pa.string()),
    )
    query_columns = {
        "cluster": [0] * n_queries,
        "query_id": [str(q) for q in range(n_queries)],
        "vector": list(queries),
        "skip": excluded_ids,
    }
    query_columns |= {
        "offset": np.full(n_queries, offset),
        "bar": np.full(n_queries, bar),
    }
    matches = SearchTile(
        ranking,
        pa.table(query_columns),
        pa.table({"match_id": candidate_ids, "match_vector": list(candidates)}),
    ).matches()
    return sorted(
        (int(row["query_id"]), row["rk"], int(row["match_id"]))
        for row in matches.to_pylist()
    )


def reference_top_n(scores: np.ndarray, n: int) -> list[tuple]:
    top_indices = np.argsort(-rounded(scores, 9), axis=1, kind="stable")[:, :n].tolist()
    return [
        (q, rank, m)
        for q, match_indices in enumerate(top_indices)
        for rank, m in enumerate(match_indices, 1)
    ]


def random_unit_vectors(n: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(n, 12))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_few_pairs_are_scored_exactly_when_norm_pruning_is_ineffective(monkeypatch):
    queries = random_unit_vectors(200, 1)
    candidates = random_unit_vectors(3001, 2)
    pair_counts = []
    original_scores = SearchTile._scores

    def spy_scores(tile, rows, depth):
        pair_counts.append(len(rows) * depth)
        return original_scores(tile, rows, depth)

    monkeypatch.setattr(SearchTile, "_scores", spy_scores)
    assert search(queries, candidates, TopNRanking(5, 9)) == reference_top_n(
        queries @ candidates.T, 5
    )
    assert sum(pair_counts) < 0.05 * len(queries) * len(candidates)


@pytest.mark.parametrize(
    "scale, offset, limits",
    [(1, 0, None), (1e30, 0, None), (1e-6, 3, None), (2, 2.5, (1, 5))],
)
def test_ranking_matches_double_precision_for_near_ties_duplicates_zeros_and_exclusions(
    scale, offset, limits
):
    queries = random_unit_vectors(120, 3)
    candidates = random_unit_vectors(2000, 4)
    candidates[:300] = np.repeat(queries[:20], 15, axis=0) * (
        1 + 1e-8 * np.random.default_rng(5).normal(size=(300, 1))
    )
    candidates[300:900], candidates[900], queries[-1] = queries[20], 0, 0
    queries = queries * scale
    candidates = candidates * scale
    scores = np.clip(
        (queries[:, None] * candidates).sum(axis=2) + offset,
        *(limits or (-np.inf, np.inf))
    )
    excluded_indices = np.argsort(-scores, axis=1)[:, :2]
    np.put_along_axis(scores, excluded_indices, -np.inf, axis=1)
    assert search(
        queries, candidates, TopNRanking(5, 9, limits), offset, skipped=excluded_indices
    ) == reference_top_n(scores, 5)


def test_tile_drops_matches_below_score_threshold():
    queries = random_unit_vectors(100, 6)
    candidates = random_unit_vectors(1000, 7)
    scores = queries @ candidates.T
    expected = [
        (q, rank, m)
        for q, rank, m in reference_top_n(scores, 5)
        if scores[q, m] >= 0.75
    ]
    assert (
        search(queries, candidates, TopNRanking(5, 9), bar=0.75) == expected
        and 0 < len(expected) < 250
    )
