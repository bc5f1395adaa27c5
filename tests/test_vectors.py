"""Tests for vector search against brute-force scoring, and for clustering edge cases."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starloom.kernels.geometry import TopNRanking, SearchTile
from starloom.operators import clustering, vector_search
from starloom.queries import inputs
from tests.support import EDGE_CASE_IDS, assert_same_rows

QUERIES = "query_id string, vector array<double>, offset double"
CATALOGUE = "match_id string, vector array<double>"


def clustered_points(n: int, dim: int, n_groups: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_groups, dim))[
        rng.integers(n_groups, size=n)
    ] + rng.normal(0, 0.3, (n, dim))


@pytest.mark.parametrize("limits", [None, (1, 5)])
def test_search_is_exact_with_ties_exclusions_and_clamping(spark, either_size, limits):
    members, queries = (
        np.round(clustered_points(n, 3, 5, seed=1) * 8) / 8 for n in (120, 50)
    )
    members[40:80], members[0], queries[0] = members[1], 0, 0
    match_ids = [*EDGE_CASE_IDS, *(f"m{n}" for n in range(105))]
    offsets = np.linspace(-9, 9, 50)
    excluded = [
        (f"q{q}", match_id)
        for q in range(50)
        for m, match_id in enumerate(match_ids)
        if m % 7 == q % 9
    ]
    excluded += [("q2", match_id) for match_id in match_ids[3:]]

    scores = np.clip(
        queries @ members.T + offsets[:, None], *(limits or (-np.inf, np.inf))
    )
    expected = []
    for q, row in enumerate(scores):
        candidates = sorted(
            (-round(score, 9), match_id)
            for score, match_id in zip(row, match_ids)
            if (f"q{q}", match_id) not in excluded
        )
        expected += [
            (f"q{q}", rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(candidates[:5], start=1)
        ]

    result = vector_search.exact_top_k(
        spark.createDataFrame(
            [(f"q{q}", queries[q].tolist(), float(offsets[q])) for q in range(50)],
            QUERIES,
        ),
        spark.createDataFrame(zip(match_ids, members.tolist()), CATALOGUE),
        TopNRanking(5, 9, limits),
        spark.createDataFrame(
            [*excluded, *excluded[:9], ("q1", "gone"), ("gone", "m1")],
            ["query_id", "match_id"],
        ),
    )
    assert_same_rows(result.select("query_id", "rk", "match_id", "score"), expected)


def vectors_with_skewed_norms(n: int, seed: int) -> np.ndarray:
    """Generate vectors where only a few have large norms, rounded to a coarse grid to produce tied scores."""
    rng = np.random.default_rng(seed)
    return np.round(4 * rng.normal(size=(n, 3)) * rng.lognormal(0, 1, (n, 1))) / 4


def reference_top_n(scores: np.ndarray, n: int) -> list[tuple]:
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n].tolist()
    return [
        (f"q{q}", f"m{m:04}", float(scores[q, m]), rank)
        for q, indices in enumerate(top_indices)
        for rank, m in enumerate(indices, 1)
    ]


def test_search_prunes_tiles_of_low_norm_vectors(spark):
    members = vectors_with_skewed_norms(1000, seed=4)
    queries = vectors_with_skewed_norms(60, seed=5)
    queries[0] = 0
    input_dfs = (
        spark.createDataFrame(
            [(f"q{q}", vector, 1.0) for q, vector in enumerate(queries.tolist())],
            QUERIES,
        ),
        spark.createDataFrame(
            [(f"m{m:04}", vector) for m, vector in enumerate(members.tolist())],
            CATALOGUE,
        ),
    )
    result = vector_search.norm_pruned_top_k(
        *(df.selectExpr("*", "0 AS cluster") for df in input_dfs), TopNRanking(5, 9), 50
    )
    assert_same_rows(
        result.matches.drop("cluster", "rounded"),
        reference_top_n(queries @ members.T + 1, 5),
    )
    assert result.n_pairs < 0.15 * len(queries) * len(members)


@pytest.mark.parametrize("limits, most_scored", [(None, 0.1), ((-20, 20), 0.3)])
def test_tile_stops_scoring_once_no_candidate_can_tie(limits, most_scored):
    members = vectors_with_skewed_norms(2000, seed=6)
    queries = vectors_with_skewed_norms(200, seed=7)
    offsets = np.resize([0.0] * 19 + [-1e4], len(queries))
    scores = np.clip(
        queries @ members.T + offsets[:, None], *(limits or (-np.inf, np.inf))
    )
    excluded_indices = np.argsort(-scores, axis=1)[:, :2]
    scores[np.arange(len(queries))[:, None], excluded_indices] = -np.inf
    probes = [
        {
            "cluster": 0,
            "query_id": f"q{q}",
            "vector": vector,
            "offset": offsets[q],
            "bar": -np.inf,
            "skip": excluded_ids,
        }
        for q, (vector, excluded_ids) in enumerate(
            zip(queries, np.char.mod("m%04d", excluded_indices).tolist())
        )
    ]
    catalogue = pa.table(
        {
            "match_id": [f"m{m:04}" for m in range(len(members))],
            "match_vector": list(members),
        }
    )
    tile = SearchTile(
        TopNRanking(5, 9, limits), pa.Table.from_pylist(probes), catalogue
    )
    assert_same_rows(
        tile.matches().drop_columns(["cluster", "rounded"]).to_pylist(),
        reference_top_n(scores, 5),
    )
    assert tile.depths().sum() < most_scored * scores.size


@pytest.mark.parametrize("n_groups", [1, 12])
def test_approximate_search_meets_recall_target_with_or_without_clusters(
    spark, n_groups
):
    points = clustered_points(2000, 16, n_groups, seed=2)
    points -= points.mean(axis=0)
    vectors = spark.createDataFrame(
        [(str(n), point.tolist()) for n, point in enumerate(points)], ["id", "features"]
    )
    result = vector_search.nearest_by_cosine(
        vectors, "id", 10, miss_rate=0.05
    ).collect()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    tenth_best_sims = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -11]
    assert len(result) == 20_000
    assert (
        np.mean([row.sim >= tenth_best_sims[int(row.id)] - 1e-10 for row in result])
        >= 0.95
    )


def measure_scan_fraction_and_recall(
    queries, catalogue, miss_rate: float
) -> tuple[float, float]:
    """Return the fraction of all query-catalogue pairs that the index scores, and its recall@10."""
    ranking = TopNRanking(10, 9)
    n_members = catalogue.count()
    index = vector_search.CellIndex.build(catalogue, n_members)
    probes = index.visits(
        queries, index.probes_needed(queries, ranking, miss_rate), 10
    ).select("query_id", "cluster")
    n_scored = (
        probes.join(index.members.groupBy("cluster").count(), "cluster")
        .groupBy()
        .sum("count")
        .first()[0]
    )
    ground_truth = (
        vector_search.exact_top_k(queries, catalogue, ranking)
        .drop("cluster")
        .join(index.members, "match_id")
    )
    n_queries = queries.count()
    return n_scored / (n_queries * n_members), ground_truth.join(
        probes, ["query_id", "cluster"]
    ).count() / (10 * n_queries)


def test_index_prunes_most_cells_of_clustered_catalogue(spark):
    points = clustered_points(2000, 16, 12, seed=3).tolist()
    catalogue = spark.createDataFrame(
        [(str(n), point) for n, point in enumerate(points)], CATALOGUE
    )
    scan_fraction, recall = measure_scan_fraction_and_recall(
        catalogue.selectExpr("match_id query_id", "vector", "0D offset"),
        catalogue,
        0.05,
    )
    assert scan_fraction < 0.3 and recall >= 0.95


def test_index_has_high_recall_and_low_scan_fraction_on_largest_provided_model(
    spark, data_dir
):
    users, items = (
        inputs.vectors(spark, str(Path(data_dir).with_name("sf0.1")), side)
        for side in ("user", "item")
    )
    queries = users.selectExpr(
        "user_id AS query_id", "features || array(1D) AS vector", "0D AS offset"
    )
    catalogue = items.selectExpr(
        "item_id AS match_id", "features || array(nvl(bias, 0)) AS vector"
    )
    scan_fraction, recall = measure_scan_fraction_and_recall(
        queries, catalogue, inputs.MISS_RATE
    )
    assert scan_fraction < 0.35 and recall >= 0.95, (scan_fraction, recall)


@pytest.mark.parametrize(
    ("points", "n_clusters"),
    [
        ([], 0),
        ([1.0] * 9, 1),
        ([0.0, 0.0, 1.0, 5.0], 3),
        ([0.0] * 500 + [1e9, 1.0, 2.0, 3.0, 4.0], 5),
    ],
)
def test_clusters_are_nonempty_and_keep_equal_vectors_together(
    spark, points, n_clusters
):
    rows = clustering.cluster(
        spark.createDataFrame([([x] * 20,) for x in points], "vector array<float>"), 5
    ).collect()
    assert {row.cluster for row in rows} == set(range(n_clusters))
    assert len({(row.vector[0], row.cluster) for row in rows}) == len(set(points))
    assert all(
        -1 <= row.silhouette <= 1 and (n_clusters > 1 or row.silhouette == 0)
        for row in rows
    )


def test_splits_clusters_to_reach_requested_count(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "kmeans_centres", lambda *_, **__: np.array([[0.0], [1e6]])
    )
    points = spark.createDataFrame(
        [([x],) for x in (0.0, 0.1, 5.0, 5.1, 20.0)], "vector array<double>"
    )
    assert_same_rows(
        clustering.cluster(points, 3).groupBy("cluster").count().select("count"),
        [(2,), (2,), (1,)],
    )
