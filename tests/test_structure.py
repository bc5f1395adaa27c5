"""Tests for community detection, singular values and co-clustering, using planted structure and dense references."""

import numpy as np
import pytest

from starloom.operators import spectrum
from starloom.operators.co_clustering import co_cluster
from starloom.operators.communities import find_communities
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    low_rank_ratings,
)

EDGES_SCHEMA = "node bigint, other bigint, weight double"


def test_recovers_planted_communities_despite_noise_and_hub_node(spark):
    rng = np.random.default_rng(1)
    true_labels = np.repeat(range(4), [30, 20, 12, 10])
    edge_probs = np.where(true_labels[:, None] == true_labels, 0.8, 0.01)
    edge_probs[:, -1] = 1
    weights = np.triu(
        (rng.random(edge_probs.shape) < edge_probs)
        * rng.uniform(0.5, 1, edge_probs.shape),
        1,
    )
    weights[:, -1] /= 5
    edges = [
        (int(src), int(dst), float(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    ignored_edges = [
        (71, 0, 0.01),
        (5, 5, 9.0),
        (3, 900, 0.0),
        (4, 901, None),
        (None, 2, 1.0),
    ]
    result = find_communities(
        spark.createDataFrame(edges + ignored_edges, EDGES_SCHEMA)
    )

    weights += weights.T
    true_labels[-1] = true_labels[result.members.where("node = 71").first().community]
    min_node_ids = np.searchsorted(true_labels, true_labels)
    assert_same_rows(
        result.members,
        zip(range(72), weights.sum(axis=1).tolist(), min_node_ids.tolist()),
    )
    assert result.modularity == pytest.approx(
        brute_force.modularity(weights, true_labels)
    )
    assert (np.diff(result.history) > 0).all()


def test_community_detection_converges_on_oscillation_prone_graph(spark):
    cycle_edges = [(0, 1), (1, 2), (2, 3), (3, 0)]
    pair_edges = [(10, 11)]
    result = find_communities(
        spark.createDataFrame(
            [(*edge, 1.0) for edge in cycle_edges + pair_edges], EDGES_SCHEMA
        )
    )
    assert_same_rows(
        result.members.drop("strength"),
        [(0, 0), (1, 0), (2, 0), (3, 0), (10, 10), (11, 10)],
    )


def test_tall_skinny_qr_matches_dense_r_factor(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(spectrum, "FAN_IN", 2)
    tall_matrix = np.random.default_rng(2).normal(size=(900, 6)) * np.logspace(0, -9, 6)
    df = spark.createDataFrame(
        zip(tall_matrix.tolist()), "columns array<double>"
    ).repartition(7)
    assert np.allclose(
        np.abs(spectrum.tall_skinny_r(df, 900, 6)),
        np.abs(np.linalg.qr(tall_matrix, mode="r")),
        atol=0,
    )


@pytest.mark.parametrize(
    "rows, n_components",
    [
        (low_rank_ratings(150, 70), 4),
        (edge_case_ratings(), 30),
        (
            [
                (f"u{user}", f"i{item}", 3.0 + (-1) ** (user + item))
                for user in range(4)
                for item in range(40)
            ],
            20,
        ),
        ([(f"u{n % 3}", f"i{n}", 0.1) for n in range(7)], 20),
    ],
    ids=["planted", "fewer items than components", "rank one", "all equal"],
)
def test_spectrum_matches_dense_svd(spark, rows, n_components):
    expected = np.linalg.svdvals(brute_force.centred_matrix(rows))
    result = spectrum.rating_spectrum(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)), n_components
    ).toPandas()
    assert result.component.tolist() == list(
        range(1, min(n_components, len(expected)) + 1)
    )
    assert result.singular_value.tolist() == pytest.approx(
        expected[:n_components], rel=0.01, abs=1e-4
    )
    assert np.allclose(result.total_sq, expected @ expected)
    variance_ratios = result.singular_value**2 / result.total_sq
    assert np.allclose(
        result[["explained_share", "cumulative_share"]].T,
        [variance_ratios, variance_ratios.cumsum()],
        equal_nan=True,
    )


def test_co_clustering_recovers_planted_blocks_with_non_increasing_loss(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(3)
    block_means = np.array([[5.0, 3.0], [1.0, 4.0], [2.0, 1.0]])
    groups = {
        "user": np.repeat(range(3), [35, 15, 25]),
        "item": np.repeat(range(2), [22, 18]),
    }
    rows = [
        (
            f"{user:02}",
            f"{item:02}",
            float(block_means[user_group, item_group] + rng.normal(0, 0.2)),
        )
        for user, user_group in enumerate(groups["user"])
        for item, item_group in enumerate(groups["item"])
        if rng.random() < 0.5
    ]
    result = co_cluster(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)),
        3,
        2,
        unsettled=0,
    )
    members = result.members.orderBy("id").toPandas()
    for side, true_labels in groups.items():
        side_members = members[members.side == side]
        assert (
            len(set(zip(true_labels, side_members.group_id)))
            == len(set(true_labels))
            == side_members.group_id.nunique()
        )
        assert (side_members.n_ratings.sum(), side_members.sq_error.sum()) == (
            len(rows),
            pytest.approx(result.losses[-1]),
        )
    assert (np.diff(result.losses) <= 1e-9).all() and result.losses[-1] < result.losses[
        0
    ] / 5

    blocks = result.blocks.toPandas()
    assert blocks.n_ratings.sum() == len(rows)
    assert sorted(blocks.mean_rating) == pytest.approx(
        sorted(block_means.ravel()), abs=0.05
    )
