"""Tests comparing the three item-to-item models with brute force, on edge cases and every execution path."""

import itertools

import numpy as np
import pytest

from starloom.models.neighbours import (
    AllItems,
    CommonRaterItems,
    NearestItems,
    NeighbourModel,
)
from starloom.operators import similarity
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.catalogue_scoring import count_tiles
from starloom.operators.matrix import MatrixShape, RatingMatrix
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    measure_shuffle_bytes,
    edge_case_ratings,
    settings,
)

ROWS = edge_case_ratings()
K = 4
FIT_FUNCTIONS = {
    "nearest": lambda matrix: NearestItems.fit(matrix, K),
    "full": AllItems.fit,
    "corated": lambda matrix: CommonRaterItems.fit(matrix, K),
}


def make_rating_matrix(spark, rows) -> RatingMatrix:
    return RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))


@pytest.mark.parametrize("kind", FIT_FUNCTIONS)
def test_saved_model_matches_brute_force(spark, tmp_path, kind, either_size):
    matrix = make_rating_matrix(spark, ROWS)
    reference = brute_force.ItemNeighbourModel(ROWS, kind, K)
    assert bool(matrix.shape.n_partial_lists) == (either_size == "large")
    assert (matrix.shape.n_users, matrix.shape.n_ratings) == (
        len(reference.by_user),
        len(ROWS),
    )
    FIT_FUNCTIONS[kind](matrix).save(str(tmp_path))
    model = NeighbourModel.load(spark, str(tmp_path))
    assert model.kind == kind
    assert_same_rows(model.matrix.ratings(), ROWS)

    assert_same_rows(model.similarities().drop("rk"), reference.links())
    assert_same_rows(model.recommend(3), reference.lists(3))

    pairs = list(
        itertools.product(
            [*reference.by_user, "stranger", "", None],
            [*reference.by_item, "new", None],
        )
    )
    expected = [
        (user, item, *reference.predict(reference.by_user.get(user, {}), item))
        for user, item in pairs
    ]
    requests_df = spark.createDataFrame(pairs, "user_id string, item_id string")
    columns = [
        "user_id",
        "item_id",
        "estimate" if kind == "corated" else "prediction",
        "n_used",
    ]
    assert_same_rows(
        model.predict(requests_df.union(requests_df)).select(columns), expected * 2
    )
    predictions_df, recommendations_df = model.predict_and_recommend(requests_df, 30)
    assert_same_rows(predictions_df.select(columns), expected)
    assert_same_rows(recommendations_df, reference.lists(30))


@pytest.mark.parametrize("kind, capacity", [("full", "16000000"), ("corated", "640")])
def test_unsaved_model_predicts_from_on_demand_similarities(spark, kind, capacity):
    reference = brute_force.ItemNeighbourModel(ROWS, kind, K)
    pairs = list(
        itertools.product([*reference.by_user, "stranger"], reference.by_item)
    )[::7]
    with settings(spark, {CAPACITY_SETTING: capacity}):
        model = FIT_FUNCTIONS[kind](make_rating_matrix(spark, ROWS))
        predictions_df = model.predict(
            spark.createDataFrame(pairs, "user_id string, item_id string")
        )
        assert_same_rows(
            predictions_df.select(
                "user_id",
                "item_id",
                "estimate" if kind == "corated" else "prediction",
                "n_used",
            ),
            [
                (user, item, *reference.predict(reference.by_user.get(user, {}), item))
                for user, item in pairs
            ],
        )


def test_single_request_computes_similarities_only_for_items_rated_by_user(spark):
    matrix = make_rating_matrix(spark, ROWS)
    request_df = matrix.with_item_code(
        spark.createDataFrame([("NA", "7")], ["user_id", "item_id"])
    )
    links_df = matrix.with_item_ids(
        similarity.explode_links(similarity.all_cosines(matrix, request_df)),
        "item",
        "neighbour",
    )
    assert_same_rows(
        links_df.select("item_id", "neighbour_id"),
        [("7", item) for user, item, _ in ROWS if user == "NA"],
    )


@pytest.mark.parametrize("kind", ["full", "corated"])
def test_sparse_catalogue_recommendations_are_padded_with_unrelated_items(spark, kind):
    rows = [
        (f"u{n}", f"i{(2 * n + step) % 600}", 1.0 + n * step % 5)
        for n in range(300)
        for step in range(3)
    ]
    assert_same_rows(
        FIT_FUNCTIONS[kind](make_rating_matrix(spark, rows)).recommend(6),
        brute_force.ItemNeighbourModel(rows, kind, K).lists(6),
    )


def test_tile_shuffle_size_grows_no_faster_than_score_count(spark):
    def estimate_entries_per_score(scale: int) -> float:
        shape = MatrixShape(
            6_000 * scale,
            2_000 * scale,
            600_000 * scale,
            1e8 * scale,
            4.0,
            2_000,
            5_000 * scale,
            0,
        )
        n_shards, n_parts = count_tiles(spark, shape, shape.most_links)
        return (shape.n_ratings * n_parts + shape.n_products * n_shards) / (
            shape.n_users * shape.n_items
        )

    assert estimate_entries_per_score(10_000) <= estimate_entries_per_score(100) < 1


def test_shuffle_bytes_grow_at_most_quadratically_with_users_and_items(spark):
    def measure_shuffle_at_scale(scale: int) -> int:
        rng = np.random.default_rng(scale)
        items_by_user = [
            rng.choice(60 * scale, 4, replace=False) for _ in range(80 * scale)
        ]
        matrix = make_rating_matrix(
            spark,
            [
                (f"u{user}", f"i{item}", 4.0)
                for user, items in enumerate(items_by_user)
                for item in items
            ],
        )
        model = AllItems.fit(matrix).computed()
        with settings(spark, {CAPACITY_SETTING: "640"}):
            return measure_shuffle_bytes(model.recommend)

    assert 0 < measure_shuffle_at_scale(4) <= 16 * measure_shuffle_at_scale(1)


def test_small_matrix_includes_products_across_rows_of_split_rating_list(spark):
    with settings(spark, {CAPACITY_SETTING: str(2 * len(ROWS))}):
        matrix = make_rating_matrix(spark, ROWS)
        assert matrix.shape.n_partial_lists
        expected = brute_force.ItemNeighbourModel(ROWS, "full", K).links()
        assert_same_rows(AllItems.fit(matrix).similarities(), expected)


@pytest.mark.parametrize("kind", ["nearest", "corated"])
def test_medium_matrix_uses_tiled_multiplication(spark, monkeypatch, kind):
    matrix = make_rating_matrix(spark, ROWS)
    for other_strategy in ("_by_whole_lists", "_by_pieces"):
        monkeypatch.delattr(similarity, other_strategy)
    with settings(spark, {CAPACITY_SETTING: str(len(ROWS) + 50)}):
        assert_same_rows(
            FIT_FUNCTIONS[kind](matrix).similarities().drop("rk"),
            brute_force.ItemNeighbourModel(ROWS, kind, K).links(),
        )


def test_results_match_brute_force_when_all_items_share_one_neighbour(spark):
    rng = np.random.default_rng(5)
    rows = [
        (f"u{user}", item, float(rng.integers(1, 6)))
        for user in range(150)
        for item in {"hub", f"i{user % 120}", f"i{rng.integers(120)}"}
    ]
    model = NearestItems.fit(make_rating_matrix(spark, rows)).computed()
    reference = brute_force.ItemNeighbourModel(rows, "nearest", 20)
    assert model.similarities().filter("neighbour_id = 'hub'").count() == 120
    pairs = [(user, f"i{item}") for user in reference.by_user for item in (3, 99)]
    predictions_df, recommendations_df = model.predict_and_recommend(
        spark.createDataFrame(pairs, ["user_id", "item_id"]), 5
    )
    assert_same_rows(recommendations_df, reference.lists(5))
    assert_same_rows(
        predictions_df,
        [
            (user, item, *reference.predict(reference.by_user[user], item))
            for user, item in pairs
        ],
    )


def test_recommends_for_unseen_users_from_supplied_ratings(spark, either_size):
    ratings_by_user = {
        "one": {"7": 5.0},
        "mixed": {"a": 0.0, "A": -1.0, "NA": 2.0, "new": 5.0},
        "lost": {"new": 4.0},
    }
    ratings_by_user["keen"] = {
        item: 1.0 + n % 5
        for n, item in enumerate(sorted({item for _, item, _ in ROWS})[::2])
    }
    rows = [
        (user, *item_rating)
        for user, user_ratings in ratings_by_user.items()
        for item_rating in user_ratings.items()
    ]
    recommendations_df = NearestItems.fit(
        make_rating_matrix(spark, ROWS), K
    ).recommend_from(spark.createDataFrame(rows, RATINGS_SCHEMA), 3)
    assert_same_rows(
        recommendations_df,
        brute_force.ItemNeighbourModel(ROWS, "nearest", K).lists(3, ratings_by_user),
    )


def test_save_overwrites_model_and_load_validates_kind(spark, tmp_path):
    with pytest.raises(ValueError, match="no saved"):
        NeighbourModel.load(spark, str(tmp_path))
    matrix = make_rating_matrix(spark, ROWS)
    NearestItems.fit(matrix).save(str(tmp_path))
    AllItems.fit(matrix).save(str(tmp_path))
    with pytest.raises(ValueError, match="no saved NearestItems"):
        NearestItems.load(spark, str(tmp_path))


def test_similarity_estimates_for_downsampled_items_are_within_tolerance(spark):
    users_by_item = {
        "all": range(6000),
        "half": range(3000),
        "third": range(0, 6000, 3),
        "rare": range(2),
    }
    matrix = make_rating_matrix(
        spark,
        [
            (f"u{user}", item, 4.0)
            for item, users in users_by_item.items()
            for user in users
        ],
    )
    estimates_df = similarity.explode_links(
        similarity.estimate_similar_pairs(matrix, 0.3)
    )
    links_df = matrix.with_item_ids(estimates_df, "item", "neighbour")
    expected = [
        ("all", "half", 0.5**0.5),
        ("all", "third", 3**-0.5),
        ("half", "third", 6**-0.5),
    ]
    assert_same_rows(
        links_df.select("item_id", "neighbour_id", "sim"), expected, tolerance=0.1
    )
