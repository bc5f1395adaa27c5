"""Tests that similarity estimation chooses its plan from the ratings remaining after downsampling."""

from starloom.operators import similarity
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests.support import RATINGS_SCHEMA, assert_same_rows, settings


def test_item_rated_by_all_users_does_not_trigger_rating_list_shuffle(
    spark, monkeypatch
):
    item_groups = [[f"n{group}-{item}" for item in range(10)] for group in range(100)]
    rows = [
        (f"u{user}", item, 4.0)
        for user in range(3000)
        for item in ["hub", *item_groups[user % 100]]
    ]
    matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    monkeypatch.delattr(similarity, "_by_pieces")
    with settings(spark, {CAPACITY_SETTING: "20000"}):
        estimates = similarity.explode_links(
            similarity.estimate_similar_pairs(matrix, 0.5)
        )
        links = matrix.with_item_ids(estimates, "item", "neighbour").select(
            "item_id", "neighbour_id", "sim"
        )
        assert_same_rows(
            links,
            [
                (a, b, 1.0)
                for group in item_groups
                for a in group
                for b in group
                if a < b
            ],
        )
