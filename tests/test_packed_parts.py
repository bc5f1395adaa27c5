"""Tests for similarities computed from packed matrix parts, where shuffle size must not grow with tile count."""

from starloom.operators import similarity
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    measure_shuffle_bytes,
    edge_case_ratings,
    low_rank_ratings,
    settings,
)


def test_shuffle_bytes_do_not_grow_with_tile_count(spark):
    matrix = RatingMatrix.build(
        spark.createDataFrame(low_rank_ratings(), RATINGS_SCHEMA)
    )
    shuffle_bytes = []
    for n_parts in (3, 6):
        with settings(
            spark, {CAPACITY_SETTING: str(4 * matrix.shape.n_ratings // n_parts + 4)}
        ):
            shuffle_bytes.append(
                measure_shuffle_bytes(lambda: similarity.all_cosines(matrix))
            )
    assert 0 < shuffle_bytes[1] <= shuffle_bytes[0]


def test_tiles_return_only_similarities_needed_for_requested_pairs(spark, monkeypatch):
    rows = edge_case_ratings()
    matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    reference = brute_force.ItemNeighbourModel(rows, "full", 4)
    pairs = [(user, item) for user in ("NA", "stranger") for item in reference.by_item]
    monkeypatch.delattr(similarity, "_by_pieces")
    with settings(spark, {CAPACITY_SETTING: str(len(rows) + 150)}):
        requests_df = matrix.with_item_code(
            spark.createDataFrame(pairs, ["user_id", "item_id"])
        )
        links_df = matrix.with_item_ids(
            similarity.explode_links(similarity.all_cosines(matrix, requests_df)),
            "item",
            "neighbour",
        )
        expected = [
            link for link in reference.links() if link[1] in reference.by_user["NA"]
        ]
        assert_same_rows(links_df.select("item_id", "neighbour_id", "sim"), expected)
