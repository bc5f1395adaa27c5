"""Tests that each item's top neighbours are selected across several matrix parts before the shuffle."""

from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from starloom.operators.nearest_items import by_full_products
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    low_rank_ratings,
    settings,
    shuffled,
)


def test_candidates_are_not_shuffled_once_per_part(spark):
    matrix = RatingMatrix.build(
        spark.createDataFrame(low_rank_ratings(), RATINGS_SCHEMA)
    )
    expected = by_full_products(matrix, 2).collect()
    with settings(spark, {CAPACITY_SETTING: str(4 * matrix.shape.n_ratings // 8 + 4)}):
        assert shuffled(by_full_products(matrix, 2)) <= 2 * len(expected)
        assert_same_rows(by_full_products(matrix, 2), expected)
