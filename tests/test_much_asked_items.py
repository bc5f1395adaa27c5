"""Tests that the rating lists of users requesting the same item are spread across tasks."""

from starloom.operators import similarity
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests.support import RATINGS_SCHEMA, assert_same_rows, low_rank_ratings, settings


def test_rare_item_requested_by_all_users_does_not_skew_blocks(spark, monkeypatch):
    ratings_df = spark.createDataFrame(
        [*low_rank_ratings(), ("u1", "rare", 4.0), ("u2", "rare", 2.0)], RATINGS_SCHEMA
    )
    matrix = RatingMatrix.build(ratings_df)
    block_sizes = []
    original_multiply = similarity._multiply
    requests_df = matrix.with_item_code(
        ratings_df.selectExpr("user_id", "'rare' AS item_id").distinct()
    )
    expected = similarity.explode_links(
        similarity.common_rater_cosines(matrix, requests_df)
    ).collect()

    def spy_multiply(df, *args, **kwargs):
        sizes_df = (
            df.selectExpr("block", "size(items) AS length")
            .groupBy("block")
            .sum("length")
        )
        block_sizes.extend(size for _, size in sizes_df.collect())
        return original_multiply(df, *args, **kwargs)

    monkeypatch.setattr(similarity, "_multiply", spy_multiply)
    with settings(spark, {CAPACITY_SETTING: "400"}):
        assert_same_rows(
            similarity.explode_links(
                similarity.common_rater_cosines(matrix, requests_df)
            ),
            expected,
        )
    assert 0 < max(block_sizes) <= 200
