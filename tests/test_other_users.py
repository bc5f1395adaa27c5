"""Tests that rows for users absent from a rating matrix are selected without a shuffle."""

from starloom.operators.matrix import RatingMatrix
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    settings,
    shuffled,
)


def test_known_users_and_unknown_items_are_dropped_without_shuffle(spark):
    known_rows = edge_case_ratings()
    expected = [("new", "twin", 4.0), ("new", "twin", 4.0), ("Loner", "rare", None)]
    matrix = RatingMatrix.build(spark.createDataFrame(known_rows, RATINGS_SCHEMA))
    ratings_df = spark.createDataFrame(
        [*known_rows, *expected, ("new", "unknown", 3.0), ("loner", "twin", 1.0)],
        RATINGS_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled(matrix.of_other_users(ratings_df)) == 0
        assert_same_rows(matrix.of_other_users(ratings_df), expected)
