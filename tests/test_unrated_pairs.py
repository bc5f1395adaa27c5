"""Tests that finding unrated pairs does not explode the matrix's packed rating lists."""

from starloom.operators.cleaning import PAIR_KEYS
from starloom.operators.matrix import RatingMatrix
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, shuffled


def test_finds_unrated_pairs_without_exploding_full_or_partial_lists(
    spark, as_on_a_cluster
):
    rows = edge_case_ratings()
    matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    unrated = [
        ("loner", "twin"),
        ("loner", "twin"),
        ("stranger", "rare"),
        ("a", "new"),
        (None, "rare"),
        ("a", None),
    ]
    pairs = spark.createDataFrame([row[:2] for row in rows[::15]] + unrated, PAIR_KEYS)
    assert matrix.shape.n_partial_lists
    assert_same_rows(matrix.unrated(pairs), unrated)
    assert shuffled(matrix.unrated(pairs)) < len(rows) / 2
