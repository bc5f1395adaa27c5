"""Tests that a large neighbour model retains its nearest-neighbour links but not the intermediate matrix product."""

from starloom.models.neighbours import NearestItems
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests.support import RATINGS_SCHEMA, assert_same_rows, low_rank_ratings, settings
from tests.test_released_tables import list_scratch_tables


def test_large_fit_retains_only_neighbour_table(spark):
    matrix = RatingMatrix.build(
        spark.createDataFrame(low_rank_ratings(), RATINGS_SCHEMA)
    )
    expected = NearestItems.fit(matrix, 6).recommend().collect()
    tables_before = list_scratch_tables(spark)
    with settings(spark, {CAPACITY_SETTING: str(matrix.shape.n_ratings)}):
        model = NearestItems.fit(matrix, 6)
        assert [
            name.partition("-")[0]
            for name in list_scratch_tables(spark) - tables_before
        ] == ["nearest"]
        assert_same_rows(model.recommend(), expected)
