"""Tests that item ID encoding and decoding avoid a shuffle when the item table fits in one task."""

from starloom.models.neighbours import NearestItems
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    settings,
    shuffled,
)


def test_loaded_model_encodes_and_decodes_item_ids_without_shuffle(spark, tmp_path):
    ratings = spark.createDataFrame(edge_case_ratings(), RATINGS_SCHEMA)
    matrix = NearestItems.fit(RatingMatrix.build(ratings), 2).save(str(tmp_path)).matrix

    def round_trip_item_ids():
        return matrix.with_item_ids(matrix.with_item_code(ratings), "item").select(
            ratings.columns
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled(round_trip_item_ids()) == 0
        assert_same_rows(round_trip_item_ids(), ratings)
        with settings(spark, {CAPACITY_SETTING: "8"}):
            assert shuffled(round_trip_item_ids()) > 0
