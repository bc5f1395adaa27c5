"""Tests that item IDs are added to an unpruned model's similarity pairs without a shuffle."""

from starloom.models.neighbours import AllItems
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    settings,
    shuffled,
)


def test_pairs_are_shuffled_once_only_when_ids_exceed_task_capacity(spark):
    model = AllItems.fit(
        RatingMatrix.build(spark.createDataFrame(edge_case_ratings(), RATINGS_SCHEMA))
    ).computed()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = model.similarities()
        assert shuffled(pairs_df) == 0
        with settings(spark, {CAPACITY_SETTING: "8"}):
            assert shuffled(model.similarities()) < 1.5 * pairs_df.count()
            assert_same_rows(model.similarities(), pairs_df)
