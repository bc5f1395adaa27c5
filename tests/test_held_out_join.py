"""Tests that leave-last-out splitting either avoids shuffling training rows or uses bounded-size partitions."""

from starloom.operators import blocks, splits
from starloom.operators.blocks import CAPACITY_SETTING
from tests.support import assert_same_rows, settings, shuffled


def test_training_rows_are_shuffled_only_when_holdout_exceeds_task_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_MOST_ROWS", 50)
    ratings = spark.range(600).selectExpr(
        "string(id DIV 3) AS user_id", "string(id % 3) AS item_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        train_df, _ = splits.leave_last_out_split(ratings)
        assert shuffled(train_df) == 0
        assert_same_rows(train_df, ratings.filter("item_id < '2'"))
        with settings(spark, {CAPACITY_SETTING: "8"}):
            flagged_df = splits.hold_out_last(ratings)
            assert flagged_df.rdd.getNumPartitions() == 12
            assert_same_rows(flagged_df, ratings.selectExpr("*", "item_id = '2'"))
