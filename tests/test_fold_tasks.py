"""Tests that per-user fold assignment keeps partition sizes bounded as the table grows."""

from starloom.operators import blocks, splits
from tests.support import assert_same_rows, settings


def test_partition_count_scales_with_row_count_without_changing_folds(
    spark, monkeypatch
):
    ratings = spark.range(600).selectExpr(
        "if(id < 200, 'hot', string(id DIV 7)) AS user_id", "string(id) AS item_id"
    )
    expected = splits.user_folds(ratings).collect()
    monkeypatch.setattr(blocks, "_MOST_ROWS", 50)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        folds = splits.user_folds(ratings)
        assert folds.rdd.getNumPartitions() == 12
        assert_same_rows(folds, expected)
