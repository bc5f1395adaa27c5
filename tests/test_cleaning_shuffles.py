"""Tests that cleaning shuffles each raw row at most once, regardless of the number of active users."""

import pytest
from pyspark.sql import DataFrameWriter

from starloom.operators import cleaning
from starloom.operators.blocks import CAPACITY_SETTING
from tests.support import settings, shuffled


@pytest.mark.parametrize(("capacity", "most_rows"), [(100_000, 3000), (4000, 5000)])
def test_active_user_rows_are_shuffled_once(spark, monkeypatch, capacity, most_rows):
    user_expr = "string(if(id < 3000, id DIV 3, id)) AS user_id"
    raw_df = spark.range(4000).selectExpr(
        user_expr, "string(id) AS item_id", "'4' AS rating", "'1' AS rated_at"
    )
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_and_write(writer, path):
        if "/pairs-" in path:
            shuffle_counts.append(shuffled(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffle_and_write)
    with settings(
        spark,
        {CAPACITY_SETTING: str(capacity), "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert cleaning.get_active_user_pairs(raw_df, 3).count() == 3000
    assert shuffle_counts == [most_rows]
