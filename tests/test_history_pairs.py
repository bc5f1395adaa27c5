"""Tests that deduplicating the full rating history keeps partition sizes bounded."""

from starloom.operators import blocks, cleaning
from tests.support import assert_same_rows


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MOST_ROWS", 50)
    rating_expr = "if(id % 7 = 0, 'x', string(id % 6)) rating"
    id_exprs = "string(id % 400) user_id", "string(id % 2) item_id"
    raw_df = spark.range(600).selectExpr(*id_exprs, rating_expr, "string(id) rated_at")
    pairs = cleaning.merge_raw_history(raw_df)
    assert pairs.rdd.getNumPartitions() == 12
    assert_same_rows(pairs, cleaning.merge_raw_ratings(raw_df))
