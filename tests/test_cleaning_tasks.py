"""Tests that cleaning sizes its tasks by row count rather than by spark.sql.shuffle.partitions."""

from starloom.operators import blocks
from starloom.operators.cleaning import get_active_user_pairs
from tests.support import settings


def test_deduplication_and_counting_limit_rows_per_task(spark, monkeypatch):
    raw_df = spark.range(6000).selectExpr(
        "string(id DIV 5) user_id", "string(id) item_id", "'4' rating", "'1' rated_at"
    )
    monkeypatch.setattr(blocks, "_MOST_ROWS", 1000)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        pairs = get_active_user_pairs(raw_df, min_user=5)
    rows_per_task = [
        count for _, count in pairs.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 6000 and max(rows_per_task) < 1500
