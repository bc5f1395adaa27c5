"""Tests that steps which sort their input read the ratings with a bounded input split size."""

import pytest
from pyspark.sql import DataFrameWriter

from starloom import session
from starloom.operators.matrix import RatingMatrix
from starloom.operators.splits import get_last_ratings
from tests.support import settings


@pytest.fixture
def splits_per_write(spark, tmp_path, monkeypatch):
    """Yield ratings stored in twelve files and a dict recording their input split count at each later write."""
    path = str(tmp_path / "ratings")
    splits_by_table = {}
    original_write = DataFrameWriter.parquet
    ratings_df = spark.range(0, 600, 1, 12).selectExpr(
        "string(id DIV 5) user_id", "string(id % 5) item_id", "4D rating"
    )
    ratings_df.write.parquet(path)

    def spy_write(writer, output_path):
        splits_by_table[output_path.rpartition("/")[2].partition("-")[0]] = (
            spark.read.parquet(path).rdd.getNumPartitions()
        )
        original_write(writer, output_path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(session, "_SORTED_SPLIT_BYTES", 4096)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield spark.read.parquet(path), splits_by_table
    assert spark.conf.get(session.SPLIT_SIZE_SETTING, None) is None


def test_packing_rating_lists_reads_small_splits(splits_per_write):
    ratings_df, splits_by_table = splits_per_write
    assert RatingMatrix.build(ratings_df).shape.n_ratings == 600
    assert splits_by_table == {"items": 1, "lists": 12}


def test_get_last_ratings_reads_small_splits(splits_per_write):
    ratings_df, splits_by_table = splits_per_write
    assert [row.item_id for row in get_last_ratings(ratings_df).collect()] == [
        "4"
    ] * 120
    assert splits_by_table == {"held_out": 12}
