"""Tests that cleaning counts rows per user with bounded task sizes as the history grows."""

from pyspark.sql import DataFrameWriter

from starloom import session
from starloom.operators.cleaning import get_active_user_pairs
from tests.support import settings


def test_user_counts_use_small_partitions_before_and_after_shuffle(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "raw")
    task_counts = []
    original_write = DataFrameWriter.parquet
    raw_ratings = spark.range(0, 6000, 1, 12).selectExpr(
        "md5(string(id DIV 2)) user_id", "string(id) item_id", "'4' rating"
    )
    raw_ratings.selectExpr("*", "'1' rated_at").write.parquet(path)

    def spy_write(writer, output_path):
        original_write(writer, output_path)
        if "/candidates-" in output_path:
            task_counts.append(spark.read.parquet(path).rdd.getNumPartitions())
            task_counts.append(len(spark.read.parquet(output_path).inputFiles()))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(session, "_SORTED_SPLIT_BYTES", 16_384)
    min_partition_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1",
    }
    with settings(
        spark,
        min_partition_conf
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"},
    ):
        assert (
            get_active_user_pairs(
                spark.read.parquet(path), min_user=2, with_time=False
            ).count()
            == 6000
        )
    assert task_counts == [12, 8]
