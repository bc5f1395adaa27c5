"""Tests for the physical plan properties needed to scale to large inputs."""

import pytest

from starloom.models.factors import FactorModels
from starloom.models.neighbours import NearestItems
from starloom.operators.cleaning import count_ratings
from starloom.operators.matrix import RatingMatrix
from starloom.operators.relational import IdSet, join_in_tiles, lookup, top_n
from starloom.queries import profiling
from tests.support import settings

SMALL_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def skewed(spark):
    """Skewed ratings where one item accounts for half of the rows."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 5000)) AS item_id",
        "md5(string(id)) AS user_id",
    )


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_lookup_uses_skew_join_optimization_without_forcing(spark, skewed, capsys):
    with settings(spark, SMALL_THRESHOLDS):
        result_df = lookup(
            skewed, count_ratings(skewed, "item_id"), "item_id"
        ).selectExpr("max(user_id)", "count(*)")
        assert result_df.collect()[0][1] == 200_000
        assert "skew=true" in explain_plan(result_df, capsys)


def test_item_factor_join_uses_skew_optimization_for_hot_item(
    spark, skewed, data_dir, capsys
):
    with settings(spark, SMALL_THRESHOLDS):
        requests_df = skewed.selectExpr("*", "'shop_plain' AS model_name")
        result_df = (
            FactorModels.from_tables(spark, data_dir)
            .predict(requests_df)
            .selectExpr("max(user_id)", "max(status)")
        )
        result_df.collect()
        assert "skew=true" in explain_plan(result_df, capsys)


def test_id_set_is_broadcast_only_when_small(skewed, either_size, capsys):
    filtered_df = IdSet.of(
        count_ratings(skewed, "item_id").filter("n_ratings < 1000"), "item_id"
    ).filter(skewed)
    assert ("Broadcast" in explain_plan(filtered_df, capsys)) == (
        either_size == "small"
    )
    assert filtered_df.count() == 100_000


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, as_on_a_cluster
):
    left_df, right_df = (
        spark.range(n).selectExpr("greatest(id - 199, 0) AS key", f"id AS of_{n}")
        for n in (210, 220)
    )
    partition_counts_df = (
        join_in_tiles(left_df, right_df, ["key"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 200 * 200 + 10 and max(counts) < sum(counts) / 8


def test_single_request_batch_filters_model_tables_without_hash_shuffle(
    spark, data_dir, capsys
):
    ratings_df = spark.range(3000).selectExpr(
        "string(id DIV 3) user_id", "string(id DIV 3 + id % 3) item_id", "4D rating"
    )
    neighbour_model = NearestItems.fit(RatingMatrix.build(ratings_df)).computed()
    factor_models = FactorModels.from_tables(spark, data_dir)
    request_df = spark.createDataFrame(
        [(factor_models.users.first()[0], factor_models.items.first()[0])],
        ["user_id", "item_id"],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        factor_models, neighbour_model = factor_models.for_requests(
            request_df
        ), neighbour_model.for_users(ratings_df.filter("user_id = '7'"))
        matrix = neighbour_model.matrix
        for df in (
            factor_models.users,
            factor_models.items,
            neighbour_model.links,
            neighbour_model.catalogue,
            matrix.items,
            matrix.lists,
        ):
            assert (
                "Exchange hash" not in explain_plan(df, capsys) and 0 < df.count() <= 12
            )


def test_top_n_applies_window_group_limit_before_shuffle(skewed, capsys):
    _, pre_shuffle_plan = explain_plan(
        top_n(skewed, ["item_id"], ["user_id"], 10), capsys
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_scan_prunes_unused_columns_and_pushes_down_id_filters(spark, data_dir, capsys):
    scan = explain_plan(
        profiling.approx_activity_quantiles(spark, data_dir), capsys
    ).split("FileScan")[1]
    assert (
        "rated_at" not in scan
        and "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)" in scan
    )
