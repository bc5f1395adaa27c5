"""Tests for lookups by ID and for bucket pruning in streaming micro-batches."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starloom.models.factors import FactorModels, ModelInfo
from starloom.models.neighbours import NearestItems
from starloom.operators.keyed_tables import (
    BUCKET_COLUMN,
    MIN_BUCKETS,
    KeyedTable,
    count_buckets,
    fetch,
    load_keyed,
)
from starloom.operators.matrix import RatingMatrix
from starloom.sources.versions import Version
from starloom.streaming import ingestion, monitoring, serving
from tests.support import assert_same_rows, track_instances
from tests.test_streams import LandingZone, timestamp_on_day


@pytest.fixture(scope="module")
def squares(spark):
    return spark.range(1000).selectExpr(
        "if(id = 0, NULL, id) AS number", "id * id AS square"
    )


@pytest.fixture(scope="module")
def ratings(spark):
    """Ratings where user ``2n`` rates item ``2n``, and user ``2n + 1`` rates items ``2n`` and ``2n + 1``."""
    item_id_expr = (
        "explode(array_distinct(array(string(id - id % 2), string(id)))) AS item_id"
    )
    return spark.range(200).selectExpr(
        "string(id) AS user_id", item_id_expr, "4D AS rating"
    )


def corrupt_other_buckets(table: KeyedTable, keys: list) -> None:
    """Corrupt the files of every bucket that contains none of ``keys``, so that reading those buckets fails."""
    key_buckets = {
        f"{BUCKET_COLUMN}={row[BUCKET_COLUMN]}"
        for row in table.stored.filter(col(table.key).isin(keys)).collect()
    }
    paths = (Path(path.removeprefix("file://")) for path in table.stored.inputFiles())
    other_paths = [path for path in paths if path.parent.name not in key_buckets]
    assert len(other_paths) >= table.n_buckets - len(keys)
    for path in other_paths:
        path.write_bytes(b"?" * path.stat().st_size)


@pytest.mark.parametrize(
    "wanted", [[], [None], [7, 7, 5000, None], list(range(1, 600, 2))]
)
def test_lookup_matches_semi_join(spark, squares, wanted):
    matched_df = KeyedTable.of(squares, "number", 2000).matching(
        spark.createDataFrame(zip(wanted), "number int")
    )
    assert_same_rows(
        matched_df,
        [(number, number**2) for number in range(1, 1000) if number in wanted],
    )


def test_bucket_count_scales_with_table_size(spark):
    assert count_buckets(spark, 0) == MIN_BUCKETS and count_buckets(
        spark, 4e10
    ) == 100 * count_buckets(spark, 4e8)


def test_fetch_from_derived_dataframe_does_not_use_source_buckets(squares):
    keyed_table = KeyedTable.of(squares, "number", 2000)
    assert (
        fetch(
            keyed_table.rows.filter("square > 4"),
            squares.filter("number < 5"),
            "number",
            {"all": keyed_table},
        ).count()
        == 2
    )


def test_load_keyed_supports_unbucketed_table(spark, squares, tmp_path):
    version = Version.latest(spark, str(tmp_path)).publish(
        "plain", replace={"squares": squares}
    )
    (keyed_table,) = load_keyed(version, {"squares": "number"}).values()
    assert_same_rows(keyed_table.matching(squares.filter("number = 3")), [(3, 9)])


@pytest.mark.parametrize("stream", ["predictions", "errors", "lists", "active users"])
def test_single_row_batch_reads_only_matching_buckets(
    spark, ratings, tmp_path, monkeypatch, stream
):
    tables = track_instances(KeyedTable, monkeypatch)
    landing = LandingZone(spark, tmp_path)
    keys = {"user_id": ["6"], "item_id": ["7"]}
    vectors_df = spark.range(200).selectExpr(
        "string(id)", "'m'", "double(NULL)", "array(2F)"
    )
    factor_dfs = (
        vectors_df.toDF(f"{entity}_id", "model_name", "bias", "features")
        for entity in ("user", "item")
    )
    factor_models = FactorModels({"m": ModelInfo("plain", 1, None)}, *factor_dfs)

    def make_stream(table: str, *values):
        landing.deliver(table, [(1, "6", *values, timestamp_on_day(5))])
        return landing.stream(table), landing.folder

    if stream == "predictions":
        job = serving.serve_predictions(
            factor_models, *make_stream("score_requests", "7", "m")
        )
        expected = (1, "6", "7", "m", "ok", 4)
    elif stream == "errors":
        job = monitoring.track_daily_model_error(
            factor_models, *make_stream("rating_feed", "7", "5", "9")
        )
        expected = ("m", date(2024, 1, 5), 1, 1, 1.0)
    elif stream == "lists":
        matrix = RatingMatrix.build(ratings)
        keys["item"] = keys["neighbour"] = [
            row.item for row in matrix.items.filter("item_id IN ('6', '7')").collect()
        ]
        job = serving.serve_lists(
            NearestItems.fit(matrix), *make_stream("list_requests", 3)
        )
        expected = (1, ["7"], [4])
    else:
        job = ingestion.detect_newly_active_users(
            ratings, *make_stream("rating_feed", "7", "5", "9"), 2
        )
        expected = ("6", 1, 2, date(2024, 1, 5))

    assert len(tables) == (4 if stream == "lists" else 2)
    for table in tables:
        corrupt_other_buckets(table, keys[table.key])
    assert_same_rows(job.catch_up(), [expected])
