"""Tests that intermediate tables used by a single step are deleted when that step finishes."""

from pathlib import Path

import pytest

from starloom.operators.cleaning import Thresholds
from starloom.plans import preparation, training
from starloom.sources.scratch import get_checkpoint_folder
from tests.support import RATINGS_SCHEMA, low_rank_ratings

MIN_THRESHOLDS = Thresholds(1, 1)


@pytest.fixture
def raw(spark):
    ratings_df = spark.createDataFrame(low_rank_ratings(), RATINGS_SCHEMA)
    return ratings_df.selectExpr(
        "user_id", "item_id", "string(rating) AS rating", "'1' AS rated_at"
    )


def list_scratch_tables(spark) -> set[str]:
    return {path.name for path in Path(get_checkpoint_folder(spark)).glob("*/*")}


def test_matrix_build_deletes_intermediate_pairs_table(spark, raw):
    tables_before = list_scratch_tables(spark)
    matrix = preparation.build_clean_matrix(raw, MIN_THRESHOLDS)
    assert sorted(
        name.partition("-")[0] for name in list_scratch_tables(spark) - tables_before
    ) == ["items", "lists"]
    assert matrix.ratings().count() == raw.count()


def test_model_refresh_leaves_no_scratch_tables(spark, raw, tmp_path):
    history_path = str(tmp_path / "history.parquet")
    model_dir = str(tmp_path / "model")
    raw.write.parquet(history_path)
    training.train_neighbours(
        spark, history_path, model_dir, 2, thresholds=MIN_THRESHOLDS
    )
    tables_before = list_scratch_tables(spark)
    changes_df = training.refresh_neighbours(
        spark,
        history_path,
        raw.limit(0).selectExpr("*", "0L event_id"),
        model_dir,
        MIN_THRESHOLDS,
    )
    assert list_scratch_tables(spark) == tables_before
    assert [row.status for row in changes_df.collect()] == ["kept"] * 80
