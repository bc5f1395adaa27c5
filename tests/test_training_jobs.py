"""Tests for the saved output and reports of training jobs, across different scales and interrupted runs."""

import logging
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from starloom.models.neighbours import NearestItems
from starloom.models.regression import FEATURES, RatingRegression
from starloom.operators.cleaning import Thresholds
from starloom.operators.matrix import RatingMatrix
from starloom.plans import preparation, training
from starloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, low_rank_ratings

ROWS = low_rank_ratings(30, 15)
MIN_THRESHOLDS = Thresholds(1, 1)
CUT_OFF = datetime(2024, 1, 8)


def write_history(directory, rows) -> str:
    path = directory / "ratings.csv"
    path.write_text(
        "".join(f"{user},{item},{rating},1\n" for user, item, rating in rows)
    )
    return str(path)


def make_feed(spark, rows, received_at=CUT_OFF):
    events = [
        (event_id, user, item, str(rating), "1", received_at)
        for event_id, (user, item, rating) in enumerate(rows)
    ]
    return spark.createDataFrame(events, SCHEMAS["rating_feed"])


def test_failed_refresh_preserves_previous_neighbours(spark, tmp_path, monkeypatch):
    history_path = write_history(tmp_path, ROWS[::2])
    model_dir = str(tmp_path / "model")
    expected = (
        training.train_neighbours(
            spark, history_path, model_dir, thresholds=MIN_THRESHOLDS
        )
        .similarities()
        .collect()
    )
    monkeypatch.setattr(
        RatingMatrix,
        "appearance_order",
        lambda matrix: matrix.items.filter("raise_error('stop') IS NULL"),
    )
    with pytest.raises(PySparkException):
        training.refresh_neighbours(
            spark, history_path, make_feed(spark, ROWS[1::2]), model_dir, MIN_THRESHOLDS
        )
    assert_same_rows(NearestItems.load(spark, model_dir).similarities(), expected)


def test_fold_in_writes_new_users_with_user_factors_schema(spark, tmp_path):
    users = spark.createDataFrame([("old", "m", None, [1.0])], SCHEMAS["user_factors"])
    items = spark.createDataFrame([("a", "m", None, [2.0])], SCHEMAS["item_factors"])
    training.fold_in(
        make_feed(spark, [("old", "a", 1), ("new", "a", 4)]),
        users,
        items,
        "m",
        str(tmp_path),
    )
    result = spark.read.parquet(str(tmp_path))
    assert result.dtypes == users.dtypes and result.collect() == [
        ("new", "m", None, [pytest.approx(8 / 4.1)])
    ]


def test_profile_logs_first_ten_clean_rows(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, preparation.__name__):
        preparation.profile(spark, write_history(tmp_path, ROWS), MIN_THRESHOLDS)
    fields = ["user_id", "item_id", "rating", "rated_at"]
    assert caplog.messages[-1].splitlines()[1:] == [
        str(dict(zip(fields, [*row, 1]))) for row in sorted(ROWS)[:10]
    ]


def test_regression_fit_on_empty_input_saves_and_predicts_null(spark, tmp_path):
    df = spark.range(1).selectExpr(*(f"1D AS {name}" for name in (*FEATURES, "rating")))
    model = RatingRegression.fit(df.limit(0)).save(spark, str(tmp_path))
    assert model.predict(df).first().estimate is None
