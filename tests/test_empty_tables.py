"""Tests for empty input tables: reports keep their fixed rows and models return no results."""

import pytest

from starloom.plans import training
from starloom.queries import inputs
from starloom.sources.tables import SCHEMAS, table_path
from tests.support import assert_same_rows

RANKING_METRICS = ["precision", "recall", "map", "ndcg"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def test_training_on_empty_ratings_still_records_epochs(spark, empty_dir, tmp_path):
    args = (
        spark,
        inputs.history_path(empty_dir),
        str(tmp_path),
        training.PLAIN_MODEL_SPEC,
        2,
    )
    training.train_factors_resumably(*args, stop_after=1)
    assert_same_rows(
        training.train_factors_resumably(*args),
        [(1, False, 0, None, None), (2, True, 0, None, None)],
    )
