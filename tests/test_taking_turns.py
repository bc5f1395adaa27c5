"""Tests that large jobs run sequentially, so they never hold shuffle files at the same time."""

from threading import current_thread, main_thread

import pytest
from starloom.operators import factorisation
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from starloom.sources.versions import Version
from tests.support import RATINGS_SCHEMA, low_rank_ratings, settings


@pytest.fixture
def large_ratings(spark):
    rows = low_rank_ratings()
    with settings(spark, {CAPACITY_SETTING: str(3 * len(rows) // 4)}):
        yield spark.createDataFrame(rows, RATINGS_SCHEMA)


def track_calling_threads(target, name: str, monkeypatch) -> list:
    threads, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        threads.append(current_thread())
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return threads


def test_training_packs_sides_sequentially_and_materializes_between_iterations(
    large_ratings, monkeypatch
):
    matrix = RatingMatrix.build(large_ratings)
    spec = factorisation.FactorSpec("small", biased=True, n_factors=2)
    threads = track_calling_threads(Version, "stage", monkeypatch)
    training = factorisation.Training.start(matrix, [spec])
    assert set(threads) == {main_thread()}
    materialize_calls = track_calling_threads(factorisation, "materialize", monkeypatch)
    training.run_to(3)
    assert len(materialize_calls) == 2
