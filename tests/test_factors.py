"""Tests for fitting, resuming, saving and scoring factor models."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starloom.models.factors import (
    FactorModels,
    ModelInfo,
    UnknownIdError,
    fold_in_users,
)
from starloom.operators.biases import fit_biases
from starloom.operators.factorisation import FactorSpec, Training
from starloom.operators.matrix import RatingMatrix
from starloom.sources.tables import SCHEMAS
from starloom.sources.versions import Version
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    low_rank_ratings,
)

LOW_RANK_RATINGS = low_rank_ratings()
SPECS = [FactorSpec("plain", False, 6, 0.02), FactorSpec("biased", True, 5, 0.02)]


def make_rating_matrix(spark, rows) -> RatingMatrix:
    return RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))


def parameters(models: FactorModels) -> dict[tuple, np.ndarray]:
    rows = models.parameters().collect()
    return {
        (row.model_name, row.side, row.id): np.array([*row.features, row.bias or 0])
        for row in rows
    }


def assert_same_parameters(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    assert max(np.abs(actual[key] - expected[key]).max() for key in expected) < 1e-3


@pytest.fixture(scope="module")
def after_three_passes(spark) -> dict:
    return parameters(
        FactorModels.fit(make_rating_matrix(spark, LOW_RANK_RATINGS), SPECS, n_passes=3)
    )


def test_plain_and_biased_models_predict_held_out_low_rank_ratings(spark, tmp_path):
    train_rows = [row for index, row in enumerate(LOW_RANK_RATINGS) if index % 10]
    test_df = spark.createDataFrame(LOW_RANK_RATINGS[::10], RATINGS_SCHEMA)
    fitted = FactorModels.fit(make_rating_matrix(spark, train_rows), SPECS, n_passes=12)
    loaded = fitted.save(str(tmp_path))
    predictions = loaded.predict(loaded.for_each_model(test_df))
    assert loaded.models == fitted.models
    assert_same_rows(predictions, fitted.predict(fitted.for_each_model(test_df)))
    rmse_rows = (
        predictions.groupBy("model_name")
        .agg(expr("sqrt(avg(pow(raw_score - rating, 2)))"))
        .collect()
    )
    assert all(
        rmse < 0.3 * np.std([rating for _, _, rating in LOW_RANK_RATINGS])
        for _, rmse in rmse_rows
    )


def test_epoch_minimises_and_reports_regularised_loss(spark):
    rows = edge_case_ratings()
    training = Training.start(make_rating_matrix(spark, rows), SPECS).run_to(2)
    params = parameters(FactorModels.from_training(training))
    expected = []
    for spec in SPECS:
        squared_error, penalty, gradients = 0, 0, {}
        for user, item, rating in rows:
            p = params[spec.name, "user", user]
            q = params[spec.name, "item", item]
            error = (
                rating
                - spec.biased * training.mean_rating
                - p[-1]
                - q[-1]
                - p[:-1] @ q[:-1]
            )
            squared_error = squared_error + error**2
            penalty = penalty + spec.penalty * (p @ p + q @ q)
            gradients[item] = (
                gradients.get(item, 0)
                + spec.penalty * q
                - error * np.append(p[:-1], spec.biased)
            )
        assert np.abs(list(gradients.values())).max() < 1e-3
        n = len(rows)
        expected.append(
            (
                spec.name,
                2,
                False,
                n,
                (squared_error / n) ** 0.5,
                (squared_error + penalty) / n,
            )
        )
    assert_same_rows(training.progress(), expected, tolerance=1e-5)


def test_splitting_hot_keys_across_blocks_preserves_parameters(
    spark, after_three_passes, as_on_a_cluster, tmp_path
):
    training = Training.start(
        make_rating_matrix(spark, LOW_RANK_RATINGS), SPECS, str(tmp_path)
    ).run_to(3, save_every=2)
    assert Version.latest(spark, str(tmp_path)).facts["split_sides"] == ["user", "item"]
    assert_same_parameters(
        parameters(FactorModels.from_training(training)), after_three_passes
    )


def test_resumed_training_matches_uninterrupted_training(
    spark, after_three_passes, tmp_path
):
    assert Training.resume(spark, str(tmp_path)) is None
    Training.start(
        make_rating_matrix(spark, LOW_RANK_RATINGS), SPECS, str(tmp_path)
    ).run_to(1)
    resumed = Training.resume(spark, str(tmp_path)).run_to(3, save_every=1)
    assert_same_parameters(
        parameters(FactorModels.from_training(resumed)), after_three_passes
    )
    epochs = (
        resumed.progress().filter("model_name = 'plain'").select("epoch", "resumed")
    )
    assert_same_rows(epochs, [(1, False), (2, True), (3, True)])


def test_biases_reach_exact_solution_in_slowest_converging_case(spark):
    # Two disconnected components, one with high ratings and one with low ratings.
    rows = [
        ("u", "a", 5.0),
        ("u", "b", 4.0),
        ("v", "a", 5.0),
        ("w", "c", 1.0),
        ("x", "c", -1.0),
    ]
    ids = sorted(
        {("user", user) for user, _, _ in rows}
        | {("item", item) for _, item, _ in rows}
    )
    design = np.array(
        [
            [key in (("user", user), ("item", item)) for key in ids]
            for user, item, _ in rows
        ],
        float,
    )
    ratings = np.array([rating for _, _, rating in rows])
    normal_matrix = design.T @ design + 0.5 * np.diag(design.sum(axis=0))
    expected = np.linalg.solve(normal_matrix, design.T @ (ratings - ratings.mean()))
    biases = {
        (row.side, row.id): row.bias
        for row in fit_biases(make_rating_matrix(spark, rows), penalty=0.5).collect()
    }
    assert [biases[key] for key in ids] == pytest.approx(expected, abs=1e-7)


@pytest.fixture
def saved_models(spark) -> FactorModels:
    users = [
        ("u", "plain", 9.0, [1.0, 2.0]),
        ("zero", "plain", None, [0.0, 0.0]),
        ("u", "biased", None, [0.5]),
    ]
    items = [
        ("a", "plain", 9.0, [0.5, 1.0]),
        ("b", "plain", None, [2.0, 2.0]),
        ("a", "biased", 0.25, [0.5]),
    ]
    return FactorModels(
        {"plain": ModelInfo("plain", 2, 9.0), "biased": ModelInfo("biased", 1, 3.0)},
        spark.createDataFrame(
            [*users, ("u", "other", None, [1.0])], SCHEMAS["user_factors"]
        ),
        spark.createDataFrame(
            [*items, ("a", "other", None, [1.0])], SCHEMAS["item_factors"]
        ),
    )


def test_requests_are_scored_according_to_model_kind(spark, saved_models):
    expected = [
        (1, "u", "a", "plain", "ok", 2.5, 2),
        (2, "zero", "a", "plain", "ok", 0.0, 1),
        (3, "u", "a", "biased", "ok", 3.5, 4),
        (4, "u", "a", "other", "unknown_model", None, None),
        (5, "u", "a", None, "unknown_model", None, None),
        (6, "u", "b", "biased", "unknown_id", None, 0),
        (7, None, "b", "biased", "unknown_id", None, 0),
    ]
    requests = spark.createDataFrame(
        [row[:4] for row in expected],
        ["request_id", "user_id", "item_id", "model_name"],
    )
    assert_same_rows(saved_models.predict(requests), expected)
    assert_same_rows(
        saved_models.unknown_ids(requests),
        [("biased", "item", "b", 2, 6), ("biased", "user", "", 1, 7)],
    )
    assert_same_rows(
        saved_models.predict(requests.filter("request_id < 6"), strict=True),
        expected[:5],
    )
    with pytest.raises(UnknownIdError):
        saved_models.predict(requests, strict=True)


def test_estimate_falls_back_to_known_biases(spark, saved_models):
    expected = [
        ("u", "a", "biased", 3.5),
        ("new", "a", "biased", 3.25),
        ("u", "b", "plain", 5.0),
    ]
    requests = spark.createDataFrame(
        [row[:3] for row in expected], ["user_id", "item_id", "model_name"]
    )
    assert_same_rows(saved_models.estimate(requests), expected)


def test_fold_in_applies_only_to_new_users(spark, saved_models):
    model = saved_models.only("plain")
    rows = [("u", "a", 1.0), ("new", "b", 4.0), ("new", "c", 1.0), ("lost", "c", 2.0)]
    (new_user,) = fold_in_users(
        spark.createDataFrame(rows, RATINGS_SCHEMA), model.users, model.items
    ).collect()
    assert tuple(new_user) == ("new", pytest.approx([8 / 8.1] * 2, rel=1e-12), 1)


def test_rejects_unknown_model_kinds_and_invalid_specs(saved_models):
    with pytest.raises(ValueError, match="unknown kinds"):
        FactorModels(
            {"other": ModelInfo("pairwise", 1, None)},
            saved_models.users,
            saved_models.items,
        )
    with pytest.raises(ValueError, match="penalty"):
        FactorSpec("free", biased=True, penalty=0)
