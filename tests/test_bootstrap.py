"""Tests for paired bootstrap confidence intervals, with and without a true difference between models."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from starloom.operators.bootstrap import paired_bootstrap, poisson_weight

SCORES_SCHEMA = "user_id string, model string, metric string, value double"


def test_weights_follow_the_poisson_distribution(spark):
    counts = dict(
        spark.range(200_000).groupBy(poisson_weight(xxhash64("id"))).count().collect()
    )
    for weight in range(6):
        expected = 200_000 / math.e / math.factorial(weight)
        assert abs(counts[weight] - expected) < 4 * math.sqrt(expected)


def test_paired_bootstrap_detects_small_effect_despite_user_variance_without_false_positives(
    spark,
):
    rng = np.random.default_rng(1)
    baseline = rng.random(500)
    noise = rng.normal(0, 0.02, 500)
    noise -= noise.mean()
    model_scores = {
        "base": baseline,
        "better": baseline + 0.005 + noise,
        "copy": baseline,
        "noisy": baseline - noise,
    }
    rows = [
        (f"u{user}", model, "m", value)
        for model, scores in model_scores.items()
        for user, value in enumerate(scores.tolist())
    ]
    scores_df = spark.createDataFrame(rows, SCORES_SCHEMA)
    report = {
        (row.model_a, row.model_b): row
        for row in paired_bootstrap(scores_df, list(model_scores), ["m"]).collect()
    }

    assert [report["base", other].winner for other in ("better", "copy", "noisy")] == [
        "better",
        None,
        None,
    ]
    assert report["better", "copy"].winner == "better" and len(report) == 6
    for (model_a, model_b), row in report.items():
        diffs = model_scores[model_a] - model_scores[model_b]
        assert (row.n_users, row.mean_a - row.mean_b) == (
            500,
            pytest.approx(diffs.mean(), abs=1e-12),
        )
        assert row.std_error == pytest.approx(diffs.std() / 500**0.5, abs=1e-12)
        assert (diffs.mean() - row.ci_low, row.ci_high - diffs.mean()) == pytest.approx(
            [1.96 * row.std_error] * 2, 0.15
        )

    def compute_interval(df, seed: int) -> tuple:
        return tuple(
            paired_bootstrap(df, ["base", "noisy"], ["m"], seed=seed)
            .select("ci_low", "ci_high")
            .first()
        )

    expected = report["base", "noisy"].ci_low, report["base", "noisy"].ci_high
    assert (
        compute_interval(scores_df.orderBy("value").repartition(5), 42)
        == expected
        != compute_interval(scores_df, 7)
    )


def test_missing_score_counts_as_zero(spark):
    scores_df = spark.createDataFrame(
        [(f"u{user}", "a", "m", 0.5) for user in range(30)], SCORES_SCHEMA
    )
    assert paired_bootstrap(scores_df, ["b", "a"], ["m"]).collect() == [
        ("a", "b", "m", 30, 0.5, 0, 0, 0.5, 0.5, "a")
    ]
