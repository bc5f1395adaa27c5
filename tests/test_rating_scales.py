"""Tests for models whose rating scale has a half-star, zero or negative lower bound."""

import math

import pytest

from starloom.defaults import RatingScale
from starloom.models.factors import FactorModels, ModelInfo
from starloom.models.neighbours import AllItems, CommonRaterItems, NearestItems
from starloom.operators.matrix import RatingMatrix
from starloom.sources.tables import SCHEMAS
from tests.support import RATINGS_SCHEMA, assert_same_rows

HALF_STARS = RatingScale(0.5, 5.5)
AROUND_ZERO = RatingScale(-10, 10)


def constant_rater_matrix(spark, *user_ratings: float) -> RatingMatrix:
    """Build a matrix where user ``n`` gives ``user_ratings[n]`` to every item except item ``n``."""
    indices = range(len(user_ratings))
    rows = [
        (f"u{user}", f"i{item}", user_ratings[user])
        for user in indices
        for item in indices
        if user != item
    ]
    return RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))


@pytest.mark.parametrize("ends", [(5, 1), (0.2, 0.8), (1, math.inf), (math.nan, 5)])
def test_invalid_scales_are_rejected(ends):
    with pytest.raises(ValueError, match="a scale must"):
        RatingScale(*ends)


def test_each_factor_model_uses_its_saved_scale(spark, tmp_path):
    scales = {"stars": RatingScale(), "halves": HALF_STARS, "signed": AROUND_ZERO}
    scores = {"low": -20.0, "zero": 0.25, "high": 20.0}
    users_df = spark.createDataFrame(
        [("u", name, None, [1.0]) for name in scales], SCHEMAS["user_factors"]
    )
    item_rows = [
        (item, name, None, [score]) for name in scales for item, score in scores.items()
    ]
    model_infos = {
        name: ModelInfo("plain", 1, None, scale) for name, scale in scales.items()
    }
    models = FactorModels(
        model_infos, users_df, spark.createDataFrame(item_rows, SCHEMAS["item_factors"])
    ).save(str(tmp_path))
    pairs_df = spark.createDataFrame(
        [("u", item) for item in (*scores, "new")], ["user_id", "item_id"]
    )

    def make_expected_rows(**values_by_model: list) -> list[tuple]:
        return [
            (name, item, value)
            for name in values_by_model
            for item, value in zip([*scores, "new"], values_by_model[name])
        ]

    predictions_df = models.predict(models.for_each_model(pairs_df)).select(
        "model_name", "item_id", "prediction"
    )
    assert_same_rows(
        predictions_df,
        make_expected_rows(
            stars=[1, 1, 5, 0], halves=[1, 1, 5, 0], signed=[-10, 0, 10, None]
        ),
    )
    signed_model = models.only("signed")
    assert_same_rows(
        signed_model.predict(signed_model.for_each_model(pairs_df)).select(
            "prediction"
        ),
        zip([-10, 0, 10, None]),
    )
    recommendations = models.recommend(3, clamped=True).collect()
    expected_clamped = make_expected_rows(
        stars=[1.0, 1.0, 5.0], halves=[0.5, 0.5, 5.5], signed=[-10.0, 0.25, 10.0]
    )
    assert_same_rows(
        [(row.model_name, row.item_id, row.raw_score) for row in recommendations],
        expected_clamped,
    )
    assert {row.score for row in recommendations if row.model_name == "halves"} == {
        1,
        5,
    }


def test_common_rater_estimates_can_be_zero_or_negative(spark, tmp_path):
    model = CommonRaterItems.fit(
        constant_rater_matrix(spark, -12.0, -2.5, 0.0, 7.0), scale=AROUND_ZERO
    ).save(str(tmp_path))
    expected = [
        ("u0", 1, "i0", -10.0),
        ("u1", 1, "i1", -2.5),
        ("u2", 1, "i2", 0.0),
        ("u3", 1, "i3", 7.0),
    ]
    assert model.scale == AROUND_ZERO
    assert_same_rows(model.recommend(1), expected)


@pytest.mark.parametrize("kind", [NearestItems, AllItems])
def test_integer_scores_stay_within_half_star_scale(spark, kind):
    matrix = constant_rater_matrix(spark, 0.5, 2.5, 3.5, 5.5)
    assert_same_rows(
        kind.fit(matrix, scale=HALF_STARS).recommend(1).select("score"),
        zip([1, 2, 4, 5]),
    )
    with pytest.raises(ValueError, match="no answer"):
        kind.fit(matrix, scale=AROUND_ZERO)
