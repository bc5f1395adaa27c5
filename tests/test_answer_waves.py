"""Tests that large prediction requests are scored in batches, each computing only the similarities it needs."""

from starloom.models.neighbours import AllItems
from starloom.operators import catalogue_scoring
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings


def test_batching_splits_pairs_without_changing_predictions(spark, monkeypatch):
    ratings_df = spark.createDataFrame(edge_case_ratings(), RATINGS_SCHEMA)
    batch_sizes = []
    model = AllItems.fit(RatingMatrix.build(ratings_df))
    pairs_df = (
        ratings_df.select("user_id")
        .distinct()
        .crossJoin(ratings_df.select("item_id").distinct())
    )
    expected = model.predict(pairs_df).collect()
    original_predict = catalogue_scoring._answer_by_item

    def predict_spy(request, *args):
        batch_sizes.append(request.asked.count())
        return original_predict(request, *args)

    monkeypatch.setattr(catalogue_scoring, "_answer_by_item", predict_spy)
    monkeypatch.setattr(catalogue_scoring, "_LEAST_ASKED_RATINGS", 0)
    with settings(spark, {CAPACITY_SETTING: "640"}):
        assert_same_rows(model.predict(pairs_df), expected)
    assert sum(batch_sizes) == len(expected) and max(batch_sizes) < 0.6 * len(expected)
