"""Tests for nearest-items scoring when the similarity links do not fit in a single task."""

from starloom.models.neighbours import NearestItems
from starloom.operators import neighbour_scoring
from starloom.operators.blocks import CAPACITY_SETTING, by_block
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings


def test_links_are_shuffled_once_per_user_shard_and_results_match_reference(
    spark, monkeypatch
):
    rows, shuffle_inputs = edge_case_ratings(), []
    model = NearestItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)), 12
    ).computed()
    reference = brute_force.ItemNeighbourModel(rows, "nearest", 12)
    pairs = [(user, item) for user in reference.by_user for item in reference.by_item][
        ::5
    ]
    expected = [
        (user, item, *reference.predict(reference.by_user[user], item))
        for user, item in pairs
    ]
    requests = spark.createDataFrame(pairs, ["user_id", "item_id"])
    monkeypatch.setattr(
        neighbour_scoring,
        "by_block",
        lambda df, n: shuffle_inputs.append(df) or by_block(df, n),
    )
    with settings(spark, {CAPACITY_SETTING: "560"}):
        assert_same_rows(model.predict(requests), expected)
        predictions, recommendations = model.predict_and_recommend(requests, 3)
        assert_same_rows(predictions, expected)
        assert_same_rows(recommendations, reference.lists(3))
    assert shuffle_inputs[-1].selectExpr("sum(size(sims))").first()[0] <= 4 * len(
        reference.links()
    )
