"""Tests that recommending from a large model does not shuffle similarity links or ratings once per tile."""

import pytest

from starloom.models.neighbours import NearestItems
from starloom.operators import neighbour_scoring
from starloom.operators.blocks import CAPACITY_SETTING, by_block
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings


@pytest.mark.parametrize("k", [3, 12])
def test_links_and_rating_lists_are_shuffled_once_regardless_of_tile_count(
    spark, monkeypatch, k
):
    rows, shuffle_inputs = edge_case_ratings(), []
    model = NearestItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)), k
    ).computed()
    reference = brute_force.ItemNeighbourModel(rows, "nearest", k)
    monkeypatch.setattr(
        neighbour_scoring,
        "by_block",
        lambda df, n: shuffle_inputs.append(df) or by_block(df, n),
    )
    with settings(spark, {CAPACITY_SETTING: "560"}):
        assert_same_rows(model.recommend(3), reference.lists(3))
    users, links = shuffle_inputs
    assert users.count() == len(reference.by_user)
    assert links.selectExpr("sum(size(sims))").first()[0] == len(reference.links())
