"""Tests that prediction shuffles only the neighbour lists of the requested items, and each list only once."""

from starloom.models.neighbours import NearestItems
from starloom.operators import neighbour_scoring
from starloom.operators.blocks import CAPACITY_SETTING, by_block
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings


def test_shuffles_at_most_one_neighbour_list_per_pair(spark, monkeypatch):
    rows, shuffled_dfs = edge_case_ratings(), []
    model = NearestItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)), 12
    ).computed()
    reference = brute_force.ItemNeighbourModel(rows, "nearest", 12)
    pairs = list(zip(list(reference.by_user)[::4], reference.by_item))
    expected = [
        (user, item, *reference.predict(reference.by_user[user], item))
        for user, item in pairs
    ]
    monkeypatch.setattr(
        neighbour_scoring,
        "by_block",
        lambda df, n: shuffled_dfs.append(df) or by_block(df, n),
    )
    with settings(spark, {CAPACITY_SETTING: "560"}):
        assert_same_rows(
            model.predict(spark.createDataFrame(pairs, ["user_id", "item_id"])),
            expected,
        )
    users_df, neighbours_df = shuffled_dfs
    assert users_df.filter("ratings IS NOT NULL").count() == len(pairs)
    assert neighbours_df.selectExpr("sum(size(sims))").first()[0] <= 12 * len(pairs)
