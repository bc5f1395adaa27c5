"""Tests for predictions from an unpruned model whose users do not fit in a single task."""

from starloom.models.neighbours import AllItems
from starloom.operators import catalogue_scoring
from starloom.operators.blocks import CAPACITY_SETTING, by_block
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, low_rank_ratings, settings


def test_similarities_of_rarely_requested_items_are_not_replicated(spark, monkeypatch):
    rows, shuffled_dfs = low_rank_ratings(), []
    model = AllItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    ).computed()
    reference = brute_force.ItemNeighbourModel(rows, "full", 4)
    users = list(reference.by_user)
    pairs = [
        (user, item)
        for offset, item in enumerate(reference.by_item)
        for user in users[offset : offset + 3]
    ]
    monkeypatch.setattr(
        catalogue_scoring,
        "by_block",
        lambda df, n: shuffled_dfs.append(df) or by_block(df, n),
    )
    with settings(spark, {CAPACITY_SETTING: "1000"}):
        predictions_df = model.predict(
            spark.createDataFrame(pairs, ["user_id", "item_id"])
        )
        assert_same_rows(
            predictions_df,
            [(u, i, *reference.predict(reference.by_user[u], i)) for u, i in pairs],
        )
    assert shuffled_dfs[-1].selectExpr("sum(array_size(sim))").first()[0] == len(
        reference.links()
    )
