"""Tests for user profiles when ratings are heavily skewed towards one item."""

from starloom.operators import blocks, profiles
from tests.support import assert_same_rows


def test_popular_item_ratings_are_not_shuffled_by_item(
    spark, monkeypatch, as_on_a_cluster
):
    rows = [
        (f"u{n}", item, rating, n)
        for n in range(50)
        for item, rating in [("hub", 5.0), (f"i{n}", 3.0)]
    ]
    shuffle_inputs = {}

    def spy_spread_by(df, n_rows, key):
        shuffle_inputs[key] = df
        return blocks.spread_by(df, n_rows, key)

    monkeypatch.setattr(profiles, "_MAX_POPULAR_ITEMS", 10)
    monkeypatch.setattr(profiles, "spread_by", spy_spread_by)
    result = profiles.user_profiles(
        spark.createDataFrame(rows, ["user_id", "item_id", "rating", "rated_at"])
    )
    assert_same_rows(
        result, [(f"u{n}", 2, 4.0, 2**0.5, n, 4.0, 25.5) for n in range(50)]
    )
    assert_same_rows(
        shuffle_inputs["item_id"].select("item_id"), [(f"i{n}",) for n in range(50)]
    )
