"""Tests for the activity threshold sweep with skewed user and item keys."""

from collections import Counter
from itertools import product

from starloom.operators import blocks, data_quality, relational
from tests.support import assert_same_rows, edge_case_ratings


def test_sweep_does_not_shuffle_pairs_by_hot_keys(spark, monkeypatch, as_on_a_cluster):
    pairs = [row[:2] for row in edge_case_ratings()]
    max_rows_per_key = {}
    expected = []
    for min_user, min_item in product((2, 9), (3, 12, 99)):
        user_counts = Counter(user for user, _ in pairs)
        active_user_pairs = [pair for pair in pairs if user_counts[pair[0]] >= min_user]
        item_counts = Counter(item for _, item in active_user_pairs)
        filtered_pairs = [
            pair for pair in active_user_pairs if item_counts[pair[1]] >= min_item
        ]
        n_users, n_items = (
            len({pair[side] for pair in filtered_pairs}) for side in (0, 1)
        )
        density = len(filtered_pairs) / n_users / n_items if filtered_pairs else None
        expected.append(
            (min_user, min_item, len(filtered_pairs), n_users, n_items, density)
        )

    def spy_spread_by(df, n_rows, key):
        max_rows_per_key[key] = max(Counter(row[key] for row in df.collect()).values())
        return blocks.spread_by(df, n_rows, key)

    monkeypatch.setattr(relational, "_MAX_HOT_KEYS", 20)
    monkeypatch.setattr(relational, "spread_by", spy_spread_by)
    result = data_quality.threshold_sweep(
        spark.createDataFrame(pairs, ["user_id", "item_id"]), (2, 9), (3, 12, 99)
    )
    assert_same_rows(result, expected)
    assert (
        max(max_rows_per_key["user_id"], max_rows_per_key["item_id"])
        <= len(pairs) // 20
    )
