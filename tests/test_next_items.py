"""Tests that next-item transitions are counted from packed sessions of any size."""

from collections import Counter

from starloom.operators import sequences
from tests.support import assert_same_rows


def test_only_heavy_user_sessions_are_joined(spark, monkeypatch, as_on_a_cluster):
    sessions = {
        f"u{n}": [["hub", f"i{n % 4}"], [f"j{n % 7}"], [f"i{4 + n % 3}", "end"]]
        for n in range(30)
    }
    sessions["heavy"] = [
        ["hub", *(f"i{n}" for n in range(40))],
        [f"j{n}" for n in range(60)],
        ["end"],
    ]
    rows = [
        (user, item, day * 86_400)
        for user in sessions
        for day, items in enumerate(sessions[user])
        for item in items
    ]
    transitions = [
        pair
        for user_sessions in sessions.values()
        for pair in zip(user_sessions, user_sessions[1:])
    ]
    source_counts = Counter(item for items, _ in transitions for item in items)
    pair_counts = Counter(
        (item, next_item)
        for items, next_items in transitions
        for item in items
        for next_item in next_items
    )
    expected = []
    for item, total in source_counts.items():
        top_items = sorted(
            (-count, next_item)
            for (source, next_item), count in pair_counts.items()
            if source == item
        )[:3]
        expected += [
            (item, rank, next_item, -neg_count, -neg_count / total)
            for rank, (neg_count, next_item) in enumerate(top_items, 1)
        ]
    joined_users = set()
    original_join = sequences.join_in_tiles

    def spy_join(left, right, key):
        joined_users.update(row.user_id for row in left.collect())
        return original_join(left, right, key)

    monkeypatch.setattr(sequences, "join_in_tiles", spy_join)
    next_items_df = sequences.next_items(
        spark.createDataFrame(rows, ["user_id", "item_id", "rated_at"]), 3
    )
    assert_same_rows(next_items_df, expected)
    assert joined_users == {"heavy"}
