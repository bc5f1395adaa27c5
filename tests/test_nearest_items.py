"""Tests that prefix filtering finds the same neighbours as the full matrix product with a smaller shuffle."""

import numpy as np

from starloom.operators import nearest_items, similarity
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings


def niche_ratings_with_heavy_users(
    n_items: int, rating_values: list[float]
) -> list[tuple[str, str, float]]:
    """Generate clusters of four items and eight users, plus two heavy users who each rate about half of all items."""
    rng = np.random.default_rng(1)
    pairs = [
        (f"fan{item // 4}-{n}", item)
        for item in range(n_items)
        for n in range(8)
        if rng.random() < 0.85
    ]
    pairs += [
        (f"collector{n}", item)
        for n in range(2)
        for item in range(n_items)
        if rng.random() < 0.5
    ]
    return [
        (user, f"n{item}", float(rng.choice(rating_values))) for user, item in pairs
    ]


def test_neighbours_match_brute_force_with_ties_negative_ratings_and_unresolved_items(
    spark, monkeypatch
):
    rows = (
        niche_ratings_with_heavy_users(100, [5, 5, 4, 3, 0, -2]) + edge_case_ratings()
    )
    rows += [
        ("collector0", "only collected", 4.0),
        *((user, f"tie{n}", 3.0) for n in range(12) for user in "vw"),
    ]
    matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    candidate_dfs = []
    original_completed = nearest_items._completed
    monkeypatch.setattr(
        nearest_items,
        "_completed",
        lambda *args: candidate_dfs.append(args[0]) or original_completed(*args),
    )
    with settings(spark, {CAPACITY_SETTING: "2000"}):
        neighbours_df = matrix.with_item_ids(
            nearest_items.nearest_items(matrix, 2), "item", "neighbour"
        )
        expected = brute_force.ItemNeighbourModel(rows, "nearest", 2).links()
        assert_same_rows(
            neighbours_df.select("item_id", "neighbour_id", "sim"), expected
        )
    assert (
        20
        < candidate_dfs[0].filter("rare IS NOT NULL").select("item").distinct().count()
        < 100
    )


def test_long_rating_lists_are_not_replicated_to_every_item(spark, monkeypatch):
    entry_counts = []
    original_multiply = similarity._multiply

    def spy_multiply(df, *args, **kwargs):
        entry_counts[-1] += df.selectExpr("nvl(sum(size(items)), 0)").first()[0]
        return original_multiply(df, *args, **kwargs)

    monkeypatch.setattr(similarity, "_multiply", spy_multiply)
    results = []
    with settings(spark, {CAPACITY_SETTING: "8000"}):
        matrix = RatingMatrix.build(
            spark.createDataFrame(
                niche_ratings_with_heavy_users(800, [4, 5]), RATINGS_SCHEMA
            )
        )
        for search in (nearest_items.nearest_items, nearest_items.by_full_products):
            entry_counts.append(0)
            results.append(search(matrix, 2).collect())
    assert_same_rows(*results)
    max_lookups = (
        2
        * nearest_items.CANDIDATES_PER_NEIGHBOUR
        * matrix.ratings().filter("user_id < 'fan'").count()
    )
    assert entry_counts[0] + max_lookups < entry_counts[1] / 2, entry_counts
