"""Tests for candidate generation when hub items are neighbours of every item in the catalogue."""

import pytest
from starloom.models.neighbours import NearestItems
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, shuffled


@pytest.mark.parametrize("n_items", [100, 400])
def test_hub_items_do_not_cause_row_explosion(spark, n_items):
    rows = [
        (f"u{n}", item, 1.0 + n * k % 5)
        for n in range(n_items)
        for k, item in enumerate([f"i{n}", "x", "y"])
    ]
    model = NearestItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)), 2
    ).computed()
    user_histories = {
        f"r{n}": {"x": 1.0 + n % 5, "y": 1.0 + n % 4, f"i{n}": 0.0} for n in range(100)
    }
    ratings = [
        (user, *rating)
        for user, history in user_histories.items()
        for rating in history.items()
    ]
    candidates = model.highest_means(spark.createDataFrame(ratings, RATINGS_SCHEMA), 3)

    sims = brute_force.ItemNeighbourModel(rows, "nearest", 2).sims
    expected = []
    for user, history in user_histories.items():
        means = {
            i: sum(s[hub] * history[hub] for hub in "xy") / sum(s.values())
            for i, s in sims.items()
            if i not in history
        }
        expected += [
            (user, item, means[item])
            for item in sorted(means, key=lambda i: (-round(means[i], 9), i))[:3]
        ]
    assert_same_rows(candidates, expected)
    assert shuffled(candidates) < 15 * (len(user_histories) + n_items)
