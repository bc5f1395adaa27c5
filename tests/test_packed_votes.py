"""Tests that explanations join similarities with ratings without shuffling one row per neighbour."""

from starloom.models.neighbours import NearestItems
from starloom.operators.matrix import RatingMatrix
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    settings,
    shuffled,
)


def test_explain_does_not_shuffle_pairs_once_per_neighbour(spark):
    rows = edge_case_ratings()
    model = NearestItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    ).computed()
    ratings_by_pair = {row[:2]: row[2] for row in rows}
    links = model.similarities().orderBy("rk").collect()
    pairs = sorted(
        {(user, link.item_id) for user, _ in ratings_by_pair for link in links}
    )
    expected = []
    for user, item in pairs:
        contributing_links = [
            link
            for link in links
            if link.item_id == item
            and ratings_by_pair.get((user, link.neighbour_id), 0) > 0
        ]
        if contributing_links:
            _, top_neighbour, sim, _ = contributing_links[0]
            share = sim / sum(link.sim for link in contributing_links)
            expected.append(
                (
                    user,
                    item,
                    top_neighbour,
                    ratings_by_pair[user, top_neighbour],
                    sim,
                    share,
                    len(contributing_links),
                )
            )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        explanations_df = model.explain(
            spark.createDataFrame(pairs, ["user_id", "item_id"])
        )
        assert shuffled(explanations_df) < 6 * len(pairs)
        assert_same_rows(explanations_df, expected)
