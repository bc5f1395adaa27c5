"""Tests for row indexes, quantiles, splits and popularity rankings, especially when groups span several tasks."""

from collections import Counter

import numpy as np
import pytest

from starloom.operators import splits
from starloom.operators.relational import exact_quantiles, with_row_index
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings

ROWS = edge_case_ratings()
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


def test_row_index_is_contiguous_when_group_spans_partitions(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr(
        "if(id < 700, 'hot', string(id % 10)) AS key", "-id AS value"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value) - 1"
    )
    assert_same_rows(with_row_index(df, ["value"], ["key"]), expected_df)


def test_quantiles_are_exact(spark, either_size):
    rng = np.random.default_rng(0)
    groups = {
        "few": [1, 2, 3, 10],
        "one": [7],
        "hot": rng.normal(size=501),
        "tied": rng.integers(1, 4, 60),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, x double"),
        "x",
        ["key"],
        a=0.25,
        b=0.5,
        c=1.0,
    )
    assert_same_rows(
        actual_df,
        [(key, *np.quantile(values, [0.25, 0.5, 1])) for key, values in groups.items()],
    )


@pytest.mark.parametrize(
    "split",
    [
        splits.user_folds,
        splits.global_folds,
        lambda df, seed: splits.sample_exactly(df, 0.3, seed),
    ],
)
def test_random_splits_depend_only_on_seed(spark, split):
    baseline = split(spark.createDataFrame(ROWS, RATINGS_SCHEMA), seed=42).collect()
    assert set(
        split(spark.createDataFrame(ROWS, RATINGS_SCHEMA), seed=43).collect()
    ) != set(baseline)
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert_same_rows(
            split(
                spark.createDataFrame(ROWS[::-1], RATINGS_SCHEMA).repartition(5),
                seed=42,
            ),
            baseline,
        )


@pytest.mark.parametrize(
    ("n_rows", "fraction", "size"), [(25, 0.1, 2), (35, 0.1, 4), (4, 0.1, 0), (4, 1, 4)]
)
def test_sample_size_is_rounded_half_to_even(spark, n_rows, fraction, size):
    assert (
        splits.sample_exactly(
            spark.createDataFrame(ROWS[:n_rows], RATINGS_SCHEMA), fraction
        ).count()
        == size
    )


@pytest.mark.parametrize("sizes", [[3, 3, 3, 2, 2], [1, 1, 1], []])
def test_larger_global_folds_come_first(spark, sizes):
    folds_df = splits.global_folds(
        spark.createDataFrame(ROWS[: sum(sizes)], RATINGS_SCHEMA)
    )
    assert_same_rows(folds_df.groupBy("fold").count(), enumerate(sizes, start=1))


def test_holdout_treats_null_timestamp_as_oldest_and_breaks_ties_by_greatest_id(spark):
    rows = [
        ("u", "z", None),
        ("u", "a", -5),
        ("v", "\uff21", 3),
        ("v", "\U0001f3a7", 3),
    ]
    rows += [("w", "10", None), ("w", "9", None)]
    split_df = splits.hold_out_last(
        spark.createDataFrame(rows, ["user_id", "item_id", "rated_at"]), by=["rated_at"]
    )
    assert_same_rows(
        split_df, [(*row, index % 2 == 1) for index, row in enumerate(rows)]
    )


def reference_popularity_lists(
    rows: list, users: list[str], n: int
) -> dict[str, list[tuple[str, int]]]:
    ranked_items = sorted(
        Counter(item for _, item, _ in rows).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rated_pairs = {(user, item) for user, item, _ in rows}
    return {
        user: [entry for entry in ranked_items if (user, entry[0]) not in rated_pairs][
            :n
        ]
        for user in users
    }
