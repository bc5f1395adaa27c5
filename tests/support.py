"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

RATINGS_SCHEMA = "user_id string, item_id string, rating double"

# Synthetic IDs that differ only in case, whitespace, leading zeros or Unicode form, or resemble nulls or delimited data.
EDGE_CASE_IDS = ["a", "A", " a", "a ", "007", "7", "NA", "null", "x,y", 'q"r']
EDGE_CASE_IDS += ["\xe9", "e\u0301", "\uff21", "\U0001f3a7", "1:2"]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_instances(cls: type, monkeypatch) -> list:
    """Patch ``cls.__init__`` to record every new instance in the returned list."""
    instances, original_init = [], cls.__init__

    def init_spy(self, *args) -> None:
        instances.append(self)
        original_init(self, *args)

    monkeypatch.setattr(cls, "__init__", init_spy)
    return instances


def collect_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future]:
    """Collect small results concurrently, since each job spends most of its time waiting for short stages."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job().toArrow(), job)
            for name, job in jobs.items()
        }


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats within ``tolerance`` and other values exactly."""
    actual, expected = (_sorted_tuples(rows) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        ), (left, right)


def shuffled(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Collect ``df`` and return the sum of ``metric`` over all shuffle exchanges in its executed plan."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def measure_shuffle_bytes(job: Callable[[], DataFrame]) -> int:
    """Return the total bytes shuffled to compute a job's result, including its intermediate Parquet writes."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        sizes.append(shuffled(writer._df, "dataSize"))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        return shuffled(job(), "dataSize") + sum(sizes)


def edge_case_ratings(
    n_users: int = 40, n_items: int = 24, seed: int = 1
) -> list[tuple[str, str, float]]:
    """Generate ratings for distinct user-item pairs.

    Covers edge-case IDs, zero and negative ratings, two identically rated items, a hot item and a hot user.
    """
    rng = np.random.default_rng(seed)
    users, items = (
        [*EDGE_CASE_IDS, *(f"{prefix}{n}" for n in range(99))] for prefix in "ui"
    )
    rating_values = [5.0, 5.0, 5.0, 4.0, 4.0, 3.0, 2.5, 2.0, 1.0, 0.0, -1.0, 10.0]
    rows = [
        (user, item, float(rng.choice(rating_values)))
        for u, user in enumerate(users[:n_users])
        for i, item in enumerate(items[:n_items])
        if u == 3 or i == 5 or rng.random() < 0.3
    ]
    rows += [(user, "twin", rating) for user, item, rating in rows if item == items[0]]
    return [
        *rows,
        ("loner", "rare", 4.0),
        ("sour", items[1], -1.0),
        ("blank", "unloved", 0.0),
        ("a", "unloved", 0.0),
    ]


def low_rank_ratings(
    n_users: int = 90, n_items: int = 40, seed: int = 2
) -> list[tuple[str, str, float]]:
    """Generate ratings from user and item biases, two latent factors and a small amount of Gaussian noise."""
    rng = np.random.default_rng(seed)
    user_factors = rng.normal(0, 0.8, (n_users, 3))
    item_factors = rng.normal(0, 0.8, (n_items, 3))
    scores = (
        3.5
        + user_factors[:, :1] / 2
        + item_factors[:, 0] / 2
        + user_factors[:, 1:] @ item_factors[:, 1:].T
    )
    scores += rng.normal(0, 0.1, scores.shape)
    is_rated = rng.random(scores.shape) < 0.5
    is_rated[0] = is_rated[:, 0] = True
    return [
        (f"u{user}", f"i{item}", float(scores[user, item]))
        for user, item in np.argwhere(is_rated)
    ]


def _sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]

    def sort_key(row: tuple) -> tuple:
        return [repr(x) for x in row if not isinstance(x, float)], [
            x for x in row if isinstance(x, float)
        ]

    return sorted(tuples, key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
