"""Tests for array selection kernels against plain sorting, on small random inputs with ties and missing values."""

import numpy as np
import pytest

from starloom.kernels import arrays


@pytest.mark.parametrize("limit", [1, 30, 10**6, 2**62])
def test_group_matches_numpy_unique(limit):
    rng = np.random.default_rng(0)
    for size in range(60):
        keys = rng.integers(limit, size=size).repeat(2)
        for actual, expected in zip(
            arrays.group(keys, limit), np.unique(keys, return_inverse=True)
        ):
            assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("n", [1, 3, 50])
def test_top_n_per_group_handles_ragged_groups(n):
    rng = np.random.default_rng(1)
    for size in range(200):
        groups, scores = np.sort(rng.integers(6, size=size) ** 2), rng.choice(
            [-np.inf, *range(-2, 9)], size
        )
        ordered = sorted(
            np.flatnonzero(scores > -np.inf), key=lambda index: -scores[index]
        )
        expected = [
            index
            for group in np.unique(groups)
            for index in [i for i in ordered if groups[i] == group][:n]
        ]
        assert arrays.top_n_per_group(groups, scores, n).tolist() == expected


@pytest.mark.parametrize("n", [1, 3, 50])
def test_top_n_per_row_ignores_noise_below_rounding_precision(n):
    rng = np.random.default_rng(2)
    exact = rng.choice([-np.inf, -1.5, 0, 2, 2.25], (40, 12))
    expected = [
        (row, column)
        for row, scores in enumerate(exact)
        for column in np.argsort(-scores, kind="stable")[:n]
        if scores[column] > -np.inf
    ]
    noisy = exact + rng.normal(0, 1e-12, exact.shape)
    assert list(zip(*arrays.top_n_per_row(noisy, n, 9, np.arange(12)))) == expected


def test_chunks_cover_every_row_once_regardless_of_cost():
    costs = np.array([1, 1, 10 * arrays.CHUNK_CELLS, 1, 0])
    assert list(arrays.chunk_rows_by_cost(costs, np.array([0, 0, 2, 3, 3, 5]))) == [
        (0, 3),
        (3, 5),
    ]
