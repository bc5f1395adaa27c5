"""Tests for data movement when fitting the bias-only baseline."""

import numpy as np

from starloom.operators.biases import fit_biases
from starloom.operators.matrix import CentredCells, RatingMatrix
from tests.support import RATINGS_SCHEMA, low_rank_ratings


def test_joins_only_item_biases_and_converges_in_few_passes(spark, monkeypatch):
    rows = low_rank_ratings()
    joined_sides = []
    original_joined = CentredCells.joined

    def joined_spy(cells, per_id, side):
        joined_sides.append(side)
        return original_joined(cells, per_id, side)

    monkeypatch.setattr(CentredCells, "joined", joined_spy)
    matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    biases = {row.id: row.bias for row in fit_biases(matrix).collect()}
    assert set(joined_sides) == {"item"} and len(joined_sides) <= 25
    design = np.array(
        [[entity_id in row[:2] for entity_id in biases] for row in rows], dtype=float
    )
    ratings = np.array([row[2] for row in rows])
    expected = np.linalg.solve(
        design.T @ design + 0.1 * np.diag(design.sum(0)),
        design.T @ (ratings - ratings.mean()),
    )
    assert np.allclose(list(biases.values()), expected, rtol=1e-7, atol=1e-7)
