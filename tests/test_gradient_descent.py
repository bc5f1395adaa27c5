"""Tests for stratified SGD against a sequential reference implementation."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from starloom.kernels.descent import split_conflict_free_batches
from starloom.models.factors import FactorModels
from starloom.operators.blocks import CAPACITY_SETTING, task_capacity
from starloom.operators.factorisation import FactorSpec
from starloom.operators.gradient_descent import StratifiedDescent, count_grid_blocks
from starloom.operators.matrix import MatrixShape, RatingMatrix
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_same_rows, edge_case_ratings, settings

SPECS = [FactorSpec("plain", False, 2), FactorSpec("biased", True, 3, penalty=0.02)]


def test_conflict_free_batches_preserve_order_per_user_and_item():
    users, items = np.random.default_rng(1).integers(12, size=(2, 300))
    batches = split_conflict_free_batches(users, items)
    order = np.concatenate(batches)
    assert sorted(order) == list(range(300)) and len(batches) < 150
    for ids in (users, items):
        assert all(len(set(ids[batch])) == len(batch) for batch in batches)
        assert all(
            (np.diff(order[ids[order] == entity_id]) > 0).all()
            for entity_id in range(12)
        )


@pytest.mark.parametrize(
    "rows, n_blocks",
    [(edge_case_ratings(), 3), ([("u", "a", 5.0), ("u", "b", 2.0)], 2)],
)
def test_saved_parameters_match_sequential_sgd(spark, tmp_path, rows, n_blocks):
    matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    with settings(spark, {CAPACITY_SETTING: "300"}):
        sgd = StratifiedDescent(matrix, SPECS, step=0.02).run_to(1).run_to(3)
    assert sgd.n_blocks == n_blocks

    locations = {(row.side, row.id): (row.home, row.slot) for row in sgd.ids.collect()}
    cells = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (locations["user", row[0]], locations["item", row[1]])
    ):
        cells[locations["user", row[0]][0], locations["item", row[1]][0]].append(row)
    epoch_rows = defaultdict(list)
    for epoch, stratum in sgd.strata(range(3)):
        for cell in (
            (block, (block + stratum) % n_blocks) for block in range(n_blocks)
        ):
            epoch_rows[epoch] += [
                cells[cell][index]
                for index in sgd.descent.shuffled(len(cells[cell]), epoch, *cell)
            ]
    assert all(sorted(sequence) == sorted(rows) for sequence in epoch_rows.values())
    assert len(rows) < 3 or epoch_rows[0] != epoch_rows[1]

    expected = []
    for spec_index, spec in enumerate(SPECS):
        vectors = {}
        for (side, entity_id), (block, slot) in locations.items():
            n_ids = sum(
                key[0] == side and location[0] == block
                for key, location in locations.items()
            )
            vectors[side, entity_id] = sgd.descent.initial_vectors(side, block, n_ids)[
                slot, spec_index, : spec.n_factors
            ]
        sequence = [row for epoch in range(3) for row in epoch_rows[epoch]]
        biases = brute_force.run_sgd(
            sequence,
            vectors,
            sgd.mean_rating if spec.biased else None,
            0.02,
            spec.penalty,
        )
        expected += [
            (spec.name, *key, biases.get(key), *vector.tolist())
            for key, vector in vectors.items()
        ]

    saved = FactorModels.from_training(sgd).save(str(tmp_path)).parameters().collect()
    assert_same_rows(
        [(row.kind, row.side, row.id, row.bias, *row.features) for row in saved],
        expected,
        tolerance=1e-6,
    )


def test_zero_or_excessive_learning_rate_raises(spark):
    matrix = RatingMatrix.build(
        spark.createDataFrame(edge_case_ratings(), RATINGS_SCHEMA)
    )
    with pytest.raises(ValueError, match="positive"):
        StratifiedDescent(matrix, SPECS, step=0)
    with pytest.raises(PySparkException, match="smaller step"):
        StratifiedDescent(matrix, SPECS, step=50).run_to(1)


@pytest.mark.parametrize("times", [1, 100, 100_000])
def test_grid_cell_fits_task_capacity_at_any_scale(spark, times):
    shape = MatrixShape(7_000 * times, 2_000 * times, 600_000 * times, 0, 4.0, 0, 0, 0)
    n_blocks = count_grid_blocks(spark, shape, 44)
    assert max(
        44 * 9_000 * times / n_blocks, 4 * shape.n_ratings / n_blocks**2
    ) <= task_capacity(spark)
