"""Top singular values of the centred rating matrix, using randomised block Krylov SVD (Musco and Musco 2015).

A block of random item vectors is repeatedly multiplied by the matrix and its transpose using joins and aggregations.
Each product is orthogonalised against all earlier ones with a tall-skinny QR decomposition (Demmel et al. 2012): tasks
reduce their rows to small triangular factors, which are merged by tree reduction. The resulting R factor also gives
the projection onto the current basis, and hence the estimates and their error bounds. The driver holds nothing larger
than this factor.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, expr, lit

from starloom.defaults import N_FACTORS, SEED
from starloom.kernels import arrays, orthogonal
from starloom.operators.blocks import count_blocks, task_capacity
from starloom.operators.matrix import CentredCells, RatingMatrix
from starloom.sources.scratch import RollingScratch, materialize

# Extra vectors per block beyond the requested number of components.
OVERSAMPLING = 12
# Number of triangular factors merged by each task in the tree reduction.
FAN_IN = 16
# Values below this fraction of a product's largest value are treated as rounding noise.
_NOISE_FLOOR = 1e-11


def rating_spectrum(
    matrix: RatingMatrix,
    n_components: int = N_FACTORS,
    tolerance: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Return each 1-based ``component`` with its ``singular_value`` and share of the sum of squares, ``total_sq``.

    Ratings are mean-centred and unrated cells are 0. The component count is capped at the number of users or items,
    whichever is smaller. Values are never overestimated, and iteration continues until each is within the relative
    ``tolerance`` of a true singular value. ``explained_share`` and ``cumulative_share`` are null if all ratings are
    equal.
    """
    if n_components < 1:
        raise ValueError(f"a spectrum needs at least one component, not {n_components}")
    spark = matrix.lists.sparkSession
    shape = matrix.shape
    n_components = min(n_components, shape.n_users, shape.n_items)
    cells = CentredCells.of(matrix)
    eigenvalues = (
        _top_eigenvalues(cells, n_components, tolerance, seed)
        if cells.total_sq
        else np.zeros(n_components)
    )
    rows = zip(
        range(1, n_components + 1), eigenvalues.tolist(), eigenvalues.cumsum().tolist()
    )
    spectrum = spark.createDataFrame(
        rows, "component int, square double, so_far double"
    ).coalesce(1)
    return spectrum.withColumn("total_sq", lit(cells.total_sq)).selectExpr(
        "component",
        "sqrt(square) AS singular_value",
        "total_sq",
        "try_divide(square, total_sq) AS explained_share",
        "try_divide(so_far, total_sq) AS cumulative_share",
    )


def tall_skinny_r(rows: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Return the square QR factor R of a nonempty matrix whose rows are ``columns`` arrays of length ``width``."""
    spark = rows.sparkSession
    schema = "columns array<double>"
    n_tasks = count_blocks(
        spark, n_rows * width, task_capacity(spark), task_capacity(spark) / 16
    )
    factors = (
        rows.select("columns")
        .coalesce(n_tasks)
        .mapInArrow(orthogonal.triangular_factor, schema)
    )
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        factors = factors.repartition(n_tasks).mapInArrow(
            orthogonal.triangular_factor, schema
        )
    factor = np.linalg.qr(arrays.matrix(factors.toArrow()["columns"]), mode="r")
    return np.pad(factor, [(0, width - len(factor)), (0, 0)])


def _top_eigenvalues(
    cells: CentredCells, n_components: int, tolerance: float, seed: int
) -> np.ndarray:
    """Estimate the largest eigenvalues of the Gram matrix ``A.T @ A``. Each error is bounded by its residual norm."""
    with RollingScratch(cells.rows.sparkSession) as scratch:
        for projected, residual_r in _krylov_steps(
            cells, n_components + OVERSAMPLING, seed, scratch
        ):
            eigenvalues, eigenvectors = (
                result[..., ::-1][..., :n_components]
                for result in np.linalg.eigh(projected, UPLO="U")
            )
            residuals = np.linalg.norm(
                residual_r @ eigenvectors[-len(residual_r) :], axis=0
            )
            if (
                residuals <= 2 * tolerance * eigenvalues + _NOISE_FLOOR * eigenvalues[0]
            ).all():
                break
    return np.maximum(eigenvalues, 0)


def _krylov_steps(
    cells: CentredCells, width: int, seed: int, scratch: RollingScratch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the upper triangle of the projected operator and the residual's R factor after each multiplication.

    The ``columns`` arrays hold ``n_basis`` orthonormal columns, followed by ``width`` not yet orthonormalised.
    """
    n_items = cells.matrix.shape.n_items
    n_basis = 0
    projected = np.zeros((0, 0))
    random_vector_sql = f"transform(sequence(1, {width}), place -> xxhash64({seed}, item_id, place) / pow(2, 63))"
    basis = cells.matrix.items.selectExpr("item", f"{random_vector_sql} AS columns")
    while True:
        factor = tall_skinny_r(basis, n_items, n_basis + width)
        basis_r = factor[:n_basis, :n_basis]
        overlap = factor[:n_basis, n_basis:]
        residual_r = factor[n_basis:, n_basis:]
        if n_basis:
            projected = np.pad(projected, (0, width))
            projected[:, -width:] = basis_r.T @ overlap
            yield projected, residual_r

        _, singular_values, directions = np.linalg.svd(residual_r)
        is_independent = (
            singular_values > _NOISE_FLOOR * np.abs(factor[:, n_basis:]).max()
        )
        if not is_independent.any():
            return
        scaling = directions[is_independent].T / singular_values[is_independent]
        with scratch.step():
            basis = _extend_basis(
                cells,
                basis,
                n_basis,
                np.vstack([-np.linalg.solve(basis_r, overlap) @ scaling, scaling]),
            )
        n_basis = n_basis + scaling.shape[1]
        width = scaling.shape[1]


def _extend_basis(
    cells: CentredCells, basis: DataFrame, n_basis: int, coefficients: np.ndarray
) -> DataFrame:
    """Return the first ``n_basis`` columns, the next block ``basis @ coefficients``, and its Gram matrix product."""
    block = arrow_udf(
        lambda columns: orthogonal.times(columns, coefficients), "array<double>"
    )("columns")
    basis = basis.select(
        "item", F.slice("columns", 1, n_basis).alias("basis"), block.alias("block")
    )
    basis = materialize(basis, "basis")
    width = coefficients.shape[1]
    sums = expr(
        f"array({', '.join(f'sum(value * vector[{index}])' for index in range(width))}) AS vector"
    )
    vectors = basis.selectExpr("item", "block AS vector")
    for join_key, group_key in (("item", "user"), ("user", "item")):
        vectors = cells.joined(vectors, join_key, width).groupBy(group_key).agg(sums)
    extended = basis.join(vectors, "item").select(
        "item", concat("basis", "block", "vector").alias("columns")
    )
    return materialize(extended, "basis")
