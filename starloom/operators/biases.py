"""Fit baseline user and item biases, without latent factors, by alternating group means."""

import math
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.defaults import REG_PARAM
from starloom.operators.blocks import spread_by
from starloom.operators.matrix import CentredCells, RatingMatrix
from starloom.operators.relational import union_all
from starloom.sources.scratch import materialize, materialize_with_metrics


def fit_biases(
    matrix: RatingMatrix, penalty: float = REG_PARAM, tolerance: float = 1e-7
) -> DataFrame:
    """Return ``side, id, n_ratings, bias`` for every user and item, within ``tolerance`` of the exact solution.

    Each bias is the mean residual after subtracting the global mean and the other side's biases, divided by
    ``1 + penalty``. Each half-iteration reduces the maximum error by at least that factor, so the latest update
    bounds the remaining error. The tolerance is relative for biases larger than 1 in magnitude.

    Ratings are partitioned by user and cached, so user biases are used in the task that computes them and only
    item biases are exchanged between tasks.
    """
    ratings = CentredCells.of(matrix)
    ratings = replace(
        ratings, rows=spread_by(ratings.rows, matrix.shape.n_ratings, "user").persist()
    )
    bias_expr = (expr("avg(value - bias)") / (1 + penalty)).alias("bias")

    def solve_user_biases(fixed_biases: DataFrame) -> DataFrame:
        return ratings.joined(fixed_biases, "item").groupBy("user").agg(bias_expr)

    def solve_item_biases(fixed_biases: DataFrame) -> DataFrame:
        return (
            ratings.rows.join(fixed_biases.hint("shuffle_hash"), "user")
            .groupBy("item")
            .agg(bias_expr)
        )

    contraction = (1 + penalty) ** -2
    estimates = matrix.items.selectExpr("item", "0D AS guess", "0D AS earlier")
    error_bound = math.inf
    weights = _chebyshev_weights(contraction)
    try:
        # Populate the cache first: Spark only uses a cached table's partitioning once it is materialized.
        ratings.rows.count()
        while error_bound > tolerance:
            item_biases = solve_item_biases(
                solve_user_biases(estimates.selectExpr("item", "guess AS bias"))
            )
            item_biases, metrics = materialize_with_metrics(
                item_biases.join(estimates.hint("shuffle_hash"), "item"),
                "biases",
                change="max(abs(bias - guess) / (1 + abs(bias)))",
            )
            error_bound = (
                metrics["change"] * (1 + penalty) * contraction / (1 - contraction)
            )
            extrapolated = col("guess") + expr("bias - guess") * (2 / (2 - contraction))
            next_estimate = col("earlier") + (extrapolated - col("earlier")) * next(
                weights
            )
            estimates = item_biases.select(
                "item", next_estimate.alias("guess"), col("guess").alias("earlier")
            )
        item_biases = item_biases.select("item", "bias")
        biases = {
            "user": materialize(solve_user_biases(item_biases), "biases"),
            "item": item_biases,
        }
    finally:
        ratings.rows.unpersist()
    return union_all(
        ratings.named(df, side).select("side", "id", "n_ratings", "bias")
        for side, df in biases.items()
    )


def _chebyshev_weights(contraction: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for iteration eigenvalues in ``[0, contraction]`` (Golub, Varga 1961)."""
    radius_sq = (contraction / (2 - contraction)) ** 2
    weight = 2.0
    yield 1.0
    while True:
        weight = 1 / (1 - radius_sq * weight / 4)
        yield weight
