"""Exact top-k item neighbours by cosine similarity, using prefix filtering (Anastasiu and Karypis 2015).

A full product replicates a user's rating list to every item in it, so the longest lists dominate the shuffle. Here
each item vector is split into a *prefix* (users with short lists) and a *residual* (all other users). Only prefixes are
multiplied. By the Cauchy-Schwarz inequality, the residuals of two items add at most the product of their norms.

An item is *resolved* if this bound rules out every pair outside its top prefix products. Candidates that can still
reach the top ``k`` get their exact similarity from individual rating lookups. The long lists are replicated only to
unresolved items.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, nth_value, when

from starloom.defaults import SIMILARITY_DECIMALS
from starloom.functions.stars import round_to
from starloom.kernels.products import SimilarityMeasure
from starloom.operators.matrix import IS_COMPLETE_LIST, RatingMatrix
from starloom.operators.relational import top_n
from starloom.operators.similarity import (
    MIN_POSITIVE_SIMILARITY,
    compute_cosines,
    fits_one_block,
    explode_links,
    explode_weighted_entries,
)
from starloom.sources.scratch import materialize, materialize_with_metrics

# Multipliers of k: the number of prefix products kept per item, and the length above which a list counts as long.
# Looking up all candidates in a long list is therefore several times cheaper than shuffling it.
CANDIDATES_PER_NEIGHBOUR = 4
LONG_LIST_FACTOR = 16
# Prefix filtering runs extra jobs, which pay off only if long lists account for at least this share of the products.
_MIN_LONG_LIST_SHARE = 0.25
# Bounds are widened by this tolerance, since pairs that differ by less may tie after rounding.
_BOUND_TOLERANCE = 4 * MIN_POSITIVE_SIMILARITY
_FULL_PRECISION_DECIMALS = 15


def nearest_items(matrix: RatingMatrix, k: int) -> DataFrame:
    """Return each item's top ``k`` neighbours by positive cosine as ``item, neighbour, sim, rk``, breaking ties by id."""
    if k < 1:
        raise ValueError(f"an item needs at least one neighbour, not {k}")
    max_short_length = LONG_LIST_FACTOR * k
    if matrix.shape.longest_user > max_short_length and not fits_one_block(matrix):
        prefixes = _filter_short_lists(matrix, max_short_length)
        if (
            prefixes.shape.n_products
            <= (1 - _MIN_LONG_LIST_SHARE) * matrix.shape.n_products
        ):
            residuals = explode_weighted_entries(
                matrix.lists.filter(col("n_ratings") > max_short_length)
            ).drop("n_ratings")
            return _top_k_by_prefix_filter(
                matrix, prefixes, materialize(residuals, "residuals"), k
            )
    return by_full_products(matrix, k)


def by_full_products(
    matrix: RatingMatrix,
    k: int,
    items: DataFrame | None = None,
    decimals: int = SIMILARITY_DECIMALS,
) -> DataFrame:
    """Compute :func:`nearest_items` without prefix filtering, for all items or only the given ones."""
    measure = SimilarityMeasure(decimals, min_sim=MIN_POSITIVE_SIMILARITY, largest=k)
    return _top_k_links(
        explode_links(compute_cosines(matrix, matrix.lists, measure, items)).filter(
            "item <> neighbour"
        ),
        k,
    )


def _top_k_by_prefix_filter(
    matrix: RatingMatrix, prefixes: RatingMatrix, residuals: DataFrame, k: int
) -> DataFrame:
    candidates = materialize(_candidate_pairs(prefixes, residuals, k), "contenders")
    unresolved_items = matrix.items.select("item").join(candidates, "item", "left_anti")
    return _top_k_links(_completed(candidates, residuals), k).unionByName(
        by_full_products(matrix, k, unresolved_items)
    )


def _filter_short_lists(matrix: RatingMatrix, longest: int) -> RatingMatrix:
    lists = matrix.lists.filter(col("n_ratings") <= longest)
    sizes = lists.selectExpr(
        "nvl(sum(size(items)), 0) AS n_ratings",
        "nvl(sum(double(size(items)) * n_ratings), 0) AS n_products",
        f"count_if(NOT {IS_COMPLETE_LIST}) AS n_partial_lists",
    )
    return replace(
        matrix,
        lists=lists,
        shape=replace(matrix.shape, longest_user=longest, **sizes.first().asDict()),
    )


def _candidate_pairs(prefixes: RatingMatrix, residuals: DataFrame, k: int) -> DataFrame:
    """Return the top-k candidate pairs of resolved items, with the prefix dot product as ``sim``.

    ``rare`` is the pair's item with fewer residual ratings (null if it has none), and ``other`` is the remaining item.
    """
    norms = residuals.groupBy("item").agg(
        expr("count(*) AS n"),
        expr("sqrt(sum(weight * weight)) AS norm"),
        expr("sqrt(sum(weight * least(weight, 0))) AS negative_norm"),
    )
    norms = prefixes.items.select("item").join(norms, "item", "left").fillna(0)
    norms, maxima = materialize_with_metrics(norms, "norms", norm="max(norm)")

    n_candidates = CANDIDATES_PER_NEIGHBOUR * k
    pairs = materialize(
        by_full_products(prefixes, n_candidates, decimals=_FULL_PRECISION_DECIMALS),
        "products",
    )
    for key, alias in {"neighbour": "far", "item": "own"}.items():
        pairs = pairs.join(
            norms.selectExpr(
                f"item AS {key}", f"struct(n, norm, negative_norm) AS {alias}"
            ),
            key,
        )
    with_bounds = pairs.selectExpr(
        "*",
        "sim - own.negative_norm * far.norm - own.norm * far.negative_norm AS low",
        "sim + own.norm * far.norm AS high",
    )
    item_window = Window.partitionBy("item").orderBy(desc("low"))
    item_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_thresholds = with_bounds.withColumns(
        {
            "bar": coalesce(nth_value("low", k).over(item_window), lit(0.0))
            - _BOUND_TOLERANCE,
            "beyond": F.max(
                when(col("rk") == n_candidates, col("sim")).otherwise(0.0)
            ).over(item_window),
        }
    )
    pruned_upper_bound = col("beyond") + col("own.norm") * maxima["norm"]
    is_resolved = (pruned_upper_bound == 0) | (pruned_upper_bound < col("bar"))
    is_rarer = "own.n < far.n OR own.n = far.n AND item < neighbour"
    return with_thresholds.filter(is_resolved & (col("high") >= col("bar"))).selectExpr(
        "item",
        "neighbour",
        "sim",
        f"CASE WHEN least(own.n, far.n) > 0 THEN if({is_rarer}, item, neighbour) END AS rare",
        f"if({is_rarer}, neighbour, item) AS other",
    )


def _completed(contenders: DataFrame, residuals: DataFrame) -> DataFrame:
    """Return exact cosines. Each unordered pair's residual product is computed once, from its rarer item's raters."""
    raters = (
        contenders.select("rare", "other")
        .distinct()
        .join(residuals.withColumnRenamed("item", "rare"), "rare")
    )
    co_ratings = raters.join(
        residuals.toDF("user_id", "other", "other_weight"), ["user_id", "other"]
    )
    residual_products = co_ratings.groupBy("rare", "other").agg(
        expr("sum(weight * other_weight) AS rest")
    )
    with_residuals = contenders.filter("rare IS NOT NULL").join(
        residual_products, ["rare", "other"], "left"
    )
    pairs = with_residuals.unionByName(
        contenders.filter("rare IS NULL"), allowMissingColumns=True
    )
    sim = round_to(expr("sim + nvl(rest, 0)"), SIMILARITY_DECIMALS).alias("sim")
    return pairs.select("item", "neighbour", sim).filter("sim > 0")


def _top_k_links(links: DataFrame, k: int) -> DataFrame:
    return top_n(links, ["item"], [desc("sim"), "neighbour"], k)
