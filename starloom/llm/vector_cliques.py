"""Find cliques of mutually similar vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality, so vectors within half the threshold angle of a common centroid
form a clique: every pair of them is linked.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    first,
    greatest,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from starloom.functions.vectors import dot, norm
from starloom.llm.columns import bind_once
from starloom.operators.relational import lookup, matching
from starloom.sources.scratch import materialize

# Much larger than the rounding error of a cosine, so that no pair in a clique can fall below the threshold.
_FLOAT_TOLERANCE = 1e-9


def find_cliques(
    vectors: DataFrame, hub_candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``clique`` id of each ``node`` that belongs to a clique. Other nodes are omitted.

    ``vectors`` holds the finite, nonzero ``vector`` of each ``node``. ``hub_candidates`` pairs each ``node`` with every
    ``hub`` that may be near it; a hub is itself a node of the same dimension. Nodes are clustered by the lowest-numbered
    hub they are linked to, and each cluster's centroid is its mean direction.
    """
    hub_candidates = materialize(hub_candidates.distinct(), "spokes")
    unit_vectors = matching(vectors, hub_candidates, "node").select(
        "node", _l2_normalise(col("vector")).alias("unit")
    )
    hubs = matching(vectors, hub_candidates.selectExpr("hub AS node"), "node")
    hubs = hubs.select(
        col("node").alias("hub"), _l2_normalise(col("vector")).alias("centre")
    )

    hub_links = lookup(hub_candidates.join(unit_vectors, "node"), hubs, "hub").filter(
        dot("unit", "centre") >= threshold
    )
    assignments = hub_links.groupBy("node").agg(
        F.min("hub").alias("clique"), first("unit").alias("unit")
    )
    assignments = materialize(assignments, "gathered")

    sums = (
        assignments.select("clique", posexplode("unit").alias("axis", "value"))
        .groupBy("clique", "axis")
        .sum("value")
    )
    sorted_sums = sort_array(
        collect_list(struct("axis", col("sum(value)").alias("total")))
    )
    centroids = sums.groupBy("clique").agg(sorted_sums["total"].alias("total"))
    centroids = centroids.select("clique", _l2_normalise(col("total")).alias("centre"))
    is_within_radius = (
        dot("unit", "centre") >= math.sqrt((1 + threshold) / 2) + _FLOAT_TOLERANCE
    )
    return (
        lookup(assignments, centroids, "clique")
        .filter(is_within_radius)
        .select("node", "clique")
    )


def count_intra_clique_links(nodes: DataFrame) -> DataFrame:
    """Return each member's ``n_links`` to the rest of its ``clique``, duplicates included, and the clique's min id."""
    members = nodes.filter("clique IS NOT NULL")
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("other_id"), F.sum("n_copies").alias("n_rows")
    )
    return lookup(members, cliques, "clique").selectExpr(
        "node", "id", "other_id", "n_rows - n_copies AS n_links"
    )


def _l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit length, first dividing by its max absolute value to avoid overflow and underflow."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor,
            lambda bound_divisor: transform(
                values, lambda value: try_divide(value, bound_divisor)
            ),
        )

    max_abs = greatest(array_max(vector), -array_min(vector))
    return bind_once(
        divide_elements(vector, max_abs),
        lambda scaled: divide_elements(scaled, norm(scaled)),
    )
