"""Exact prefix filtering to prune set pairs that cannot reach a Jaccard similarity threshold (Xiao et al., 2008).

When elements are sorted by ascending frequency, two similar sets must share an element in their prefixes. For pages
built from one template, page-specific text sorts first, so the shared boilerplate generates no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, row_number

from starloom.operators.relational import broadcast_if_small, lookup
from starloom.sources.scratch import materialize, materialize_with_metrics

_BYTES_PER_ELEMENT = 64


def build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, bucket)`` rows such that any two similar sets with different labels share a bucket.

    ``sets`` must have an ``id``, a ``label`` and an array of distinct ``elements``.
    """
    sets = materialize(sets.withColumn("number", monotonically_increasing_id()), "sets")
    elements = sets.selectExpr(
        "number",
        "id",
        "label",
        "bigint(size(elements)) AS size",
        "explode(elements) AS bucket",
    )
    shared_elements = elements.groupBy("bucket").count().filter("count > 1")
    shared_elements, metrics = materialize_with_metrics(
        shared_elements, "shared", n="count(*)"
    )
    elements = elements.join(
        broadcast_if_small(shared_elements, metrics["n"] * _BYTES_PER_ELEMENT), "bucket"
    )

    # The overlap of two sets is at most the number of elements remaining in either, from their first shared element on.
    # This gives an upper bound, ``reach``, on the size of a matching set.
    n_remaining = row_number().over(
        Window.partitionBy("number").orderBy(desc("count"), "bucket")
    )
    max_size_expr = f"n_left * {threshold.numerator + threshold.denominator}L DIV {threshold.numerator} - size AS reach"
    prefixes = elements.withColumn("n_left", n_remaining).selectExpr(
        "id", "label", "size", "bucket", max_size_expr
    )
    prefixes = prefixes.filter(
        f"reach * {threshold.denominator} >= size * {threshold.numerator}"
    )
    prefixes = materialize(prefixes, "prefixes")

    # The smaller set of a pair must satisfy ``reach >= size``, since the other set is at least as large.
    bucket_stats = prefixes.groupBy("bucket").agg(
        expr("min(size) FILTER (WHERE reach >= size) AS smallest"),
        expr("min(label) < max(label) AS is_mixed"),
    )
    candidate_buckets = bucket_stats.filter("is_mixed AND smallest IS NOT NULL")
    return (
        lookup(prefixes, candidate_buckets, "bucket")
        .filter("reach >= smallest")
        .select("id", "bucket")
    )
