"""Compute the connected components of an arbitrarily large graph using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.operators.blocks import count_blocks, task_capacity
from starloom.operators.relational import broadcast_if_small
from starloom.sources.scratch import materialize_with_metrics, materialize_result

_BYTES_PER_NODE = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an ``id, other_id`` edge list with the smallest id in their component, as ``component_id``.

    Only nodes whose id differs from their ``component_id`` are returned. In each iteration, every node takes its
    smallest neighbour as its parent, edges to a parent are redirected to the grandparent, and all other edges move
    to the parents of their endpoints. The edge count never grows, and the number of iterations is logarithmic in
    the component diameter. Skew is tolerated: even a hub with a third of all edges is only ever the key of a
    partial aggregation or of a join that Spark can split.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract_graph(edges), "components"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    edges = edges.selectExpr(
        "greatest(id, other_id) AS high", "least(id, other_id) AS low"
    )
    while True:
        edges, edge_metrics = materialize_with_metrics(
            edges.filter("high > low"), "links", n="count(*)"
        )
        n_partitions = count_blocks(
            spark,
            edge_metrics["n"],
            most=task_capacity(spark) / 16,
            least=task_capacity(spark) / 256,
        )
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (id, smaller)")
        converged_expr = (
            "min(smaller) = max(smaller) AND count(smaller) = count(*) AS is_settled"
        )
        parents = endpoints.groupBy("id").agg(
            F.min("smaller").alias("parent"), expr(converged_expr)
        )
        parents, parent_metrics = materialize_with_metrics(
            parents.filter("parent IS NOT NULL").coalesce(n_partitions),
            "parents",
            n="count(*)",
            unsettled="count_if(NOT is_settled)",
        )
        if not parent_metrics["unsettled"]:
            return parents.selectExpr("id", "parent AS component_id")

        for endpoint in ("high", "low"):
            parent_lookup = parents.selectExpr(
                f"id AS {endpoint}", f"parent AS {endpoint}_parent"
            )
            edges = edges.join(
                broadcast_if_small(
                    parent_lookup, parent_metrics["n"] * _BYTES_PER_NODE
                ),
                endpoint,
                "left",
            )
        new_endpoints = (
            "if(low = high_parent, high, high_parent), coalesce(low_parent, low)"
        )
        edges = edges.selectExpr(
            f"greatest({new_endpoints}) AS high", f"least({new_endpoints}) AS low"
        )
