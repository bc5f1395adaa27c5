"""Louvain community detection on a weighted graph (Blondel et al. 2008), implemented with joins.

Each node moves to the neighbouring community with the highest modularity gain. Once few nodes can improve, each
community is contracted to a node of a smaller graph, where moves merge communities. The two phases alternate until no
merge improves modularity, so individual nodes are always refined after the last merge.

All nodes in a sweep move simultaneously and independently. A sweep is therefore accepted only if modularity increases;
otherwise it is retried with half as many nodes. The best single move is always included, which guarantees termination.
Skewed keys (hubs and very large communities) are only used in partial aggregations or in joins that Spark can split.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64

from starloom.defaults import SEED
from starloom.operators.relational import lookup
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# Modularity gains below this may be floating-point noise.
_GAIN_EPSILON = 1e-12


@dataclass(frozen=True)
class StoppingCriteria:
    """Local moving stops when at most a fraction ``unsettled`` of nodes can improve, and none by more than ``gain``."""

    unsettled: float = 0.01
    gain: float = 1e-4


@dataclass(frozen=True)
class Communities:
    """Each non-isolated ``node`` with its ``strength`` and ``community``, labelled by the community's smallest node id.

    ``history`` holds the modularity at the start and after each accepted sweep. It is empty if there are no edges.
    """

    members: DataFrame
    history: list[float]

    @property
    def modularity(self) -> float | None:
        """The fraction of edge weight within communities, minus the fraction expected at random."""
        return self.history[-1] if self.history else None


def find_communities(
    links: DataFrame, criteria: StoppingCriteria = StoppingCriteria(), seed: int = SEED
) -> Communities:
    """Partition a ``node, other, weight`` graph with integer node ids into any number of communities.

    Edges are undirected. Duplicate edges count once, with their maximum weight. Self-loops and edges without a
    positive weight are ignored.
    """
    history = []

    def run_louvain() -> DataFrame:
        symmetric_edges = links.filter("node <> other AND weight > 0").selectExpr(
            "stack(2, bigint(node), bigint(other), bigint(other), bigint(node)) AS (node, other)",
            "weight",
        )
        edges = symmetric_edges.groupBy("node", "other").agg(
            expr("double(max(weight)) AS weight")
        )
        edges, metrics = materialize_with_metrics(edges, "edges", total="sum(weight)")
        graph = _Graph(edges, metrics["total"], criteria, seed)
        nodes = graph.singletons()
        while graph.total:
            nodes, phase_history = graph.settled(nodes)
            history.extend(phase_history[1:] if history else phase_history)
            contracted_graph = graph.contracted(nodes)
            merged, phase_history = contracted_graph.settled(
                contracted_graph.singletons()
            )
            if len(phase_history) == 1:
                break
            history.extend(phase_history[1:])
            nodes = nodes.join(
                merged.selectExpr("node AS community", "community AS merged"),
                "community",
            )
            nodes = materialize(
                nodes.selectExpr("node", "strength", "merged AS community"), "nodes"
            )
        labels = nodes.groupBy("community").agg(F.min("node").alias("smallest"))
        return lookup(nodes, labels, "community").selectExpr(
            "node", "strength", "smallest AS community"
        )

    return Communities(
        materialize_result(links.sparkSession, run_louvain, "communities"), history
    )


@dataclass(frozen=True)
class _SweepState:
    """Nodes with their ``best`` community and permitted move ``target``, plus convergence metrics."""

    nodes: DataFrame
    modularity: float
    unsettled: float
    best_gain: float
    best_node: int


@dataclass(frozen=True)
class _Graph:
    """A graph whose ``edges`` are stored in both directions and sum to ``total``. Node rows include a ``community``."""

    edges: DataFrame
    total: float
    patience: StoppingCriteria
    seed: int

    def singletons(self) -> DataFrame:
        strengths = self.edges.groupBy("node").agg(F.sum("weight").alias("strength"))
        return materialize(strengths.withColumn("community", col("node")), "nodes")

    def contracted(self, nodes: DataFrame) -> "_Graph":
        """Contract each community to a single node. Intra-community edges become a self-loop."""
        edges = self.edges
        for endpoint in ("node", "other"):
            edges = edges.join(
                nodes.selectExpr(f"node AS {endpoint}", "community"), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("community", endpoint)
        community_edges = edges.groupBy("node", "other").agg(
            F.sum("weight").alias("weight")
        )
        return _Graph(
            materialize(community_edges, "edges"), self.total, self.patience, self.seed
        )

    def settled(self, nodes: DataFrame) -> tuple[DataFrame, list[float]]:
        """Move nodes until convergence. Return them with the modularity at the start and after each accepted sweep."""
        state = self._assessed(nodes)
        sample_fraction = 1.0
        history = [state.modularity]
        for attempt in count():
            if state.unsettled <= self.patience.unsettled and state.best_gain <= max(
                self.patience.gain, _GAIN_EPSILON
            ):
                break
            is_sampled = (
                xxhash64(lit(self.seed), lit(attempt), "node") / 2.0**64 + 0.5
                < sample_fraction
            )
            move = when(col("node") == state.best_node, col("best")).when(
                is_sampled, col("target")
            )
            proposed_state = self._assessed(
                state.nodes.withColumn("community", coalesce(move, "community"))
            )
            if proposed_state.modularity > state.modularity:
                state = proposed_state
                sample_fraction = min(1.5 * sample_fraction, 1.0)
                history.append(state.modularity)
            else:
                sample_fraction /= 2
        return state.nodes.select("node", "strength", "community"), history

    def _assessed(self, nodes: DataFrame) -> _SweepState:
        """Score each node's current and neighbouring communities by observed minus expected edge weight."""
        nodes = nodes.select("node", "strength", "community")
        total = f"{self.total!r}D"
        neighbours = self.edges.join(
            nodes.selectExpr("node AS other", "community AS option"), "other"
        )
        neighbours = neighbours.selectExpr(
            "node", "option", "weight", "if(node = other, 0, weight) AS outward"
        )
        weights = neighbours.union(
            nodes.selectExpr("node", "community", "0D", "0D")
        ).groupBy("node", "option")
        weights = weights.agg(
            F.sum("weight").alias("weight"), F.sum("outward").alias("outward")
        )
        sizes = nodes.groupBy(col("community").alias("option"))
        sizes = sizes.agg(F.sum("strength").alias("volume"), F.count("*").alias("size"))

        is_current = "option = community"
        score = f"outward - strength * (volume - if({is_current}, strength, 0)) / {total} AS value"
        candidates = (
            lookup(weights, sizes, "option").join(nodes, "node").selectExpr("*", score)
        )
        # To prevent swaps, a singleton may only join another with greater strength, with ties going to the lower id.
        is_safe = (
            "size > 1 OR volume > strength OR volume = strength AND option <= community"
        )
        best_moves = candidates.groupBy("node", "strength", "community").agg(
            expr(f"max(value) FILTER (WHERE {is_current}) AS own_value"),
            expr(f"max(size) FILTER (WHERE {is_current}) AS own_size"),
            expr(
                f"max((weight - strength * volume / {total}) / {total}) FILTER (WHERE {is_current}) AS modularity"
            ),
            expr("max(value) AS best_value"),
            expr("max_by(option, value) AS best"),
            expr(f"max(value) FILTER (WHERE {is_safe}) AS safe_value"),
            expr(f"max_by(option, value) FILTER (WHERE {is_safe}) AS safe"),
        )
        gain, safe_gain = (
            f"2 * ({kind}_value - own_value) / {total}" for kind in ("best", "safe")
        )
        target = f"CASE WHEN own_size > 1 AND {gain} > {_GAIN_EPSILON} THEN best WHEN {safe_gain} > {_GAIN_EPSILON} THEN safe END"
        scored_nodes, metrics = materialize_with_metrics(
            best_moves.selectExpr(
                *nodes.columns,
                "modularity",
                "best",
                f"{gain} AS gain",
                f"{target} AS target",
            ),
            "sweep",
            modularity="sum(modularity)",
            unsettled=f"avg(int(gain > {_GAIN_EPSILON}))",
            best_gain="max(gain)",
            best_node="max_by(node, gain)",
        )
        return _SweepState(scored_nodes, **metrics)
