"""Co-cluster users and items so that each block's mean approximates its ratings (Banerjee et al. 2007).

Iterations alternate between users and items. Each id's ratings are aggregated by the other side's groups, the id is
reassigned to the group whose block means fit best, and the means are recomputed. Neither step can increase the squared
error. Every operation is a partial aggregation or a join that Spark can split, and the driver collects one mean per block.
"""

from dataclasses import dataclass
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from starloom.defaults import N_SEGMENTS, SCORE_DECIMALS
from starloom.operators.matrix import CentredCells, RatingMatrix
from starloom.operators.relational import union_all, with_row_index
from starloom.sources.scratch import (
    RollingScratch,
    materialize,
    materialize_with_metrics,
)

_OTHER_SIDE = {"user": "item", "item": "user"}
# An id is reassigned only if that reduces its squared error by more than this.
_MIN_GAIN = 1e-7


@dataclass(frozen=True)
class CoClusters:
    """Zero-based user and item groups, with the total squared error of each iteration in ``losses``.

    * ``members``: ``side, id, n_ratings, group_id``, and the ``sq_error`` of the id's ratings against their block means.
    * ``blocks``: ``user_group, item_group, n_ratings, mean_rating`` for each nonempty block.
    """

    members: DataFrame
    blocks: DataFrame
    losses: list[float]


def co_cluster(
    matrix: RatingMatrix,
    n_user_groups: int = N_SEGMENTS,
    n_item_groups: int = N_SEGMENTS,
    unsettled: float = 0.03,
) -> CoClusters:
    """Fit up to the given number of groups per side, initialized from equal-sized buckets by mean rating.

    Converges when, on both sides at once, the fraction of ids that would fit another group better is at most
    ``unsettled``. Empty blocks default to the global mean.
    """
    n_groups = {"user": n_user_groups, "item": n_item_groups}
    if min(n_groups.values()) < 1:
        raise ValueError(f"each side needs at least one group: {n_groups}")
    cells = CentredCells.of(matrix)
    groups = {side: _init_groups(cells, side, n) for side, n in n_groups.items()}
    means = _collect_block_means(_blocks(cells, groups), n_groups)
    assignments = {}
    losses = []
    n_converged = 0
    with RollingScratch(matrix.lists.sparkSession, n_kept=2) as scratch:
        for side in cycle(n_groups):
            with scratch.step():
                assignments[side], metrics = materialize_with_metrics(
                    _assessed(
                        cells, side, groups, means if side == "user" else means.T
                    ),
                    "assessed",
                    loss="sum(sq_error)",
                    unsettled="avg(int(best <> group_id))",
                )
            losses.append(metrics["loss"])
            n_converged = n_converged + 1 if metrics["unsettled"] <= unsettled else 0
            groups[side] = assignments[side].selectExpr(
                side, f"{'group_id' if n_converged else 'best'} AS {side}_group"
            )
            if n_converged == len(groups):
                break
            if not n_converged:
                means = _collect_block_means(
                    _update_block_means(assignments[side], side), n_groups
                )

        members = union_all(
            cells.named(df, side).select(
                "side", "id", "n_ratings", "group_id", "sq_error"
            )
            for side, df in assignments.items()
        )
        blocks = _blocks(cells, groups).withColumn(
            "mean_rating", col("mean") + matrix.shape.mean_rating
        )
        return CoClusters(
            materialize(members, "members"),
            materialize(blocks.drop("mean"), "blocks"),
            losses,
        )


def _init_groups(cells: CentredCells, side: str, n_groups: int) -> DataFrame:
    means = cells.rows.groupBy(side).agg(
        F.round(avg("value"), SCORE_DECIMALS).alias("level")
    )
    group = (
        f"int(position * {n_groups} DIV {max(cells.count(side), 1)}) AS {side}_group"
    )
    return materialize(
        with_row_index(cells.named(means, side), ["level", "id"]).selectExpr(
            side, group
        ),
        "groups",
    )


def _assessed(
    cells: CentredCells, side: str, groups: dict[str, DataFrame], means: np.ndarray
) -> DataFrame:
    """Return each id's current ``group_id`` and ``sq_error``, its ``best`` group, and its per-block ``totals``."""
    other_side = _OTHER_SIDE[side]
    totals = ", ".join(
        f"(count_if({other_side}_group = {group}) AS n, sum(if({other_side}_group = {group}, value, 0)) AS total)"
        for group in range(means.shape[1])
    )
    sums = cells.joined(groups[other_side], other_side).groupBy(side)
    sums = sums.agg(
        expr(f"array({totals}) AS totals"), expr("sum(value * value) AS squares")
    )
    means_sql = ", ".join(
        f"array({', '.join(f'{mean!r}D' for mean in row)})" for row in means.tolist()
    )
    error_terms = (
        "zip_with(means, totals, (mean, own) -> mean * (own.n * mean - 2 * own.total))"
    )
    errors = f"transform(array({means_sql}), means -> aggregate({error_terms}, squares, (so_far, change) -> so_far + change))"
    scored = sums.join(groups[side], side).selectExpr(
        side, "totals", f"{side}_group group_id", f"{errors} errors"
    )
    can_improve = f"errors[group_id] - array_min(errors) > {_MIN_GAIN}"
    best_group = f"if({can_improve}, int(array_position(errors, array_min(errors))) - 1, group_id) AS best"
    return scored.selectExpr(
        "* EXCEPT (errors)", "greatest(errors[group_id], 0D) AS sq_error", best_group
    )


def _blocks(cells: CentredCells, groups: dict[str, DataFrame]) -> DataFrame:
    joined = cells.joined(groups["item"], "item").join(groups["user"], "user")
    return joined.groupBy("user_group", "item_group").agg(
        count("*").alias("n_ratings"), avg("value").alias("mean")
    )


def _update_block_means(assignments: DataFrame, side: str) -> DataFrame:
    """Recompute each block's ``mean`` with every id in its best group, using per-id totals instead of the ratings."""
    totals = assignments.selectExpr(
        f"best AS {side}_group",
        f"posexplode(totals) AS ({_OTHER_SIDE[side]}_group, own)",
    )
    blocks = totals.filter("own.n > 0").groupBy("user_group", "item_group")
    return blocks.agg(expr("sum(own.total) / sum(own.n) AS mean"))


def _collect_block_means(blocks: DataFrame, n_groups: dict[str, int]) -> np.ndarray:
    means = np.zeros((n_groups["user"], n_groups["item"]))
    for block in blocks.collect():
        means[block.user_group, block.item_group] = block["mean"]
    return means
