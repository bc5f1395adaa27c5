"""Combine packed rating lists with item similarities to score requested pairs and build top-n recommendations.

The operators return ``user_id, item, score, n_used, rk``, where ``rk`` is the rank in the user's recommendations,
or 0 for the prediction of a requested pair.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.functions.stars import whole_stars
from starloom.kernels.arrays import Scale
from starloom.kernels.users import PREDICTIONS_SCHEMA
from starloom.kernels.votes import pack_block, make_block_scorer, make_packed_scorer
from starloom.operators.blocks import by_block, count_blocks, task_capacity
from starloom.operators.matrix import MatrixShape, entries
from starloom.operators.relational import (
    broadcast_if_small,
    id_bytes_sql,
    top_n,
    union_all,
)
from starloom.sources.scratch import materialize, materialize_with_metrics

_RESULT_SCHEMA = from_arrow_schema(PREDICTIONS_SCHEMA)
# Smaller blocks do not justify the overhead of a task.
_MIN_VOTES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class Request:
    """A request to score, for users in ``lists``, the distinct ``user_id, item`` in ``asked`` and the top ``n`` items."""

    lists: DataFrame
    shape: MatrixShape
    asked: DataFrame | None = None
    n: int = 0

    def of_users(self, condition: str) -> "Request":
        """Restrict the request to users whose rating lists match a condition."""
        lists = self.lists.where(condition)
        requested = (
            None
            if self.asked is None
            else self.asked.join(lists, "user_id", "left_semi")
        )
        return replace(self, lists=lists, asked=requested)

    def in_parts(self, n_parts: int) -> list[DataFrame]:
        """Assign rating lists and any requested pairs to item partitions, as ``user_id, items, ratings, part``.

        Each list is replicated to every partition or, if only pairs are scored, to those with its user's pairs.
        """
        if self.asked is not None:
            requested = self.asked.selectExpr(
                "user_id",
                "array(item) items",
                "NULL ratings",
                f"int(item % {n_parts}) part",
            )
        if self.n:
            lists = self.lists.selectExpr(
                "*", f"explode(sequence(0, {n_parts - 1})) AS part"
            )
        else:
            lists = self.lists.join(
                requested.select("user_id", "part").distinct(), "user_id"
            )
        lists = lists.select("user_id", "items", "ratings", "part")
        return [lists] if self.asked is None else [lists, requested]


def score_in_blocks(
    request: Request, links: DataFrame, k: int, scale: Scale
) -> DataFrame:
    """Score users with complete rating lists, using ``k`` links (``item, neighbour, sim, tie_order``) per item.

    Users are hash-partitioned into blocks, and each block receives only the links of the items its users rated.
    Votes, about ``k`` per rating, are aggregated within the task and never shuffled. If this would replicate too
    many links, both sides are instead packed and materialized once, and tasks read them directly.
    """
    spark, shape = links.sparkSession, request.shape
    capacity = task_capacity(spark) // 4
    if not request.n and (shape.n_ratings > capacity or shape.n_items * k > capacity):
        return _score_pairs_in_blocks(request, links, k, scale, capacity)
    n_blocks, n_parts = _count_scoring_blocks(spark, shape, k, capacity)
    # Each packed row holds at most one slice of a partition, a small fraction of a task's capacity.
    n_slices = math.ceil(16 * (shape.n_items + 1) / capacity / n_parts)
    reverse_links = (
        links.groupBy(
            "neighbour",
            expr(f"item % {n_parts} AS part"),
            expr(f"item % {n_parts * n_slices}"),
        )
        .agg(expr("collect_list(struct(item, sim, tie_order)) AS votes"))
        .selectExpr(
            "neighbour",
            "part",
            "votes.item AS items",
            "votes.sim AS sims",
            "votes.tie_order AS tie_orders",
        )
    )
    if n_parts > 1 or shape.n_items * k <= capacity < shape.n_ratings:
        return _score_in_tiles(request, reverse_links, n_blocks, n_parts, scale)

    # A user whose requested pairs cover much of a large catalogue is split across several blocks.
    lists, *requested = request.in_parts(1 if request.n else min(n_slices, n_blocks))
    block_expr = f"int(pmod(bigint(hash(user_id)) + part, {n_blocks})) AS block"
    users = union_all([lists, *requested]).selectExpr(block_expr, "* EXCEPT (part)")
    rated_items = lists.selectExpr(block_expr, "explode(items) AS neighbour").distinct()
    blocks = by_block(users, n_blocks).cogroup(
        by_block(reverse_links.drop("part").join(rated_items, "neighbour"), n_blocks)
    )
    return blocks.applyInArrow(make_block_scorer(scale, request.n), _RESULT_SCHEMA)


def _score_in_tiles(
    request: Request,
    reverse_links: DataFrame,
    n_shards: int,
    n_parts: int,
    scale: Scale,
) -> DataFrame:
    """Score the cross join of materialized user shards and item partitions, then merge the per-partition top-n lists."""
    shape = request.shape
    n_entries = min(shape.n_users, shape.n_ratings) * min(request.n, shape.n_items)
    n_shards = max(
        n_shards, math.ceil(4 * n_entries / task_capacity(reverse_links.sparkSession))
    )

    def materialize_blocks(
        rows: DataFrame, key: str, n_blocks: int, name: str
    ) -> DataFrame:
        with_block = rows.selectExpr(
            f"int(pmod({key}, {n_blocks})) AS block", "* EXCEPT (part)"
        )
        return materialize(
            by_block(with_block, n_blocks)
            .applyInArrow(pack_block, "packed binary")
            .toDF(name),
            name,
        )

    users = materialize_blocks(
        union_all(request.in_parts(1)), "hash(user_id)", n_shards, "users"
    )
    tiles = users.hint("shuffle_replicate_nl").crossJoin(
        materialize_blocks(reverse_links, "part", n_parts, "links")
    )
    predictions = tiles.mapInArrow(
        make_packed_scorer(scale, request.n),
        f"{_RESULT_SCHEMA.toDDL()}, tie_order bigint",
    )
    if n_parts == 1:
        return predictions.drop("tie_order")

    # Each requested pair forms its own group, so the top-n filter never drops it.
    candidates = predictions.withColumn("asked_item", expr("if(rk = 0, item, NULL)"))
    merged = top_n(
        candidates, ["user_id", "asked_item"], [desc("score"), "tie_order"], request.n
    )
    return merged.selectExpr(
        "user_id", "item", "score", "n_used", "if(asked_item IS NULL, rk, 0) AS rk"
    )


def _score_pairs_in_blocks(
    request: Request, links: DataFrame, k: int, scale: Scale, capacity: int
) -> DataFrame:
    """Score requested pairs only. Each block receives its requested items' links, and rating lists are shuffled once.

    A user whose requested pairs cover much of a large catalogue is split across several blocks.
    """
    requesters, metrics = materialize_with_metrics(
        request.asked.groupBy("user_id").count(),
        "askers",
        n_pairs="sum(count)",
        n_bytes=id_bytes_sql("user_id"),
    )
    n_blocks = count_blocks(
        links.sparkSession,
        request.shape.n_ratings + k * metrics["n_pairs"],
        capacity,
        _MIN_VOTES_PER_BLOCK / k,
    )
    requesters = requesters.selectExpr(
        "user_id", f"least(ceil(count * {4 * k} / {capacity}), {n_blocks}) AS n_slices"
    )
    requesters = broadcast_if_small(requesters, metrics["n_bytes"])

    def assign_blocks(rows: DataFrame, slice_expr: str) -> DataFrame:
        sliced = rows.join(requesters, "user_id").selectExpr(
            *rows.columns, f"{slice_expr} AS slice"
        )
        return sliced.selectExpr(
            f"int(pmod(hash(user_id) + slice, {n_blocks})) AS block", *rows.columns
        )

    requested = assign_blocks(
        request.asked.select("user_id", "item"), "pmod(hash(item), n_slices)"
    )
    users = assign_blocks(
        request.lists.select("user_id", "items", "ratings"),
        "explode(sequence(0, n_slices - 1))",
    )
    users = users.union(requested.selectExpr("block", "user_id", "array(item)", "NULL"))
    neighbours = links.groupBy("item").agg(
        expr("collect_list(struct(neighbour, sim)) AS links")
    )
    neighbours = neighbours.join(requested.select("block", "item").distinct(), "item")
    neighbours = neighbours.selectExpr(
        "block AS block", "item", "links.neighbour AS neighbours", "links.sim AS sims"
    )
    return (
        by_block(users, n_blocks)
        .cogroup(by_block(neighbours, n_blocks))
        .applyInArrow(make_block_scorer(scale, 0), _RESULT_SCHEMA)
    )


def _count_scoring_blocks(
    spark: SparkSession, shape: MatrixShape, k: int, capacity: int
) -> tuple[int, int]:
    """Return user shard and item partition counts such that either a partition's or a shard's links fit ``capacity``."""
    n_votes = shape.n_ratings * k
    n_links = shape.n_items * k
    n_shards = count_blocks(spark, n_votes, capacity * k, _MIN_VOTES_PER_BLOCK)
    n_parts = max(1, math.ceil(n_links / capacity))
    if n_parts == 1 or n_shards * n_links + n_parts * shape.n_ratings < n_votes:
        return n_shards, n_parts
    return count_blocks(spark, n_votes, capacity, _MIN_VOTES_PER_BLOCK), 1


def score_with_joins(request: Request, links: DataFrame, scale: Scale) -> DataFrame:
    """Compute :func:`score_in_blocks` with joins and aggregation, for users with too many ratings for one task."""
    ratings = entries(request.lists)
    pair_keys = ["user_id", "item"]
    votes = (
        ratings.where("rating > 0")
        .withColumnRenamed("item", "neighbour")
        .join(links, "neighbour")
    )
    scores = votes.groupBy(*pair_keys, "tie_order").agg(
        whole_stars(expr("sum(sim * rating) / sum(sim)"), scale.low, scale.high)
        .cast("double")
        .alias("score"),
        expr("int(count(*)) AS n_used"),
    )
    unseen = scores.join(ratings.where("rating <> 0"), pair_keys, "left_anti")
    predictions = top_n(unseen, ["user_id"], [desc("score"), "tie_order"], request.n)
    if request.asked is not None:
        predictions = predictions.unionByName(
            scores.join(request.asked, pair_keys, "left_semi").withColumn("rk", lit(0))
        )
    return predictions.drop("tie_order")
