"""Sequential patterns in users' rating histories."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, expr, lit

from starloom.defaults import TOP_N
from starloom.functions.parsing import utc_date
from starloom.operators.blocks import spread_by, task_capacity
from starloom.operators.cleaning import PAIR_KEYS, frequent_ids
from starloom.operators.relational import (
    IdSet,
    broadcast_if_small,
    join_in_tiles,
    lookup,
    top_n,
    union_all,
)
from starloom.sources.scratch import materialize, materialize_with_metrics


def next_items(pairs: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each item's ``n`` most frequent successors as ``item_id, rk, next_item_id, n_users, share``.

    A visit is all of a user's distinct pairs on one UTC date, and each of its items is a successor of every item in
    the previous visit. ``share`` is relative to the users with any successor for the item. Ties are broken by id,
    and pairs without a date are ignored.
    """
    dated = pairs.select(*PAIR_KEYS, utc_date(col("rated_at")).alias("visit")).filter(
        "visit IS NOT NULL"
    )
    capacity = task_capacity(pairs.sparkSession)
    heavy_users = IdSet.of(
        frequent_ids(dated, "user_id", 2 * math.isqrt(capacity) + 1), "user_id"
    )
    heavy_ids = broadcast_if_small(heavy_users.ids, heavy_users.n_bytes)
    transitions = [
        _packed_transitions(
            spread_by(
                dated.join(heavy_ids, "user_id", "left_anti"), pairs.count(), "user_id"
            )
        )
    ]
    if heavy_users.count:
        transitions.append(
            _tiled_transitions(heavy_users.filter(dated), math.isqrt(capacity))
        )
    transitions, metrics = materialize_with_metrics(
        union_all(transitions), "moves", n="sum(bigint(size(items)) * size(next_items))"
    )

    successors = transitions.selectExpr(
        "explode(items) AS item_id", "next_items", "is_first"
    )
    totals = successors.groupBy("item_id").agg(
        expr("count_if(is_first) AS n_followed"),
        expr(
            f"int(ceil(sum(size(next_items)) / {max(1, capacity // 100)})) AS n_lanes"
        ),
    )
    totals = materialize(totals, "followed")
    # Salt popular items by successor; each salt bucket (``lane``) is counted and ranked in one task.
    edges = successors.join(
        totals.filter("n_lanes > 1").select("item_id", "n_lanes").hint("broadcast"),
        "item_id",
        "left",
    )
    edges = edges.selectExpr(
        "item_id", "n_lanes", "explode(next_items) AS next_item_id"
    )
    edges = edges.selectExpr(
        "item_id", "next_item_id", "pmod(hash(next_item_id), nvl(n_lanes, 1)) AS lane"
    )
    salted_key = ["item_id", "lane"]
    order = [desc("n_users"), "next_item_id"]
    counts = (
        spread_by(edges, metrics["n"], *salted_key)
        .groupBy(*salted_key, "next_item_id")
        .agg(count("*").alias("n_users"))
    )
    top_successors = top_n(
        top_n(counts, salted_key, order, n).drop("lane", "rk"), ["item_id"], order, n
    )
    with_totals = top_successors.join(totals, "item_id")
    return with_totals.selectExpr(
        "item_id", "rk", "next_item_id", "n_users", "n_users / n_followed AS share"
    )


def _packed_transitions(dated: DataFrame) -> DataFrame:
    """Return one ``items, next_items`` row per pair of consecutive visits. Each user is processed in a single task."""
    visits = dated.groupBy("user_id", "visit").agg(
        collect_list("item_id").alias("items")
    )
    transitions = visits.selectExpr(
        "items", "lead(items) OVER (PARTITION BY user_id ORDER BY visit) AS next_items"
    )
    return transitions.filter("next_items IS NOT NULL").withColumn(
        "is_first", lit(True)
    )


def _tiled_transitions(dated: DataFrame, bucket_size: int) -> DataFrame:
    """Return transitions for visits of any size, one row per bucket pair. ``is_first`` marks one row per source bucket."""
    visit_keys = ["user_id", "visit"]
    visits = dated.groupBy(visit_keys).agg(
        expr(f"ceil(count(*) / {bucket_size}) AS n_shares")
    )
    visits = visits.selectExpr(
        "*", "lead(visit) OVER (PARTITION BY user_id ORDER BY visit) AS next_visit"
    )
    buckets = lookup(dated, visits, visit_keys).groupBy(
        *visit_keys, "next_visit", expr("pmod(hash(item_id), n_shares) AS part")
    )
    buckets = materialize(buckets.agg(collect_list("item_id").alias("items")), "shares")
    is_first = "part = min(part) OVER (PARTITION BY user_id, visit) AS is_first"
    next_buckets = buckets.selectExpr(
        "user_id", "visit AS next_visit", "items AS next_items", is_first
    )
    transitions = join_in_tiles(
        buckets.select("user_id", "next_visit", "items"),
        next_buckets,
        ["user_id", "next_visit"],
    )
    return transitions.select("items", "next_items", "is_first")
