"""Item-to-item similarity as a blocked sparse matrix product.

A self-join on the user would shuffle one row per pair of a user's ratings. Instead, items are partitioned
into blocks, and each user's packed rating list is sent once to every block containing one of their items.
Each task aggregates the rows for its items and emits only the requested pairs. A hot item whose raters' lists
exceed one block is salted across several, and Spark aggregates the partial sums; no term is ever dropped.

When that would replicate each list many times, the items are split into partitions that are packed and written once.
Each task then reads and multiplies two partitions, so storage grows only with the number of ratings.

Results are *packed links*: an ``item`` with the parallel arrays ``neighbour`` and ``sim``. An item may span
multiple rows.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from starloom.defaults import SEED, SIMILARITY_DECIMALS
from starloom.functions.stars import round_to
from starloom.kernels.products import (
    SimilarityMeasure,
    make_block_multiplier,
    make_partition_multiplier,
    make_partition_packer,
)
from starloom.operators.blocks import by_block, count_blocks, task_capacity
from starloom.operators.matrix import MatrixShape, RatingMatrix
from starloom.operators.relational import broadcast_if_small, id_bytes_sql, matching
from starloom.sources.scratch import materialize, materialize_with_metrics

MIN_POSITIVE_SIMILARITY = 10.0**-SIMILARITY_DECIMALS / 2
# Multiplications per task: fewer do not justify the task overhead, and more would make retries slow.
_MIN_PRODUCTS_PER_BLOCK = 2_000_000
_MAX_PRODUCTS_PER_BLOCK = 1_000_000_000
# Costs of packing an entry into a partition and of reading it back, relative to shuffling it within a list.
_PACKING_COST = 2
_READ_COST = 1 / 8
# When only each item's top links are needed, a task processes up to this many partitions before emitting results.
_PARTS_PER_TASK = 8


def all_cosines(
    matrix: RatingMatrix,
    asked: DataFrame | None = None,
    target_items: DataFrame | None = None,
) -> DataFrame:
    """Return packed links for every ordered item pair with nonzero cosine similarity, including self-pairs.

    If ``asked`` holds distinct ``user_id, item`` rows, return only links from each item to the items its users rated.
    If it has only ``item``, return all links from those items, optionally limited to neighbours in ``target_items``.
    """
    measure = SimilarityMeasure(SIMILARITY_DECIMALS, without_zeros=True)
    return compute_cosines(matrix, matrix.lists, measure, asked, target_items)


def common_rater_cosines(
    matrix: RatingMatrix,
    asked: DataFrame | None = None,
    target_items: DataFrame | None = None,
    **measure_options,
) -> DataFrame:
    """Return packed links with ``n_common``, computing cosine similarity over only the users who rated both items.

    ``asked`` and ``target_items`` filter pairs as in :func:`all_cosines`. ``measure_options`` are passed to
    :class:`SimilarityMeasure`.
    """
    measure = SimilarityMeasure(
        SIMILARITY_DECIMALS, over_common_raters=True, **measure_options
    )
    return compute_cosines(
        matrix,
        matrix.lists.withColumn("weights", col("ratings")),
        measure,
        asked,
        target_items,
    )


def estimate_similar_pairs(
    matrix: RatingMatrix, min_sim: float, resolution: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Return packed links with ``item < neighbour`` for pairs whose estimated cosine is at least ``min_sim``.

    Entries of an item's unit vector that are smaller than ``resolution`` are randomly rounded to that
    magnitude or to zero, preserving their expected value (Arora, Hazan and Kale 2006). This sparsifies
    popular items, which dominate the cost. Estimates are unbiased, with a standard deviation on the order
    of ``resolution`` regardless of the data; pairs of rarely rated items are exact.
    """
    uniform_sql = f"(xxhash64({seed}, user_id, entry.items) / pow(2, 64) + 0.5)"
    sampled = matrix.lists.selectExpr(
        "user_id",
        "n_ratings",
        f"filter(arrays_zip(items, weights), entry -> {uniform_sql} * {resolution}D < abs(entry.weights)) AS kept",
    )
    weights_sql = f"transform(kept.weights, weight -> signum(weight) * greatest(abs(weight), {resolution}D))"
    lists = sampled.selectExpr(
        "user_id", "n_ratings", "kept.items AS items", f"{weights_sql} AS weights"
    )
    lists, metrics = materialize_with_metrics(
        lists.filter("n_ratings > 1"),
        "thinned",
        n_ratings="sum(size(items))",
        n_products="sum(double(size(items)) * n_ratings)",
    )
    rater_counts = lists.selectExpr("explode(items) AS item").groupBy("item").count()
    shape = replace(
        matrix.shape,
        longest_item=rater_counts.selectExpr("nvl(max(count), 0)").first()[0],
        **metrics,
    )
    matrix = replace(matrix, shape=shape)
    return compute_cosines(
        matrix,
        lists,
        SimilarityMeasure(SIMILARITY_DECIMALS, min_sim=min_sim, later_items_only=True),
    )


def explode_links(links: DataFrame) -> DataFrame:
    """Explode packed links into one row per pair."""
    array_columns = ", ".join(name for name in links.columns if name != "item")
    return links.selectExpr("item", f"inline(arrays_zip({array_columns}))")


def explode_links_with_ids(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Explode links like :func:`explode_links`, replacing item indices with ``item_id`` and ``neighbour_id``.

    Pairs far outnumber items, so the id lookup is broadcast if it fits in a task. ``item_id`` is joined while the
    links are still packed, so even without a broadcast the exploded pairs are shuffled only once.
    """
    ids = matrix.items.select("item", "item_id")
    ids = broadcast_if_small(
        ids, ids.selectExpr(f"nvl({id_bytes_sql('item_id')}, 0)").first()[0]
    )
    array_columns = ", ".join(name for name in links.columns if name != "item")
    pairs = links.join(ids, "item").selectExpr(
        "item_id", f"inline(arrays_zip({array_columns}))"
    )
    return pairs.join(ids.toDF("neighbour", "neighbour_id"), "neighbour").drop(
        "neighbour"
    )


def fits_one_block(matrix: RatingMatrix) -> bool:
    """Return whether all lists fit in one task, so that none is replicated to more blocks than there are cores."""
    return (
        not matrix.shape.n_partial_lists
        and 2 * matrix.shape.n_ratings <= task_capacity(matrix.lists.sparkSession)
    )


def explode_weighted_entries(lists: DataFrame) -> DataFrame:
    """Explode packed lists into ``user_id, n_ratings, item, weight`` rows."""
    return lists.selectExpr(
        "user_id", "n_ratings", "inline(arrays_zip(items, weights)) AS (item, weight)"
    )


def compute_cosines(
    matrix: RatingMatrix,
    lists: DataFrame,
    measure: SimilarityMeasure,
    asked: DataFrame | None = None,
    target_items: DataFrame | None = None,
) -> DataFrame:
    """Multiply ``lists``, the matrix rows as ``items`` and ``weights`` arrays, by their transpose.

    Chooses the plan with the least list replication among those that keep every task within capacity.
    """
    shape = matrix.shape
    entries = explode_weighted_entries(lists)
    if target_items is not None:
        return _multiply_entries_by_lists(
            matching(entries, asked, "item"),
            _restrict_to_items(lists, target_items),
            shape,
            measure,
        )
    if asked is not None:
        requests = asked if "user_id" in asked.columns else None
        return _multiply_entries_by_lists(
            matching(entries, asked, "item"), lists, shape, measure, requests
        )
    if fits_one_block(matrix):
        return _by_whole_lists(lists, shape, measure)
    part_size = _max_part_size(lists)
    if _should_use_tiles(
        shape, shape.n_ratings, shape.n_ratings, shape.n_products, part_size
    ):
        n_parts = math.ceil(shape.n_ratings / part_size)
        parts = _partition_entries(entries, n_parts, "by_item", "by_user")
        return _by_tiles(parts, parts, n_parts, n_parts, measure)
    return _by_pieces(entries, lists, shape.n_products, measure)


def _max_part_size(lists: DataFrame) -> float:
    """Return the maximum entries per partition such that two partitions fit in a task, at two numbers per entry."""
    return task_capacity(lists.sparkSession) / 4


def _should_use_tiles(
    shape: MatrixShape, n_left: int, n_right: int, n_products: float, part_size: float
) -> bool:
    """Return whether no user or item needs splitting and reading partitions is cheaper than shuffling lists."""
    if shape.n_partial_lists or shape.longest_item > part_size / 2:
        return False
    n_read = n_left * math.ceil(n_right / part_size) + n_right * math.ceil(
        n_left / part_size
    )
    return _PACKING_COST * (n_left + n_right) + _READ_COST * n_read < n_products


def _restrict_to_items(lists: DataFrame, items: DataFrame) -> DataFrame:
    """Filter each list to the given items. A long list that spans several rows stays split."""
    user_columns = ["user_id", "n_ratings"]
    entries = lists.selectExpr(
        *user_columns,
        "get(items, 0) AS head",
        "inline(arrays_zip(items, weights)) AS (item, weight)",
    )
    grouped = matching(entries, items, "item").groupBy(*user_columns, "head")
    packed = grouped.agg(expr("collect_list(struct(item, weight)) AS kept"))
    return materialize(
        packed.selectExpr(
            *user_columns, "kept.item AS items", "kept.weight AS weights"
        ),
        "narrowed",
    )


def _multiply_entries_by_lists(
    entries: DataFrame,
    lists: DataFrame,
    shape: MatrixShape,
    measure: SimilarityMeasure,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Multiply ``entries`` by ``lists``, choosing and sizing the plan from per-user entry counts."""
    left, part_size = entries, _max_part_size(lists)
    if requests is not None:
        left = entries.selectExpr("user_id", "item", "weight", "false AS is_wish")
        left = left.union(requests.selectExpr("user_id", "item", "0D", "true"))
        max_item_requests = (
            requests.groupBy("item").count().selectExpr("nvl(max(count), 0)").first()[0]
        )
        shape = replace(shape, longest_item=shape.longest_item + max_item_requests)
    lengths = lists.selectExpr("user_id", "size(items) AS length")
    user_counts = left.groupBy("user_id").count().join(lengths, "user_id", "full")
    totals = user_counts.selectExpr(
        *(
            f"nvl(sum({term}), 0)"
            for term in ("count", "length", "double(count) * length")
        )
    )
    n_left, n_right, n_products = totals.first()
    if _should_use_tiles(shape, n_left, n_right, n_products, part_size):
        n_left_parts = math.ceil(n_left / part_size)
        n_right_parts = math.ceil(n_right / part_size)
        right = _partition_entries(
            explode_weighted_entries(lists), n_right_parts, "by_user"
        )
        return _by_tiles(
            _partition_entries(left, n_left_parts, "by_item"),
            right,
            n_left_parts,
            n_right_parts,
            measure,
        )
    return _by_pieces(entries, lists, n_products, measure, requests)


def _by_whole_lists(
    lists: DataFrame, shape: MatrixShape, measure: SimilarityMeasure
) -> DataFrame:
    """Multiply lists that all fit in one task. No block can overflow, so the block count only sets parallelism."""
    n_blocks = count_blocks(
        lists.sparkSession,
        shape.n_products,
        _MAX_PRODUCTS_PER_BLOCK,
        _MIN_PRODUCTS_PER_BLOCK,
    )
    block_sql = f"explode(array_distinct(transform(items, item -> int(item % {n_blocks})))) AS block"
    return _multiply(lists.selectExpr(block_sql, "items", "weights"), n_blocks, measure)


def _partition_entries(entries: DataFrame, n_parts: int, *layouts: str) -> DataFrame:
    """Hash-partition entries by item and materialize one row per partition, packed in each of the given layouts."""
    partitioned = entries.drop("n_ratings").withColumn(
        "block", pmod(F.hash("item"), lit(n_parts))
    )
    schema = ", ".join(f"{layout} binary" for layout in layouts)
    return materialize(
        by_block(partitioned, n_parts).applyInArrow(
            make_partition_packer(layouts), schema
        ),
        "parts",
    )


def _by_tiles(
    left: DataFrame,
    right: DataFrame,
    n_left_parts: int,
    n_right_parts: int,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Multiply every pair of materialized partitions. The join hint avoids both a shuffle and a broadcast."""
    if measure.largest:
        min_partitions = math.ceil(
            2 * left.sparkSession.sparkContext.defaultParallelism / n_left_parts
        )
        right = right.coalesce(
            max(math.ceil(n_right_parts / _PARTS_PER_TASK), min_partitions)
        )
    # Each task holds its right-side partitions in memory and streams the left-side ones.
    tiles = (
        right.select("by_user")
        .hint("shuffle_replicate_nl")
        .crossJoin(left.select("by_item"))
    )
    return tiles.mapInArrow(make_partition_multiplier(measure), _links_schema(measure))


def _by_pieces(
    entries: DataFrame,
    lists: DataFrame,
    n_products: float,
    measure: SimilarityMeasure,
    asked: DataFrame | None = None,
) -> DataFrame:
    """Multiply at any scale by sizing item blocks so their raters' lists fit in a task, and salting hot items.

    Only items in ``entries`` are assigned a block. The lists of users in ``asked`` are also sent to those blocks, as
    request rows. These count towards the hot-item threshold, and requests for hot items are resolved with a join.
    """
    capacity = task_capacity(lists.sparkSession) // 2
    n_blocks = count_blocks(
        lists.sparkSession, n_products, capacity, _MIN_PRODUCTS_PER_BLOCK
    )

    def route_to_blocks(
        item_entries: DataFrame, entry_salt: str = "0", row_salt: str = "0"
    ) -> DataFrame:
        segments = _pack_segments(
            item_entries, f"pmod(bigint(hash(item)) + {entry_salt}, {n_blocks})"
        )
        block_sql = f"int(pmod(block + {row_salt}, {n_blocks})) AS block"
        return segments.join(lists, "user_id").selectExpr(
            block_sql, "own_items", "own_weights", "items", "weights"
        )

    has_requests = asked is not None
    loads = entries.select("item", "n_ratings")
    if has_requests:
        loads = loads.union(
            asked.join(lists, "user_id").selectExpr("item", "size(items)")
        )
    salt_counts = loads.groupBy("item").agg(
        expr(f"ceil(sum(n_ratings) / {capacity}) AS n_pieces")
    )
    hot_items, metrics = materialize_with_metrics(
        salt_counts.filter("n_pieces > 1"), "hot_items", n_items="count(*)"
    )
    unsalted = route_to_blocks(entries.join(hot_items, "item", "left_anti"))
    if has_requests:
        requests = route_to_blocks(
            asked.join(hot_items, "item", "left_anti").withColumn("weight", lit(0.0))
        )
        unsalted = unsalted.withColumn("is_wish", lit(False)).union(
            requests.withColumn("is_wish", lit(True))
        )
    unsalted_links = _multiply(unsalted, n_blocks, measure)
    if not metrics["n_items"]:
        return unsalted_links
    # Partial sums can be computed in any block, so salt by rater, and also by row for raters with oversized lists.
    rater_salt = "pmod(hash(user_id), n_pieces)"
    list_salt = f"if(n_ratings > {capacity}, hash(items), 0)"
    partial_links = _multiply(
        route_to_blocks(entries.join(hot_items, "item"), rater_salt, list_salt),
        n_blocks,
        measure,
        finished=False,
    )
    partial_sums = explode_links(partial_links)
    if has_requests:
        rated_items = explode_weighted_entries(lists).selectExpr(
            "user_id", "item AS neighbour"
        )
        requested_pairs = (
            asked.join(hot_items, "item")
            .join(rated_items, "user_id")
            .select("item", "neighbour")
            .distinct()
        )
        partial_sums = partial_sums.join(
            requested_pairs, ["item", "neighbour"], "left_semi"
        )
    return unsalted_links.unionByName(_finalise_similarities(partial_sums, measure))


def _pack_segments(entries: DataFrame, block: str) -> DataFrame:
    """Pack each user's entries per block into ``user_id, block, own_items, own_weights`` rows."""
    grouped = entries.groupBy("user_id", expr(f"{block} AS block"))
    packed = grouped.agg(expr("collect_list(struct(item, weight)) AS own"))
    return packed.selectExpr(
        "user_id", "block", "own.item AS own_items", "own.weight AS own_weights"
    )


def _multiply(
    visits: DataFrame, n_blocks: int, measure: SimilarityMeasure, finished: bool = True
) -> DataFrame:
    multiply_block = make_block_multiplier(measure, n_blocks, finished)
    return by_block(visits, n_blocks).applyInArrow(
        multiply_block, _links_schema(measure, finished)
    )


def _links_schema(measure: SimilarityMeasure, finished: bool = True) -> str:
    fields = (
        f"{name} array<{'bigint' if name == 'n_common' else 'double'}>"
        for name in measure.columns(finished)
    )
    return ", ".join(["item bigint", "neighbour array<bigint>", *fields])


def _finalise_similarities(
    partial_sums: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Aggregate partial sums across tasks, then apply the DataFrame equivalent of :meth:`SimilarityMeasure.finish`."""
    sums = partial_sums.groupBy("item", "neighbour").agg(
        *(F.sum(name).alias(name) for name in measure.columns(False))
    )
    cosine = "dot"
    if measure.over_common_raters:
        cosine = "if(item = neighbour, 1, nvl(try_divide(dot, sqrt(own_squares * other_squares)), 0))"
    links = sums.withColumn("sim", round_to(expr(cosine), measure.decimals)).filter(
        col("sim") >= measure.min_sim
    )
    if measure.without_zeros:
        links = links.filter("sim <> 0")
    if measure.later_items_only:
        links = links.filter("item < neighbour")
    return links.selectExpr(
        "item",
        *(f"array({name}) AS {name}" for name in ["neighbour", *measure.columns(True)]),
    )
