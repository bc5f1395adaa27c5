"""Score requested user-item pairs and compute exact top-N lists from packed similarity links between all items.

Work is split into tiles, each combining an item partition with a user shard. For top-N lists, a large catalogue is
partitioned in tie-break order and searched in waves of increasing size. After each wave, the score of a user's N-th
entry is their threshold (``bar``). Users whose threshold cannot be exceeded are finished. The rest are checked against
summaries of the next partitions, which hold each rated item's minimum and maximum similarity there, and their ratings
are shuffled only to partitions that could beat the threshold. If similarities are not precomputed, each wave computes
only those between its own items and the items rated by the remaining users.

Results use the same schema as :mod:`starloom.operators.neighbour_scoring`.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.defaults import SCORE_DECIMALS
from starloom.functions.stars import round_to
from starloom.kernels.catalogue import ROUTES_SCHEMA, make_user_router, make_tile_scorer
from starloom.kernels.rules import WeightedMean
from starloom.kernels.users import PREDICTIONS_SCHEMA
from starloom.operators.blocks import MAX_TASKS, by_block, count_blocks, task_capacity
from starloom.operators.matrix import IS_COMPLETE_LIST, MatrixShape, RatingMatrix
from starloom.operators.neighbour_scoring import Request
from starloom.operators.relational import (
    broadcast_if_small,
    top_n,
    union_all,
    with_running_total,
)
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

log = logging.getLogger(__name__)

# Each wave multiplies the cumulative number of partitions searched by this factor.
WAVE_GROWTH_FACTOR = 4
# Tiles with fewer terms than this do not justify the task overhead.
_MIN_TERMS_PER_TILE = 5_000_000
_BYTES_PER_PART = 64
# Score pairs in this many waves if their users' combined list length exceeds the rating count and the minimum below.
_PAIR_SCORING_WAVES = 4
_LEAST_ASKED_RATINGS = 500_000


@dataclass(frozen=True)
class Catalogue:
    """All items (``item, tie_order``) and their packed ``links``. ``most_links`` is an upper bound on the link count."""

    items: DataFrame
    links: DataFrame
    most_links: float
    is_written: bool = False

    def rows(self) -> DataFrame:
        """Return the union of the link and item rows."""
        return self.links.select("item", "neighbour", "sim").unionByName(
            self.items, allowMissingColumns=True
        )

    def written(self) -> "Catalogue":
        """Materialize the catalogue for repeated reads."""
        if self.is_written:
            return self
        return Catalogue(
            materialize(self.items, "catalogue"),
            materialize(self.links, "links"),
            self.most_links,
            True,
        )

    def sizes(self) -> DataFrame:
        """Return ``item, tie_order, n_links``, counting each item's own row as a link."""
        by_item = self.rows().groupBy("item")
        return by_item.agg(
            expr("max(tie_order) AS tie_order"),
            expr("sum(nvl(array_size(sim), 1)) AS n_links"),
        )

    def for_request(self, request: Request) -> "Catalogue":
        """Return a catalogue with at least the links required by the request."""
        return self

    def between(self, items: DataFrame, lists: DataFrame | None) -> "Catalogue":
        """Return a catalogue with at least the links from ``items`` to the items in ``lists`` (all items if None)."""
        return self


@dataclass(frozen=True)
class DerivedCatalogue:
    """A :class:`Catalogue` that computes only the required links from ``matrix``, on demand.

    ``derive`` takes the same requested-pair and target-item filters as :func:`starloom.operators.similarity.all_cosines`.
    """

    items: DataFrame
    matrix: RatingMatrix
    derive: Callable[[DataFrame | None, DataFrame | None], DataFrame]

    @property
    def most_links(self) -> float:
        """Upper bound on the number of links."""
        return self.matrix.shape.most_links

    def written(self) -> "DerivedCatalogue":
        """Materialize the items for repeated reads."""
        return replace(self, items=materialize(self.items, "catalogue"))

    def sizes(self) -> DataFrame:
        """Return an upper bound on each item's links: its own row, a self-link and one per other rating by its raters."""
        by_item = self.matrix.lists.selectExpr(
            "explode(items) AS item", "n_ratings"
        ).groupBy("item")
        n_links = expr(
            f"1 + least(1 + sum(n_ratings - 1), {self.matrix.shape.n_items}) AS n_links"
        )
        return self.items.join(by_item.agg(n_links), "item")

    def for_request(self, request: Request) -> Catalogue:
        """Compute all links for a top-N request, otherwise only those for the requested pairs."""
        return Catalogue(
            self.items,
            self.derive(None if request.n else request.asked, None),
            self.most_links,
        )

    def between(self, items: DataFrame, lists: DataFrame | None) -> Catalogue:
        """Compute the links from ``items`` to the items in ``lists`` (all items if None)."""
        rated_items = (
            None if lists is None else lists.selectExpr("explode(items) AS item")
        )
        return Catalogue(
            self.items, self.derive(items.select("item"), rated_items), self.most_links
        )


def score_catalogue(
    request: Request, catalogue: Catalogue | DerivedCatalogue, rule: WeightedMean
) -> DataFrame:
    """Score the request. If the links fit in one task, a single wave computes both top-N lists and pair scores."""
    capacity = task_capacity(request.lists.sparkSession)
    if (
        not request.n
        and isinstance(catalogue, DerivedCatalogue)
        and 2 * request.shape.n_ratings > capacity
    ):
        return _score_pairs_in_waves(request, catalogue, rule)
    if not request.n or catalogue.most_links <= capacity:
        return _score_single_wave(request, catalogue.for_request(request), rule)
    lists = WaveSearch(request, catalogue, rule).lists()
    if request.asked is None:
        return lists
    query_users = request.lists.join(
        request.asked.select("user_id").distinct(), "user_id"
    )
    return lists.union(
        _score_single_wave(
            replace(request, n=0), catalogue.between(request.asked, query_users), rule
        )
    )


def count_tiles(
    spark: SparkSession, shape: MatrixShape, n_links: float
) -> tuple[int, int]:
    """Return the number of user shards and item partitions needed to fit a tile's ratings and links in one task.

    If cores would be idle, the larger side is split further so that only the smaller side is replicated more.
    """
    capacity = task_capacity(spark)
    n_shards, n_parts = (
        max(1, math.ceil(size / capacity)) for size in (2 * shape.n_ratings, n_links)
    )
    min_tasks = count_blocks(
        spark, shape.n_ratings * shape.n_items, math.inf, _MIN_TERMS_PER_TILE
    )
    if n_links < shape.n_ratings:
        return max(n_shards, math.ceil(min_tasks / n_parts)), n_parts
    return n_shards, max(n_parts, math.ceil(min_tasks / n_shards))


class WaveSearch:
    """Per-user top-N search over successive waves of item partitions.

    ``n_visits`` counts user assignments to the ``n_parts`` partitions; ``n_links`` counts links used across all waves.
    """

    def __init__(
        self,
        request: Request,
        catalogue: Catalogue | DerivedCatalogue,
        rule: WeightedMean,
    ):
        self.spark = request.lists.sparkSession
        self.request = request
        self.rule = rule
        self.room = task_capacity(self.spark)
        self.catalogue = catalogue.written()
        parts = with_running_total(self.catalogue.sizes(), "n_links", ["tie_order"])
        parts = parts.selectExpr("item", f"total_before DIV {self.room} AS part")
        self.parts, metrics = materialize_with_metrics(
            parts, "parts", n_parts="max(part) + 1"
        )
        self.n_parts = metrics["n_parts"]
        self.n_visits = 0
        self.n_links = 0

    def lists(self) -> DataFrame:
        """Return the top-N lists, running waves until the catalogue is exhausted or no list can improve."""
        bounds = self._ceiling().alias("ceiling"), lit(-math.inf).alias("bar")
        pending_users = self.request.lists.select(
            "user_id", "items", "ratings", *bounds
        )
        top_items, wave = None, range(1)
        while top_items is None or (
            wave.start < self.n_parts and not pending_users.isEmpty()
        ):
            top_items = materialize_result(
                self.spark,
                partial(self._improved, top_items, pending_users.drop("ceiling"), wave),
                "best",
            )
            thresholds = top_items.where(col("rk") == self.request.n).select(
                "user_id", _rounded_score().alias("bar")
            )
            pending_users = (
                pending_users.drop("bar")
                .join(thresholds, "user_id", "left")
                .fillna({"bar": -math.inf})
            )
            wave = range(wave.stop, WAVE_GROWTH_FACTOR * wave.stop)
            if wave.start < self.n_parts:
                pending_users = materialize(
                    pending_users.where("bar < ceiling"), "seekers"
                )
        log.info(
            "lists took %d links and %d visits to %d parts",
            self.n_links,
            self.n_visits,
            self.n_parts,
        )
        return top_items.select(PREDICTIONS_SCHEMA.names)

    def _ceiling(self) -> Column:
        """Return each user's upper bound on the score of any item."""
        scale_max = lit(float(self.rule.scale.high))
        if not self.rule.has_positive_weights:
            return scale_max
        user_max = greatest(array_max("ratings"), lit(self.rule.fallback))
        return least(when(expr(IS_COMPLETE_LIST), user_max), scale_max)

    def _improved(
        self, top_items: DataFrame | None, pending_users: DataFrame, wave: range
    ) -> DataFrame:
        """Score pending users against a wave's partitions and merge the results into the current top-N lists."""
        parts = self.parts.where(col("part").between(wave[0], wave[-1]))
        items = (
            self.catalogue.between(parts, None if top_items is None else pending_users)
            .rows()
            .join(parts, "item")
        )
        items, metrics = materialize_with_metrics(
            items.hint("rebalance", "part"), "wave", n="sum(array_size(sim))"
        )
        self.n_links += metrics["n"]
        if top_items is None:
            routes = (
                pending_users.select("user_id")
                .distinct()
                .withColumn("parts", expr("array(0L)"))
            )
        else:
            routes = self._routes(pending_users, items)
        routes, metrics = materialize_with_metrics(
            routes, "routes", n_visits="sum(size(parts))"
        )
        self.n_visits += metrics["n_visits"]

        routed_users = pending_users.join(routes, "user_id").selectExpr(
            *pending_users.columns, "explode(parts) AS part"
        )
        predictions = self._in_tiles(
            routed_users,
            items,
            "part",
            make_tile_scorer(self.rule, self.request.n, self.room),
            PREDICTIONS_SCHEMA,
        )
        candidates = predictions.join(self.catalogue.items, "item")
        candidates = (
            candidates if top_items is None else candidates.unionByName(top_items)
        )
        return top_n(
            candidates,
            ["user_id"],
            [_rounded_score().desc(), "tie_order"],
            self.request.n,
        )

    def _routes(self, pending_users: DataFrame, items: DataFrame) -> DataFrame:
        """Return the ``parts`` to search per ``user_id``. A section groups partitions whose summaries always fit one task."""
        section = f"part DIV {max(1, self.room // (4 * self.request.shape.n_items))} AS section"
        sims = items.selectExpr(
            "part", "inline_outer(arrays_zip(neighbour, sim))"
        ).groupBy("part", "neighbour")
        summaries = sims.agg(
            F.min("sim").alias("low"),
            F.max("sim").alias("high"),
            count("*").alias("n_items"),
        )
        summaries, section_range = materialize_with_metrics(
            summaries.selectExpr("*", section),
            "summaries",
            first="min(section)",
            last="max(section)",
        )

        ratings = pending_users.selectExpr(
            "user_id",
            "bar",
            "inline(arrays_zip(items, ratings)) AS (neighbour, rating)",
        )
        linked = ratings.join(
            materialize(summaries.select("neighbour", "section").distinct(), "reach"),
            "neighbour",
        )
        linked = linked.groupBy("user_id", "bar", "section").agg(
            expr("collect_list((neighbour, rating)) AS own")
        )
        linked = linked.selectExpr(
            "user_id",
            "bar",
            "section",
            "own.neighbour AS items",
            "own.rating AS ratings",
        )
        # No partition can be pruned while a user's threshold is below the fallback score for unlinked items.
        all_sections = (
            f"explode(sequence({section_range['first']}L, {section_range['last']}L))"
        )
        below_fallback = pending_users.where(col("bar") < self.rule.fallback_bar)
        linked = linked.union(
            below_fallback.selectExpr(
                "user_id", "bar", all_sections, "array()", "array()"
            )
        )
        return self._in_tiles(
            materialize(linked, "linked"),
            summaries,
            "section",
            make_user_router(self.rule),
            ROUTES_SCHEMA,
        )

    def _in_tiles(
        self,
        users: DataFrame,
        items: DataFrame,
        key: str,
        kernel: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``kernel`` to each task-sized shard of a key's ``users`` and all its ``items``. Skip keys with no users."""
        n_shards = expr(
            f"ceil(2 * sum(size(items) + {self.request.n}L) / {self.room}) AS n_shards"
        )
        shard_counts, metrics = materialize_with_metrics(
            users.groupBy(key).agg(n_shards),
            "loads",
            n_keys="count(*)",
            n_tiles="sum(n_shards)",
            most="max(n_shards)",
        )
        shard_counts = broadcast_if_small(
            shard_counts, metrics["n_keys"] * _BYTES_PER_PART
        )

        def group_by_tile(df: DataFrame, shard_expr: str) -> GroupedData:
            sharded = df.join(shard_counts, key).selectExpr(
                *df.columns, f"{shard_expr} AS shard"
            )
            tiled = sharded.selectExpr(
                f"{key} * {metrics['most']} + shard AS tile", f"* EXCEPT ({key}, shard)"
            )
            return tiled.repartition(
                min(max(metrics["n_tiles"], 1), MAX_TASKS), "tile"
            ).groupBy("tile")

        tiles = group_by_tile(users, "pmod(hash(user_id), n_shards)").cogroup(
            group_by_tile(items, "explode(sequence(0, n_shards - 1))")
        )
        return tiles.applyInArrow(kernel, from_arrow_schema(schema))


def _score_single_wave(
    request: Request, catalogue: Catalogue, rule: WeightedMean
) -> DataFrame:
    spark = request.lists.sparkSession
    n_shards, n_parts = count_tiles(spark, request.shape, catalogue.most_links)
    if not request.n and 2 * request.shape.n_ratings > task_capacity(spark):
        return _answer_by_item(request, catalogue, rule)
    n_entries = min(request.shape.n_users, request.shape.n_ratings) * min(
        request.n, request.shape.n_items
    )
    n_shards = max(n_shards, math.ceil(2 * n_entries / task_capacity(spark)))
    shard_expr = f"pmod(hash(user_id), {n_shards}) AS shard"
    users = union_all(request.in_parts(n_parts)).selectExpr("*", shard_expr)
    items = catalogue.rows().selectExpr("*", f"item % {n_parts} AS part")
    if request.n:
        items = items.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard")
    else:
        items = items.join(
            request.asked.selectExpr("item", shard_expr).distinct(), "item"
        )
    tile_exprs = [f"int(shard * {n_parts} + part) AS block", "* EXCEPT (shard, part)"]
    user_tiles, item_tiles = (
        by_block(side.selectExpr(tile_exprs), n_parts * n_shards)
        for side in (users, items)
    )
    scorer = make_tile_scorer(rule, request.n, task_capacity(spark))
    predictions = user_tiles.cogroup(item_tiles).applyInArrow(
        scorer, from_arrow_schema(PREDICTIONS_SCHEMA)
    )
    if not request.n or n_parts == 1:
        return predictions

    # Merge the per-tile rankings. Each requested pair forms its own group, so it passes through the top-N filter.
    candidates = predictions.join(catalogue.items, "item").withColumn(
        "asked_item", expr("if(rk = 0, item, NULL)")
    )
    merged = top_n(
        candidates,
        ["user_id", "asked_item"],
        [_rounded_score().desc(), "tie_order"],
        request.n,
    )
    return merged.selectExpr(
        "user_id", "item", "score", "n_used", "if(asked_item IS NULL, rk, 0) AS rk"
    )


def _score_pairs_in_waves(
    request: Request, catalogue: DerivedCatalogue, rule: WeightedMean
) -> DataFrame:
    """Score pairs with one wave's inputs on disk at a time, as each pair needs its user's list and a link per rating."""
    wave = pmod(xxhash64("item"), lit(_PAIR_SCORING_WAVES))
    lengths = request.lists.selectExpr("user_id", "size(items) AS length")
    wave_sizes = dict(
        request.asked.join(lengths, "user_id").groupBy(wave).sum("length").collect()
    )

    def score_pairs(pairs: DataFrame, n_ratings: int) -> DataFrame:
        wave_request = replace(request, asked=pairs)
        max_links = min(catalogue.most_links, n_ratings + request.shape.n_items)
        return _answer_by_item(
            wave_request,
            replace(catalogue.for_request(wave_request), most_links=max_links),
            rule,
        )

    if sum(wave_sizes.values()) <= max(request.shape.n_ratings, _LEAST_ASKED_RATINGS):
        return score_pairs(request.asked, sum(wave_sizes.values()))
    jobs = (
        partial(score_pairs, request.asked.where(wave == wave_id), size)
        for wave_id, size in wave_sizes.items()
    )
    return union_all(
        materialize_result(request.lists.sparkSession, job, "answers") for job in jobs
    )


def _answer_by_item(
    request: Request, catalogue: Catalogue, rule: WeightedMean
) -> DataFrame:
    """Score pairs partitioned by item, replicating an item's links only if its users' lists span multiple tasks."""
    spark = request.lists.sparkSession
    capacity = task_capacity(spark)
    lists = request.lists.select("user_id", "items", "ratings")
    by_item = request.asked.join(
        lists.selectExpr("user_id", "size(items) AS length"), "user_id"
    ).groupBy("item")
    shard_counts = by_item.agg(
        expr("sum(length) AS load"),
        expr(f"ceil(8 * sum(length) / {capacity}) AS n_shards"),
    )
    shard_counts, metrics = materialize_with_metrics(
        shard_counts, "loads", n_items="count(*)", total="sum(load)"
    )
    shard_counts = broadcast_if_small(
        shard_counts.drop("load"), metrics["n_items"] * _BYTES_PER_PART
    )
    n_blocks = count_blocks(
        spark,
        2 * metrics["total"] + catalogue.most_links,
        capacity,
        _MIN_TERMS_PER_TILE,
    )

    def assign_blocks(df: DataFrame, shard_expr: str) -> DataFrame:
        sharded = df.join(shard_counts, "item").selectExpr(
            *df.columns, f"{shard_expr} AS shard"
        )
        return sharded.selectExpr(
            *df.columns, f"int(pmod(hash(item) + shard, {n_blocks})) AS block"
        )

    pairs = assign_blocks(request.asked, "pmod(hash(user_id), n_shards)")
    users = lists.join(pairs.select("user_id", "block").distinct(), "user_id")
    users = users.union(pairs.selectExpr("user_id", "array(item)", "NULL", "block"))
    items = assign_blocks(catalogue.rows(), "explode(sequence(0, n_shards - 1))")
    tiles = by_block(users, n_blocks).cogroup(by_block(items, n_blocks))
    return tiles.applyInArrow(
        make_tile_scorer(rule, 0, capacity), from_arrow_schema(PREDICTIONS_SCHEMA)
    )


def _rounded_score() -> Column:
    return round_to(col("score"), SCORE_DECIMALS)
