"""Top-k maximum inner product search over a catalogue of vectors.

Scores are computed as matrix products within bounded tiles, and each tile emits only the top matches per query.
Exact search scans vectors by descending norm and prunes a query once the remaining norms are too small to affect its
results (LEMP; Teflioudi et al. 2015). For large searches, both sides are packed and written once, then read in place.

Approximate search always clusters the catalogue into cells and probes only the most promising cells for each query.
A tile holds many neighbouring cells, so a query is sent to few tiles, and only once per tile however many cells it
probes there. Cell groups with too many members or queries are split across several tiles.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    percentile,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.defaults import SEED, SIMILARITY_DECIMALS
from starloom.functions.vectors import norm
from starloom.kernels.geometry import (
    NORM_SAFETY_FACTOR,
    MATCHES_SCHEMA,
    PACKED_SCHEMA,
    ClusterSummary,
    TopNRanking,
    pack_side,
    pack_with_skips,
    search_cells,
    make_packed_searcher,
    search_tile,
)
from starloom.operators.blocks import by_block, count_blocks, task_capacity
from starloom.operators.clustering import assign, kmeans_centres, summarise_clusters
from starloom.operators.relational import (
    broadcast_if_small,
    id_bytes_sql,
    lookup,
    top_n,
    with_row_index,
)
from starloom.session import small_input_splits
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# A catalogue of n vectors gets this multiple of sqrt(n) cells, so both index levels grow at the same rate.
CELLS_PER_SQRT_N = 2
# Number of queries also searched exactly, to calibrate how many cells to probe for the target recall.
N_CALIBRATION_QUERIES = 512
# Size ratio between consecutive buckets in an exact search.
BUCKET_GROWTH_FACTOR = 4
_MIN_SCORES_PER_TILE = 8_000_000
# Cell groups vary in size, so on average they fill only this fraction of a tile.
_GROUP_FILL_FACTOR = 0.8


def exact_top_k(
    queries: DataFrame,
    catalogue: DataFrame,
    ranking: TopNRanking,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's exact top matches as ``cluster, query_id, rk, match_id, score, rounded``.

    ``queries`` has ``query_id, vector, offset`` and ``catalogue`` has ``match_id, vector``. The score is the
    dot product plus the offset. The ``query_id, match_id`` pairs in ``excluded`` are never returned. If both tables
    have a 0-based ``cluster`` column, each cluster is searched independently within the same job.
    """
    if "cluster" not in queries.columns:
        queries, catalogue = (
            df.withColumn("cluster", lit(0)) for df in (queries, catalogue)
        )
    stats = _Census.of(queries, catalogue)
    if max(stats.sizes) <= stats.tile_side:
        return _search_clusters(queries, catalogue, stats, ranking, excluded)
    return norm_pruned_top_k(
        queries, catalogue, ranking, stats.tile_side, excluded
    ).matches


@dataclass(frozen=True)
class PrunedSearchResult:
    """The ``matches`` from an exact search and the number of candidate query-vector pairs sent to tiles."""

    matches: DataFrame
    n_pairs: int


def norm_pruned_top_k(
    queries: DataFrame,
    catalogue: DataFrame,
    ranking: TopNRanking,
    first_bucket_size: int,
    excluded: DataFrame | None = None,
) -> PrunedSearchResult:
    """Compute :func:`exact_top_k` over growing buckets of vectors in descending norm order.

    The catalogue must be nonempty and have a ``cluster`` column. After each bucket, a query's k-th best score becomes
    its threshold, ``bar``. By the Cauchy-Schwarz inequality, the query can be pruned once its norm times the largest
    remaining norm, plus its offset, falls below that threshold. Ties are not pruned.
    """
    query_keys = ["cluster", "query_id"]
    min_score = (ranking.limits or [-math.inf])[0]
    indexed = with_row_index(
        catalogue.withColumn("length", norm("vector")),
        [desc("length"), "match_id"],
        ["cluster"],
    )
    bucket_sql = f"int(log({BUCKET_GROWTH_FACTOR}, 1 + {BUCKET_GROWTH_FACTOR - 1} * (position DIV {first_bucket_size} + 0.5))) AS bucket"
    indexed, bucket_metrics = materialize_with_metrics(
        indexed.selectExpr("*", bucket_sql), "buckets", last="max(bucket)"
    )

    search = _select_search_strategy(excluded)

    def search_and_merge(
        active_queries: DataFrame, members: DataFrame, top_matches: DataFrame | None
    ) -> DataFrame:
        matches = search(
            active_queries,
            members,
            _Census.of(active_queries, members),
            ranking,
            excluded,
        )
        return _merge_tile_results(
            matches if top_matches is None else matches.unionByName(top_matches),
            query_keys,
            ranking,
        )

    active_queries, top_matches, n_pairs = (
        queries.withColumn("bar", lit(-math.inf)),
        None,
        0,
    )
    for bucket in range(bucket_metrics["last"] + 1):
        members = indexed.where(col("bucket") == bucket)
        radii = members.groupBy("cluster").agg(
            F.max("length").alias("radius"), F.count("*").alias("n_members")
        )
        upper_bound = greatest(
            norm("vector") * col("radius") * NORM_SAFETY_FACTOR + col("offset"),
            lit(min_score),
        )
        active_queries = lookup(active_queries, radii, "cluster").where(
            upper_bound + ranking.slack >= col("bar")
        )
        active_queries, query_metrics = materialize_with_metrics(
            active_queries, "seekers", n_pairs="sum(n_members)"
        )
        if top_matches is not None and not query_metrics["n_pairs"]:
            break
        n_pairs += query_metrics["n_pairs"]
        with small_input_splits(queries.sparkSession):
            top_matches = materialize_result(
                queries.sparkSession,
                partial(search_and_merge, active_queries, members, top_matches),
                "best",
            )
        thresholds = top_matches.where(col("rk") == ranking.n).selectExpr(
            *query_keys, "score AS bar"
        )
        active_queries = (
            active_queries.select(queries.columns)
            .join(thresholds, query_keys, "left")
            .fillna({"bar": -math.inf})
        )
    return PrunedSearchResult(top_matches, n_pairs)


def approx_top_k(
    queries: DataFrame,
    catalogue: DataFrame,
    ranking: TopNRanking,
    miss_rate: float,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Approximate :func:`exact_top_k` for a single search, missing at most about ``miss_rate`` of the true matches."""
    n_members = catalogue.count()
    if not n_members:
        return queries.sparkSession.createDataFrame(
            [], from_arrow_schema(MATCHES_SCHEMA)
        )
    index = CellIndex.build(catalogue, n_members)
    n_groups = math.ceil(
        n_members
        / (
            _GROUP_FILL_FACTOR
            * _tile_side_length(queries.sparkSession, index.cells.means.shape[1])
        )
    )
    visits = index.visits(
        queries,
        index.probes_needed(queries, ranking, miss_rate, excluded),
        ranking.n,
        n_groups,
    )
    members = index.members.selectExpr("match_id", "vector", "cluster AS cell")
    members = members.selectExpr("*", f"{index.group_of_cell(n_groups)} AS cluster")
    matches = _search_clusters(
        visits, members, _Census.of(visits, members), ranking, excluded, by_cell=True
    )
    return _merge_tile_results(matches, ["query_id"], ranking)


def nearest_by_cosine(
    vectors: DataFrame, id_column: str, n: int, miss_rate: float = 0.0
) -> DataFrame:
    """Return each row's ``n`` nearest neighbours by cosine of ``features`` as ``<id_column>, rk, neighbour_id, sim``.

    Self-matches are excluded, as are zero vectors, which have no direction. Results are exact if ``miss_rate`` is 0.
    """
    norms = array_repeat(norm("features"), F.size("features"))
    unit_vector = zip_with("features", norms, lambda x, length: x / length)
    catalogue = (
        vectors.where("exists(features, x -> x <> 0)")
        .select(id_column, unit_vector)
        .toDF("match_id", "vector")
    )
    queries = catalogue.selectExpr("match_id AS query_id", "vector", "0D AS offset")
    search_args = queries, catalogue, TopNRanking(n + 1, SIMILARITY_DECIMALS)
    matches = (
        approx_top_k(*search_args, miss_rate)
        if miss_rate
        else exact_top_k(*search_args)
    )
    neighbours = top_n(matches.where("query_id <> match_id"), ["query_id"], ["rk"], n)
    return neighbours.selectExpr(
        f"query_id AS {id_column}", "rk", "match_id AS neighbour_id", "rounded AS sim"
    )


@dataclass(frozen=True)
class CellIndex:
    """An inverted file (IVF) index: ``members`` labelled by ``cluster``, and a cell summary for routing queries."""

    members: DataFrame
    cells: ClusterSummary

    @classmethod
    def build(cls, catalogue: DataFrame, n_members: int) -> "CellIndex":
        """Build the index by fitting k-means on all vectors of a nonempty catalogue."""
        catalogue = catalogue.select("match_id", "vector")
        n_cells = math.ceil(CELLS_PER_SQRT_N * math.sqrt(n_members))
        centres = kmeans_centres(
            catalogue, n_cells, seed=SEED, maxIter=5, initMode="random"
        )
        members = materialize(assign(catalogue, centres), "cells")
        return cls(members, summarise_clusters(members))

    def probes_needed(
        self,
        queries: DataFrame,
        ranking: TopNRanking,
        miss_rate: float,
        excluded: DataFrame | None = None,
        sample_size: int = N_CALIBRATION_QUERIES,
    ) -> int:
        """Return the minimum probes per query that limit misses to ``miss_rate / 2`` on ``sample_size`` queries."""
        sample = (
            queries.select("query_id", "vector", "offset")
            .orderBy(xxhash64("query_id"))
            .limit(sample_size)
        )
        sample = materialize(sample, "trials")
        ground_truth = exact_top_k(
            sample, self.members.drop("cluster"), ranking, excluded
        ).select("query_id", "match_id")
        match_cells = (
            self.members.select("match_id", "cluster")
            .join(ground_truth, "match_id")
            .join(sample, "query_id")
        )
        cells = self.cells
        cell_rank = arrow_udf(
            lambda vectors, labels: cells.places(vectors, labels), "int"
        )("vector", "cluster")
        return math.ceil(
            match_cells.select(percentile(cell_rank, 1 - miss_rate / 2)).first()[0] or 1
        )

    def visits(
        self,
        queries: DataFrame,
        n_probes: int,
        n_members: int,
        n_groups: int | None = None,
    ) -> DataFrame:
        """Route queries, returning one row per query and ``cluster`` with the ``cells`` to probe there.

        Each query probes ``n_probes`` cells, or more if those hold fewer than ``n_members`` vectors.
        A cluster is a single cell, or one of ``n_groups`` groups of neighbouring cells.
        """
        cells = self.cells
        select_cells = arrow_udf(
            lambda vectors: cells.most_promising(vectors, n_probes, n_members),
            "array<int>",
        )
        routed = materialize(
            queries.select(
                "query_id", "vector", "offset", select_cells("vector").alias("cells")
            ),
            "visits",
        )
        group_sql = self.group_of_cell(n_groups) if n_groups else "cell"
        visits = routed.selectExpr(
            "*",
            f"explode(array_distinct(transform(cells, cell -> {group_sql}))) AS cluster",
        )
        return visits.withColumn(
            "cells", expr(f"filter(cells, cell -> {group_sql} = cluster)")
        )

    def group_of_cell(self, n_groups: int) -> str:
        """Return a SQL expression that maps ``cell`` to its group of neighbouring cells."""
        return _cluster_lookup_sql(self.cells.groups(n_groups), "cell")


def _tile_side_length(spark: SparkSession, width: int) -> int:
    return max(1, task_capacity(spark) // (8 * width))


def _merge_tile_results(
    matches: DataFrame, within: list[str], ranking: TopNRanking
) -> DataFrame:
    """Merge per-tile matches into a single top-k ranking per query."""
    return top_n(matches, within, [desc("rounded"), "match_id"], ranking.n)


@dataclass(frozen=True)
class _Census:
    """Per-cluster query counts (``visitors``) and member counts (``sizes``), and the tile side length in vectors."""

    visitors: tuple[int, ...]
    sizes: tuple[int, ...]
    tile_side: int

    @classmethod
    def of(cls, visits: DataFrame, members: DataFrame) -> "_Census":
        rows = visits.selectExpr("cluster", "NULL AS width").union(
            members.selectExpr("cluster", "size(vector)")
        )
        stats = (
            rows.groupBy("cluster")
            .agg(count_if(isnull("width")), F.count("width"), F.max("width"))
            .collect()
        )
        counts = {
            cluster: (n_queries, n_members)
            for cluster, n_queries, n_members, _ in stats
        }
        query_counts, sizes = zip(
            *(
                counts.get(cluster, (0, 0))
                for cluster in range(max(counts, default=0) + 1)
            )
        )
        max_width = max((width or 1 for *_, width in stats), default=1)
        return cls(
            query_counts, sizes, _tile_side_length(visits.sparkSession, max_width)
        )

    def tiling(self, spark: SparkSession) -> tuple[int, list[int], list[int]]:
        """Return the task count, and the numbers of member partitions and query shards for each cluster."""
        query_counts = self.visitors
        sizes = self.sizes
        tile_side = self.tile_side
        n_scores = sum(count * size for count, size in zip(query_counts, sizes))
        n_tasks = count_blocks(
            spark,
            n_scores,
            most=max(tile_side**2, _MIN_SCORES_PER_TILE),
            least=_MIN_SCORES_PER_TILE,
        )
        n_tasks = max(
            n_tasks,
            math.ceil(sum(query_counts) / max(8 * tile_side, _MIN_SCORES_PER_TILE / 8)),
        )
        part_counts = [max(1, math.ceil(size / tile_side)) for size in sizes]
        shard_counts = [
            max(
                1,
                math.ceil(count / tile_side),
                round(n_tasks * count * size / max(n_scores, 1) / n_parts),
            )
            for count, size, n_parts in zip(query_counts, sizes, part_counts)
        ]
        return n_tasks, part_counts, shard_counts


def _select_search_strategy(excluded: DataFrame | None) -> Callable[..., DataFrame]:
    """Choose the in-place search unless a single query's exclusions exceed task capacity."""
    if excluded is None:
        return _search_in_place
    counts = excluded.groupBy("query_id").count()
    n_excluded, max_per_query = counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    capacity = task_capacity(excluded.sparkSession) / 8
    return (
        _search_clusters
        if max_per_query > capacity
        else partial(_search_in_place, least_shards=math.ceil(n_excluded / capacity))
    )


def _search_in_place(
    visits: DataFrame,
    members: DataFrame,
    stats: _Census,
    ranking: TopNRanking,
    excluded: DataFrame | None,
    least_shards: int = 1,
) -> DataFrame:
    """Search like :func:`_search_clusters`, but shuffle each vector only once however many tiles use it.

    ``visits`` must include the score threshold column ``bar``.
    """
    _, part_counts, shard_counts = stats.tiling(visits.sparkSession)
    shard_counts = [max(n_shards, least_shards) for n_shards in shard_counts]

    def group_into_blocks(
        rows: DataFrame, key: str, counts: list[int], *columns: str
    ) -> GroupedData:
        block_sql = f"{_cluster_lookup_sql(accumulate(counts, initial=0))} + pmod(hash({key}), {_cluster_lookup_sql(counts)}) AS block"
        return by_block(
            rows.selectExpr(block_sql, "int(cluster) AS cluster", key, *columns),
            sum(counts),
        )

    schema = from_arrow_schema(PACKED_SCHEMA)
    query_columns = ["vector", "offset", "bar"]
    if excluded is None:
        empty_skip_sql = "CAST(array() AS array<string>) AS skip"
        queries = group_into_blocks(
            visits, "query_id", shard_counts, *query_columns, empty_skip_sql
        ).applyInArrow(pack_side, schema)
    else:
        ids = members.select("match_id", "cluster")
        ids = broadcast_if_small(
            ids, ids.selectExpr(f"nvl({id_bytes_sql('match_id')}, 0)").first()[0]
        )
        exclusions = group_into_blocks(
            excluded.join(ids, "match_id"), "query_id", shard_counts, "match_id"
        )
        queries = (
            group_into_blocks(visits, "query_id", shard_counts, *query_columns)
            .cogroup(exclusions)
            .applyInArrow(pack_with_skips, schema)
        )
    catalogue = group_into_blocks(
        members, "match_id", part_counts, "vector AS match_vector"
    ).applyInArrow(pack_side, schema)
    queries = materialize(queries.toDF("cluster", "queries"), "shards")
    catalogue = materialize(catalogue.toDF("cluster", "members"), "parts")
    # The join hint makes tasks read both sides in place, avoiding both a shuffle and a broadcast.
    tiles = queries.hint("shuffle_replicate_nl").join(catalogue, "cluster")
    return tiles.mapInArrow(
        make_packed_searcher(ranking), from_arrow_schema(MATCHES_SCHEMA)
    )


def _search_clusters(
    visits: DataFrame,
    members: DataFrame,
    stats: _Census,
    ranking: TopNRanking,
    excluded: DataFrame | None,
    by_cell: bool = False,
) -> DataFrame:
    """Return each routed query's top matches per tile of its cluster, subject to an optional score threshold ``bar``.

    With ``by_cell``, a query is scored only against members whose ``cell`` is in its ``cells``.
    """
    n_tasks, part_counts, shard_counts = stats.tiling(visits.sparkSession)
    tile_offsets = accumulate(
        (n_parts * n_shards for n_parts, n_shards in zip(part_counts, shard_counts)),
        initial=0,
    )
    n_parts, n_shards, tile_offset = map(
        _cluster_lookup_sql, (part_counts, shard_counts, tile_offsets)
    )

    visits = visits.selectExpr(
        "*",
        f"pmod(hash(query_id), {n_shards}) AS shard",
        f"explode(sequence(0, {n_parts} - 1)) AS part",
    )
    members = members.selectExpr("*", f"pmod(hash(match_id), {n_parts}) AS part")
    visits = _with_tile_exclusions(visits, members, excluded)
    members = members.selectExpr("*", f"explode(sequence(0, {n_shards} - 1)) AS shard")

    tile_sql = f"{tile_offset} + shard * {n_parts} + part AS block"
    threshold_sql = "bar" if "bar" in visits.columns else "double('-inf') AS bar"
    visits = visits.selectExpr(
        tile_sql,
        "cluster",
        "query_id",
        "vector",
        "offset",
        "cells" if by_cell else threshold_sql,
        "skip",
    )
    members = members.selectExpr(
        tile_sql, "match_id", "vector AS match_vector", *(["cell"] if by_cell else [])
    )
    tiles = by_block(visits, n_tasks).cogroup(by_block(members, n_tasks))
    return tiles.applyInArrow(
        (search_cells if by_cell else search_tile)(ranking),
        from_arrow_schema(MATCHES_SCHEMA),
    )


def _with_tile_exclusions(
    visits: DataFrame, members: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add a ``skip`` array of each query's exclusions within its tile, so no array exceeds the tile side length."""
    if excluded is None:
        return visits.selectExpr("*", "CAST(array() AS array<string>) AS skip")
    join_keys = ["query_id", "cluster", "part"]
    exclusions = excluded.join(
        members.select("match_id", "cluster", "part"), "match_id"
    )
    return visits.join(
        exclusions.groupBy(join_keys).agg(collect_set("match_id").alias("skip")),
        join_keys,
        "left",
    )


def _cluster_lookup_sql(values: Iterable[int], cluster: str = "cluster") -> str:
    """Return SQL that indexes ``values`` by cluster. A single string literal keeps parsing fast for long lists."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<int>)[{cluster}]"
