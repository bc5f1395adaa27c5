"""Find near-duplicate embeddings with binary codes of randomly rotated vectors.

Identical vectors are deduplicated first. Each distinct vector probes a few random buckets, a number that grows only
slowly with table size, and oversized buckets are split into tiles. At first only the codes are shuffled to the tiles.
Their similarity estimates and confidence bounds prune nearly all pairs, and a full vector is shuffled only to the
tiles where it still has a candidate pair.
Each pair is assigned to its first shared bucket, so links are counted per tile and never materialised individually.
Dense clusters of near duplicates are verified as cliques around their centroid, and their members are then compared
only with vectors outside the clique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from starloom.defaults import SEED
from starloom.llm.components import connected_components
from starloom.llm.kernels.binary_codes import BinaryCodes, choose_block_size
from starloom.llm.tiles import replicate_to_tiles_skipping_core
from starloom.llm.vector_cliques import find_cliques, count_intra_clique_links
from starloom.operators.blocks import task_capacity
from starloom.operators.relational import broadcast_if_small, lookup
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

_BYTES_PER_NODE = 96
_BUCKET_KEYS = ["n_dimensions", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_VECTOR_HASH_SQL = "array(xxhash64(0, vector), xxhash64(1, vector))"
_IS_VALID_SQL = """
    id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    block_vectors: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Group rows by ``embedding`` similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``; there are no false positives.
    The false negative rate is about ``miss_rate`` at the threshold and much lower for more similar pairs. Each connected
    component is identified by its smallest id, and that row is kept. A task processes two blocks of ``block_vectors``
    vectors; the default block size is derived from the table size and task capacity.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links, and vectors of
    different dimensions are never linked. Rows with a null id have no links or component, and are kept. Duplicate
    rows are linked like any other identical vectors. Other columns are ignored, and empty input gives empty output.
    """

    def compute_groups() -> DataFrame:
        df = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        df = df.selectExpr(
            "*", f"if({_IS_VALID_SQL}, {_VECTOR_HASH_SQL}, NULL) AS digest"
        )
        n_rows, max_dim = df.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        block_size = block_vectors or choose_block_size(
            n_rows, task_capacity(vectors.sparkSession) // (4 * max_dim)
        )
        encoder = BinaryCodes.for_size(n_rows, threshold, miss_rate, seed, block_size)
        encoder.calibrate(max_dim)
        encoded = materialize(_encode_distinct_vectors(df, encoder), "codes")
        nodes = _with_cliques(encoded, threshold, block_size)
        links = materialize(
            _find_links(nodes, encoder, block_size).union(
                count_intra_clique_links(nodes)
            ),
            "links",
        )

        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        groups = encoded.join(link_counts, "node", "left").join(
            connected_components(links), "id", "left"
        )
        groups = groups.selectExpr(
            "digest",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "coalesce(component_id, id) AS first_id",
        )
        return lookup(df, groups, "digest", "left").selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first_id, id) AS component_id",
            "coalesce(id = first_id, true) AS kept",
        )

    return materialize_result(vectors.sparkSession, compute_groups, "groups")


def _encode_distinct_vectors(df: DataFrame, encoder: BinaryCodes) -> DataFrame:
    """Deduplicate and encode vectors, returning one numbered ``node`` each with its min id, row count and codes."""
    distinct = df.filter("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        F.min("id").alias("id"),
        count("*").alias("n_copies"),
        first("vector").alias("vector"),
    )
    encode_udf = arrow_udf(
        lambda batch: encoder.encode(batch),
        "codes binary, factors array<float>, keys array<bigint>",
    )
    encoded = distinct.withColumns(
        {"code": encode_udf("vector"), "n_dimensions": size("vector")}
    )
    return encoded.select(
        "*", "code.*", monotonically_increasing_id().alias("node")
    ).drop("code")


def _explode_buckets(encoded: DataFrame, *columns: str) -> DataFrame:
    """Explode each node into one row per probed bucket ``key``, with the preceding keys in ``earlier``."""
    probes = encoded.select("*", posexplode("keys").alias("n_earlier", "key"))
    return probes.selectExpr(
        "node", *columns, *_BUCKET_KEYS, "slice(keys, 1, n_earlier) AS earlier"
    )


def _with_cliques(
    encoded: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Add a nullable ``clique`` column, using the lowest-numbered node of each oversized bucket as a hub."""
    hubs = (
        _explode_buckets(encoded)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.min("node").alias("hub"), count("*").alias("n_nodes"))
    )
    hubs, metrics = materialize_with_metrics(
        hubs.filter(col("n_nodes") > block_vectors), "hubs", n="count(*)"
    )
    if not metrics["n"]:
        return encoded.withColumn("clique", lit(None).cast("bigint"))
    hub_candidates = _explode_buckets(encoded).join(
        broadcast_if_small(hubs, metrics["n"] * _BYTES_PER_NODE), _BUCKET_KEYS
    )
    cliques = find_cliques(encoded, hub_candidates.select("node", "hub"), threshold)
    cliques, metrics = materialize_with_metrics(cliques, "cliques", n="count(*)")
    return encoded.join(
        broadcast_if_small(cliques, metrics["n"] * _BYTES_PER_NODE), "node", "left"
    )


def _find_links(
    encoded: DataFrame, encoder: BinaryCodes, block_vectors: int
) -> DataFrame:
    """Find links outside each node's clique, returning the link count and one connected id per linked node and tile."""
    tiles = replicate_to_tiles_skipping_core(
        _explode_buckets(encoded, "clique", "codes", "factors"),
        _BUCKET_KEYS,
        "node",
        block_vectors,
    )
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: encoder.screen_tile(tile), tiles.schema
    )
    with_vectors = candidates.join(
        encoded.select("node", "id", "n_copies", "vector"), "node"
    )
    return with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: encoder.link_tile(tile),
        "node bigint, id bigint, other_id bigint, n_links bigint",
    )
