"""Find groups of near-duplicate documents with SetSketch registers.

1. Sketch every text in one pass, and deduplicate documents with identical shingle sets.
2. Hash bands of register values into LSH buckets. Buckets with the same smallest id form a candidate group.
   Only texts in a candidate group are shuffled, about once each, regardless of how many bands they share.
3. Within a candidate group, estimate the similarity of pairs that share a band by likelihood, then verify them on
   their full sets. Already connected pairs are skipped, and each task emits only a spanning forest.
4. Link oversized groups within overlapping blocks first, which connects large clusters of near duplicates in
   linear time. If many documents remain unconnected, as with pages from one template, an exact prefix filter
   regroups them by rare shingles. The remaining unconnected pairs in each group are compared in tiles (pairs of
   blocks), so no candidate pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from starloom.llm.columns import apply_text_kernel, unique_column_name
from starloom.llm.components import connected_components
from starloom.llm.kernels.set_sketch import REGISTER_DTYPE, SetSketch
from starloom.llm.prefix_filter import build_prefix_buckets
from starloom.llm.tiles import assign_block, replicate_to_tiles, with_block_counts
from starloom.operators.relational import IdSet, broadcast_if_small, lookup
from starloom.sources.scratch import materialize, materialize_result

BLOCK_BYTES = 4_000_000

# Per-document overhead added to the text size. This caps the number of short documents in a block.
_BYTES_PER_DOCUMENT = 2048


def sketch(text: Column | str, sketcher: SetSketch = SetSketch()) -> Column:
    """Return a struct of the text's ``n_shingles``, the ``digest`` of its shingle set, and its 16-bit ``registers``."""
    return apply_text_kernel(
        sketcher.sketch, "n_shingles bigint, digest binary, registers binary", text
    )


def find_near_duplicate_groups(
    docs: DataFrame, sketcher: SetSketch = SetSketch(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least the threshold. Each component
    is identified by its smallest id, and that document is kept. Null texts and texts without words are never linked.
    Rows with a null id are never linked either: they have no component and are kept. Rows that contain words and
    share an id are treated as one document, with the links of all its texts. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """

    def compute_groups() -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("bigint").alias("id"),
            col("text").cast("string").alias("text"),
        )
        weight = (octet_length("text").cast("bigint") + _BYTES_PER_DOCUMENT).alias(
            "weight"
        )
        sketches = texts.select("id", weight, sketch("text", sketcher).alias("sketch"))
        sketches = materialize(sketches.select("id", "weight", "sketch.*"), "sketches")

        min_id_row = F.min(struct("id", "weight", "registers")).alias("first")
        valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        deduped = materialize(
            valid_sketches.groupBy("digest")
            .agg(min_id_row)
            .select("digest", "first.*"),
            "distinct",
        )
        members = _build_candidate_groups(deduped, texts, sketcher)
        components = _compute_components(
            members, _link_duplicate_ids(valid_sketches, deduped), sketcher, block_bytes
        )

        digest_components = deduped.join(components, "id", "left").selectExpr(
            "digest", "coalesce(component_id, id) AS first_id"
        )
        return lookup(sketches, digest_components, "digest", "left").selectExpr(
            "id AS doc_id",
            "n_shingles",
            "if(id IS NULL, NULL, coalesce(first_id, id)) AS component_id",
            "coalesce(id = first_id, true) AS kept",
        )

    return materialize_result(docs.sparkSession, compute_groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, sketcher: SetSketch = SetSketch()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Rows with the same non-null id and the same text are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, sketcher).filter("doc_id IS NOT NULL")
    id_status = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    id_status = materialize(id_status.filter("NOT kept OR n_rows > 1"), "verdicts")
    join_key = unique_column_name(docs, "listed_id")

    def join_ids(id_set: IdSet, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(id_set.ids.toDF(join_key), id_set.n_bytes),
            col("doc_id") == col(join_key),
            how,
        )

    unique_docs = join_ids(IdSet.of(id_status, "doc_id"), "left_anti")
    repeated_ids = IdSet.of(id_status.filter("kept"), "doc_id")
    return (
        unique_docs.union(
            join_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
        )
        if repeated_ids.count
        else unique_docs
    )


def _build_candidate_groups(
    deduped: DataFrame, texts: DataFrame, sketcher: SetSketch
) -> DataFrame:
    """Return the documents that share an LSH bucket, with their texts, once per candidate group (``anchor``)."""
    band_bytes = sketcher.band_registers * REGISTER_DTYPE.itemsize
    bands = deduped.select(
        "id", "registers", explode(lit(list(range(sketcher.n_bands)))).alias("band")
    )
    bands = bands.selectExpr(
        "id",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    members, candidate_ids = _assign_anchors(bands)
    members = members.join(candidate_ids.filter(deduped.drop("digest")), "id").join(
        candidate_ids.filter(texts), "id"
    )
    return materialize(
        members.dropDuplicates(["id", "anchor", "registers", "text"]), "neighbourhoods"
    )


def _assign_anchors(buckets: DataFrame) -> tuple[DataFrame, IdSet]:
    """Return ``(anchor, id)`` rows for the ids that share a ``bucket``, and the set of those ids.

    All ids in a bucket have an anchor in common.
    """
    bucket_bounds = (
        buckets.groupBy("bucket")
        .agg(F.min("id").alias("hub"), F.max("id").alias("last"))
        .filter("hub < last")
    )
    edges = materialize(
        lookup(buckets, bucket_bounds.drop("last"), "bucket")
        .select("id", "hub")
        .distinct(),
        "spokes",
    )
    anchors = edges.groupBy(col("id").alias("hub")).agg(F.min("hub").alias("anchor"))
    members = lookup(edges, anchors, "hub").select("anchor", "id").distinct()
    return members, IdSet.of(anchors.selectExpr("hub AS id"), "id")


def _link_duplicate_ids(sketches: DataFrame, deduped: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct texts to the ids that represent those texts after deduplication."""
    digests = sketches.select("id", "digest")
    by_id = digests.groupBy("id").agg(
        expr("min(xxhash64(digest)) < max(xxhash64(digest)) AS has_several")
    )
    multi_text_ids = IdSet.of(by_id.filter("has_several"), "id")
    if not multi_text_ids.count:
        return multi_text_ids.ids.selectExpr("id", "id AS other_id")
    return (
        multi_text_ids.filter(digests)
        .join(deduped.selectExpr("digest", "id AS other_id"), "digest")
        .drop("digest")
    )


def _compute_components(
    members: DataFrame, known_links: DataFrame, sketcher: SetSketch, block_bytes: int
) -> DataFrame:
    """Compute connected components over ``known_links`` and the verified links between group members."""

    def find_links(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.select(
            "anchor", "low", "high", "block", "label", "registers", "text"
        )
        return tile_rows.groupBy("anchor", "low", "high").applyInArrow(
            lambda tile: sketcher.link_tile(tile), "id bigint, other_id bigint"
        )

    members, has_oversized_groups = with_block_counts(
        members, ["anchor"], col("weight"), block_bytes
    )
    first_block, second_block = (
        assign_block("n_blocks", "id", lit(salt)) + salt * col("n_blocks")
        for salt in (0, 1)
    )
    blocks = when(col("n_blocks") > 1, array(first_block, second_block)).otherwise(
        array(first_block)
    )
    block_members = members.withColumn("block", explode(blocks))
    block_links = find_links(
        block_members.selectExpr("*", "block AS low", "block AS high", "id AS label")
    )
    components = connected_components(block_links.union(known_links))
    if not has_oversized_groups:
        return components

    oversized = members.filter("n_blocks > 1").join(components, "id", "left")
    oversized = oversized.selectExpr(
        "* EXCEPT (n_blocks, component_id)", "coalesce(component_id, id) AS label"
    )
    oversized = _regroup_by_prefix_filter(
        materialize(oversized, "crowded"), sketcher, block_bytes
    )
    return connected_components(
        find_links(_build_non_core_tiles(oversized, block_bytes)).union(components)
    )


def _regroup_by_prefix_filter(
    members: DataFrame, sketcher: SetSketch, block_bytes: int
) -> DataFrame:
    """Apply the prefix filter to regroup candidate groups that would need a quadratic number of tiles.

    Groups whose non-core members fit in one block are left unchanged: each core block then appears in only one
    tile, which is cheaper than running the filter.
    """
    fragmented_groups = IdSet.of(
        _layout(members, block_bytes).filter("n_rest > 1"), "anchor"
    )
    if not fragmented_groups.count:
        return members
    docs = materialize(
        fragmented_groups.filter(members).drop("anchor").distinct(), "scattered"
    )
    shingle_sets = docs.select(
        "id",
        "label",
        apply_text_kernel(sketcher.shingles, "array<bigint>", "text").alias("elements"),
    )
    anchors, candidate_ids = _assign_anchors(
        build_prefix_buckets(shingle_sets, sketcher.exact_threshold)
    )
    unchanged = members.join(
        broadcast_if_small(fragmented_groups.ids, fragmented_groups.n_bytes),
        "anchor",
        "left_anti",
    )
    return materialize(
        unchanged.unionByName(anchors.join(candidate_ids.filter(docs), "id")),
        "regrouped",
    )


def _layout(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the label of each group's largest component (``core``) and the core and non-core block counts."""
    component_weights = members.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights.groupBy("anchor").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(F.max("weight") / block_bytes).cast("int").alias("n_core"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes)
        .cast("int")
        .alias("n_rest"),
    )


def _build_non_core_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each non-core member with every member of its candidate group."""
    in_core = col("label") == col("core")
    block = when(in_core, col("n_rest") + assign_block("n_core", "id")).otherwise(
        assign_block("n_rest", "id")
    )
    block_members = lookup(
        members, _layout(members, block_bytes).filter("n_rest > 0"), "anchor"
    ).withColumn("block", block)
    return replicate_to_tiles(
        block_members, col("n_rest") + when(in_core, 0).otherwise(col("n_core"))
    )
