"""Split oversized groups into blocks and compare their members in tiles: pairs of blocks that fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.operators.relational import broadcast_if_small
from starloom.sources.scratch import materialize_with_metrics

_BYTES_PER_GROUP = 96


def with_block_counts(
    members: DataFrame, group_cols: Sequence[str], weight: Column, block_weight: int
) -> tuple[DataFrame, bool]:
    """Add ``n_blocks``, the number of blocks each group needs for a total weight of about ``block_weight`` per block.

    Also return whether any group needs more than one block.
    """
    n_blocks = least(ceil(F.sum(weight) / block_weight), count("*")).cast("int")
    oversized = (
        members.groupBy(*group_cols)
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    oversized, metrics = materialize_with_metrics(oversized, "crowded", n="count(*)")
    with_counts = members.join(
        broadcast_if_small(oversized, metrics["n"] * _BYTES_PER_GROUP),
        list(group_cols),
        "left",
    )
    return with_counts.fillna({"n_blocks": 1}), metrics["n"] > 0


def assign_block(n_blocks: Column | str, *keys: Column | str) -> Column:
    """Hash the keys to a block number, distributing distinct keys evenly."""
    return pmod(xxhash64(*keys), n_blocks).cast("int")


def replicate_to_tiles(members: DataFrame, n_partner_blocks: Column) -> DataFrame:
    """Replicate each row to the ``(low, high)`` tiles pairing its ``block`` with the first ``n_partner_blocks`` blocks."""
    paired = members.withColumn(
        "partner", explode(sequence(lit(0), n_partner_blocks - 1))
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return paired.withColumns(tile_keys).drop("partner")


def replicate_to_tiles_skipping_core(
    members: DataFrame, group_cols: Sequence[str], key_col: str, block_size: int
) -> DataFrame:
    """Replicate rows to tiles that cover every pair within a group, except pairs with both members in its core.

    Blocks hold about ``block_size`` members. The core is the group's largest ``clique``, provided it exceeds
    ``block_size``. Members that belong to no clique have a null ``clique``.
    """
    clique_sizes = members.groupBy(*group_cols, "clique").count()
    group_sizes = clique_sizes.groupBy(*group_cols).agg(
        expr(
            f"max(struct(count, clique)) FILTER (WHERE clique IS NOT NULL AND count > {block_size}) AS core"
        ),
        F.sum("count").alias("n_members"),
    )
    layout = group_sizes.filter(col("n_members") > block_size).selectExpr(
        *group_cols,
        "core.clique AS core",
        f"int(ceil(coalesce(core.count, 0) / {block_size})) AS n_core",
        f"int(ceil((n_members - coalesce(core.count, 0)) / {block_size})) AS n_rest",
    )
    layout, metrics = materialize_with_metrics(layout, "crowded", n="count(*)")
    with_layout = members.join(
        broadcast_if_small(layout, metrics["n"] * _BYTES_PER_GROUP),
        list(group_cols),
        "left",
    )
    with_layout = with_layout.fillna({"n_core": 0, "n_rest": 1}).filter("n_rest > 0")

    in_core = col("clique") == col("core")
    block = when(in_core, col("n_rest") + assign_block("n_core", key_col)).otherwise(
        assign_block("n_rest", key_col)
    )
    tiles = replicate_to_tiles(
        with_layout.withColumn("block", block),
        col("n_rest") + when(in_core, 0).otherwise(col("n_core")),
    )
    return tiles.drop("core", "n_core", "n_rest")
