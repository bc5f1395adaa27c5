"""Joins and rankings that keep partitions balanced under key skew."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, pmod, row_number

from starloom.operators.blocks import MAX_TASKS, count_tasks, spread_by, task_capacity
from starloom.sources.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

# Per-entry overhead of a broadcast table, excluding the id's text.
_BYTES_PER_ID = 64
# A key is hot if it has more than 1/N of all rows, so there are at most N hot keys.
_MAX_HOT_KEYS = 20_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def build_label_grid(spark: SparkSession, **labels: Sequence) -> DataFrame:
    """Build the Cartesian product of the labels, so that a report has these rows even when there is no data."""
    rows = spark.range(1, numPartitions=1).drop("id")
    for name, values in labels.items():
        rows = rows.withColumn(name, explode(lit(list(values))))
    return rows


def lookup(
    rows: DataFrame, lookup_table: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table that was aggregated to one row per key.

    A direct join would reuse the aggregate's partitioning, preventing Spark from splitting a hot key.
    Once materialized, the aggregate is broadcast if it is small enough; otherwise both sides are
    plain shuffles, whose skewed partitions adaptive query execution can split.
    """
    return rows.join(materialize(lookup_table, "lookup"), key, how)


def skew_aware_lookup(
    rows: DataFrame, n_rows: int, lookup_table: DataFrame, key: str, count: str
) -> DataFrame:
    """Join about ``n_rows`` rows to a materialized table with one row per key and its frequency in column ``count``.

    Hot keys use a broadcast join. The rest use a shuffle hash join in tasks of bounded size, which avoids a sort.
    """
    is_hot = col(count) > max(1, n_rows // _MAX_HOT_KEYS)
    hot_keys = broadcast(lookup_table.filter(is_hot))
    cold_rows = spread_by(rows.join(hot_keys, key, "left_anti"), n_rows, key)
    return rows.join(hot_keys, key).unionByName(
        cold_rows.join(lookup_table.filter(~is_hot).hint("shuffle_hash"), key)
    )


def id_bytes_sql(key: str) -> str:
    """Return a SQL aggregate that estimates the broadcast size of an id column, in bytes."""
    return f"sum(octet_length(string({key})) + {_BYTES_PER_ID})"


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is small enough to broadcast."""
    return n_bytes <= 8 * task_capacity(spark)


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size allows it; otherwise leave the table to a shuffle join."""
    return broadcast(table) if can_broadcast(table.sparkSession, n_bytes) else table


@dataclass(frozen=True)
class IdSet:
    """A materialized column of distinct ids and its measured size, used to filter other tables."""

    ids: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "IdSet":
        """Eagerly materialize the ids and measure their size."""
        size_expr = id_bytes_sql(key)
        ids, metrics = materialize_with_metrics(
            table.select(key), "ids", count="count(*)", n_bytes=size_expr
        )
        return cls(ids, **metrics)

    def filter(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set.

        The set is broadcast if it fits in a task. Otherwise the join result is materialized, so that the shuffle runs
        once and no downstream step on the same key can prevent Spark from splitting a skewed partition.
        """
        if can_broadcast(rows.sparkSession, self.n_bytes):
            return rows.join(broadcast(self.ids), self.ids.columns, "left_semi").select(
                rows.columns
            )
        return materialize(
            rows.join(self.ids, self.ids.columns, "left_semi").select(rows.columns),
            "filtered",
        )


def matching(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys in ``rows``. With few keys, the table is scanned but not shuffled."""
    return IdSet.of(rows.select(key).distinct(), key).filter(table)


def join_in_tiles(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides, where the output is far larger than the input.

    Each side of a hot key is salted into buckets according to its size, and every pair of buckets (a tile) gets its
    own join key. Other keys incur no extra cost. Both sides are read twice.
    """
    spark = left.sparkSession
    sides = {"left": left, "right": right}
    n_buckets_expr = f"int(ceil(count(*) / {math.isqrt(task_capacity(spark))}))"
    left_counts, right_counts = (
        rows.groupBy(*key).agg(expr(f"{n_buckets_expr} AS n_{side}"))
        for side, rows in sides.items()
    )
    hot_keys = left_counts.join(right_counts, list(key)).filter(
        "n_left > 1 OR n_right > 1"
    )
    hot_keys, metrics = materialize_with_metrics(
        hot_keys, "hot_keys", n_tiles="sum(bigint(n_left) * n_right)"
    )
    if not metrics["n_tiles"]:
        return left.join(right, list(key))

    salted_key = [*key, "left_share", "right_share"]
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        min(metrics["n_tiles"], MAX_TASKS),
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        with_counts = (
            sides[side]
            .join(hot_keys, list(key), "left")
            .fillna({"n_left": 1, "n_right": 1})
        )
        salt = pmod(F.hash(*sides[side].columns), f"n_{side}").alias(f"{side}_share")
        other_salts = expr(
            f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_share"
        )
        return with_counts.select(*sides[side].columns, salt, other_salts).repartition(
            n_tasks, *salted_key
        )

    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), salted_key)
        .drop("left_share", "right_share")
    )


def top_n(
    rows: DataFrame, within: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank ``rk``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("rk", rank).filter(f"rk <= {n}")


def with_row_index(
    rows: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``position``, each row's 0-based index within its group. ``order`` must have no ties.

    A distributed sort range-partitions the groups. Rows are numbered within each partition, and the window runs
    only over the partition sizes. Passing an approximate ``n_rows`` bounds the size of every task.
    """
    ordered = _sort_into_partitions(rows, order, within, n_rows)
    partitions = ordered.groupBy(*within, "slice").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offsets = partitions.select(
        *within,
        "slice",
        (_exclusive_running_sum("size", within, ["slice"]) - col("first")).alias(
            "offset"
        ),
    )
    if n_rows is not None:
        ordered = spread_by(ordered, n_rows, *within, "slice")
        offsets = offsets.hint("shuffle_hash")
    with_offsets = ordered.join(offsets, [*within, "slice"])
    return with_offsets.select(*rows.columns, expr("serial + offset AS position"))


def with_running_total(
    rows: DataFrame, weight: str, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows (``total_before``) and over all its rows (``total``)."""
    ordered = _sort_into_partitions(rows, order, within)
    partitions = ordered.groupBy(*within, "slice").agg(F.sum(weight).alias("size"))
    offsets = partitions.withColumns(
        {
            "offset": _exclusive_running_sum("size", within, ["slice"]),
            "total": F.sum("size").over(Window.partitionBy(*within)),
        }
    )
    total_before = col("offset") + _exclusive_running_sum(
        weight, [*within, "slice"], ["serial"]
    )
    return ordered.join(offsets, [*within, "slice"]).select(
        *rows.columns, total_before.alias("total_before"), "total"
    )


def exact_quantiles(
    rows: DataFrame, value_col: str, within: Sequence[str], **fractions: float
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column for each named fraction.

    Uses a sorted histogram, whereas ``percentile`` holds all of a group's values in one task's memory.
    """
    histogram = rows.groupBy(*within, value_col).agg(F.count("*").alias("weight"))
    cumulative = with_running_total(histogram, "weight", [value_col], within)

    def quantile(fraction: float) -> Column:
        rank = f"(total - 1) * {fraction}D"
        lower, upper = (
            f"max(if(total_before <= {round_fn}({rank}), {value_col}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")

    return cumulative.groupBy(*within).agg(
        *(quantile(fraction).alias(name) for name, fraction in fractions.items())
    )


def _sort_into_partitions(
    rows: DataFrame, order: SortOrder, within: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    sort_keys = [*within, *order]
    if n_rows is None:
        ordered = rows.orderBy(sort_keys)
    else:
        ordered = rows.repartitionByRange(
            count_tasks(rows.sparkSession, n_rows), *sort_keys
        ).sortWithinPartitions(sort_keys)
    numbered = ordered.selectExpr(
        "*", "spark_partition_id() AS slice", "monotonically_increasing_id() AS serial"
    )
    return materialize(numbered, "sorted")


def _exclusive_running_sum(
    weight: str, within: Sequence[str], order: SortOrder
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - col(weight)
