"""Partition numeric workloads into blocks that each fit in one task."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData, SparkSession

from starloom.session import run_concurrently

CAPACITY_SETTING = "spark.starloom.taskCapacity"
DEFAULT_CAPACITY = 16_000_000
_MIN_PARALLEL_BLOCKS = 4
MAX_TASKS = 50_000
# Rows per task for grouping or sorting: fewer would not justify the task overhead, more would need several hundred MB.
_MIN_ROWS_PER_TASK = 50_000
_MOST_ROWS = 500_000


def task_capacity(spark: SparkSession) -> int:
    """Return the maximum number of values per NumPy task. All block sizes are derived from this."""
    return int(spark.conf.get(CAPACITY_SETTING, str(DEFAULT_CAPACITY)))


def count_blocks(
    spark: SparkSession, total_size: float, most: float, least: float
) -> int:
    """Return a block count that caps block size at ``most``, splitting down to about ``least`` to use idle cores."""
    max_useful_blocks = max(_MIN_PARALLEL_BLOCKS, math.ceil(total_size / least))
    return max(
        math.ceil(total_size / most),
        min(spark.sparkContext.defaultParallelism, max_useful_blocks),
    )


def count_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to group or sort ``n_rows`` rows while keeping partitions small."""
    return min(count_blocks(spark, n_rows, _MOST_ROWS, _MIN_ROWS_PER_TASK), MAX_TASKS)


def run_concurrently_if_small(
    spark: SparkSession, n_ratings: int, *jobs: Callable[[], object]
) -> list:
    """Run independent jobs, concurrently if ``n_ratings`` fits in one task, and return their results in order.

    A large job saturates the cores on its own, so large jobs run sequentially to avoid accumulating shuffle files.
    """
    return (
        run_concurrently(spark, *jobs)
        if n_ratings <= task_capacity(spark)
        else [job() for job in jobs]
    )


def spread_by(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``key`` into bounded partitions, ignoring the session's partition count."""
    return rows.repartition(count_tasks(rows.sparkSession, n_rows), *key)


def by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group by the integer column ``block``, assigning blocks to partitions round-robin to avoid hash collisions.

    With more than ``MAX_TASKS`` blocks, a task processes several sequentially. The two sides of a cogroup must not
    share the same column reference, or Spark prunes it from the second side.
    """
    return rows.repartitionById(min(n_blocks, MAX_TASKS), "block").groupBy("block")
