"""Hash-bucketed tables optimised for the point lookups made by each micro-batch of a serving stream.

Rows are partitioned by a hash of their key and sorted by key within each partition. A lookup filters on the
buckets of its ids, so Spark prunes all other partitions. Small id sets are also pushed down as a predicate, so
Parquet statistics can skip most of each file.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from starloom.operators.blocks import task_capacity
from starloom.operators.relational import IdSet, matching
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.versions import Version

BUCKET_COLUMN = "bucket"
MIN_BUCKETS = 8
MAX_BUCKETS = 16_384
# Lookups of up to this many ids use an IN filter. Larger ones use a join.
MAX_IN_LIST_IDS = 256


@dataclass(frozen=True)
class KeyedTable:
    """A materialised table bucketed by ``key``. ``stored`` includes the partition column ``bucket``."""

    stored: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def of(cls, table: DataFrame, key: str, n_values: float) -> "KeyedTable":
        """Bucket a table of approximately ``n_values`` values and write it to scratch space."""
        n_buckets = count_buckets(table.sparkSession, n_values)
        return cls(
            materialize(
                _rebalance_by_bucket(table, key, n_buckets),
                "keyed",
                partition_by=[BUCKET_COLUMN],
            ),
            key,
            n_buckets,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The full table without the bucket column."""
        return self.stored.drop(BUCKET_COLUMN)

    def matching(self, wanted: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``wanted``, reading only the buckets that can contain them."""
        key_col = col(self.key)
        id_set = IdSet.of(
            wanted.select(
                key_col.cast(self.stored.schema[self.key].dataType)
            ).distinct(),
            self.key,
        )
        use_in_list = id_set.count <= MAX_IN_LIST_IDS
        agg_exprs = collect_set(_bucket_id(self.key, self.n_buckets)), collect_list(
            when(lit(use_in_list), key_col)
        )
        buckets, in_list_ids = id_set.ids.agg(*agg_exprs).first()
        pruned = self.stored.filter(
            expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, [-1, *buckets]))})")
        ).drop(BUCKET_COLUMN)
        return (
            pruned.filter(key_col.isin(in_list_ids))
            if use_in_list
            else id_set.filter(pruned)
        )


def count_buckets(spark: SparkSession, n_values: float) -> int:
    """Return a bucket count that targets a quarter of task capacity (tens of megabytes) per bucket."""
    return min(
        max(MIN_BUCKETS, math.ceil(4 * n_values / task_capacity(spark))), MAX_BUCKETS
    )


def fetch(
    table: DataFrame, wanted: DataFrame, key: str, layouts: Mapping[str, KeyedTable]
) -> DataFrame:
    """Return the rows whose key is in ``wanted``. Prune buckets if the table is in ``layouts``; otherwise scan it."""
    for keyed_table in layouts.values():
        if keyed_table.rows is table and keyed_table.key == key:
            return keyed_table.matching(wanted)
    return matching(table, wanted, key)


def save_keyed(
    path: str,
    label: str,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    n_values: Mapping[str, float],
    metadata: Mapping,
) -> None:
    """Atomically replace the tables at ``path``, bucketing each by its key with a count derived from ``n_values``."""
    spark = next(iter(tables.values())).sparkSession
    base = Version.latest(spark, path).emptied()
    n_buckets = {name: count_buckets(spark, n_values[name]) for name in tables}
    bucketed = {
        name: _rebalance_by_bucket(table, keys[name], n_buckets[name])
        for name, table in tables.items()
    }
    parts = run_concurrently(
        spark,
        *(
            partial(base.stage, name, table, [BUCKET_COLUMN])
            for name, table in bucketed.items()
        ),
    )
    base.publish(
        label,
        replace=dict(zip(tables, parts)),
        facts={**metadata, "n_buckets": n_buckets},
    )


def load_keyed(version: Version, keys: Mapping[str, str]) -> dict[str, KeyedTable]:
    """Load the named tables of a version. A table saved without buckets is treated as a single bucket."""
    n_buckets = version.facts.get("n_buckets")
    if n_buckets is None:
        return {
            name: KeyedTable(
                version.table(name).withColumn(BUCKET_COLUMN, lit(0)), key, 1
            )
            for name, key in keys.items()
        }
    return {
        name: KeyedTable(version.table(name), key, n_buckets[name])
        for name, key in keys.items()
    }


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _rebalance_by_bucket(table: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Bucket and sort rows by key. The rebalance hint lets Spark split a skewed bucket into several files."""
    return (
        table.withColumn(BUCKET_COLUMN, _bucket_id(key, n_buckets))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN, key)
    )
