"""A persisted table of per-key aggregates with exactly-once batch upserts."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators.blocks import spread_by, task_capacity
from starloom.sources.files import FileSystem
from starloom.sources.scratch import materialize, passing_scratch
from starloom.sources.versions import VersionPublisher, Version


@dataclass(frozen=True)
class AggregateTable:
    """A merge-on-read table whose values are aggregated by ``sum``, ``min`` or ``max``.

    ``combine`` maps each value column of ``schema`` to its aggregate function; the other columns form the key and
    must not be null. Each batch writes a delta with only the keys it changes, so its cost does not grow with the
    table. Reads merge the deltas into the affected keys.

    A part is compacted with later parts only once there are at least ``max_parts`` of them and their total size
    reaches its own. Each row is therefore rewritten a logarithmic number of times, and small batches do not trigger
    a rewrite of a large table. Superseded parts are deleted after ``retained_versions`` versions.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Mapping[str, str]
    max_parts: int = 16
    retained_versions: int = 100

    def has(self, batch: str) -> bool:
        """Return whether a batch has been committed.

        Batch names that differ only in a numeric suffix form a series and must arrive in order.
        """
        series_key, batch_number = _get_batch_position(batch)
        return self._publisher.version.facts.get(series_key, -1) >= batch_number

    def upsert(self, batch: str, changes: DataFrame, n_rows: int | None = None) -> None:
        """Update existing keys and insert new ones, unless the batch is already committed.

        Pass an estimated ``n_rows`` for a large batch with few duplicate keys to skip map-side aggregation.
        """
        if not self.has(batch):
            part = self._publisher.version.stage(
                "totals", self._combined(changes, self.schema, n_rows)
            )
            self._publisher.append(
                batch, {"totals": part}, dict([_get_batch_position(batch)])
            )
            self._compact("totals", self._merged)

    def upsert_each(self, changes: DataFrame, id_column: str) -> Iterator[str]:
        """Upsert the rows for each value of the ``batch`` column, yielding each batch name once it is committed.

        Row ids must be unique, and an id must always arrive in the same batch. The ids are committed in the same
        version as the totals, so each row is counted once even if a batch is replayed, with or without additional
        rows. All batches are staged together, but each is committed separately.
        """
        version = self._publisher.version
        dedup_keys = ["applied_in", id_column]
        changes = changes.withColumn("applied_in", col("batch"))
        if "applied" in version.parts:
            min_batch = changes.agg(F.min("batch")).first()[0]
            changes = changes.join(
                version.table("applied").filter(col("applied_in") >= min_batch),
                dedup_keys,
                "left_anti",
            )
        with passing_scratch(self.spark):
            pending = materialize(changes, "pending")
            totals_parts = version.stage_by(
                "totals",
                self._combined(pending, f"batch string, {self.schema}"),
                "batch",
            )
            applied_parts = version.stage_by(
                "applied", pending.select("batch", *dedup_keys), "batch"
            )
        for batch, part in totals_parts.items():
            self._publisher.append(
                batch, {"totals": part, "applied": applied_parts[batch]}
            )
            yield batch
        self._compact("totals", self._merged)
        self._compact("applied", lambda ids: ids.sortWithinPartitions(dedup_keys))

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        version = Version.latest(self.spark, self.folder)
        if len(version.parts.get("totals", [])) <= 1:
            return self._stored(version)
        base = version.table("totals", stop=1)
        changes = version.table("totals", start=1)
        n_changes = changes.count()
        flagged = self._marked(base, changes, n_changes)
        unchanged, candidates = (
            flagged.filter(cond).select(base.columns)
            for cond in ("NOT is_suspect", "is_suspect")
        )
        n_rows = n_changes + candidates.count()
        return unchanged.unionByName(
            self._combined(candidates.unionByName(changes), self.schema, n_rows)
        )

    def _marked(self, df: DataFrame, changes: DataFrame, n_changes: int) -> DataFrame:
        """Flag changed keys as ``is_suspect`` using a Bloom filter sized to fit one task (allows false positives)."""
        n_words = max(1, min(n_changes, task_capacity(self.spark) // 8))
        key_hash = xxhash64(*changes.drop(*self.combine).columns)
        one = lit(1).cast("bigint")
        offsets = (shiftrightunsigned(key_hash, n).cast("int") for n in (52, 58))
        first_bit, second_bit = (
            call_function("shiftleft", one, offset % 64) for offset in offsets
        )
        word_index = pmod(key_hash, lit(n_words)).alias("filter_word")
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = changes.groupBy(word_index).agg(
            bit_or(mask).alias("filter_bits")
        )
        probed = df.select("*", word_index).join(
            broadcast(bloom_filter), "filter_word", "left"
        )
        return probed.withColumn(
            "is_suspect", col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
        )

    @cached_property
    def _publisher(self) -> VersionPublisher:
        return VersionPublisher(self.spark, self.folder, self.retained_versions)

    def _stored(self, version: Version) -> DataFrame:
        return (
            version.table("totals")
            if version.number
            else self.spark.createDataFrame([], self.schema)
        )

    def _compact(self, name: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        version = self._publisher.version
        fs = FileSystem(self.spark, self.folder)
        if len(version.parts.get(name, [])) <= self.max_parts:
            return
        sizes = [fs.size(f"{self.folder}/{part}") for part in version.parts[name]]
        eligible_indices = [
            i
            for i in range(len(sizes) - self.max_parts)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if eligible_indices:
            merged = version.stage(
                name, merge(version.table(name, start=eligible_indices[0]))
            )
            self._publisher.append(
                "compacted",
                {name: merged},
                n_superseded=len(sizes) - eligible_indices[0],
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Aggregate and sort by key, so that a filter on the first key column can skip most of a large part."""
        return self._combined(df, self.schema).sortWithinPartitions(
            df.drop(*self.combine).columns
        )

    def _combined(
        self, df: DataFrame, schema: str, n_rows: int | None = None
    ) -> DataFrame:
        df = df.to(StructType.fromDDL(schema))
        keys = [name for name in df.columns if name not in self.combine]
        if n_rows is not None:
            df = spread_by(df, n_rows, *keys)
        return df.groupBy(keys).agg(
            *(
                expr(f"{agg_fn}({name}) AS {name}")
                for name, agg_fn in self.combine.items()
            )
        )


def _get_batch_position(batch: str) -> tuple[str, int]:
    """Return the metadata key that tracks the batch's series, and the batch's sequence number."""
    prefix, number = re.fullmatch(r"(.*?)(\d*)", batch).groups()
    return f"last of {prefix}", int(number or 0)
