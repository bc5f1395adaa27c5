"""Versioned folders of Parquet tables with atomic commits, for models, training state and running totals.

Tables are first written to new paths under ``data/``, then committed by creating a manifest under
``versions/``. Readers use the latest manifest, so they never see a partial write, and earlier
versions stay readable. A folder supports only one writer at a time.
"""

import dataclasses
import json
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently, eager_shuffle_cleanup
from starloom.sources.files import FileSystem
from starloom.sources.tables import PACKED_ROW_OPTIONS


@dataclass(frozen=True)
class Part:
    """A set of Parquet files, identified by its path relative to the versioned folder."""

    path: str
    schema: str


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    folder: str
    number: int = 0
    label: str = ""
    facts: dict = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Version":
        """Return the latest committed version of the folder."""
        fs = FileSystem(spark, folder)
        manifest = fs.last_match(f"{folder}/versions/*.json")
        return (
            cls(spark, folder, **json.loads(fs.read_text(manifest)))
            if manifest
            else cls(spark, folder)
        )

    def table(self, name: str, start: int = 0, stop: int | None = None) -> DataFrame:
        """Read a table, or a range of the parts that were appended to it."""
        paths = (f"{self.folder}/{part}" for part in self.parts[name][start:stop])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def emptied(self) -> "Version":
        """Return an empty snapshot with the same version number, as the base for a full overwrite."""
        return Version(self.spark, self.folder, self.number)

    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> Part:
        """Write a part that stays invisible to readers until it is published."""
        part = Part(f"data/{name}-{uuid4().hex}", df.schema.toDDL())
        with eager_shuffle_cleanup(df.sparkSession):
            df.write.options(**PACKED_ROW_OPTIONS).partitionBy(*partition_by).parquet(
                f"{self.folder}/{part.path}"
            )
        return part

    def stage_by(
        self, name: str, df: DataFrame, partition_column: str
    ) -> dict[str, Part]:
        """Stage one part per value of ``partition_column`` in a single job. See :meth:`stage`."""
        path = f"data/{name}-{uuid4().hex}"
        schema = df.drop(partition_column).schema.toDDL()
        df.write.partitionBy(partition_column).parquet(f"{self.folder}/{path}")
        partition_dirs = FileSystem(self.spark, self.folder).matches(
            f"{self.folder}/{path}/{partition_column}=*"
        )
        partition_values = (
            partition_dir.rpartition("=")[2] for partition_dir in partition_dirs
        )
        return {
            value: Part(f"{path}/{partition_column}={value}", schema)
            for value in partition_values
        }

    def publish(
        self,
        label: str,
        replace: Mapping[str, DataFrame | Part] | None = None,
        append: Mapping[str, DataFrame | Part] | None = None,
        facts: Mapping | None = None,
    ) -> "Version":
        """Commit the next version. Unspecified tables and metadata (``facts``) carry over unchanged."""
        updates = {**(replace or {}), **(append or {})}
        writes = {
            name: partial(self.stage, name, table)
            for name, table in updates.items()
            if isinstance(table, DataFrame)
        }
        updates |= zip(writes, run_concurrently(self.spark, *writes.values()))

        existing = {name: self.parts.get(name, []) for name in append or {}}
        manifest = {
            "number": self.number + 1,
            "label": label,
            "facts": {**self.facts, **(facts or {})},
            "schemas": {
                **self.schemas,
                **{name: part.schema for name, part in updates.items()},
            },
            "parts": {
                **self.parts,
                **{
                    name: [*existing.get(name, []), part.path]
                    for name, part in updates.items()
                },
            },
        }
        fs = FileSystem(self.spark, self.folder)
        if self.number and not fs.exists(self.manifest_path):
            raise FileExistsError(
                f"another job has moved {self.folder} past version {self.number}"
            )
        published = Version(self.spark, self.folder, **manifest)
        fs.create_text(published.manifest_path, json.dumps(manifest, indent=2))
        return published

    @property
    def manifest_path(self) -> str:
        """The path of this version's manifest."""
        return f"{self.folder}/versions/{self.number:010d}.json"


class VersionPublisher:
    """A writer for frequently updated folders that caches the latest version and expires old ones.

    Readers must finish before ``n_retained`` newer versions are published. A version is then deleted, along with
    any parts that no later version references. Only files written by this instance are deleted, never those from
    an earlier run.
    """

    def __init__(self, spark: SparkSession, folder: str, n_retained: int):
        self.version = Version.latest(spark, folder)
        self._n_retained = max(n_retained, 1)
        self._own_versions: deque[Version] = deque()
        self._own_parts: set[str] = set()

    def append(
        self,
        label: str,
        parts: Mapping[str, Part],
        facts: Mapping | None = None,
        n_superseded: int = 0,
    ) -> None:
        """Append newly staged parts to their tables and commit, replacing the last ``n_superseded`` parts of each."""
        base = self.version
        retained = {
            name: base.parts[name][:-n_superseded] for name in parts if n_superseded
        }
        self.version = dataclasses.replace(base, parts=base.parts | retained).publish(
            label, append=parts, facts=facts
        )
        self._own_versions.append(self.version)
        self._own_parts.update(part.path for part in parts.values())
        if len(self._own_versions) > self._n_retained:
            self._retire(self._own_versions.popleft())

    def _retire(self, expired: Version) -> None:
        fs = FileSystem(expired.spark, expired.folder)
        fs.remove_own(expired.manifest_path)
        referenced = {
            path
            for version in self._own_versions
            for paths in version.parts.values()
            for path in paths
        }
        for path in self._own_parts - referenced:
            fs.remove_own(f"{expired.folder}/{path}")
        self._own_parts &= referenced
