"""Utilities for small files and directories on any Hadoop-compatible file system."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path by name, or ``None``. Only that path is transferred from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def remove_own(self, path: str) -> None:
        """Recursively delete ``path``. Use only for paths that the caller created in this run."""
        self._hadoop.delete(self._path(path), True)

    def holds_only_output(self, path: str) -> bool:
        """Return whether ``path`` is missing or is a directory containing only Spark output files."""
        all_entries, output_entries = (
            self._glob(f"{path}/{pattern}") for pattern in ("*", "{part-*,_*,.*.crc}")
        )
        return len(all_entries) == len(output_entries) and not self._hadoop.isFile(
            self._path(path)
        )

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another job has written {path}")

    def _glob(self, pattern: str) -> Sequence:
        return self._hadoop.globStatus(self._path(pattern)) or []


class TempFolder(FileSystem):
    """A uniquely named temporary directory, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir.rstrip('/')}/starloom-{uuid4().hex}"
        self._hadoop.mkdirs(self._path(self.path))
        self._hadoop.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self.remove_own(self.path)
        self._hadoop.cancelDeleteOnExit(self._path(self.path))
