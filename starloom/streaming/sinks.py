"""Streaming sinks with exactly-once output across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.sources.files import FileSystem
from starloom.sources.scratch import materialize, passing_scratch
from starloom.sources.tables import write_table


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def for_each_batch(
    df: DataFrame, folder: str, handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_name)`` for each micro-batch. The last batch may be replayed after a restart.

    The handler receives a materialized copy of the batch, which it can read repeatedly without touching streaming
    state. Its joins also benefit from adaptive query execution, which Spark disables in stateful streams.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(spark):
            handler(materialize(batch_df, "batch", spark), f"batch-{batch_id}")

    return df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(process_batch)


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one subfolder per batch, which makes batch writes idempotent."""

    spark: SparkSession
    folder: str
    schema: str | None = None

    def append(self, batch: str, df: DataFrame) -> None:
        """Write the rows of the named batch."""
        write_table(df, f"{self.folder}/{batch}")

    def read(self) -> DataFrame:
        """Read all batches. If none has been written yet and ``schema`` is set, return an empty DataFrame."""
        if self.schema and not FileSystem(self.spark, self.folder).exists(self.folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.load(
            self.folder, "parquet", self.schema, recursiveFileLookup=True
        )
