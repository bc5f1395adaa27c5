"""Schemas and I/O for the standard tables, each stored as a ``<data_dir>/<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starloom.session import eager_shuffle_cleanup
from starloom.sources.files import FileSystem

SCHEMAS = {
    "ratings_raw": "user_id string, item_id string, rating string, rated_at string",
    "rating_feed": (
        "event_id bigint, user_id string, item_id string, rating string, rated_at string, received_at timestamp_ntz"
    ),
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "factor_models": "model_name string, kind string, n_factors int, global_mean double",
    "user_factors": "user_id string, model_name string, bias double, features array<float>",
    "item_factors": "item_id string, model_name string, bias double, features array<float>",
    "score_requests": (
        "request_id bigint, user_id string, item_id string, model_name string, requested_at timestamp_ntz"
    ),
    "list_requests": "request_id bigint, user_id string, top_n int, requested_at timestamp_ntz",
    "served_lists": (
        "list_id bigint, recommender string, user_id string, item_ids array<string>, served_at timestamp_ntz"
    ),
}

# By default, Parquet waits at least 100 rows between page size checks. Packed rows can be large, so check sooner.
PACKED_ROW_OPTIONS = {"parquet.page.size.row.check.min": 1}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with ``maxFileAge`` raised so that files with old timestamps are not skipped."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a standard table as a stream of its existing and newly arriving files."""
    # The streaming file source rejects a single-file path but accepts a glob pattern that matches it.
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, "{" + name + "}"))
    )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` contains anything but Spark output."""
    if not FileSystem(df.sparkSession, path).holds_only_output(path):
        raise FileExistsError(f"{path} holds something other than earlier output")
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the written table."""
    with eager_shuffle_cleanup(df.sparkSession):
        overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
