"""CSV I/O for ratings: headerless input files, and cleaned output with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, regexp_replace, when
from pyspark.sql.types import StructType

from starloom.functions.parsing import split_csv_fields, is_csv_record
from starloom.sources.tables import SCHEMAS, file_stream_reader, overwrite_writer

RAW_SCHEMA = SCHEMAS["ratings_raw"]
CLEAN_SCHEMA = "user_id string, item_id string, rating double, rated_at bigint"

# Use standard CSV quoting and disable whitespace trimming to preserve IDs exactly.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CLEAN_CSV_OPTIONS = {**_CSV_OPTIONS, "header": True, "lineSep": "\n"}
# _metadata.file_path is URL-encoded except for plus signs, so escape those before decoding.
_LINE_COLUMNS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
    "value AS raw_line",
)
_LINE_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read input files as ``file_name`` (the full path) and ``raw_line``. Large files are split across tasks."""
    return spark.read.text(path, **_LINE_READ_OPTIONS).selectExpr(*_LINE_COLUMNS)


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in ``input_dir``, with the same schema as :func:`read_lines`."""
    return (
        file_stream_reader(spark, files_per_batch)
        .text(input_dir, **_LINE_READ_OPTIONS)
        .selectExpr(*_LINE_COLUMNS)
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` as one headerless CSV record with ``RAW_SCHEMA``.

    Adds the four fields and a ``damage`` column: ``blank``, ``malformed`` or null. Invalid lines get null
    fields and do not affect other lines. Extra fields and one trailing carriage return are ignored.
    """
    field_names = StructType.fromDDL(RAW_SCHEMA).fieldNames()
    record = col("record")
    parse_error = when(record.isNull() | (record == ""), "blank").when(
        ~is_csv_record(record), "malformed"
    )
    return (
        lines.withColumn("record", regexp_replace("raw_line", r"\r\z", ""))
        .withColumn("damage", parse_error)
        .withColumn(
            "fields", when(isnull("damage"), split_csv_fields(record, len(field_names)))
        )
        .withColumns(
            {name: get("fields", index) for index, name in enumerate(field_names)}
        )
        .drop("record", "fields")
    )


def read_raw_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ratings as Parquet if the path ends in ``.parquet``, otherwise as headerless CSV.

    Intended for trusted historical data: Spark's reader treats an unescaped quote as part of the field. External
    files go through :func:`parse_csv_lines`, which flags such lines as malformed.
    """
    reader = spark.read.schema(RAW_SCHEMA)
    return (
        reader.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else reader.csv(path, **_CSV_OPTIONS)
    )


def write_clean_csv(ratings: DataFrame, path: str) -> None:
    """Write typed ratings as CSV with a header, overwriting any previous output."""
    output_df = ratings.select(StructType.fromDDL(CLEAN_SCHEMA).fieldNames())
    overwrite_writer(output_df, path).options(**_CLEAN_CSV_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings written by :func:`write_clean_csv`."""
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .options(**_CLEAN_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
