"""Corpus table schemas and reader. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema, which may have wider numeric types and more columns than ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))
