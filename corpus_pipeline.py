"""Prepare training tokens from raw documents: filter toxicity, deduplicate, redact secrets, mix sources and tokenize.

Each stage takes the Spark session, the output of the previous stage and the data directory. All stages except the
last preserve their input columns. Every stage handles nulls in any column, duplicate rows and empty tables, processes
text of any length without truncation, and tolerates extra columns with arbitrary names.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from starloom.llm import standard
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.secret_scan import redact_secrets
from starloom.llm.tables import read_corpus_table
from starloom.session import build_session
from starloom.sources.scratch import materialize_result, separate_scratch
from starloom.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop toxic rows. Null text is treated as empty."""
    return standard.train_toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Rows with no words or no id are always kept.

    Uses the operator's default shingle size of five words; the ``near_duplicate_documents`` report uses four.
    """
    return drop_near_duplicates(docs)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped, and null text stays null."""
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the default source weights. Null counts as a source."""
    return standard.mixture(docs).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and the decoded text for each row. Null text produces no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        standard.load_tokenizer().round_trip("text").alias("coded"),
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.*",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", scrub_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch_dir = None
    for name, stage in STAGES:
        with separate_scratch(spark) as scratch_dir:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        if previous_scratch_dir:
            previous_scratch_dir.remove()
        previous_scratch_dir = scratch_dir
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write the tokens to")
    args = parser.parse_args()
    write_table(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
