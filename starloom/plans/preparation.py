"""Jobs that clean raw ratings and quarantine rejected records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import SEED
from starloom.operators import cleaning, profiles
from starloom.operators.cleaning import DEFAULT_THRESHOLDS, Thresholds
from starloom.operators.matrix import RatingMatrix
from starloom.operators.splits import sample_exactly
from starloom.session import run_concurrently
from starloom.sources.rating_files import (
    read_clean_csv,
    read_raw_ratings,
    write_clean_csv,
)
from starloom.sources.scratch import RollingScratch, releases_scratch
from starloom.sources.tables import write_table

log = logging.getLogger(__name__)


def load_clean_ratings(
    spark: SparkSession,
    ratings_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    with_time: bool = True,
) -> DataFrame:
    """Read raw ratings from headerless CSV or Parquet and clean them."""
    return cleaning.clean_ratings(
        read_raw_ratings(spark, ratings_path), thresholds, with_time
    )


def load_matrix(
    spark: SparkSession, ratings_path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> RatingMatrix:
    """Read and clean raw ratings, then encode them as a rating matrix for training."""
    return build_clean_matrix(read_raw_ratings(spark, ratings_path), thresholds)


def build_clean_matrix(
    raw_ratings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> RatingMatrix:
    """Clean and encode raw ratings. Encoding already counts ratings per item, so it also applies the item threshold."""
    with RollingScratch(raw_ratings.sparkSession) as scratch:
        with scratch.step():
            pairs = cleaning.get_active_user_pairs(
                raw_ratings, thresholds.min_user, with_time=False
            )
        return RatingMatrix.build(pairs, thresholds.min_item)


@releases_scratch
def clean(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    fraction: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write the clean ratings, or a reproducibly sampled ``fraction`` of them, as CSV and return the written rows."""
    ratings = load_clean_ratings(spark, ratings_path, thresholds)
    write_clean_csv(
        ratings if fraction is None else sample_exactly(ratings, fraction, seed),
        output_dir,
    )
    return read_clean_csv(spark, output_dir)


def profile(
    spark: SparkSession, ratings_path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Log a preview of the clean ratings and return their distribution across users and items."""
    ratings = load_clean_ratings(spark, ratings_path, thresholds)
    report, preview_rows = run_concurrently(
        spark,
        lambda: profiles.describe_activity(ratings),
        profiles.preview_ratings(ratings).collect,
    )
    log.info(
        "first clean rows:\n%s", "\n".join(str(row.asDict()) for row in preview_rows)
    )
    return report


def quarantine_rejected_ratings(
    spark: SparkSession, ratings_path: str, quarantine_dir: str
) -> DataFrame:
    """Write the raw rows rejected by cleaning, each with its rejection reason."""
    return write_table(
        cleaning.rejected_ratings(read_raw_ratings(spark, ratings_path)), quarantine_dir
    )


def ingest_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to the typed ``accepted`` table and the rest to ``quarantine``; return the accepted rows."""
    accepted, quarantined = cleaning.split_accepted_and_quarantined(lines)
    accepted_table, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(accepted, f"{output_dir}/accepted"),
        lambda: write_table(quarantined, f"{output_dir}/quarantine"),
    )
    return accepted_table
