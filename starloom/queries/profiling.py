"""Queries that profile ratings, users and items, and measure the effect of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import cleaning, data_quality, profiles
from starloom.plans import preparation
from starloom.queries import inputs
from starloom.sources.tables import read_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned ratings: totals, per-user and per-item count distributions, and the most active IDs."""
    return preparation.profile(spark, inputs.history_path(data_dir))


def clean_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 10 cleaned ratings, ordered by user and item."""
    return profiles.preview_ratings(inputs.clean(spark, data_dir, with_time=True))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned ratings per user and per item."""
    return profiles.activity_counts(inputs.clean(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per star value before and after cleaning."""
    parsed_ratings = read_table(spark, data_dir, "ratings_raw").withColumns(
        cleaning.typed_fields()
    )
    return data_quality.star_histogram(
        before=parsed_ratings, after=inputs.clean(spark, data_dir)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and items remaining after each cleaning stage."""
    return data_quality.cleaning_funnel(read_table(spark, data_dir, "ratings_raw"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data is retained under each of 16 combinations of activity thresholds."""
    return data_quality.threshold_sweep(
        inputs.pairs(spark, data_dir), (5, 20, 50, 100), (5, 50, 110, 200)
    )


def rating_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by validation status to detect corrupt files before loading."""
    return data_quality.delivery_report(read_table(spark, data_dir, "rating_lines"))


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated items and the number of unseen items for each user in the cleaned ratings."""
    return profiles.rated_item_sets(inputs.clean(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's activity, rating bias relative to other raters, and preference for popular items."""
    return profiles.user_profiles(inputs.pairs(spark, data_dir, "rating", "rated_at"))


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each item's popularity, rating distribution, and share of ratings from active users."""
    return profiles.item_profiles(inputs.pairs(spark, data_dir, "rating", "rated_at"))


def approx_yearly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts in the unfiltered history, per year and overall."""
    return profiles.estimate_yearly_distinct_counts(
        cleaning.valid_ratings(read_table(spark, data_dir, "ratings_raw"))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-user and per-item rating counts in the unfiltered history to show the long tail."""
    pairs = cleaning.merge_raw_ratings(read_table(spark, data_dir, "ratings_raw"))
    return profiles.estimate_activity_quantiles(pairs, (25, 50, 75, 90, 99))
