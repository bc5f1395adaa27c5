"""Queries that read tables as streams, process all available data, and return the result."""

from pyspark.sql import DataFrame, SparkSession

from starloom.models.factors import FactorModels
from starloom.queries import inputs
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import stream_table
from starloom.streaming import ingestion, monitoring, serving


def stream_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rating for each user-item pair in the streaming feed, deduplicating redelivered events."""
    feed = stream_table(spark, data_dir, "rating_feed")
    return ingestion.current_ratings(feed, new_scratch_path(spark, "stream")).catch_up()


def stream_qualified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who reach the activity threshold through the streaming feed and qualify for the next training run."""
    feed = stream_table(spark, data_dir, "rating_feed")
    return ingestion.detect_newly_active_users(
        inputs.pairs(spark, data_dir), feed, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_daily_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of incoming ratings per rating date, including late-arriving events."""
    feed = stream_table(spark, data_dir, "rating_feed")
    return monitoring.daily_histogram(
        feed, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each saved factor model's daily RMSE as actual ratings arrive."""
    models = FactorModels.from_tables(spark, data_dir)
    feed = stream_table(spark, data_dir, "rating_feed")
    return monitoring.track_daily_model_error(
        models, feed, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations that users rated within 14 days of being served."""
    served_lists, feed = (
        stream_table(spark, data_dir, name) for name in ("served_lists", "rating_feed")
    )
    return monitoring.track_list_hits(
        served_lists, feed, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_mf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve predictions for a stream of scoring requests using the saved factor models."""
    models = FactorModels.from_tables(spark, data_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    return serving.serve_predictions(
        models, requests, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_knn_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendations from the saved item-to-item model for a stream of requests, each with its own ``top_n``."""
    model = inputs.load_saved_neighbour_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "list_requests")
    return serving.serve_lists(
        model, requests, new_scratch_path(spark, "stream")
    ).catch_up()
