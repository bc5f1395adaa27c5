"""Streaming jobs that ingest new ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import MIN_USER_RATINGS
from starloom.operators.cleaning import (
    PAIR_KEYS,
    split_accepted_and_quarantined,
    count_ratings,
    valid_events,
    valid_ratings,
)
from starloom.operators.keyed_tables import KeyedTable
from starloom.plans.feed_merge import MergedRatings
from starloom.session import run_concurrently
from starloom.sources.rating_files import stream_lines
from starloom.sources.scratch import materialize_with_metrics
from starloom.sources.totals import AggregateTable
from starloom.streaming.sinks import BatchTable, StreamJob, for_each_batch


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Ingest headerless CSV files as they arrive, appending to the ``accepted`` and ``quarantine`` tables.

    The result is each item's running ``n_ratings, mean_rating, last_rated_at``.
    """
    totals = AggregateTable(
        spark,
        f"{folder}/totals",
        "item_id string, n_ratings bigint, rating_sum double, last_rated_at bigint",
        {"n_ratings": "sum", "rating_sum": "sum", "last_rated_at": "max"},
    )

    def process_batch(lines: DataFrame, batch: str) -> None:
        accepted, quarantined = split_accepted_and_quarantined(lines)
        changes = accepted.selectExpr(
            "item_id",
            "1 AS n_ratings",
            "rating AS rating_sum",
            "rated_at AS last_rated_at",
        )
        run_concurrently(
            spark,
            lambda: BatchTable(spark, f"{folder}/accepted").append(batch, accepted),
            lambda: BatchTable(spark, f"{folder}/quarantine").append(
                batch, quarantined
            ),
            lambda: totals.upsert(batch, changes),
        )

    return StreamJob(
        for_each_batch(
            stream_lines(spark, landing_dir, files_per_batch), folder, process_batch
        ),
        lambda: totals.read().selectExpr(
            "item_id",
            "n_ratings",
            "rating_sum / n_ratings mean_rating",
            "last_rated_at",
        ),
    )


def current_ratings(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the mean rating per user and item from an event stream, counting each event once."""
    table = MergedRatings(feed.sparkSession, f"{folder}/table")
    return StreamJob(
        for_each_batch(
            valid_events(feed),
            folder,
            lambda events, batch: table.upsert(batch, events, from_feed=True),
        ),
        lambda: table.read().drop("origin").withColumnRenamed("n_rows", "n_events"),
    )


def detect_newly_active_users(
    history: DataFrame, feed: DataFrame, folder: str, min_items: int = MIN_USER_RATINGS
) -> StreamJob:
    """Find users who reach ``min_items`` distinct rated items during the stream, and the date they do.

    ``history`` must contain distinct user-item pairs and be identical in every run on a folder. For users below the
    threshold, only the earliest date of each new pair is stored, so redelivered and out-of-order events do not
    affect the result. A batch reads only the history buckets for its users, and shuffles fewer than ``min_items``
    historical pairs per user.
    """
    activity = count_ratings(history, "user_id").withColumnRenamed(
        "n_ratings", "n_before"
    )
    activity, metrics = materialize_with_metrics(
        activity, "activity", n_users="count(*)", n_pairs="sum(n_before)"
    )
    inactive = activity.filter(f"n_before < {min_items}")
    prior_counts = KeyedTable.of(activity, "user_id", 2 * metrics["n_users"])
    prior_pairs = KeyedTable.of(
        history.select(PAIR_KEYS).join(inactive, "user_id", "left_semi"),
        "user_id",
        2 * metrics["n_pairs"],
    )
    first_seen = AggregateTable(
        feed.sparkSession,
        f"{folder}/table",
        "user_id string, item_id string, n_before bigint, received_on date",
        {"n_before": "max", "received_on": "min"},
    )

    def process_batch(events: DataFrame, batch: str) -> None:
        pairs = events.selectExpr(
            *PAIR_KEYS, "to_date(received_at) AS received_on"
        ).distinct()
        pairs = pairs.join(prior_counts.matching(events), "user_id", "left").fillna(
            {"n_before": 0}
        )
        first_seen.upsert(
            batch,
            pairs.filter(f"n_before < {min_items}").join(
                prior_pairs.matching(events), PAIR_KEYS, "left_anti"
            ),
        )

    def get_qualified_users() -> DataFrame:
        daily = first_seen.read().groupBy("user_id", "n_before", "received_on").count()
        daily = daily.selectExpr(
            "*",
            "n_before + sum(count) OVER (PARTITION BY user_id ORDER BY received_on) AS reached",
        )
        by_user = daily.filter(f"reached >= {min_items}").groupBy("user_id", "n_before")
        return by_user.agg(
            F.max("reached").alias("n_after"),
            F.min("received_on").alias("qualified_on"),
        )

    return StreamJob(
        for_each_batch(valid_ratings(feed), folder, process_batch), get_qualified_users
    )
