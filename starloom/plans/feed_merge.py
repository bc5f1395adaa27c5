"""Incrementally upsert a ratings feed into a stored table in daily batches."""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from starloom.operators.cleaning import PAIR_KEYS, valid_events, valid_ratings
from starloom.sources.totals import AggregateTable

log = logging.getLogger(__name__)


class MergedRatings:
    """A table with one rating per user and item. Stores sums and counts to avoid averaging averages."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._totals = AggregateTable(
            spark,
            table_dir,
            "user_id string, item_id string, rating_sum double, rated_at bigint, n_rows bigint, n_events bigint",
            {
                "rating_sum": "sum",
                "rated_at": "max",
                "n_rows": "sum",
                "n_events": "sum",
            },
        )

    def upsert(
        self,
        batch_id: str,
        ratings: DataFrame,
        from_feed: bool,
        n_rows: int | None = None,
    ) -> None:
        """Upsert a batch of about ``n_rows`` valid ratings, unless ``batch_id`` has already been merged."""
        self._totals.upsert(batch_id, _to_change_rows(ratings, from_feed), n_rows)

    def upsert_by_day(self, events: DataFrame) -> Iterator[str]:
        """Upsert new, distinct, valid events in one batch per arrival date, yielding each date once it is merged."""
        batches = events.withColumn("batch", expr("string(to_date(received_at))"))
        return self._totals.upsert_each(
            _to_change_rows(batches, from_feed=True), "event_id"
        )

    def read(self) -> DataFrame:
        """Return ``user_id, item_id, rating, rated_at, n_rows`` and ``origin`` (history, feed or both)."""
        origin = "CASE n_events WHEN 0 THEN 'history' WHEN n_rows THEN 'feed' ELSE 'both' END AS origin"
        return self._totals.read().selectExpr(
            *PAIR_KEYS, "rating_sum / n_rows AS rating", "rated_at", "n_rows", origin
        )


def merge_feed(
    history: DataFrame, feed: DataFrame, table_dir: str, through: date | None = None
) -> DataFrame:
    """Load the raw history, upsert each UTC day of the feed, and return the stored table.

    The job is idempotent: previously merged events are skipped, so it is safe to rerun or restart, including mid-day
    or after late-arriving data. Days after ``through`` are left for a later run.
    """
    table = MergedRatings(history.sparkSession, table_dir)
    table.upsert(
        "history", valid_ratings(history), from_feed=False, n_rows=history.count()
    )
    if through is not None:
        feed = feed.filter(to_date("received_at") <= through)
    # Duplicates of an event share the same arrival timestamp, so they always fall into the same batch.
    for day in table.upsert_by_day(valid_events(feed)):
        log.info("merged the events of %s", day)
    return table.read()


def _to_change_rows(ratings: DataFrame, from_feed: bool) -> DataFrame:
    return ratings.selectExpr(
        "*", "rating AS rating_sum", "1 AS n_rows", f"{int(from_feed)} AS n_events"
    )
