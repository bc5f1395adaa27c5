"""Streaming jobs that monitor incoming ratings, model error and recommendation hits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date, when
from pyspark.sql.types import StructType

from starloom.defaults import TOP_N
from starloom.functions.metrics import rmse, squared_error
from starloom.functions.parsing import utc_date
from starloom.functions.stars import star_bin
from starloom.models.factors import FactorModels
from starloom.operators.cleaning import HAS_IDS, PAIR_KEYS, valid_events
from starloom.operators.ranking_quality import served_entries
from starloom.operators.relational import matching, union_all
from starloom.sources.scratch import materialize
from starloom.sources.totals import AggregateTable
from starloom.streaming.sinks import BatchTable, StreamJob, for_each_batch

_HITS_SCHEMA = "list_id bigint, event_id bigint, item_id string, rk int, rating double"
_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class JoinPartitioning:
    """Time bucketing and salting settings that reduce skew in the list-event join without affecting its results.

    Lists are assigned to time buckets of ``bucket_days``, and each event is replicated to every bucket it could
    match. Within a bucket, each side is split by ``n_salts`` salts, and each pair of salts gets its own join key.
    A hot user-item key is therefore spread over ``n_salts`` squared tasks per bucket, at the cost of ``n_salts``
    copies of every row in the join state.
    """

    bucket_days: int = 7
    n_salts: int = 2


def daily_histogram(feed: DataFrame, folder: str) -> StreamJob:
    """Count events by UTC rating date and star rating. Late events always count toward their rating date."""
    counts = AggregateTable(
        feed.sparkSession,
        f"{folder}/table",
        "rated_on date, stars int, n_ratings bigint",
        {"n_ratings": "sum"},
    )

    def process_batch(events: DataFrame, batch: str) -> None:
        binned = events.select(
            utc_date(col("rated_at")), star_bin(col("rating")), lit(1)
        )
        counts.upsert(batch, binned.toDF("rated_on", "stars", "n_ratings").dropna())

    return StreamJob(
        for_each_batch(
            valid_events(feed).select("rated_at", "rating"), folder, process_batch
        ),
        counts.read,
    )


def track_daily_model_error(
    models: FactorModels, feed: DataFrame, folder: str
) -> StreamJob:
    """Track the event count, successful prediction count and RMSE per model and UTC arrival date."""
    models = models.for_lookups()
    totals = AggregateTable(
        feed.sparkSession,
        f"{folder}/table",
        "model_name string, received_on date, n_events bigint, n_answered bigint, sum_sq_err double",
        {"n_events": "sum", "n_answered": "sum", "sum_sq_err": "sum"},
    )

    def process_batch(events: DataFrame, batch: str) -> None:
        is_scored = col("status") == "ok"
        metric_columns = {
            "received_on": to_date("received_at"),
            "n_events": lit(1),
            "n_answered": is_scored.cast("int"),
            "sum_sq_err": when(is_scored, squared_error("prediction")),
        }
        predictions = models.for_requests(events).predict(models.for_each_model(events))
        totals.upsert(batch, predictions.withColumns(metric_columns))

    return StreamJob(
        for_each_batch(valid_events(feed), folder, process_batch),
        lambda: totals.read()
        .withColumn("rmse", rmse("sum_sq_err", "n_answered"))
        .drop("sum_sq_err"),
    )


def track_list_hits(
    served: DataFrame,
    feed: DataFrame,
    folder: str,
    list_length: int = TOP_N,
    window_days: int = 14,
    partitioning: JoinPartitioning = JoinPartitioning(),
) -> StreamJob:
    """Append the output of :func:`join_lists_to_events` to a table. Always resume a folder with the same parameters.

    Each list and event is stored once in Parquet, which avoids a row of streaming state per entry, time bucket and
    salt. A batch joins its new lists and events to each other and to earlier ones for the same users.
    """
    hits = BatchTable(feed.sparkSession, f"{folder}/table", _HITS_SCHEMA)
    lists = served.withColumn("is_list", lit(True))
    events = feed.withColumn("is_list", lit(False))

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        batch_lists = batch_df.filter("is_list").select(served.columns)
        batch_events = batch_df.filter("NOT is_list")
        old_lists, new_lists = _deduplicate_across_batches(
            batch_lists, "list_id", f"{folder}/lists", batch
        )
        old_events, new_events = _deduplicate_across_batches(
            batch_events.select(feed.columns), "event_id", f"{folder}/events", batch
        )
        join_inputs = [
            (
                new_lists,
                matching(old_events, new_lists, "user_id").unionByName(new_events),
            )
        ]
        if not old_lists.isEmpty():
            join_inputs.append((matching(old_lists, new_events, "user_id"), new_events))
        hits.append(
            batch,
            union_all(
                join_lists_to_events(*sides, list_length, window_days, partitioning)
                for sides in join_inputs
            ),
        )

    return StreamJob(
        for_each_batch(
            lists.unionByName(events, allowMissingColumns=True), folder, process_batch
        ),
        hits.read,
    )


def _deduplicate_across_batches(
    df: DataFrame, key: str, folder: str, batch: str
) -> tuple[DataFrame, DataFrame]:
    """Store one row per key not seen in any other batch; return the other batches' rows and the new rows."""
    table = BatchTable(df.sparkSession, folder, f"{df.schema.toDDL()}, batch string")
    is_current_batch = col("batch") == batch
    existing_keys = matching(
        table.read().filter(~is_current_batch).select(key), df, key
    )
    new_rows = materialize(
        df.dropDuplicates([key]).join(existing_keys, key, "left_anti"), "fresh"
    )
    table.append(batch, new_rows.withColumn("batch", lit(batch)))
    return table.read().filter(~is_current_batch).select(df.columns), new_rows.select(
        df.columns
    )


def join_lists_to_events(
    served: DataFrame,
    feed: DataFrame,
    list_length: int,
    window_days: int,
    partitioning: JoinPartitioning,
) -> DataFrame:
    """Join each list to the events where its user rates one of its top ``list_length`` items within ``window_days``.

    Accepts batch or streaming DataFrames. Streams are joined without a watermark, so late data is never dropped.
    Redelivered lists and events are deduplicated.
    """
    window_micros = window_days * _MICROS_PER_DAY
    bucket_micros = partitioning.bucket_days * _MICROS_PER_DAY

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_expr = (
            f"int(pmod(xxhash64({side}_id), {partitioning.n_salts})) AS {side}_salt"
        )
        return df.selectExpr(
            "*",
            salt_expr,
            f"explode(sequence(0, {partitioning.n_salts - 1})) AS {other_side}_salt",
        )

    entries = served_entries(served.dropDuplicates(["list_id"]), list_length)
    entries = entries.filter(f"{HAS_IDS} AND rk = array_position(item_ids, item_id)")
    entries = entries.selectExpr(
        *PAIR_KEYS, "list_id", "rk", f"{_epoch_micros_sql('served_at')} AS served"
    )
    entries = entries.selectExpr("*", f"served DIV {bucket_micros} AS period")
    events = valid_events(feed).selectExpr(
        *PAIR_KEYS,
        "event_id",
        "rating",
        f"{_epoch_micros_sql('received_at')} AS received",
    )
    buckets_expr = f"sequence((received - {window_micros}) DIV {bucket_micros}, received DIV {bucket_micros})"
    events = events.selectExpr("*", f"explode({buckets_expr}) AS period")

    join_keys = [*PAIR_KEYS, "period", "list_salt", "event_salt"]
    joined = add_salts(entries, "list", "event").join(
        add_salts(events, "event", "list"), join_keys
    )
    return joined.filter(f"received - served BETWEEN 0 AND {window_micros}").to(
        StructType.fromDDL(_HITS_SCHEMA)
    )


def _epoch_micros_sql(column: str) -> str:
    """Return SQL that converts a UTC ``TIMESTAMP_NTZ`` to epoch microseconds, regardless of the session time zone."""
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {column})"
