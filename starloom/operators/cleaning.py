"""Parse, validate and deduplicate raw text rows into one typed rating per active user and popular item."""

from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, isnull, when

from starloom.defaults import MIN_ITEM_RATINGS, MIN_USER_RATINGS
from starloom.functions.parsing import parse_number, parse_whole_number
from starloom.operators.blocks import spread_by, task_capacity
from starloom.operators.relational import (
    IdSet,
    broadcast_if_small,
    id_bytes_sql,
    can_broadcast,
    union_all,
)
from starloom.session import counting_in_small_tasks
from starloom.sources.rating_files import parse_csv_lines
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    separate_scratch,
)

PAIR_KEYS = ["user_id", "item_id"]
HAS_IDS = "user_id <> '' AND item_id <> ''"
# A heavy user (skewed key) has more than 1 / _MAX_HEAVY_USERS of the rows, which bounds the number of such users.
_MAX_HEAVY_USERS = 100_000


@dataclass(frozen=True)
class Thresholds:
    """Minimum number of distinct user-item pairs required to keep a user or an item."""

    min_user: int = MIN_USER_RATINGS
    min_item: int = MIN_ITEM_RATINGS


DEFAULT_THRESHOLDS = Thresholds()


def typed_fields() -> dict[str, Column]:
    """Return expressions that parse ``rating`` and ``rated_at`` as numbers, or null if invalid."""
    return {
        "rating": parse_number(col("rating")),
        "rated_at": parse_whole_number(col("rated_at")),
    }


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Return typed rows that have both ids and a numeric rating. Ids and other columns are unchanged."""
    return raw.filter(HAS_IDS).withColumns(typed_fields()).filter("rating IS NOT NULL")


def valid_events(events: DataFrame) -> DataFrame:
    """Validate and deduplicate batch or streaming events, regardless of how late duplicates arrive.

    Duplicates share their first arrival time. Including it in the deduplication key allows predicate pushdown on it.
    """
    return valid_ratings(events).dropDuplicates(["event_id", "received_at"])


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`valid_ratings` drops, with the first matching ``reason``."""
    reason = (
        when(_is_missing("user_id"), "missing_user")
        .when(_is_missing("item_id"), "missing_item")
        .when(_is_missing("rating"), "missing_rating")
        .when(parse_number(col("rating")).isNull(), "bad_rating")
    )
    return raw.withColumn("reason", reason).filter("reason IS NOT NULL")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines, adding typed fields and a ``status``.

    The status is the first match among ``blank``, ``malformed``, ``missing_id``, ``bad_rating`` and
    ``accepted``.
    """
    status = (
        when(isnotnull("damage"), col("damage"))
        .when(_is_missing("user_id") | _is_missing("item_id"), "missing_id")
        .when(isnull("rating"), "bad_rating")
        .otherwise("accepted")
    )
    return (
        parse_csv_lines(lines)
        .withColumns(typed_fields())
        .withColumn("status", status)
        .drop("damage")
    )


def split_accepted_and_quarantined(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed accepted rows and quarantined raw lines with their status."""
    classified = classify_lines(lines)
    return (
        classified.filter("status = 'accepted'").select(
            "file_name", *PAIR_KEYS, "rating", "rated_at"
        ),
        classified.filter("status <> 'accepted'").select(*lines.columns, "status"),
    )


def merge_duplicates(ratings: DataFrame) -> DataFrame:
    """Aggregate typed ratings to one row per user-item pair: mean ``rating``, latest ``rated_at`` and ``n_rows``.

    Rows with a null rating are ignored, including their timestamps.
    """
    merged = ratings.groupBy(PAIR_KEYS).agg(
        expr("avg(rating) AS rating"),
        expr("max(rated_at) FILTER (WHERE rating IS NOT NULL) AS rated_at"),
        expr("count(rating) AS n_rows"),
    )
    return merged.filter("n_rows > 0")


def merge_raw_ratings(raw: DataFrame) -> DataFrame:
    """Apply :func:`merge_duplicates` to the valid raw rows, parsing each field only once."""
    return merge_duplicates(raw.filter(HAS_IDS).withColumns(typed_fields()))


def merge_raw_history(raw: DataFrame) -> DataFrame:
    """Deduplicate a full history like :func:`merge_raw_ratings`, with bounded partition sizes.

    Duplicate pairs are rare, so map-side aggregation would only spill a copy of the entire input.
    """
    return merge_duplicates(
        spread_by(
            raw.filter(HAS_IDS).withColumns(typed_fields()), raw.count(), *PAIR_KEYS
        )
    )


def count_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``n_ratings`` for each user or item."""
    return ratings.groupBy(key).agg(expr("count(*) AS n_ratings"))


def frequent_ids(pairs: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the users or items with at least ``threshold`` rows, along with their ``n_ratings``."""
    return count_ratings(pairs, key).filter(f"n_ratings >= {threshold}")


def filter_frequent(pairs: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keep the rows whose ``key`` value occurs at least ``threshold`` times."""
    return IdSet.of(frequent_ids(pairs, key, threshold), key).filter(pairs)


def get_active_user_pairs(
    raw: DataFrame, min_user: int = MIN_USER_RATINGS, with_time: bool = True
) -> DataFrame:
    """Materialize the deduplicated pairs of users with at least ``min_user`` distinct pairs.

    Most users have too few rows to qualify and are dropped before parsing. A single shuffle by user then handles
    both deduplication and counting. Skewed users with too many rows for this are deduplicated by pair and counted
    in a second step. Models ignore ``rated_at``, so it is only read when ``with_time`` is true.
    """
    columns = [*PAIR_KEYS, "rating", *(["rated_at"] if with_time else [])]
    with counting_in_small_tasks(raw.sparkSession):
        candidates, metrics = materialize_with_metrics(
            frequent_ids(raw, "user_id", min_user),
            "candidates",
            longest="max(n_ratings)",
            total="sum(n_ratings)",
            n_bytes=id_bytes_sql("user_id"),
        )
    skew_threshold = max(
        task_capacity(raw.sparkSession) // 1000, metrics["total"] // _MAX_HEAVY_USERS
    )
    heavy_results = []
    if metrics["longest"] > skew_threshold:
        heavy_users = IdSet.of(
            candidates.filter(f"n_ratings > {skew_threshold}"), "user_id"
        )
        heavy_users = broadcast_if_small(heavy_users.ids, heavy_users.n_bytes)
        heavy_pairs = materialize(
            merge_raw_ratings(raw.join(heavy_users, "user_id", "left_semi")).select(
                columns
            ),
            "heavy",
        )
        heavy_results.append(filter_frequent(heavy_pairs, "user_id", min_user))
        raw = raw.join(heavy_users, "user_id", "left_anti")

    rows = raw.filter(HAS_IDS)
    if can_broadcast(raw.sparkSession, metrics["n_bytes"]):
        rows = spread_by(
            rows.join(broadcast(candidates), "user_id", "left_semi"),
            metrics["total"],
            "user_id",
        )
    else:
        # Spark would push a semi join below the repartition, causing an extra shuffle.
        ids = candidates.select("user_id").hint("shuffle_hash")
        rows = spread_by(rows, raw.count(), "user_id").join(ids, "user_id")
    counted = merge_duplicates(rows.withColumns(typed_fields())).selectExpr(
        "*", "count(*) OVER (PARTITION BY user_id) n"
    )
    return materialize(
        union_all([counted.filter(f"n >= {min_user}").select(columns), *heavy_results]),
        "pairs",
    )


def clean_ratings(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, with_time: bool = True
) -> DataFrame:
    """Drop invalid rows, merge duplicates, then apply the user and item activity thresholds in that order.

    Each filter runs once, so users may end up below their threshold.
    """
    return filter_frequent(
        get_active_user_pairs(raw, thresholds.min_user, with_time),
        "item_id",
        thresholds.min_item,
    )


def compute_k_core(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the largest set of deduplicated pairs that satisfies both activity thresholds.

    The item and user filters alternate until one removes nothing. Each starts from all pairs of the ids retained
    by the other, which is safe because counts never increase, so a dropped id cannot qualify again.
    """
    pairs = core = get_active_user_pairs(raw, thresholds.min_user)
    counts, previous_scratch = {}, None
    for key, threshold in cycle(
        [("item_id", thresholds.min_item), ("user_id", thresholds.min_user)]
    ):
        with separate_scratch(raw.sparkSession) as scratch:
            retained_ids = IdSet.of(frequent_ids(core, key, threshold), key)
            if retained_ids.count == counts.get(key):
                return retained_ids.filter(core)
            core, counts[key] = retained_ids.filter(pairs), retained_ids.count
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch


def _is_missing(column: str) -> Column:
    return expr(f"{column} IS NULL OR {column} = ''")
