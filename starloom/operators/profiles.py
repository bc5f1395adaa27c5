"""Summary statistics for a ratings dataset, and profiles of its users and items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    year,
)

from starloom.defaults import MIN_USER_RATINGS
from starloom.functions.parsing import utc_date
from starloom.operators.blocks import spread_by
from starloom.operators.cleaning import PAIR_KEYS, count_ratings
from starloom.operators.relational import (
    exact_quantiles,
    lookup,
    build_label_grid,
    top_n,
    with_running_total,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, materialize_with_metrics

SIDES = ("user", "item")
# 2^14 registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14
# The reciprocal of the rank error of an estimated quantile.
_QUANTILE_ACCURACY = 2000
# An item is popular if it has more than 1/N of all pairs, so there are at most N popular items.
_MAX_POPULAR_ITEMS = 20_000


def preview_ratings(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` ratings, ordered by user and then item."""
    return ratings.orderBy(PAIR_KEYS).limit(n)


def activity_counts(ratings: DataFrame) -> DataFrame:
    """Count the ratings per user and per item, as ``side, id, n_ratings``."""
    unpivoted = ratings.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    )
    return unpivoted.groupBy("side", "id").agg(count("*").alias("n_ratings"))


def describe_activity(ratings: DataFrame, n_top: int = 5) -> DataFrame:
    """Summarize users and items: distinct counts, the distribution of rating counts, and the most active ids."""
    counts = materialize(activity_counts(ratings), "activity")
    stats = counts.groupBy("side").agg(
        F.sum("n_ratings").alias("n_ratings"),
        count("*").alias("n_ids"),
        avg("n_ratings").alias("mean_count"),
        stddev_samp("n_ratings").alias("std_count"),
        F.min("n_ratings").alias("min_count"),
        F.max("n_ratings").alias("max_count"),
    )
    quartiles = exact_quantiles(counts, "n_ratings", ["side"], q1=0.25, q2=0.5, q3=0.75)
    most_active = top_n(counts, ["side"], [desc("n_ratings"), "id"], n_top).groupBy(
        "side"
    )
    most_active = most_active.agg(
        expr("sort_array(collect_list(struct(rk, id, n_ratings))) AS top")
    )

    report = build_label_grid(ratings.sparkSession, side=SIDES)
    for summary in (stats, quartiles, most_active):
        report = report.join(summary, "side", "left")
    return report.fillna(0, ["n_ratings", "n_ids"]).selectExpr(
        *"side n_ratings n_ids mean_count std_count min_count q1 q2 q3 max_count".split(),
        "coalesce(top.id, array()) AS top_ids",
        "coalesce(top.n_ratings, array()) AS top_counts",
    )


def rated_item_sets(ratings: DataFrame) -> DataFrame:
    """Return each user's sorted ``item_ids`` and their counts of rated (``n_rated``) and unrated (``n_unseen``) items."""
    n_items = ratings.agg(count_distinct("item_id")).scalar()
    item_sets = ratings.groupBy("user_id").agg(
        expr("sort_array(collect_list(item_id)) AS item_ids"),
        count("*").alias("n_rated"),
    )
    return item_sets.withColumn("n_unseen", n_items - col("n_rated"))


def user_profiles(pairs: DataFrame) -> DataFrame:
    """Return each user's activity and rating statistics, with the mean rating and popularity of the items they rated.

    Statistics for popular items are broadcast to avoid a skewed join.
    """
    items = pairs.groupBy("item_id").agg(
        avg("rating").alias("item_mean"), count("*").alias("item_count")
    )
    items, metrics = materialize_with_metrics(items, "items", n_pairs="sum(item_count)")
    popular = broadcast(
        items.filter(col("item_count") > metrics["n_pairs"] // _MAX_POPULAR_ITEMS)
    )
    long_tail = spread_by(
        pairs.join(popular, "item_id", "left_anti"), metrics["n_pairs"], "item_id"
    ).join(items, "item_id")
    by_user = spread_by(
        pairs.join(popular, "item_id").unionByName(long_tail),
        metrics["n_pairs"],
        "user_id",
    )
    return by_user.groupBy("user_id").agg(
        *_rating_summary_aggs(),
        avg("item_mean").alias("peer_rating"),
        avg("item_count").alias("mean_popularity"),
    )


def item_profiles(pairs: DataFrame, min_user: int = MIN_USER_RATINGS) -> DataFrame:
    """Return each item's popularity, rating statistics, and the share of its raters who are active users."""

    def build_ranked_summaries() -> DataFrame:
        active = (
            count_ratings(pairs, "user_id")
            .filter(f"n_ratings >= {min_user}")
            .selectExpr("user_id", "1 AS active")
        )
        by_item = lookup(pairs, active, "user_id", "left").groupBy("item_id")
        items = materialize(
            by_item.agg(
                *_rating_summary_aggs(), expr("count(active) / count(*) active_share")
            ),
            "items",
        )
        histogram = with_running_total(
            items.groupBy("n_ratings").count(), "count", [desc("n_ratings")]
        )
        return items.join(
            histogram.selectExpr("n_ratings", "total_before + 1 AS popularity_rk"),
            "n_ratings",
        )

    summaries, medians = run_concurrently(
        pairs.sparkSession,
        build_ranked_summaries,
        lambda: exact_quantiles(pairs, "rating", ["item_id"], median_rating=0.5),
    )
    return summaries.join(medians, "item_id").select(
        *"item_id n_ratings popularity_rk mean_rating median_rating std_rating last_rated_at active_share".split()
    )


def estimate_yearly_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return ``period, n_rows, n_users, n_items`` per UTC year, for unknown timestamps, and for ``all`` rows.

    Distinct counts come from HyperLogLog sketches, which are merged for the total.
    """
    period = coalesce(year(utc_date(col("rated_at"))).cast("string"), lit("unknown"))
    yearly = ratings.groupBy(period.alias("year")).agg(
        count("*").alias("n_rows"),
        *(hll_sketch_agg(f"{side}_id", _SKETCH_BITS).alias(side) for side in SIDES),
    )
    overall = build_label_grid(ratings.sparkSession, period=["all"], n_rows=[0])
    periods = yearly.selectExpr(
        "*", "explode(array(year, 'all')) AS period"
    ).unionByName(overall, True)
    return periods.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(side, True)).alias(f"n_{side}s")
            for side in SIDES
        ),
    )


def estimate_activity_quantiles(pairs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of pairs per user and per item with mergeable sketches, as ``side, pct, n_ids, n_ratings``."""
    estimates = percentile_approx(
        "n_ratings", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    stats = (
        activity_counts(pairs)
        .groupBy("side")
        .agg(count("*").alias("n_ids"), estimates.alias("estimates"))
    )
    stats = (
        build_label_grid(pairs.sparkSession, side=SIDES)
        .join(stats, "side", "left")
        .fillna({"n_ids": 0})
    )
    rows = stats.select("*", posexplode(lit(list(percents))).alias("place", "pct"))
    return rows.selectExpr("side", "pct", "n_ids", "estimates[place] AS n_ratings")


def _rating_summary_aggs() -> list[Column]:
    return [
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("std_rating"),
        F.max("rated_at").alias("last_rated_at"),
    ]
