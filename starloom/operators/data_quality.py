"""Data quality reports on raw input and the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, explode, expr, lit

from starloom.defaults import MAX_STARS, MIN_STARS
from starloom.functions.parsing import parse_number
from starloom.functions.stars import star_bin
from starloom.operators.cleaning import (
    HAS_IDS,
    PAIR_KEYS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    classify_lines,
    count_ratings,
)
from starloom.operators.relational import skew_aware_lookup, build_label_grid, union_all
from starloom.sources.scratch import materialize, materialize_with_metrics

LINE_STATUSES = ("blank", "malformed", "missing_id", "bad_rating", "accepted")


def delivery_report(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, along with accepted lines that have no valid timestamp."""
    by_file = classify_lines(lines).groupBy("file_name")
    return by_file.agg(
        count("*").alias("n_lines"),
        *(
            expr(f"count_if(status = '{status}') AS n_{status}")
            for status in LINE_STATUSES
        ),
        expr("count_if(status = 'accepted' AND rated_at IS NULL) AS n_without_time"),
    )


def star_histogram(**stages: DataFrame) -> DataFrame:
    """Return ``stage, stars, n_ratings`` for each named DataFrame of typed ratings, including empty bins."""
    binned = union_all(
        ratings.select(
            lit(stage).alias("stage"), star_bin(col("rating")).alias("stars")
        )
        for stage, ratings in stages.items()
    )
    bins = build_label_grid(
        binned.sparkSession,
        stage=list(stages),
        stars=range(MIN_STARS, MAX_STARS + 1),
        is_bin=[True],
    )
    # Union with the bins: a join would make Spark push down a null filter that duplicates all the parsing.
    counts = binned.unionByName(bins, allowMissingColumns=True).groupBy(
        "stage", "stars"
    )
    counts = counts.agg(
        expr("count(*) - 1 AS n_ratings"), expr("any(is_bin) AS is_bin")
    )
    return counts.filter("is_bin").drop("is_bin")


def cleaning_funnel(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return ``stage, n_rows, n_users, n_items`` after each cleaning stage, scanning the input only once."""
    stages = ["raw", "valid", "merged", "active_users", "clean"]

    def sum_counts_by(
        key: str, pair_counts: DataFrame, stage_cols: Sequence[str]
    ) -> DataFrame:
        return pair_counts.groupBy(key).agg(
            *(F.sum(stage).alias(stage) for stage in stage_cols)
        )

    def unpivot_stages(side: str, id_counts: DataFrame) -> DataFrame:
        unpivoted = id_counts.withColumnRenamed(f"{side}_id", "id").unpivot(
            "id", None, "stage", "n"
        )
        return unpivoted.withColumn("side", lit(side))

    is_valid = expr(HAS_IDS) & parse_number(col("rating")).isNotNull()
    pairs = raw.groupBy(PAIR_KEYS).agg(
        count("*").alias("raw"), count_if(is_valid).alias("valid")
    )
    pairs = materialize(pairs, "pairs").selectExpr("*", "int(valid > 0) AS merged")
    users = materialize(sum_counts_by("user_id", pairs, stages[:3]), "users")
    users = users.selectExpr(
        "*", f"if(merged >= {thresholds.min_user}, merged, 0) AS active_users"
    )
    pairs = pairs.join(
        users.filter("active_users > 0").selectExpr("user_id", "1 AS is_active"),
        "user_id",
        "left",
    )
    pairs = pairs.selectExpr("*", "merged * is_active AS active_users")
    items = materialize(sum_counts_by("item_id", pairs, stages[:4]), "items")
    items = items.selectExpr(
        "*", f"if(active_users >= {thresholds.min_item}, active_users, 0) AS clean"
    )
    clean_pairs = pairs.filter("active_users > 0").join(
        items.filter("clean > 0"), "item_id", "left_semi"
    )
    clean_users = clean_pairs.groupBy("user_id").agg(count("*").alias("clean"))

    per_id = union_all(
        [
            unpivot_stages("user", users),
            unpivot_stages("user", clean_users),
            unpivot_stages("item", items),
        ]
    )
    counts = per_id.groupBy("stage").agg(
        expr("sum(n) FILTER (WHERE side = 'item') AS n_rows"),
        *(
            expr(f"count_if(side = '{side}' AND id <> '' AND n > 0) AS n_{side}s")
            for side in ("user", "item")
        ),
    )
    return (
        build_label_grid(raw.sparkSession, stage=stages)
        .join(counts, "stage", "left")
        .fillna(0)
    )


def threshold_sweep(
    pairs: DataFrame, min_users: Sequence[int], min_items: Sequence[int]
) -> DataFrame:
    """Count the ratings, users and items retained from distinct pairs by each combination of activity thresholds.

    Pairs are not replicated per combination. Each item's raters are counted once per user threshold, and an
    active user is retained if and only if their most-rated item is.
    """
    active_users = count_ratings(pairs, "user_id").filter(
        f"n_ratings >= {min(min_users)}"
    )
    active_users = materialize(
        active_users.selectExpr("*", "monotonically_increasing_id() AS user"), "active"
    )
    pairs = skew_aware_lookup(
        pairs.select(PAIR_KEYS), pairs.count(), active_users, "user_id", "n_ratings"
    ).drop("user_id")
    pairs, metrics = materialize_with_metrics(
        pairs.sortWithinPartitions("user"), "pairs", n_rows="count(*)"
    )
    filters = {
        f"raters_{i}": f"n_ratings >= {min_user}"
        for i, min_user in enumerate(min_users)
    }
    rater_counts = (
        expr(f"count_if({predicate}) AS {name}") for name, predicate in filters.items()
    )
    items = pairs.groupBy("item_id").agg(expr("count(*) AS n_pairs"), *rater_counts)
    items = materialize(items.filter(f"n_pairs >= {min(min_items)}"), "items")
    by_user = skew_aware_lookup(
        pairs, metrics["n_rows"], items, "item_id", "n_pairs"
    ).groupBy("user")
    users = by_user.agg(
        *(
            expr(f"max({name}) FILTER (WHERE {predicate}) AS {name}")
            for name, predicate in filters.items()
        )
    )

    raters_by_threshold = create_map(
        *(x for pair in zip(map(lit, min_users), filters) for x in pair)
    )
    ids = union_all(
        df.select(
            lit(is_item).alias("is_item"),
            explode(raters_by_threshold).alias("min_user", "raters"),
        )
        for is_item, df in ((False, users), (True, items))
    )
    retained_ids = ids.withColumn("min_item", explode(lit(list(min_items)))).filter(
        "raters >= greatest(min_item, 1)"
    )
    totals = retained_ids.groupBy("min_user", "min_item").agg(
        expr("sum(raters) FILTER (WHERE is_item) AS n_ratings"),
        expr("count_if(NOT is_item) AS n_users"),
        expr("count_if(is_item) AS n_items"),
    )
    combinations = build_label_grid(
        pairs.sparkSession, min_user=min_users, min_item=min_items
    )
    report = combinations.join(totals, ["min_user", "min_item"], "left").fillna(0)
    return report.withColumn(
        "density", expr("try_divide(n_ratings, double(n_users) * n_items)")
    )
