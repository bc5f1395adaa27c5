"""DuckDB reference SQL for the profiling queries."""

from starloom.queries.inputs_sql import (
    HISTORY_CTES,
    LINE_CTES,
    filter_by_min_count,
    number,
    unpivot_sides,
    star_bin,
    truncate_to_bigint,
)

_COUNTS_CTE = f"counts AS (SELECT side, id, count(*) AS n FROM {unpivot_sides('clean')} GROUP BY side, id)"

DATASET_PROFILE = f"""
    WITH {HISTORY_CTES}, {_COUNTS_CTE}
    SELECT side, coalesce(sum(n), 0)::BIGINT AS n_ratings, count(n) AS n_ids,
        avg(n) AS mean_count, stddev_samp(n) AS std_count, min(n) AS min_count,
        quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS q2, quantile_cont(n, 0.75) AS q3, max(n) AS max_count,
        coalesce(list(id ORDER BY n DESC, id) FILTER (n > 0), [])[:5] AS top_ids,
        coalesce(list(n ORDER BY n DESC, id) FILTER (n > 0), [])[:5] AS top_counts
    FROM (VALUES ('user'), ('item')) AS labels(side) LEFT JOIN counts USING (side) GROUP BY side"""

CLEAN_PREVIEW = f"WITH {HISTORY_CTES} SELECT user_id, item_id, rating, rated_at FROM clean ORDER BY 1, 2 LIMIT 10"

ACTIVITY_COUNTS = (
    f"WITH {HISTORY_CTES}, {_COUNTS_CTE} SELECT side, id, n AS n_ratings FROM counts"
)

RATING_HISTOGRAM = f"""
    WITH {HISTORY_CTES},
    staged AS (
        SELECT 'before' AS stage, {number("rating")} AS x FROM ratings_raw UNION ALL SELECT 'after', rating FROM clean
    ),
    bins AS (SELECT stage, unnest([1, 2, 3, 4, 5]) AS stars FROM (VALUES ('before'), ('after')) AS labels(stage))
    SELECT stage, stars, count(x) AS n_ratings
    FROM bins LEFT JOIN (SELECT *, {star_bin("x")} AS stars FROM staged) USING (stage, stars) GROUP BY stage, stars"""

_STAGE_TABLES = {
    "raw": "ratings_raw",
    "valid": "valid",
    "merged": "pairs",
    "active_users": "active",
    "clean": "clean",
}
CLEANING_FUNNEL = f"WITH {HISTORY_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT nullif(user_id, '')) AS n_users,
        count(DISTINCT nullif(item_id, '')) AS n_items FROM {table_name}"""
    for stage, table_name in _STAGE_TABLES.items()
)

THRESHOLD_SWEEP = f"WITH {HISTORY_CTES} " + " UNION ALL ".join(
    f"""SELECT {min_user} AS min_user, {min_item} AS min_item, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        n_ratings / nullif(n_users * n_items, 0) AS density
    FROM {filter_by_min_count(filter_by_min_count("pairs", "user_id", min_user), "item_id", min_item)}"""
    for min_user in (5, 20, 50, 100)
    for min_item in (5, 50, 110, 200)
)

RATING_FILE_REPORT = f"""
    WITH {LINE_CTES},
    classified AS (
        SELECT *, CASE
            WHEN is_blank THEN 'blank'
            WHEN NOT is_well_formed THEN 'malformed'
            WHEN coalesce(user_id, '') = '' OR coalesce(item_id, '') = '' THEN 'missing_id'
            WHEN {number("rating")} IS NULL THEN 'bad_rating'
            ELSE 'accepted'
        END AS status FROM lines
    )
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (status = 'blank') AS n_blank,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        count(*) FILTER (status = 'missing_id') AS n_missing_id,
        count(*) FILTER (status = 'bad_rating') AS n_bad_rating,
        count(*) FILTER (status = 'accepted') AS n_accepted,
        count(*) FILTER (status = 'accepted' AND {truncate_to_bigint("rated_at")} IS NULL) AS n_without_time
    FROM classified GROUP BY file_name"""

USER_ITEM_SETS = f"""
    WITH {HISTORY_CTES}
    SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_rated,
        (SELECT count(DISTINCT item_id) FROM clean) - count(*) AS n_unseen
    FROM clean GROUP BY user_id"""

USER_PROFILES = f"""
    WITH {HISTORY_CTES}, items AS (SELECT item_id, avg(rating) AS item_mean, count(*) AS item_count FROM pairs GROUP BY 1)
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
        max(rated_at) AS last_rated_at, avg(item_mean) AS peer_rating, avg(item_count) AS mean_popularity
    FROM pairs JOIN items USING (item_id) GROUP BY user_id"""

ITEM_PROFILES = f"""
    WITH {HISTORY_CTES}, users AS (SELECT user_id, count(*) >= 50 AS is_active FROM pairs GROUP BY user_id)
    SELECT item_id, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC) AS popularity_rk,
        avg(rating) AS mean_rating, median(rating) AS median_rating, stddev_samp(rating) AS std_rating,
        max(rated_at) AS last_rated_at, avg(is_active::INT) AS active_share
    FROM pairs JOIN users USING (user_id) GROUP BY item_id"""
