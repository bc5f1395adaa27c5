"""DuckDB reference SQL for the data preparation queries."""

from starloom.queries.inputs_sql import (
    EVENTS_CTE,
    HISTORY_CTES,
    LINE_CTES,
    number,
    unpivot_sides,
)

CLEAN_RATINGS = (
    f"WITH {HISTORY_CTES} SELECT user_id, item_id, rating, rated_at FROM clean"
)

DEDUP_RATINGS = f"WITH {HISTORY_CTES} SELECT * FROM pairs"

REJECTED_RATINGS = f"""
    SELECT *, CASE
        WHEN coalesce(user_id, '') = '' THEN 'missing_user'
        WHEN coalesce(item_id, '') = '' THEN 'missing_item'
        WHEN coalesce(rating, '') = '' THEN 'missing_rating'
        WHEN {number("rating")} IS NULL THEN 'bad_rating'
    END AS reason
    FROM ratings_raw WHERE reason IS NOT NULL"""

DENSE_CORE = f"""
    WITH RECURSIVE {HISTORY_CTES},
    peeled AS (
        SELECT user_id, item_id, rating, rated_at, false AS is_stable FROM pairs
        UNION ALL
        SELECT user_id, item_id, rating, rated_at, bool_and(stays) OVER ()
        FROM (
            SELECT *,
                count(*) OVER (PARTITION BY user_id) >= 50 AND count(*) OVER (PARTITION BY item_id) >= 110 AS stays
            FROM peeled WHERE NOT is_stable
        ) QUALIFY stays
    )
    SELECT user_id, item_id, rating, rated_at FROM peeled WHERE is_stable"""

READ_RATING_FILES = f"WITH {LINE_CTES} SELECT file_name, user_id, item_id, rating, rated_at FROM accepted"

MERGE_RATING_FEED = f"""
    WITH {HISTORY_CTES}, {EVENTS_CTE}
    SELECT user_id, item_id, avg(rating) AS rating, max(rated_at) AS rated_at, count(*) AS n_rows,
        if(min(source) = max(source), min(source), 'both') AS origin
    FROM (SELECT *, 'history' AS source FROM valid UNION ALL BY NAME SELECT *, 'feed' AS source FROM events)
    GROUP BY user_id, item_id"""

ID_VOCABULARY = f"""
    WITH {HISTORY_CTES}, numbered AS (SELECT *, row_number() OVER (ORDER BY user_id, item_id) AS place FROM clean)
    SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY min(place)) - 1 AS code
    FROM {unpivot_sides("numbered")} GROUP BY side, id"""

SPLIT_LEAVE_ONE_OUT = f"""
    WITH {HISTORY_CTES}
    SELECT user_id, item_id, rating, item_id = max(item_id) OVER (PARTITION BY user_id) AS is_test FROM clean"""

SPLIT_LATEST_RATING = f"""
    WITH {HISTORY_CTES}
    SELECT user_id, item_id, rating, rated_at,
        row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) = 1 AS is_test
    FROM clean"""
