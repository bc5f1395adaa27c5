"""DuckDB reference SQL for the final results of the streaming queries, treating all input as a single batch."""

from starloom.queries.factors_sql import SCORE_CTES
from starloom.queries.inputs_sql import (
    EVENTS_CTE,
    HISTORY_CTES,
    merged,
    star_bin,
    utc_date,
)
from starloom.queries.neighbours_sql import KNN_MODEL_CTES, lists

STREAM_PAIR_RATINGS = f"""
    WITH {EVENTS_CTE} SELECT user_id, item_id, rating, rated_at, n_rows AS n_events FROM {merged("events")}"""

STREAM_DAILY_HISTOGRAM = f"""
    WITH {EVENTS_CTE}
    SELECT {utc_date("rated_at")} AS rated_on, {star_bin("rating")} AS stars, count(*) AS n_ratings
    FROM events WHERE rated_on IS NOT NULL AND stars IS NOT NULL GROUP BY 1, 2"""

STREAM_QUALIFIED_USERS = f"""
    WITH {HISTORY_CTES}, {EVENTS_CTE},
    dated AS (
        SELECT user_id, item_id, NULL::DATE AS since FROM pairs
        UNION ALL
        SELECT user_id, item_id, min(received_at)::DATE
        FROM events ANTI JOIN pairs USING (user_id, item_id) GROUP BY 1, 2
    )
    SELECT user_id, count(*) - count(since) AS n_before, count(*) AS n_after,
        list(since ORDER BY since NULLS FIRST)[50] AS qualified_on
    FROM dated GROUP BY user_id HAVING n_before < 50 AND n_after >= 50"""

STREAM_MODEL_ERROR = f"""
    WITH {EVENTS_CTE}, {SCORE_CTES}
    SELECT model_name, received_at::DATE AS received_on, count(*) AS n_events, count(score) AS n_answered,
        sqrt(avg((score - rating) ** 2)) AS rmse
    FROM models CROSS JOIN events LEFT JOIN scores USING (model_name, user_id, item_id) GROUP BY 1, 2"""

STREAM_LIST_HITS = f"""
    WITH {EVENTS_CTE}
    SELECT list_id, event_id, item_id, list_position(item_ids, item_id) AS rk, rating
    FROM served_lists JOIN events USING (user_id)
    WHERE rk BETWEEN 1 AND 10 AND received_at BETWEEN served_at AND served_at + INTERVAL 14 DAYS"""

STREAM_MF_PREDICT = f"WITH {SCORE_CTES} SELECT request_id, user_id, item_id, model_name, status, prediction FROM answers"

STREAM_KNN_LISTS = f"""
    WITH {KNN_MODEL_CTES},
    entries AS {lists("predicted", "clean", "clean", "(SELECT max(coalesce(top_n, 10)) FROM list_requests)")}
    SELECT request_id, coalesce(list(item_id ORDER BY rk) FILTER (rk > 0), []) AS item_ids,
        coalesce(list(score ORDER BY rk) FILTER (rk > 0), []) AS scores
    FROM list_requests asked LEFT JOIN entries ON entries.user_id = asked.user_id AND rk <= coalesce(top_n, 10)
    GROUP BY request_id"""
