"""DuckDB reference SQL for the queries that use saved factor models."""

from starloom.queries.inputs_sql import (
    HISTORY_CTES,
    top_n_per_group,
    unpivot_sides,
    whole_stars,
)

SCORE_CTES = f"""
    models AS (FROM factor_models WHERE kind IN ('plain', 'biased')),
    raw_scores AS (
        SELECT model_name, user_id, item_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])
            + if(kind = 'biased', coalesce(global_mean, 0) + coalesce(u.bias, 0) + coalesce(i.bias, 0), 0) AS raw_score
        FROM models JOIN user_factors u USING (model_name) JOIN item_factors i USING (model_name)
    ),
    scores AS (SELECT *, {whole_stars("raw_score")} AS score FROM raw_scores),
    answers AS (
        SELECT score_requests.*, raw_score,
            CASE WHEN kind IS NULL THEN 'unknown_model' WHEN score IS NULL THEN 'unknown_id' ELSE 'ok' END AS status,
            if(kind IS NULL, NULL, coalesce(score, 0)) AS prediction
        FROM score_requests LEFT JOIN models USING (model_name) LEFT JOIN scores USING (model_name, user_id, item_id)
    )"""


def factor_lists(scores: str) -> str:
    """Build SQL for the 10 highest-scoring items per model and user."""
    top_items = top_n_per_group(
        scores, "model_name, user_id", "round(raw_score, 9) DESC, item_id", 10
    )
    return f"SELECT model_name, user_id, rk, item_id, raw_score, score FROM {top_items}"


MF_PREDICT = (
    f"WITH {SCORE_CTES} SELECT request_id, status, raw_score, prediction FROM answers"
)

MF_RECOMMEND = f"WITH {SCORE_CTES} {factor_lists('scores')}"

MF_RECOMMEND_UNSEEN = f"""
    WITH {HISTORY_CTES}, {SCORE_CTES} {factor_lists("(FROM scores ANTI JOIN valid USING (user_id, item_id))")}"""

REQUEST_ID_CHECK = f"""
    WITH {SCORE_CTES},
    known AS (
        SELECT model_name, 'user' AS side, user_id AS id FROM user_factors
        UNION ALL SELECT model_name, 'item', item_id FROM item_factors
    )
    SELECT model_name, side, coalesce(id, '') AS id, count(*) AS n_requests, min(request_id) AS first_request_id
    FROM {unpivot_sides("score_requests")} JOIN models USING (model_name) ANTI JOIN known USING (model_name, side, id)
    GROUP BY 1, 2, 3"""
