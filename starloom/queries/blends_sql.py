"""DuckDB reference SQL for the queries that combine several models."""

from starloom.queries.factors_sql import SCORE_CTES
from starloom.queries.inputs_sql import top_n_per_group
from starloom.queries.neighbours_sql import KNN_MODEL_CTES, POPULAR_LIST_CTES


def weighted_means(ratings: str) -> str:
    """Build SQL for the similarity-weighted mean of each user's positive ratings of each item's neighbours."""
    return f"""(
        SELECT user_id, neighbours.item_id, sum(sim * rating) / sum(sim) AS mean
        FROM neighbours JOIN {ratings} rated ON rated.item_id = neighbour_id WHERE rating > 0 GROUP BY 1, 2
    )"""


def with_features(relation: str) -> str:
    """Build SQL that adds the three regression features to ``relation``."""
    global_mean = "(SELECT coalesce(avg(rating), 0) FROM pairs)"
    return f"""
        SELECT own.*, coalesce(by_user, {global_mean}) AS user_mean, coalesce(by_item, {global_mean}) AS item_mean,
            coalesce(mean, {global_mean}) AS knn_mean
        FROM {relation} own
        LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM pairs GROUP BY 1) USING (user_id)
        LEFT JOIN (SELECT item_id, avg(rating) AS by_item FROM pairs GROUP BY 1) USING (item_id)
        LEFT JOIN {weighted_means("clean")} USING (user_id, item_id)"""


HYBRID_RECOMMEND = f"""
    WITH {KNN_MODEL_CTES}, {SCORE_CTES}, {POPULAR_LIST_CTES},
    candidates AS (
        SELECT user_id, item_id, if(raw_score IS NULL, 'neighbours', 'factors') AS source,
            coalesce(raw_score, mean) AS score
        FROM {weighted_means("pairs")} ANTI JOIN pairs USING (user_id, item_id)
        LEFT JOIN (FROM raw_scores WHERE model_name = 'shop_biased') USING (user_id, item_id)
    ),
    entries AS (
        FROM candidates
        UNION ALL SELECT user_id, item_id, 'popular', n_raters FROM unseen ANTI JOIN candidates USING (user_id, item_id)
    )
    SELECT user_id, rk, item_id, source, score
    FROM {top_n_per_group("entries", "user_id", "source, round(score, 9) DESC, item_id", 10)}"""
