"""DuckDB reference SQL for the item-to-item queries."""

from starloom.queries.inputs_sql import (
    HISTORY_CTES,
    clamp_rating,
    apply_cleaning,
    top_n_per_group,
    utc_date,
    whole_stars,
)

_WEIGHTED_MEAN = "sum(sim * rating) / sum(sim)"


def catalogue(ratings: str) -> str:
    """Build a subquery for each item's L2 norm and minimum user ID."""
    return f"(SELECT item_id, sqrt(sum(rating ** 2)) AS norm, min(user_id) AS first_user FROM {ratings} GROUP BY 1)"


def cosines(ratings: str) -> str:
    """Build a subquery for the nonzero cosine similarities of all ordered item pairs."""
    return f"""(
        SELECT dots.item_id, neighbour_id, round(dot / nullif(own.norm * other.norm, 0), 10) AS sim
        FROM (
            SELECT a.item_id, b.item_id AS neighbour_id, sum(a.rating * b.rating) AS dot
            FROM {ratings} a JOIN {ratings} b USING (user_id) GROUP BY 1, 2
        ) dots
        JOIN {catalogue(ratings)} own ON own.item_id = dots.item_id
        JOIN {catalogue(ratings)} other ON other.item_id = neighbour_id
        WHERE sim <> 0
    )"""


def nearest(ratings: str, k: int = 20) -> str:
    """Build a subquery for each item's ``k`` nearest neighbours, excluding the item itself."""
    candidates = f"(FROM {cosines(ratings)} WHERE sim > 0 AND item_id <> neighbour_id)"
    return top_n_per_group(candidates, "item_id", "sim DESC, neighbour_id", k)


def predictions(similarities: str, ratings: str) -> str:
    """Build a subquery for the predicted integer rating of each user-item pair that can be scored."""
    return f"""(
        SELECT user_id, links.item_id, count(*)::INT AS n_used,
            if(round(sum(sim), 10) = 0 OR round({_WEIGHTED_MEAN}, 9) = 0, 0, {whole_stars(_WEIGHTED_MEAN)}) AS score
        FROM {similarities} links JOIN {ratings} rated ON rated.item_id = neighbour_id WHERE rating > 0 GROUP BY 1, 2
    )"""


def lists(scores: str, ratings: str, train_ratings: str, n: int | str = 10) -> str:
    """Build a subquery for each user's top ``n`` scored items among those they have not rated or have rated 0."""
    candidates = f"""(
        SELECT user_id, item_id, score, first_user FROM {scores} scores JOIN {catalogue(train_ratings)} USING (item_id)
        ANTI JOIN (FROM {ratings} WHERE rating <> 0) USING (user_id, item_id)
    )"""
    top_items = top_n_per_group(
        candidates, "user_id", "score DESC, first_user, item_id", n
    )
    return f"(SELECT user_id, rk, item_id, score FROM {top_items})"


def common_rater_cosines(ratings: str) -> str:
    """Build a subquery for the cosine similarity of each ordered item pair over its common raters."""
    return f"""(
        SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common, if(a.item_id = b.item_id, 1,
            coalesce(round(sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating ** 2) * sum(b.rating ** 2)), 0), 10), 0)
        ) AS sim
        FROM {ratings} a JOIN {ratings} b USING (user_id) GROUP BY 1, 2
    )"""


def common_rater_estimates(requests: str, ratings: str) -> str:
    """Build a subquery that adds ``estimate`` and ``n_used`` to each row of ``requests``."""
    neighbour_ratings = f"""(
        SELECT user_id, wanted.item_id, neighbour_id, sim, rating
        FROM (SELECT DISTINCT user_id, item_id FROM {requests}) wanted JOIN {ratings} rated USING (user_id)
        JOIN {common_rater_cosines(ratings)} links ON links.item_id = wanted.item_id AND neighbour_id = rated.item_id
        WHERE sim > 0
    )"""
    return f"""(
        SELECT asked.*, {clamp_rating(f"coalesce(mean, (SELECT avg(rating) FROM {ratings}))")} AS estimate,
            coalesce(n, 0)::INT AS n_used
        FROM {requests} asked LEFT JOIN (
            SELECT user_id, item_id, {_WEIGHTED_MEAN} AS mean, count(*) AS n
            FROM {top_n_per_group(neighbour_ratings, "user_id, item_id", "sim DESC, neighbour_id", 20)} GROUP BY 1, 2
        ) USING (user_id, item_id)
    )"""


KNN_MODEL_CTES = f"""{HISTORY_CTES},
    neighbours AS {nearest("clean")},
    predicted AS {predictions("neighbours", "clean")},
    knn_lists AS {lists("predicted", "clean", "clean")}"""

_ALL_PAIRS_TEMPLATE = (
    "(SELECT DISTINCT user_id FROM {0}) CROSS JOIN (SELECT DISTINCT item_id FROM clean)"
)

POPULAR_LIST_CTES = f"""
    chart AS (
        SELECT item_id, count(*) AS n_raters, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
        FROM pairs GROUP BY item_id
    ),
    unseen AS (
        FROM (SELECT user_id, count(*) AS n FROM pairs GROUP BY user_id) JOIN chart ON place <= n + 10
        ANTI JOIN pairs USING (user_id, item_id)
    ),
    popular_lists AS {top_n_per_group("unseen", "user_id", "place", 10)}"""

TRAIN_ITEM_KNN = f"WITH {KNN_MODEL_CTES} SELECT * FROM neighbours"

KNN_PREDICT = f"""
    WITH {KNN_MODEL_CTES}
    SELECT request_id, coalesce(score, 0) AS prediction, coalesce(n_used, 0) AS n_used
    FROM score_requests LEFT JOIN predicted USING (user_id, item_id)"""

KNN_RECOMMEND = f"WITH {KNN_MODEL_CTES} SELECT * FROM knn_lists"

KNN_EXPLAIN = f"""
    WITH {KNN_MODEL_CTES}
    SELECT entry.*, arg_min(neighbour_id, link.rk) AS because_item_id, arg_min(rating, link.rk) AS because_rating,
        max(sim) AS sim, max(sim) / sum(sim) AS weight_share, count(*)::INT AS n_used
    FROM knn_lists entry JOIN neighbours link USING (item_id)
    JOIN clean ON clean.user_id = entry.user_id AND clean.item_id = neighbour_id
    WHERE rating > 0 GROUP BY ALL"""

KNN_RECOMMEND_LIGHT_USERS = f"""
    WITH {KNN_MODEL_CTES}, light AS (FROM pairs ANTI JOIN clean USING (user_id))
    SELECT * FROM {lists(predictions("neighbours", "light"), "light", "clean")}"""

RECOMMENDATION_COVERAGE = f"""
    WITH {KNN_MODEL_CTES}
    SELECT item_id, n_ratings, count(rk) AS n_lists, count(*) FILTER (rk = 1) AS n_first, avg(rk) AS mean_rk,
        count(rk) / (SELECT count(DISTINCT user_id) FROM clean) AS list_share
    FROM (SELECT item_id, count(*) AS n_ratings FROM clean GROUP BY 1) LEFT JOIN knn_lists USING (item_id)
    GROUP BY 1, 2"""

REFRESH_ITEM_KNN = f"""
    WITH {KNN_MODEL_CTES}, combined AS {apply_cleaning("(FROM ratings_raw UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)")},
    refreshed AS {nearest("combined")}
    SELECT item_id, neighbour_id,
        CASE WHEN a.rk IS NULL THEN 'added' WHEN b.rk IS NULL THEN 'dropped' ELSE 'kept' END AS status,
        a.rk AS old_rk, b.rk AS new_rk, a.sim AS old_sim, b.sim AS new_sim
    FROM neighbours a FULL JOIN refreshed b USING (item_id, neighbour_id)"""

ITEM_COSINE_FULL = f"WITH {HISTORY_CTES} SELECT item_id, neighbour_id AS other_id, sim FROM {cosines('clean')}"

KNN_PREDICT_FULL = f"""
    WITH {HISTORY_CTES}
    SELECT request_id, coalesce(score, 0) AS prediction
    FROM score_requests LEFT JOIN {predictions(cosines("clean"), "clean")} USING (user_id, item_id)"""

KNN_RECOMMEND_FULL = f"""
    WITH {HISTORY_CTES},
    all_scores AS (
        SELECT user_id, item_id, coalesce(score, 0) AS score FROM {_ALL_PAIRS_TEMPLATE.format("clean WHERE rating > 0")}
        LEFT JOIN {predictions(cosines("clean"), "clean")} USING (user_id, item_id)
    )
    SELECT * FROM {lists("all_scores", "clean", "clean")}"""

CORATED_COSINE = f"""
    WITH {HISTORY_CTES}
    SELECT item_id AS item_a, neighbour_id AS item_b, n_common, sim
    FROM {common_rater_cosines("clean")} WHERE item_id < neighbour_id"""

CORATED_PREDICT = f"""
    WITH {HISTORY_CTES} SELECT request_id, estimate, n_used FROM {common_rater_estimates("score_requests", "clean")}"""

CORATED_RECOMMEND = f"""
    WITH {HISTORY_CTES}, unseen AS (FROM {_ALL_PAIRS_TEMPLATE.format("clean")} ANTI JOIN clean USING (user_id, item_id))
    SELECT user_id, rk, item_id, estimate
    FROM {top_n_per_group(common_rater_estimates("unseen", "clean"), "user_id", "round(estimate, 9) DESC, item_id", 10)}"""

POPULAR_RECOMMEND = f"WITH {HISTORY_CTES}, {POPULAR_LIST_CTES} SELECT user_id, rk, item_id, n_raters FROM popular_lists"

NEXT_ITEM_PATTERNS = f"""
    WITH {HISTORY_CTES},
    visits AS (
        SELECT user_id, item_id, dense_rank() OVER (PARTITION BY user_id ORDER BY {utc_date("rated_at")}) AS visit
        FROM pairs WHERE {utc_date("rated_at")} IS NOT NULL
    ),
    steps AS (
        SELECT a.user_id, a.item_id, b.item_id AS next_item_id
        FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.visit + 1 = b.visit
    ),
    counts AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_users FROM steps GROUP BY 1, 2)
    SELECT item_id, rk, next_item_id, n_users, n_users / n_followed AS share
    FROM {top_n_per_group("counts", "item_id", "n_users DESC, next_item_id", 10)}
    JOIN (SELECT item_id, count(DISTINCT user_id) AS n_followed FROM steps GROUP BY 1) USING (item_id)"""
