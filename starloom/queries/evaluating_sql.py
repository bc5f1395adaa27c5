"""DuckDB reference SQL for the evaluation queries that do not fit a factor model."""

from starloom.queries.factors_sql import MF_RECOMMEND_UNSEEN, SCORE_CTES, factor_lists
from starloom.queries.inputs_sql import EVENTS_CTE, HISTORY_CTES, merged
from starloom.queries.neighbours_sql import (
    KNN_MODEL_CTES,
    POPULAR_LIST_CTES,
    common_rater_estimates,
    lists,
    nearest,
    predictions,
)

_MEAN_METRICS = (
    "avg(prec) AS prec, avg(rec) AS rec, avg(ap) AS mean_ap, avg(ndcg) AS ndcg"
)

_SPLIT_CTES = f"""{HISTORY_CTES},
    test AS (FROM clean QUALIFY item_id = max(item_id) OVER (PARTITION BY user_id)),
    train AS (FROM clean ANTI JOIN test USING (user_id, item_id))"""


def held_out_scores(train: str, test: str, k: int = 20) -> str:
    """Build SQL for each test row's prediction, rank and metrics under a k-NN model fitted on ``train``."""
    return f"""(
        WITH predicted AS {predictions(nearest(train, k), train)}
        SELECT user_id, item_id, rating, coalesce(predicted.score, 0) AS prediction, rk AS hit_rk,
            (rk IS NOT NULL)::INT / 10 AS prec, (rk IS NOT NULL)::DOUBLE AS rec, coalesce(1 / rk, 0) AS ap,
            coalesce(1 / log2(rk + 1), 0) AS ndcg, (predicted.score - rating) ** 2 AS sq_err
        FROM {test} LEFT JOIN predicted USING (user_id, item_id)
        LEFT JOIN {lists("predicted", train, train)} USING (user_id, item_id)
    )"""


def _with_ranking_metrics(recommendations: str, relevant: str) -> str:
    """Build SQL that adds the four ranking metrics to rows of ``user_id, item_ids, cutoff``."""
    return f"""(
        SELECT *, n_hit / cutoff AS prec, n_hit / greatest(n_relevant, 1) AS rec,
            coalesce(list_sum([n / places[n] FOR n IN range(1, len(places) + 1)]) / m, 0) AS ap,
            coalesce(
                list_sum([1 / log2(p + 1) FOR p IN places]) / list_sum([1 / log2(p + 1) FOR p IN range(1, m + 1)]), 0
            ) AS ndcg
        FROM (
            SELECT *, len(list_distinct([item_ids[p] FOR p IN places])) AS n_hit, least(n_relevant, cutoff) AS m
            FROM (
                SELECT *, coalesce(len(wanted), 0) AS n_relevant,
                    [p FOR p IN range(1, cutoff + 1) IF list_contains(wanted, item_ids[p])] AS places
                FROM {recommendations} LEFT JOIN (SELECT user_id, list(DISTINCT item_id) AS wanted FROM {relevant} GROUP BY 1)
                USING (user_id)
            )
        )
    )"""


KNN_HOLDOUT_SCORES = (
    f"WITH {_SPLIT_CTES} SELECT * FROM {held_out_scores('train', 'test')}"
)

RMSE_CONVENTIONS = f"""
    WITH {_SPLIT_CTES}, scored AS {held_out_scores("train", "test")},
    sums AS (
        SELECT 'answered_only' AS convention, coalesce(sum(sq_err), 0) AS sum_sq_err, count(sq_err) AS divisor
        FROM scored
        UNION ALL SELECT 'zeros_free', coalesce(sum(sq_err), 0), count(*) FROM scored
        UNION ALL SELECT 'zeros_wrong', coalesce(sum((prediction - rating) ** 2), 0), count(*) FROM scored
    )
    SELECT *, sqrt(sum_sq_err / nullif(divisor, 0)) AS rmse FROM sums"""

KNN_K_SWEEP = f"WITH {_SPLIT_CTES} " + " UNION ALL ".join(
    f"""SELECT {k} AS k, count(*) AS n_test, count(sq_err) AS n_answered, {_MEAN_METRICS}, sqrt(avg(sq_err)) AS rmse
    FROM {held_out_scores("train", "test", k)}"""
    for k in (5, 10, 20, 40)
)

CORATED_LEAKAGE_GAP = f"WITH {_SPLIT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{fit_on}' AS fit_on, count(*) AS n_test, count(*) FILTER (n_used = 0) AS n_fallback,
        sqrt(avg((estimate - rating) ** 2)) AS rmse
    FROM {common_rater_estimates("test", ratings)}"""
    for fit_on, ratings in (("all", "clean"), ("train", "train"))
)

LIST_METRICS = f"""
    WITH {EVENTS_CTE}, shown AS (SELECT *, 10 AS cutoff FROM served_lists)
    SELECT list_id, n_relevant, prec, rec, ap, ndcg FROM {_with_ranking_metrics("shown", "events")}"""

RECOMMENDER_COMPARISON = f"""
    WITH {EVENTS_CTE}, shown AS (SELECT *, unnest([1, 5, 10, 20]) AS cutoff FROM served_lists)
    SELECT recommender, cutoff, metric, count(*) AS n_lists, avg(x) AS mean_value, stddev_pop(x) AS std_value
    FROM (
        SELECT *, unnest(['precision', 'recall', 'map', 'ndcg']) AS metric, unnest([prec, rec, ap, ndcg]) AS x
        FROM {_with_ranking_metrics("shown", "events")}
    ) GROUP BY 1, 2, 3"""

SAVED_MODEL_EVALUATION = f"""
    WITH {EVENTS_CTE}, {SCORE_CTES}, test AS {merged("events")},
    errors AS (
        SELECT model_name, count(*) AS n_answered, sqrt(avg((score - rating) ** 2)) AS rmse
        FROM test JOIN scores USING (user_id, item_id) GROUP BY 1
    ),
    shown AS (
        SELECT model_name, user_id, list(item_id ORDER BY rk) AS item_ids, 10 AS cutoff
        FROM user_factors SEMI JOIN test USING (user_id)
        LEFT JOIN ({factor_lists("scores")}) USING (model_name, user_id)
        GROUP BY 1, 2
    ),
    means AS (SELECT model_name, count(*) AS n_users, {_MEAN_METRICS} FROM {_with_ranking_metrics("shown", "test")} GROUP BY 1)
    SELECT model_name, coalesce(n_answered, 0) AS n_answered, rmse, coalesce(n_users, 0) AS n_users,
        prec, rec, mean_ap, ndcg
    FROM models LEFT JOIN errors USING (model_name) LEFT JOIN means USING (model_name)"""


def _future_metrics_ctes(lists_by_model: dict[str, str]) -> str:
    """Build the CTEs ``names`` (model names) and ``measured`` (metrics per model and clean user who later rates new items)."""
    model_queries = (
        f"SELECT '{name}' AS model, user_id, rk, item_id FROM {relation}"
        for name, relation in lists_by_model.items()
    )
    return f"""
    later AS (FROM events SEMI JOIN clean USING (user_id) ANTI JOIN pairs USING (user_id, item_id)),
    names AS (SELECT unnest({list(lists_by_model)}) AS model),
    entries AS ({" UNION ALL ".join(model_queries)}),
    shown AS (
        SELECT model, user_id, list(item_id ORDER BY rk) AS item_ids, 10 AS cutoff
        FROM names CROSS JOIN (SELECT DISTINCT user_id FROM later) LEFT JOIN entries USING (model, user_id)
        GROUP BY 1, 2
    ),
    measured AS {_with_ranking_metrics("shown", "later")}"""


_BASELINE_LISTS = {"knn": "knn_lists", "popular": "popular_lists"}
_SAVED_MODEL_LISTS = {
    name: f"(FROM saved_lists WHERE model_name = '{name}')"
    for name in ("shop_biased", "shop_plain")
}

KNN_FUTURE_EVALUATION = f"""
    WITH {KNN_MODEL_CTES}, {EVENTS_CTE}, {POPULAR_LIST_CTES}, {_future_metrics_ctes(_BASELINE_LISTS)}
    SELECT model, count(user_id) AS n_users, {_MEAN_METRICS} FROM names LEFT JOIN measured USING (model) GROUP BY model"""

# Covers only the deterministic columns of the recommender comparison.
PAIRED_MEANS = f"""
    WITH {KNN_MODEL_CTES}, {EVENTS_CTE}, {POPULAR_LIST_CTES}, saved_lists AS ({MF_RECOMMEND_UNSEEN}),
    {_future_metrics_ctes(_BASELINE_LISTS | _SAVED_MODEL_LISTS)},
    by_metric AS (
        SELECT model, user_id, unnest(['precision', 'recall', 'map', 'ndcg']) metric, unnest([prec, rec, ap, ndcg]) x
        FROM measured
    )
    SELECT a.model AS model_a, b.model AS model_b, metric, count(*) AS n_users, avg(a.x) AS mean_a, avg(b.x) AS mean_b,
        stddev_pop(a.x - b.x) / sqrt(count(*)) AS std_error
    FROM by_metric a JOIN by_metric b USING (user_id, metric) WHERE a.model < b.model GROUP BY 1, 2, 3"""
