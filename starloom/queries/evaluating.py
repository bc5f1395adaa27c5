"""Queries that evaluate and compare models and served recommendation lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import N_FOLDS, N_NEIGHBOURS
from starloom.functions.metrics import RANKING_METRICS
from starloom.models.factors import FactorModels
from starloom.models.neighbours import NearestItems
from starloom.operators import ranking_quality, splits
from starloom.operators.cleaning import PAIR_KEYS, valid_ratings
from starloom.operators.matrix import RatingMatrix
from starloom.plans import backtesting, evaluation, held_out, tuning, validation
from starloom.queries import inputs
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.tables import read_table


def evaluate_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models on one held-out rating per user."""
    return evaluation.leave_one_out(
        spark, inputs.history_path(data_dir), new_scratch_path(spark, "evaluation")
    )


def evaluate_user_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three models on five per-user folds; return each metric's mean and standard deviation."""
    return evaluation.cross_validate(
        spark, inputs.history_path(data_dir), new_scratch_path(spark, "evaluation")
    )


def validate_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the evaluation with two models fitted on all ratings and tested on one rating per user."""
    return validation.validate(
        spark,
        inputs.history_path(data_dir),
        new_scratch_path(spark, "validation"),
        "leave_one_out",
    )


def validate_global_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the evaluation with two models fitted on all ratings and tested on five global folds."""
    return validation.validate(
        spark,
        inputs.history_path(data_dir),
        new_scratch_path(spark, "validation"),
        "global_kfold",
    )


def validate_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-out validation with the test ratings excluded from both models' training data."""
    output_dir = new_scratch_path(spark, "validation")
    return validation.validate(
        spark, inputs.history_path(data_dir), output_dir, "leave_one_out", refit=True
    )


def corated_leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much test-set leakage understates the common-rater model's rating error."""
    return validation.leakage_gap(inputs.clean(spark, data_dir))


def knn_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-to-item model's metrics on each user's held-out rating."""
    return held_out.with_measures(
        held_out.neighbour_scores(*_fit_without_last_rating(spark, data_dir))
    )


def rmse_conventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the item-to-item model's RMSE under different ways of handling missing predictions."""
    model, test = _fit_without_last_rating(spark, data_dir)
    return held_out.rmse_by_convention(model.predict(test))


def knn_kfold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-to-item model's out-of-fold prediction and recommendation rank for every clean rating."""
    folds = held_out.OutOfFold.of(
        splits.user_folds(inputs.clean(spark, data_dir)), N_FOLDS
    )
    return folds.neighbour_scores(N_NEIGHBOURS)


def knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the item-to-item model on held-out ratings for several neighbour counts."""
    return tuning.sweep_neighbour_counts(inputs.clean(spark, data_dir), (5, 10, 20, 40))


def mf_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biased factor model's held-out error for two factor counts and two regularisation strengths."""
    ratings = inputs.clean(spark, data_dir, with_time=True)
    return tuning.search_factor_parameters(
        ratings, factor_counts=(20, 40), penalty_percents=(10, 2), n_passes=15
    )


def list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and NDCG at 10 for every served list against later ratings."""
    scored = ranking_quality.score_served_lists(
        *_load_served_and_relevant(spark, data_dir)
    )
    return scored.select("list_id", "n_relevant", *RANKING_METRICS)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of the four ranking metrics per external recommender and cutoff."""
    group_keys = ["recommender", "cutoff"]
    scored = ranking_quality.score_served_lists(
        *_load_served_and_relevant(spark, data_dir), cutoffs=(1, 5, 10, 20)
    )
    summary = ranking_quality.mean_and_spread(
        ranking_quality.as_metric_rows(scored, group_keys), group_keys
    )
    return summary.withColumnRenamed("n_values", "n_lists")


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each saved factor model on later ratings; return its rating error and ranking metrics."""
    models = FactorModels.from_tables(spark, data_dir)
    return backtesting.backtest_factor_models(
        models, read_table(spark, data_dir, "rating_feed")
    )


def knn_future_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest item-to-item recommendations and the popularity baseline on the new items that users rated later."""
    matrix, pairs = run_concurrently(
        spark,
        *(partial(loader, spark, data_dir) for loader in (inputs.matrix, inputs.pairs))
    )
    feed = read_table(spark, data_dir, "rating_feed")
    return backtesting.backtest_against_popularity(
        NearestItems.fit(matrix), pairs, feed
    )


def model_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommenders pairwise on later ratings, with a confidence interval for each metric difference."""
    matrix, pairs = run_concurrently(
        spark,
        *(partial(loader, spark, data_dir) for loader in (inputs.matrix, inputs.pairs))
    )
    factor_models = FactorModels.from_tables(spark, data_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    model_names = [inputs.BIASED_MODEL_NAME, inputs.PLAIN_MODEL_NAME]
    return backtesting.compare_recommenders(
        NearestItems.fit(matrix), factor_models, model_names, pairs, feed
    )


def _fit_without_last_rating(
    spark: SparkSession, data_dir: str
) -> tuple[NearestItems, DataFrame]:
    train, test = splits.leave_last_out_split(inputs.clean(spark, data_dir))
    return NearestItems.fit(RatingMatrix.build(train)), test


def _load_served_and_relevant(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    relevant = (
        valid_ratings(read_table(spark, data_dir, "rating_feed"))
        .select(PAIR_KEYS)
        .distinct()
    )
    return read_table(spark, data_dir, "served_lists"), materialize(
        relevant, "relevant"
    )
