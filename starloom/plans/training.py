"""Jobs that train and save models from raw ratings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.defaults import (
    TOP_N,
    N_NEIGHBOURS,
    N_ITERATIONS,
    SCORE_DECIMALS,
    SEED,
    DEFAULT_RATING_SCALE,
    LEARNING_RATE,
    RatingScale,
)
from starloom.models.factors import FactorModels, fold_in_users
from starloom.models.implicit import N_COMPANIONS, CompanionItems
from starloom.models.neighbours import (
    AllItems,
    CommonRaterItems,
    NearestItems,
    NeighbourModel,
)
from starloom.models.regression import HistoryFeatures, RatingRegression
from starloom.operators import cleaning
from starloom.operators.blocks import run_concurrently_if_small
from starloom.operators.cleaning import (
    PAIR_KEYS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    merge_duplicates,
    valid_events,
)
from starloom.operators.factorisation import FactorSpec, Training
from starloom.operators.gradient_descent import StratifiedDescent
from starloom.operators.matrix import RatingMatrix
from starloom.operators.model_reports import neighbour_changes
from starloom.plans.preparation import (
    build_clean_matrix,
    load_clean_ratings,
    load_matrix,
)
from starloom.sources.rating_files import read_raw_ratings
from starloom.sources.scratch import materialize, passing_scratch, releases_scratch
from starloom.sources.tables import SCHEMAS, write_table

PLAIN_MODEL_SPEC = FactorSpec("mf", biased=False)
BIASED_MODEL_SPEC = FactorSpec("mf_bias", biased=True)


@releases_scratch
def train_neighbours(
    spark: SparkSession,
    ratings_path: str,
    model_dir: str,
    k: int = N_NEIGHBOURS,
    kind: str = NearestItems.kind,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scale: RatingScale = DEFAULT_RATING_SCALE,
) -> NeighbourModel:
    """Fit and save an item-to-item model of kind ``nearest``, ``full`` or ``corated``; return the reloaded model."""
    trainers = {
        NearestItems.kind: lambda matrix: NearestItems.fit(matrix, k, scale),
        AllItems.kind: lambda matrix: AllItems.fit(matrix, scale),
        CommonRaterItems.kind: lambda matrix: CommonRaterItems.fit(matrix, k, scale),
    }
    if kind not in trainers:
        raise ValueError(f"the kind must be one of {sorted(trainers)}, not {kind!r}")
    return trainers[kind](load_matrix(spark, ratings_path, thresholds)).save(model_dir)


def refresh_neighbours(
    spark: SparkSession,
    ratings_path: str,
    feed: DataFrame,
    model_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Retrain a saved nearest-items model on the history plus the feed, overwrite it, and return the neighbour changes.

    This is a full refit: one new rating of a popular item changes its norm, affecting nearly every neighbour list it is in.
    """
    old_model = NearestItems.load(spark, model_dir)
    history = read_raw_ratings(spark, ratings_path)
    combined = history.unionByName(
        feed.dropDuplicates(["event_id"]).select(history.columns)
    )
    with passing_scratch(spark):
        new_model = NearestItems.fit(
            build_clean_matrix(combined, thresholds), old_model.k, old_model.scale
        ).save(model_dir)
    return neighbour_changes(old_model.similarities(), new_model.similarities())


@releases_scratch
def train_factors(
    spark: SparkSession,
    ratings_path: str,
    model_dir: str,
    spec: FactorSpec,
    n_iterations: int = N_ITERATIONS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> FactorModels:
    """Fit and save a factor model; return the reloaded model."""
    return FactorModels.fit(
        load_matrix(spark, ratings_path, thresholds), [spec], n_iterations
    ).save(model_dir)


@releases_scratch
def train_factors_by_descent(
    spark: SparkSession,
    ratings_path: str,
    model_dir: str,
    specs: Sequence[FactorSpec],
    n_iterations: int = N_ITERATIONS,
    learning_rate: float = LEARNING_RATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    seed: int = SEED,
) -> FactorModels:
    """Fit factor models in a single stochastic gradient descent run and save them; return the reloaded models."""
    sgd = StratifiedDescent(
        load_matrix(spark, ratings_path, thresholds), specs, learning_rate, seed
    )
    return FactorModels.from_training(sgd.run_to(n_iterations)).save(model_dir)


def train_model_suite(
    ratings: DataFrame,
    models_dir: str,
    scale: RatingScale = DEFAULT_RATING_SCALE,
    n_iterations: int = N_ITERATIONS,
) -> None:
    """Fit the ``knn``, ``corated`` and ``mf_bias`` models on clean ratings and save each with the rating scale."""
    with passing_scratch(ratings.sparkSession):
        matrix = RatingMatrix.build(ratings)
        spec = replace(BIASED_MODEL_SPEC, scale=scale)
        run_concurrently_if_small(
            ratings.sparkSession,
            matrix.shape.n_ratings,
            lambda: NearestItems.fit(matrix, scale=scale).save(f"{models_dir}/knn"),
            lambda: CommonRaterItems.fit(matrix, scale=scale).save(
                f"{models_dir}/corated"
            ),
            lambda: FactorModels.fit(matrix, [spec], n_iterations).save(
                f"{models_dir}/mf_bias"
            ),
        )


@releases_scratch
def train_factors_resumably(
    spark: SparkSession,
    ratings_path: str,
    work_dir: str,
    spec: FactorSpec,
    n_iterations: int = N_ITERATIONS,
    stop_after: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Fit a factor model, checkpointing after every iteration; return the progress per iteration.

    If ``work_dir/state`` contains a checkpoint, the job resumes from it without reading the ratings.
    The final model is saved to ``work_dir/model``.
    """
    training = Training.resume(spark, f"{work_dir}/state")
    if training is None:
        training = Training.start(
            load_matrix(spark, ratings_path, thresholds), [spec], f"{work_dir}/state"
        )
    elif training.specs != [spec]:
        raise ValueError(
            f"{work_dir} holds the training of another model: {training.specs}"
        )
    training.run_to(min(stop_after or n_iterations, n_iterations), save_every=1)
    if training.passes_done == n_iterations:
        FactorModels.from_training(training).save(f"{work_dir}/model")
    return training.progress().drop("model_name")


@releases_scratch
def publish_recommendations(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    spec: FactorSpec = BIASED_MODEL_SPEC,
    n_iterations: int = N_ITERATIONS,
    top_n: int = TOP_N,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Fit and save ``model`` on clean ratings; overwrite ``lists`` with each user's top unseen items and return them."""
    matrix = load_matrix(spark, ratings_path, thresholds)
    model = FactorModels.fit(matrix, [spec], n_iterations).save(f"{output_dir}/model")
    recommendations = model.recommend(top_n, seen=matrix.ratings()).drop("model_name")
    # Round to the precision used for ranking so that published scores are non-increasing within each list.
    return write_table(
        recommendations.withColumn("raw_score", F.round("raw_score", SCORE_DECIMALS)),
        f"{output_dir}/lists",
    )


@releases_scratch
def publish_implicit(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    n_companions: int = N_COMPANIONS,
    top_n: int = TOP_N,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Fit and save an implicit-feedback ``model``; overwrite ``lists`` with next-item recommendations and return them."""
    pairs = load_clean_ratings(spark, ratings_path, thresholds, with_time=False)
    model = CompanionItems.fit(pairs, n_companions).save(f"{output_dir}/model")
    return write_table(model.recommend(top_n), f"{output_dir}/lists")


def train_regression(
    spark: SparkSession,
    ratings_path: str,
    feed: DataFrame,
    model_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> tuple[RatingRegression, HistoryFeatures]:
    """Fit a regression on history features for the feed's new user-item pairs; return the saved model and its features."""
    pairs = cleaning.merge_raw_history(read_raw_ratings(spark, ratings_path))
    pairs = materialize(pairs.select(*PAIR_KEYS, "rating"), "pairs")
    matrix = RatingMatrix.build(
        cleaning.filter_frequent(pairs, "user_id", thresholds.min_user),
        thresholds.min_item,
    )
    features = HistoryFeatures.of(pairs, NearestItems.fit(matrix).computed())
    new_pairs = materialize(
        merge_duplicates(valid_events(feed)).join(pairs, PAIR_KEYS, "left_anti"),
        "later",
    )
    return (
        RatingRegression.fit(features.added_to(new_pairs)).save(spark, model_dir),
        features,
    )


def fold_in(
    feed: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    model_name: str,
    output_dir: str,
) -> DataFrame:
    """Compute factors for feed users missing from a plain model, without modifying the model.

    Writes the vectors with the ``user_factors`` table schema and returns them in double precision.
    """
    new_user_factors = materialize(
        fold_in_users(merge_duplicates(valid_events(feed)), user_factors, item_factors),
        "folded",
    )
    columns = {
        "model_name": lit(model_name),
        "bias": lit(None),
        "features": col("weights"),
    }
    write_table(
        new_user_factors.withColumns(columns).to(
            StructType.fromDDL(SCHEMAS["user_factors"])
        ),
        output_dir,
    )
    return new_user_factors
