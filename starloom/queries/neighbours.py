"""Queries for training and scoring item-based KNN models, plus the popularity baseline."""

from pyspark.sql import DataFrame, SparkSession

from starloom.models.neighbours import AllItems, CommonRaterItems, NearestItems
from starloom.operators import similarity
from starloom.operators.cleaning import HAS_IDS, PAIR_KEYS, merge_raw_ratings
from starloom.operators.matrix import RatingMatrix
from starloom.operators.model_reports import list_coverage
from starloom.operators.popularity import most_rated_unseen
from starloom.operators.sequences import next_items
from starloom.plans import backtesting, training
from starloom.queries import inputs
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.tables import read_table


def train_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 20 nearest neighbours by cosine similarity from the saved item KNN model."""
    return inputs.load_saved_neighbour_model(spark, data_dir).similarities()


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an integer rating for each request using the saved item KNN model."""
    predictions = inputs.load_saved_neighbour_model(spark, data_dir).predict(
        read_table(spark, data_dir, "score_requests")
    )
    return predictions.select("request_id", "prediction", "n_used")


def knn_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items for each user in the cleaned ratings using the saved item KNN model."""
    return inputs.load_saved_neighbour_model(spark, data_dir).recommend()


def knn_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-10 recommendation with its highest-weighted rating, for "because you rated ..." captions."""
    model = inputs.load_saved_neighbour_model(spark, data_dir)
    return model.explain(model.recommend())


def knn_recommend_light_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 items for low-activity users dropped by cleaning, using their ratings and the KNN model."""
    matrix = inputs.matrix(spark, data_dir)
    raw_ratings = read_table(spark, data_dir, "ratings_raw")
    light_user_ratings = merge_raw_ratings(
        matrix.of_other_users(raw_ratings.filter(HAS_IDS))
    ).select(*PAIR_KEYS, "rating")
    return NearestItems.fit(matrix).recommend_from(
        materialize(light_user_ratings, "pairs")
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the item KNN model recommends each item, if at all, alongside the item's popularity."""
    matrix = inputs.matrix(spark, data_dir)
    return list_coverage(
        matrix.items, NearestItems.fit(matrix).recommend(), matrix.shape.n_users
    )


def refresh_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved model's neighbour lists before and after refreshing it with the rating feed."""
    history_path = inputs.history_path(data_dir)
    model_dir = new_scratch_path(spark, "model")
    training.train_neighbours(spark, history_path, model_dir)
    return training.refresh_neighbours(
        spark, history_path, read_table(spark, data_dir, "rating_feed"), model_dir
    )


def item_cosine_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nonzero item-pair cosine similarities from the saved full model."""
    model = inputs.load_saved_neighbour_model(spark, data_dir, AllItems.kind)
    return model.similarities().selectExpr("item_id", "neighbour_id AS other_id", "sim")


def knn_predict_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an integer rating for each request using all items that the user rated."""
    predictions = AllItems.fit(inputs.matrix(spark, data_dir)).predict(
        read_table(spark, data_dir, "score_requests")
    )
    return predictions.select("request_id", "prediction")


def knn_recommend_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unseen items with the full model and return the top 10 for each user."""
    return AllItems.fit(inputs.matrix(spark, data_dir)).recommend()


def corated_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each item pair over only the users who rated both items."""
    matrix = inputs.matrix(spark, data_dir)
    return _to_item_pairs(
        matrix,
        similarity.common_rater_cosines(matrix, later_items_only=True),
        "n_common",
        "sim",
    )


def corated_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a real-valued rating for each request from the 20 most similar items that the user rated."""
    model = CommonRaterItems.fit(inputs.matrix(spark, data_dir))
    return model.predict(read_table(spark, data_dir, "score_requests")).select(
        "request_id", "estimate", "n_used"
    )


def corated_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unseen items by predicted rating under the common-rater model."""
    return CommonRaterItems.fit(inputs.matrix(spark, data_dir)).recommend()


def approx_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs from the unfiltered catalogue with an estimated cosine similarity of at least 0.3."""
    matrix = RatingMatrix.build(inputs.pairs(spark, data_dir, "rating"))
    return _to_item_pairs(
        matrix, similarity.estimate_similar_pairs(matrix, min_sim=0.3), "sim"
    )


def popular_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most rated unseen items to every user, regardless of activity, as a baseline and fallback."""
    return most_rated_unseen(inputs.pairs(spark, data_dir))


def implicit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 items per user from implicit feedback, and flag those that the user later rated."""
    recommendations = training.publish_implicit(
        spark, inputs.history_path(data_dir), new_scratch_path(spark, "published")
    )
    return backtesting.with_later_hits(
        recommendations, read_table(spark, data_dir, "rating_feed")
    )


def next_item_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the 10 items that its raters most often rate on their next visit."""
    return next_items(inputs.pairs(spark, data_dir, "rated_at"))


def _to_item_pairs(
    matrix: RatingMatrix, similarities: DataFrame, *value_cols: str
) -> DataFrame:
    item_pairs = similarity.explode_links_with_ids(matrix, similarities)
    return item_pairs.selectExpr(
        "item_id AS item_a", "neighbour_id AS item_b", *value_cols
    )
