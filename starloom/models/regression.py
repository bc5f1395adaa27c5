"""Ridge regression that predicts a rating from the user mean, the item mean and the k-NN estimate."""

from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from starloom.defaults import REG_PARAM, DEFAULT_RATING_SCALE, RatingScale
from starloom.functions.stars import clamp
from starloom.models.neighbours import NearestItems
from starloom.operators.cleaning import PAIR_KEYS
from starloom.operators.relational import lookup
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.versions import Version

FEATURES = ("user_mean", "item_mean", "knn_mean")


@dataclass(frozen=True)
class HistoryFeatures:
    """User and item features derived from the rating history. Missing values are imputed with the global mean."""

    user_means: DataFrame
    item_means: DataFrame
    neighbours: NearestItems
    mean_rating: float

    @classmethod
    def of(cls, ratings: DataFrame, knn_model: NearestItems) -> "HistoryFeatures":
        """Compute the user, item and global means from deduplicated ratings."""
        user_means = materialize(
            ratings.groupBy("user_id").agg(avg("rating").alias("user_mean")),
            "user_means",
        )
        item_means = ratings.groupBy("item_id").agg(
            avg("rating").alias("item_mean"), count("*").alias("n")
        )
        item_means, metrics = materialize_with_metrics(
            item_means, "item_means", mean="sum(item_mean * n) / sum(n)"
        )
        return cls(user_means, item_means.drop("n"), knn_model, float(metrics["mean"]))

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns to ``user_id, item_id`` rows. Keys may be null, unknown or duplicated."""
        knn_means = self.neighbours.weighted_means(
            df.select(PAIR_KEYS).distinct()
        ).withColumnRenamed("mean", "knn_mean")
        df = df.join(self.user_means, "user_id", "left").join(
            self.item_means, "item_id", "left"
        )
        return lookup(df, knn_means, PAIR_KEYS, "left").fillna(
            self.mean_rating, list(FEATURES)
        )


@dataclass(frozen=True)
class RatingRegression:
    """Linear model with an intercept and one weight per feature. The intercept is None for an empty training set."""

    intercept: float | None
    weights: dict[str, float]
    scale: RatingScale = DEFAULT_RATING_SCALE

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        reg_param: float = REG_PARAM,
        scale: RatingScale = DEFAULT_RATING_SCALE,
    ) -> "RatingRegression":
        """Fit in one pass, minimising the mean squared error on ``rating`` with L2 regularisation ``reg_param``."""
        columns, n = (*FEATURES, "rating"), len(FEATURES)
        covariances = [
            covar_pop(feature, column) for feature, column in product(FEATURES, columns)
        ]
        means, covariances = df.agg(
            array(*map(avg, columns)), array(*covariances)
        ).first()
        if means[0] is None:
            return cls(None, dict.fromkeys(FEATURES, 0.0), scale)
        cov_matrix = np.reshape(covariances, (n, n + 1))
        weights = np.linalg.solve(
            cov_matrix[:, :n] + reg_param * np.eye(n), cov_matrix[:, n]
        )
        return cls(
            float(means[n] - weights @ means[:n]),
            dict(zip(FEATURES, weights.tolist())),
            scale,
        )

    def save(self, spark: SparkSession, path: str) -> "RatingRegression":
        """Atomically overwrite the model at ``path`` and return it reloaded."""
        Version.latest(spark, path).emptied().publish(
            "regression", facts={"regression": asdict(self)}
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingRegression":
        """Load a model written by :meth:`save`."""
        metadata = Version.latest(spark, path).facts
        if "regression" not in metadata:
            raise ValueError(f"{path} holds no saved regression")
        return cls(**RatingScale.restored(metadata["regression"]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``estimate``, the fitted value clamped to the rating scale. Requires the ``FEATURES`` columns."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        raw_score = sum(terms, lit(self.intercept).cast("double"))
        return df.withColumn(
            "estimate", clamp(raw_score, self.scale.low, self.scale.high)
        )
