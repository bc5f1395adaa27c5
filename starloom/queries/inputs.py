"""Input loaders and constants shared across queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.models.neighbours import NearestItems, NeighbourModel
from starloom.operators import cleaning
from starloom.operators.matrix import RatingMatrix
from starloom.plans import preparation, training
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.tables import read_table, table_path

# Saved models used by single-model queries.
PLAIN_MODEL_NAME = "shop_plain"
BIASED_MODEL_NAME = "shop_biased"
# Fraction of the exact top matches that approximate searches are allowed to miss.
MISS_RATE = 0.05
# Train/test cutoff (UTC): feed events from this time on are used to evaluate a retrained model, not to train it.
CUTOFF_TIME = datetime(2024, 1, 8)


def history_path(data_dir: str) -> str:
    """Return the path to the raw rating history."""
    return table_path(data_dir, "ratings_raw")


def pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the history's deduplicated user-item pairs with the requested aggregate columns."""
    deduplicated = cleaning.merge_raw_history(
        read_table(spark, data_dir, "ratings_raw")
    )
    return materialize(deduplicated.select(*cleaning.PAIR_KEYS, *columns), "pairs")


def clean(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    """Load and clean the rating history."""
    return preparation.load_clean_ratings(
        spark, history_path(data_dir), with_time=with_time
    )


def matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the clean ratings as an encoded rating matrix for training."""
    return preparation.load_matrix(spark, history_path(data_dir))


def load_saved_neighbour_model(
    spark: SparkSession, data_dir: str, kind: str = NearestItems.kind
) -> NeighbourModel:
    """Train an item-to-item model, save it to scratch space, and return the reloaded model."""
    return training.train_neighbours(
        spark, history_path(data_dir), new_scratch_path(spark, "model"), kind=kind
    )


def vectors(
    spark: SparkSession, data_dir: str, side: str, model_name: str = BIASED_MODEL_NAME
) -> DataFrame:
    """Load the user or item factor vectors of one saved model."""
    factors = read_table(spark, data_dir, f"{side}_factors")
    return factors.filter(factors.model_name == model_name)
