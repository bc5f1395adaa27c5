"""Standard models and settings shared by the named queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.llm.mixing import Mixture, assign_cyclic_weights
from starloom.llm.tables import read_corpus_table
from starloom.llm.tokenizer import BpeTokenizer
from starloom.llm.toxicity import ToxicityClassifier
from starloom.llm.training import is_held_out

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"

# For each label: (number of folds the ids are hashed into, index of the fold held out from training).
HOLDOUT_SPLITS = {"quality": (3, 1), "lang": (5, 0), "toxic": (4, 2)}


def held_out(label: str) -> Column:
    """Return whether a document is in the holdout set used to evaluate this label's model."""
    return is_held_out("doc_id", *HOLDOUT_SPLITS[label])


def get_training_labels(df: DataFrame, label: str) -> DataFrame:
    """Return ``(doc_id, label)`` rows for training a classifier, excluding held-out documents."""
    return df.filter(~held_out(label)).select("doc_id", col(label).alias("label"))


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the labelled documents in ``data_dir``."""
    labels = get_training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    return ToxicityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture that splits the corpus's word count by the standard weights, capped at three epochs per source."""
    return Mixture.plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the standard tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
