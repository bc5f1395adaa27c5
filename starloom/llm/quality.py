"""Score text quality with supervised subword embeddings."""

import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod

from starloom.kernels.arrays import flatten_lists
from starloom.llm.columns import apply_text_kernel
from starloom.llm.kernels.subwords import SubwordConfig, average_slice
from starloom.llm.storage import load_model, save_model
from starloom.llm.training import labelled_sample
from starloom.operators.blocks import by_block
from starloom.sources.scratch import materialize_with_metrics, passing_scratch

MAX_TRAINING_ROWS = 12_000
SHARD_BYTES = 6_000_000

_BYTES_PER_EXAMPLE = 1024
_SLICES_SCHEMA = "slice bigint, values array<float>"


@dataclass(frozen=True)
class QualityClassifier:
    """Softmax classifier over the averaged embeddings of a text's hashed words, word bigrams and character n-grams."""

    spec: SubwordConfig
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        spec: SubwordConfig = SubwordConfig(),
        shard_bytes: int = SHARD_BYTES,
    ) -> "QualityClassifier":
        """Train on at most ``max_rows`` documents that have a ``label`` in ``labels``: 0 for bad, 1 for good.

        The sample is partitioned into shards of bounded size. Each shard runs stochastic gradient descent in its own
        task from the same initial parameters, and the results are averaged (Zinkevich et al., 2010). Null ids and
        null or out-of-range labels are ignored. With no training data, every text scores 0.5.
        """
        labels = labels.select("doc_id", col("label").cast("int")).filter(
            f"label >= 0 AND label < {spec.n_classes}"
        )
        with passing_scratch(docs.sparkSession):
            size_expr = f"sum(coalesce(octet_length(text), 0) + {_BYTES_PER_EXAMPLE})"
            sample, metrics = materialize_with_metrics(
                labelled_sample(docs, labels, max_rows), "sample", n_bytes=size_expr
            )
            n_shards = math.ceil(metrics["n_bytes"] / shard_bytes)
            if not n_shards:
                return cls(spec, spec.initial_parameters())
            shards = by_block(
                sample.withColumn("block", pmod("rank", n_shards).cast("int")), n_shards
            )
            shard_params = shards.applyInArrow(
                lambda shard: spec.train_shard(shard), _SLICES_SCHEMA
            )
            averaged_params = (
                shard_params.groupBy("slice")
                .applyInArrow(average_slice, _SLICES_SCHEMA)
                .toArrow()
            )
        return cls(spec, flatten_lists(averaged_params.sort_by("slice")["values"]))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        save_model(
            spark,
            model_dir,
            "quality",
            {"parameters": self.parameters},
            **asdict(self.spec),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityClassifier":
        """Load a model written by :meth:`save`."""
        arrays, spec = load_model(spark, model_dir, "quality")
        return cls(
            SubwordConfig(
                **spec | {"character_orders": tuple(spec["character_orders"])}
            ),
            arrays["parameters"],
        )

    def probabilities(self, text: Column | str) -> Column:
        """Return an array of class probabilities computed from the full text. Null is treated as an empty string."""
        embeddings, output_weights = self.spec.unpack(self.parameters)
        return apply_text_kernel(
            partial(self.spec.probabilities, output_weights @ embeddings.T),
            "array<double>",
            text,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. It depends only on the text, so duplicates score the same."""
        return self.probabilities(text)[1]
