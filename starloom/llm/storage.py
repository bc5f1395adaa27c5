"""Persist fitted classifiers so that they can be trained once and applied to many corpora."""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from starloom.sources.versions import Version


def save_model(
    spark: SparkSession,
    model_dir: str,
    kind: str,
    arrays: Mapping[str, np.ndarray],
    **facts,
) -> None:
    """Atomically replace the model in ``model_dir``, storing ``facts`` as its metadata."""
    archive = BytesIO()
    np.savez(archive, **arrays)
    archive_df = spark.createDataFrame(pa.table({"archive": [archive.getvalue()]}))
    Version.latest(spark, model_dir).emptied().publish(
        kind, replace={"arrays": archive_df}, facts=facts
    )


def load_model(
    spark: SparkSession, model_dir: str, kind: str
) -> tuple[Mapping[str, np.ndarray], dict]:
    """Return the saved model's arrays and metadata. Raise ``ValueError`` if no model of this ``kind`` is found."""
    version = Version.latest(spark, model_dir)
    if version.label != kind:
        raise ValueError(f"{model_dir} holds no saved {kind} model")
    return np.load(BytesIO(version.table("arrays").first().archive)), version.facts
