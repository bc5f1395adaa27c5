"""Pair each document with the next in descending id order, for example to compare successive versions of a text."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, xxhash64

from starloom.operators.relational import broadcast_if_small, with_row_index
from starloom.sources.scratch import materialize_with_metrics

# Target number of documents per id range. Ranges grow as needed to keep their count to about ``MAX_RANGES`` at most.
DOCUMENTS_PER_RANGE = 256
MAX_RANGES = 100_000

_BYTES_PER_RANGE = 64


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the document with the next smaller id.

    The smallest id wraps around to the largest. Texts are shuffled once, partitioned by id range. Each range also
    receives a copy of the first document of the following range, so that ``lead`` works across range boundaries.

    Null texts become empty strings, and long texts are not truncated. Rows with duplicate ids are ordered by text, and
    a row with a null id is paired with itself. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    bucketed = _assign_id_ranges(texts.filter("doc_id IS NOT NULL"))
    range_max_ids = with_row_index(
        bucketed.groupBy("run").agg(F.max("doc_id").alias("doc_id")), [desc("run")]
    )
    range_max_ids, metrics = materialize_with_metrics(
        range_max_ids, "heads", n="count(*)"
    )
    next_positions = range_max_ids.selectExpr(
        "run", f"(position + 1) % {max(metrics['n'], 1)} AS position"
    )
    boundary_ids = broadcast_if_small(
        range_max_ids.drop("run").join(next_positions, "position").drop("position"),
        metrics["n"] * _BYTES_PER_RANGE,
    )
    boundary_rows = texts.join(boundary_ids, "doc_id")

    combined = bucketed.withColumn("is_guest", lit(False)).unionByName(
        boundary_rows.withColumn("is_guest", lit(True))
    )
    range_window = Window.partitionBy("run").orderBy("is_guest", desc("doc_id"), "text")
    paired = combined.withColumn("next_text", lead("text").over(range_window)).filter(
        "NOT is_guest"
    )
    null_id_rows = texts.filter("doc_id IS NULL").selectExpr(
        "doc_id", "text", "text AS next_text"
    )
    return paired.select(null_id_rows.columns).union(null_id_rows)


def _assign_id_ranges(df: DataFrame) -> DataFrame:
    """Add a ``run`` column with the index of each row's id range, which increases with the id.

    Split points are sampled from the ids by hash, so range sizes do not depend on how dense or sparse the ids are.
    """
    rows_per_range = max(DOCUMENTS_PER_RANGE, math.ceil(df.count() / MAX_RANGES))
    range_starts = (
        df.filter(xxhash64("doc_id") % rows_per_range == 0)
        .select(col("doc_id").cast("double"))
        .distinct()
    )
    splits = sorted(
        {-math.inf, 0.0, math.inf, *(start for (start,) in range_starts.collect())}
    )
    return Bucketizer(splits=splits, inputCol="doc_id", outputCol="run").transform(df)
