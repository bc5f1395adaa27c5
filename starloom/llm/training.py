"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    crc32,
    lit,
    xxhash64,
)

from starloom.operators.relational import broadcast_if_small, lookup, top_n
from starloom.sources.scratch import materialize_with_metrics

_BYTES_PER_LABEL = 128


def is_held_out(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether an id belongs to ``fold``, based on the CRC-32 of its string form. Null ids belong to no fold."""
    return (crc32(concat(doc_id, lit("")).cast("binary")) % n_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, per_label: bool = False
) -> DataFrame:
    """Return the ``text`` and ``label`` of the first ``max_rows`` labelled documents by ``rank``, a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` columns. With ``per_label``, the limit applies to each label. Null ids and
    null labels are ignored, and duplicate ids are deduplicated by taking the maximum label and text. Sampling uses
    only the ids, so only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    ranked = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("rank", xxhash64("doc_id"))
    )
    stratum = (col("label") if per_label else lit("all")).alias("stratum")
    stratum_sizes = valid_labels.groupBy(stratum).agg(
        approx_count_distinct("doc_id").alias("n_ids")
    )
    # Hashes are uniform, so the top rows fall well below this cutoff and only about 2 * max_rows reach a single task.
    prefilter_sql = f"rank / pow(2, 64) + 0.5 <= {2 * max_rows + 64} / n_ids"
    candidates = lookup(ranked.select("*", stratum), stratum_sizes, "stratum").filter(
        prefilter_sql
    )
    sampled = top_n(candidates, ["stratum"], ["rank", "doc_id"], max_rows)
    sampled, metrics = materialize_with_metrics(
        sampled.select("doc_id", "label", "rank"), "chosen", n="count(*)"
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, metrics["n"] * _BYTES_PER_LABEL), "doc_id"
    )
    return texts.groupBy("rank", "label").agg(F.max("text").alias("text"))
