"""Compress vectors to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

The codebooks are fitted on all rows using exact integer arithmetic, so they are independent of partitioning and row
order. Vectors are never shuffled during an iteration. Each iteration reads them with their distance bounds from the
previous iteration's output, rescans only the subvectors that the bounds cannot prune, and sends the driver the deltas
of the centroid sums, one value per codebook component.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    forall,
    lit,
    posexplode,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from starloom.llm.columns import as_column
from starloom.llm.kernels import codebooks as kernel
from starloom.llm.storage import load_model, save_model
from starloom.sources.scratch import materialize, separate_scratch

_ARTIFACT_KIND = "codebooks"


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids. ``entries`` is indexed by subvector, centroid and dimension, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def encode(self, vector: Column | str) -> Column:
        """Encode any vector as ``struct<code, error>`` (see :func:`compress_vectors`), or null if it is invalid."""
        centroids, scale = self.entries, self.scale
        if not centroids.size:
            raise ValueError("these codebooks were fitted on no vectors")
        encode_udf = arrow_udf(
            lambda vectors: kernel.encode(vectors, scale, centroids),
            "code binary, error bigint",
        )
        return encode_udf(when(is_valid_vector(vector), as_column(vector)))

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, mapping each integer to the midpoint of its quantisation interval."""
        centroids = lit(((self.entries + 0.5) / self.scale).tolist())
        indexes = (
            conv(F.hex(substring(code, i + 1, 1)), 16, 10)
            for i in range(len(self.entries))
        )
        return concat(
            *(centroids[i][index.cast("int")] for i, index in enumerate(indexes))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks to ``path``, overwriting any existing ones."""
        save_model(
            spark, path, _ARTIFACT_KIND, {"entries": self.entries}, scale=self.scale
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by :meth:`save`."""
        arrays, metadata = load_model(spark, path, _ARTIFACT_KIND)
        return cls(arrays["entries"], metadata["scale"])


@dataclass(frozen=True)
class CompressionResult:
    """A table's ``codes``, the fitted ``codebooks``, and the number of subvectors rescanned in each iteration."""

    codes: DataFrame
    codebooks: Codebooks
    n_rescanned: list[int]


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return coalesce(is_finite, lit(False))


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 8,
    n_centroids: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
) -> CompressionResult:
    """Fit codebooks on the ``embedding`` of all rows, and replace that column with ``code`` and ``error``.

    Components are quantised to ``floor(scale * x)``, and each vector is split into ``n_parts`` subvectors. Codebooks
    are initialised from the vectors with the smallest ``vec_id``. Each of the ``n_rounds`` k-means iterations assigns
    every subvector to its nearest centroid (ties go to the lower index) and updates each non-empty cluster's centroid
    to its floored mean. A final assignment produces ``code``, one byte per subvector, and ``error``, the squared
    distance in fixed-point units.

    Rows whose vector is null or has a null or non-finite component are dropped. Shorter vectors, including empty ones,
    are zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. Duplicate rows are all counted.
    During initialisation, null ids sort last and ties are broken by vector. With fewer rows than ``n_centroids``, each
    codebook has one centroid per row, and empty input gives empty output. Other columns are preserved, unless they are
    named ``code`` or ``error``. Raises ``ValueError`` if components are too large for exact 64-bit distances.
    """
    if not (1 <= n_centroids <= 256 and 0 <= n_rounds <= 255 and n_parts >= 1):
        raise ValueError(
            "a fit needs at least one part, 1 to 256 entries and 0 to 255 rounds"
        )
    spark = vectors.sparkSession
    passthrough_cols = [
        name
        for name in vectors.columns
        if name.lower() not in ("embedding", "code", "error")
    ]
    row = struct(*(f"`{name.replace('`', '``')}`" for name in passthrough_cols)).alias(
        "row"
    )
    state = vectors.filter(is_valid_vector("embedding")).select(
        row, col("embedding").alias("vector")
    )

    def build_schema(fields_ddl: str) -> StructType:
        return StructType([state.schema["row"], *StructType.fromDDL(fields_ddl)])

    initial_centroids, storage_dtype = _init_codebooks(
        state, n_parts, n_centroids, scale
    )
    history = [initial_centroids]
    totals = 0
    rescan_counts = []
    previous_dir = None
    for _ in range(n_rounds if initial_centroids.size else 0):
        iteration = kernel.KMeansIteration(np.array(history), scale, storage_dtype)
        updated = state.mapInArrow(
            iteration.update,
            build_schema("points binary, bounds binary, changes array<bigint>"),
        )
        with separate_scratch(spark) as scratch_dir:
            state = materialize(updated, "bounds")
        if previous_dir:
            previous_dir.remove()
        *deltas, n_rescanned = _sum_changes(state)
        totals = totals + np.reshape(deltas, (*initial_centroids.shape[:2], -1))
        sums, counts = totals[..., :-1], totals[..., -1:]
        history.append(np.where(counts > 0, sums // np.maximum(counts, 1), history[-1]))
        rescan_counts.append(n_rescanned)
        state, previous_dir = state.drop("changes"), scratch_dir

    iteration = kernel.KMeansIteration(np.array(history), scale, storage_dtype)
    codes = materialize(
        state.mapInArrow(iteration.finish, build_schema("code binary, error bigint")),
        "codes",
    )
    if previous_dir:
        previous_dir.remove()
    return CompressionResult(
        codes.select("row.*", "code", "error"),
        Codebooks(history[-1], scale),
        rescan_counts,
    )


def _init_codebooks(
    df: DataFrame, n_parts: int, n_centroids: int, scale: int
) -> tuple[np.ndarray, str]:
    """Return the initial codebooks and the narrowest integer dtype that fits every component."""
    max_dim, max_abs = df.selectExpr(
        "nvl(max(size(vector)), 0)",
        "nvl(max(double(greatest(array_max(vector), -array_min(vector)))), 0)",
    ).first()
    subvector_dim = max(1, math.ceil(max_dim / n_parts))
    max_scaled = scale * max_abs + 1
    if 2 * max_scaled >= math.sqrt(2**63 / (n_parts * subvector_dim)):
        raise ValueError(
            f"components up to {max_abs} are too large for exact distances; lower the scale"
        )
    seed_rows = (
        df.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .select("vector")
        .take(n_centroids)
    )
    seed_vectors = pa.array([row.vector for row in seed_rows], pa.list_(pa.float64()))
    storage_dtype = np.min_scalar_type(-math.ceil(max_scaled)).str
    return (
        kernel.to_fixed_point(seed_vectors, scale, n_parts, subvector_dim).transpose(
            1, 0, 2
        ),
        storage_dtype,
    )


def _sum_changes(state: DataFrame) -> list[int]:
    """Return the element-wise sum of all ``changes`` arrays."""
    sums = state.select(posexplode("changes")).groupBy("pos").sum("col")
    return [total for _, total in sorted(sums.collect())]
