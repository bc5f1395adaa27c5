"""Tests for product quantisation against a reference k-means implementation without distance-bound pruning."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starloom.llm.kernels import codebooks as kernel
from starloom.llm.queries import embedding_codes
from starloom.llm.tables import SCHEMAS
from starloom.llm.vector_codes import Codebooks, compress_vectors
from starloom.sources.tables import table_path
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, settings


def reference_product_quantization(
    vectors: list[list[float]],
    n_subspaces: int,
    n_centroids: int,
    n_iterations: int = 6,
) -> tuple[list, list]:
    """Return the codebooks and each vector's code and squared error. Centroids are seeded from the first vectors."""
    sub_dim = math.ceil(max(map(len, vectors)) / n_subspaces)
    padded = [
        [math.floor(4096 * x) for x in vector]
        + [0] * (sub_dim * n_subspaces - len(vector))
        for vector in vectors
    ]
    codebooks, assignments = [], []
    for subspace in range(n_subspaces):
        points = [
            vector[subspace * sub_dim : (subspace + 1) * sub_dim] for vector in padded
        ]
        codebook = points[:n_centroids]
        for iteration in range(n_iterations + 1):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
                    for index, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for index in range(len(codebook) if iteration < n_iterations else 0):
                members = [
                    point
                    for point, (_, cluster) in zip(points, nearest)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ] or codebook[index]
        codebooks.append(codebook)
        assignments.append(nearest)
    return codebooks, [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


def table(spark, vectors: list, ids: list | None = None):
    rows = [
        (vec_id, vector, n % 3 or None)
        for n, (vec_id, vector) in enumerate(zip(ids or range(10**6), vectors))
    ]
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def clustered(n_vectors: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    centroids = rng.normal(0, 1, (12, n_dims))
    return (
        centroids[rng.integers(0, 12, n_vectors)]
        + rng.normal(0, 0.2, (n_vectors, n_dims))
    ).astype(np.float32)


@pytest.mark.parametrize("kind", ["clustered", "full of ties"])
def test_codes_match_reference_kmeans(spark, kind):
    grid_vectors = np.random.default_rng(4).integers(-2, 3, (400, 8)) / 4096
    vectors = (clustered(400, 8) if kind == "clustered" else grid_vectors).tolist()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        fitted = compress_vectors(table(spark, vectors).repartition(3), n_parts=2)
    codebooks, encoded = reference_product_quantization(vectors, 2, 16)
    assert fitted.codebooks.entries.tolist() == codebooks
    assert_same_rows(
        fitted.codes.select("vec_id", "code", "error"),
        [(n, *row) for n, row in enumerate(encoded)],
    )
    assert fitted.n_rescanned[0] == 800 and (
        kind != "clustered" or fitted.n_rescanned[-1] < 200
    )


def test_oscillating_centroids_do_not_loosen_bounds():
    points = np.array([[[0]], [[100]]])
    initial_centroids = np.array([[[10], [90]]])
    bounds = np.zeros((2, 1), kernel.BOUNDS_DTYPE)
    history = [initial_centroids + shift for shift in (0, 30, 0, 30, 0, 30)]
    # Accumulating a drift of 30 per iteration would close the gap of 80 between the bounds in the second iteration.
    assert [
        kernel.assign(points, bounds, np.array(history[:n])) for n in range(1, 7)
    ] == [2, 0, 0, 0, 0, 0]
    assert (
        bounds["entry"].ravel().tolist() == [0, 1] and not bounds["lower_round"].any()
    )


def test_bound_pruning_always_assigns_nearest_centroid():
    rng = np.random.default_rng(5)
    points = rng.integers(-20, 20, (3000, 2, 3))
    history = [rng.integers(-20, 20, (2, 7, 3))]
    bounds = np.zeros((3000, 2), kernel.BOUNDS_DTYPE)
    for _ in range(30):
        kernel.assign(points, bounds, np.array(history))
        assert (
            bounds["entry"]
            == np.square(points[:, :, None] - history[-1]).sum(axis=3).argmin(axis=2)
        ).all()
        history.append(
            history[-1] + rng.integers(-1, 2, (2, 7, 3)) * (rng.random((2, 7, 1)) < 0.3)
        )


def test_handles_edge_case_rows(spark):
    valid = [
        [1.0, -2.0, 3.0, 0.5],
        [1.0, -2.0, 3.0, 0.5],
        [],
        [100.25],
        [0.0] * 4,
        [-0.0001, 0.5, 0.5],
    ]
    invalid = [None, [1.0, None], [math.nan] * 4, [1.0, -math.inf, 0.0, 0.0]]
    vectors_df = table(
        spark, valid + invalid, [-(2**63), -(2**63), 1, 2, 3, None, 0, 5, 6, 7]
    )
    fitted = compress_vectors(
        with_clashing_columns(vectors_df).withColumns(
            dict.fromkeys(["row", "code"], lit(1))
        ),
        3,
        4,
    )
    codebooks, encoded = reference_product_quantization(valid, 3, 4)
    assert fitted.codebooks.entries.tolist() == codebooks
    assert_same_rows(
        fitted.codes.select("code", "error", "row", "`a.b`"),
        [(*row, 1, "mine") for row in encoded],
    )
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(table(spark, [[1e30]]))


@pytest.mark.parametrize("n_vectors", [0, 1, 40])
def test_embedding_codes_groups_null_labels_on_small_inputs(spark, tmp_path, n_vectors):
    vectors = clustered(n_vectors, 16).tolist()
    table(spark, vectors).write.parquet(table_path(str(tmp_path), "embeddings"))
    encoded = reference_product_quantization(vectors, 8, 16)[1] if vectors else []
    error_by_label = [
        sum(error for _, error in encoded[label::3]) for label in range(3)
    ]
    expected = [
        (n, code.hex(), error, error_by_label[n % 3])
        for n, (code, error) in enumerate(encoded)
    ]
    assert_same_rows(
        embedding_codes(spark, str(tmp_path)).drop("codebooks_sha256"), expected
    )


def test_saved_codebooks_encode_and_decode(spark, tmp_path):
    vectors_df = table(spark, [*clustered(60, 8).tolist(), None, [math.nan]])
    fitted = compress_vectors(vectors_df, n_parts=4, n_rounds=1)
    fitted.codebooks.save(spark, str(tmp_path))
    codebooks = Codebooks.load(spark, str(tmp_path))
    codes_df = vectors_df.withColumn("coded", codebooks.encode("embedding")).filter(
        "coded IS NOT NULL"
    )
    assert_same_rows(
        codes_df.select("vec_id", "coded.*"),
        fitted.codes.select("vec_id", "code", "error"),
    )
    for vector, decoded, error in codes_df.select(
        "embedding", codebooks.decode("coded.code"), "coded.error"
    ).collect():
        assert math.dist(vector, decoded) == pytest.approx(
            math.sqrt(error) / 4096, abs=0.001
        )
