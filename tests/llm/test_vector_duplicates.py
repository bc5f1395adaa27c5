"""Tests for binary codes, their error bounds, and near-duplicate embedding detection against a brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.kernels.arrays import matrix
from starloom.llm.kernels.binary_codes import BinaryCodes
from starloom.llm.kernels.cells import MAX_PROBES, CellTable, TableSize
from starloom.llm.queries import near_duplicate_embeddings
from starloom.llm.tiles import replicate_to_tiles_skipping_core
from starloom.llm.vector_cliques import find_cliques
from starloom.llm.vector_duplicates import near_duplicate_vectors
from starloom.sources.tables import table_path
from tests.llm.support import components, with_clashing_columns
from tests.support import assert_same_rows, measure_shuffle_bytes

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * unit(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def coded(encoder: BinaryCodes, vectors: np.ndarray) -> pa.Table:
    table = pa.Table.from_struct_array(encoder.encode(pa.array(list(vectors))))
    return table.append_column(
        "n_dimensions", pa.repeat(vectors.shape[1], len(vectors))
    )


def expected_rows(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    roots = components(
        ids, [(ids[src], ids[dst]) for src, dst in np.argwhere(adjacency)]
    )
    return [
        (node, int(degree), roots[node], roots[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.9, 1.0])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(1)
    vectors = unit(rng.standard_normal((100, 48)))
    rotated = rotate_to_cosine(rng, vectors, cosine)
    errors = []
    bounds = []
    for seed in range(20):
        encoder = BinaryCodes.for_size(100, 0.9, 0.01, seed)
        estimates, error_margins = encoder.estimate(
            coded(encoder, vectors), coded(encoder, 7 * rotated)
        )
        errors += list(estimates.diagonal() - cosine)
        bounds += list(error_margins.diagonal())
    assert (
        abs(np.mean(errors)) < 0.005
        and np.mean(np.abs(errors) <= bounds) > 0.99
        and max(bounds) < 0.25
    )


@pytest.mark.parametrize("n_vectors", [3_000_000, 100_000_000])
def test_large_cell_tables_meet_target_miss_rate(n_vectors):
    rng, is_missed = np.random.default_rng(6), []
    for seed in range(10):
        encoder = BinaryCodes.for_size(n_vectors, 0.9, 0.001, seed)
        vectors = unit(rng.standard_normal((3000, 64)))
        left, right = (
            matrix(coded(encoder, side)["keys"])
            for side in (vectors, rotate_to_cosine(rng, vectors, 0.9))
        )
        is_missed += list((left[:, :, None] != right[:, None]).all(axis=(1, 2)))
    expected_misses = 0.001 * len(is_missed)
    assert sum(is_missed) <= expected_misses + 3 * np.sqrt(expected_misses)


@pytest.mark.parametrize(
    "n_dimensions, n_parts", [(2, 500), (3, 500), (16, 50), (1024, 50), (1024, 5000)]
)
def test_cell_table_meets_target_miss_rate_across_dimensions_and_levels(
    n_dimensions, n_parts
):
    rng = np.random.default_rng(7)
    table = TableSize.calibrated(n_parts, n_dimensions, 0.9, 0.03, rng).drawn(
        n_dimensions, rng
    )
    vectors = unit(rng.standard_normal((4000, n_dimensions)))
    left = table.probe(vectors)
    right = table.probe(rotate_to_cosine(rng, vectors, 0.9))
    assert (
        table.n_probes <= MAX_PROBES
        and (left[:, :, None] != right[:, None]).all(axis=(1, 2)).mean() < 0.04
    )


@pytest.mark.parametrize("n_levels, n_directions", [(1, 5), (1, 1013), (2, 40), (3, 6)])
def test_probe_returns_nearest_centroids(n_levels, n_directions):
    rng = np.random.default_rng(8)
    table = CellTable(rng.standard_normal((n_levels, n_directions, 8), np.float32), 7)
    vectors = unit(rng.standard_normal((50, 8)))
    centroids = table.directions[0]
    for level in table.directions[1:]:
        centroids = (centroids[:, None] + level).reshape(-1, 8)
    assert (table.probe(vectors) == np.argsort(-vectors @ centroids.T)[:, :7]).all()


def test_probe_count_grows_slowly_with_vector_count():
    encoders = (
        BinaryCodes.for_size(n_vectors, 0.9, 0.001, 1)
        for n_vectors in (50_000, 100_000_000)
    )
    n_probes_small, n_probes_large = (
        len(coded(encoder, np.ones((1, 64)))["keys"][0]) for encoder in encoders
    )
    assert n_probes_small <= 10 and n_probes_large <= 20


def test_corpus_near_duplicates_match_brute_force(spark, data_dir):
    embeddings = pq.read_table(table_path(data_dir, "embeddings"))
    expected = expected_rows(
        embeddings["vec_id"].to_pylist(), np.array(embeddings["embedding"].to_pylist())
    )
    assert_same_rows(near_duplicate_embeddings(spark, data_dir), expected)


def test_dense_cluster_link_counts_are_exact_across_tiles_and_cells(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(2)
    background = unit(rng.standard_normal((150, 32)))
    chain = [unit(rng.standard_normal((1, 32)))]
    for _ in range(15):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    cluster = rotate_to_cosine(rng, np.repeat(background[:1], 150, axis=0), 0.98)
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, cluster[:30], cluster[:5], 3 * background[:9], *chain]
        )
    )
    result_df = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA),
        miss_rate=1e-6,
        block_vectors=40,
    )
    assert_same_rows(result_df, expected_rows(list(range(len(vectors))), vectors))


def test_link_counts_are_exact_for_overlapping_noisy_clusters(spark):
    rng = np.random.default_rng(4)
    base_vector = unit(rng.standard_normal((1, 16)))
    centroids = np.repeat(
        np.vstack(
            [base_vector, rotate_to_cosine(rng, base_vector, 0.88), -base_vector]
        ),
        120,
        axis=0,
    )
    clusters = rotate_to_cosine(
        rng, centroids, rng.uniform(0.94, 1, (len(centroids), 1))
    )
    vectors = rng.permutation(
        np.vstack([clusters, clusters[::7], rng.standard_normal((100, 16))])
    )
    result_df = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA),
        miss_rate=1e-6,
        block_vectors=40,
    )
    assert_same_rows(result_df, expected_rows(list(range(len(vectors))), vectors))


def test_clique_contains_vectors_within_half_threshold_angle_of_centre(spark):
    rng = np.random.default_rng(5)
    cosines = np.repeat([0.99, 0.95, 0.0], [80, 10, 10])[:, None]
    vectors = rotate_to_cosine(
        rng, np.repeat(unit(rng.standard_normal((1, 32))), 100, axis=0), cosines
    )
    vectors *= rng.choice([1e-300, 1, 1e300], (100, 1))
    nodes_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "node bigint, vector array<double>"
    )
    hub_edges_df = nodes_df.selectExpr("node", "explode(array(3L, 7L)) AS hub")
    assert_same_rows(
        find_cliques(nodes_df, hub_edges_df, 0.9), [(node, 3) for node in range(80)]
    )


def test_tile_replication_scales_linearly_with_clique_size(spark):
    for n_members in (1000, 8000):
        members_df = spark.range(n_members).selectExpr(
            "0 AS bucket", "id", "if(id < 20, NULL, 1) AS clique"
        )
        assert (
            replicate_to_tiles_skipping_core(members_df, ["bucket"], "id", 50).count()
            < 1.5 * n_members
        )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(3)
    vectors = unit(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            vectors,
            rotate_to_cosine(rng, vectors[:1000], 0.900001),
            rotate_to_cosine(rng, vectors[1000:], 0.899999),
        ]
    )
    rows = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    ).collect()
    assert sum(row.n_links for row in rows if row.vec_id < 1000) >= 990
    assert sum(row.n_links for row in rows if 1000 <= row.vec_id < 1500) == 0


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = list(enumerate(2 * invalid))
    rows += [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(23, [-1.0, -2.0]), (None, [1.0, 2.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, None)]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert_same_rows(
        near_duplicate_vectors(
            with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).count() == 0
    )


def test_shuffle_bytes_per_vector_stay_nearly_constant(spark, tmp_path):
    def measure_bytes_per_vector(n_vectors: int) -> float:
        vectors = np.random.default_rng(9).standard_normal((n_vectors, 64))
        path = str(tmp_path / str(n_vectors))
        pq.write_table(
            pa.table({"vec_id": np.arange(n_vectors), "embedding": list(vectors)}), path
        )
        return (
            measure_shuffle_bytes(
                lambda: near_duplicate_vectors(spark.read.parquet(path))
            )
            / n_vectors
        )

    assert measure_bytes_per_vector(32_000) < 1.3 * measure_bytes_per_vector(4_000)
