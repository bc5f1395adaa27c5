"""Test SetSketch registers and joint estimation, and check near-duplicate groups against an all-pairs reference."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData

from starloom.llm.components import connected_components
from starloom.llm.kernels.set_sketch import (
    BASE,
    RATE,
    JointLikelihood,
    SetSketch,
    compute_registers,
)
from starloom.llm.kernels.text import compute_shingle_sets
from starloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starloom.llm.prefix_filter import build_prefix_buckets
from starloom.llm.queries import near_duplicate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_random_words,
    random_text,
    shingles,
    jaccard_components,
)
from tests.support import assert_same_rows


def expected_rows(texts: dict, shingle_size: int) -> list[tuple]:
    groups = jaccard_components(texts, shingle_size)
    return [
        (
            doc_id,
            len(shingles(text, shingle_size)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]


def test_shingle_sets_are_exact_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        "a  B",
        "a b a b a b a b",
        "É é",
    ]
    shingle_sets = compute_shingle_sets(texts, 4)
    assert [len(shingle_set) for shingle_set in shingle_sets] == [
        len(shingles(text, 4)) for text in texts
    ]
    assert all(
        np.array_equal(shingle_set, *compute_shingle_sets([text], 4))
        for text, shingle_set in zip(texts, shingle_sets)
    )
    assert shingle_sets[-4] == shingle_sets[-3]


def test_registers_merge_by_maximum_and_estimate_cardinality():
    elements = np.random.default_rng(1).integers(2**63, size=3000).astype(np.uint64)
    head, tail, full, singleton, empty = compute_registers(
        [elements[:2000], elements[1500:], elements, elements[:1], elements[:0]], 1024
    )
    assert np.array_equal(np.maximum(head, tail), full) and not empty.any()
    for registers, cardinality in ((full, 3000), (singleton, 1)):
        assert 1 / (RATE * np.mean(BASE ** -registers.astype(float))) == pytest.approx(
            cardinality, rel=0.1
        )


@pytest.mark.parametrize(
    "own, shared, other",
    [(100, 800, 100), (0, 500, 500), (300, 100, 30), (50, 0, 50), (0, 9, 0)],
)
def test_joint_estimate_approximates_jaccard_and_maximizes_likelihood(
    own, shared, other
):
    elements = (
        np.random.default_rng(2)
        .integers(2**63, size=own + shared + other)
        .astype(np.uint64)
    )
    left_registers, right_registers = compute_registers(
        [elements[: own + shared], elements[own:]], 1024
    )
    likelihood = JointLikelihood.of(
        left_registers, own + shared, right_registers[None], np.array([shared + other])
    )
    estimate = likelihood.estimate()
    assert estimate == pytest.approx(shared / len(elements), abs=0.04)
    similarity_grid = np.linspace(
        0, (min(own, other) + shared) / (max(own, other) + shared), 50
    )
    assert (
        likelihood.log_at(estimate)
        >= max(likelihood.log_at(similarity) for similarity in similarity_grid) - 0.5
    )


def test_corpus_groups_match_all_pairs_reference(spark, data_dir, given_documents):
    texts = {doc_id: row["text"] for doc_id, row in given_documents.items()}
    assert_same_rows(near_duplicate_documents(spark, data_dir), expected_rows(texts, 4))


def test_large_groups_chains_and_threshold_pairs_match_reference(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(3)
    base = random_text(rng, 120)
    chain = [random_text(rng, 100)]
    passage = random_text(rng, 60)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [replace_random_words(rng, base, n % 7) for n in range(210)] + chain
    texts += [f"{passage} {random_text(rng, 25)}" for _ in range(60)]
    for n_words in (53, 54) * 10:
        full_text = random_text(rng, n_words)
        texts += [full_text, " ".join(full_text.split()[:43]).upper()]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    groups = find_near_duplicate_groups(
        documents(spark, texts), SetSketch(shingle_words=4), block_bytes=40_000
    )
    assert_same_rows(groups, expected_rows(dict(enumerate(texts)), 4))


def test_finds_near_duplicates_among_templated_pages_at_linear_cost(spark, monkeypatch):
    udf_row_counts = []
    original_apply_in_arrow = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped: GroupedData, *args):
        udf_row_counts[-1] += grouped.count().groupBy().sum("count").first()[0] or 0
        return original_apply_in_arrow(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    rng = np.random.default_rng(5)
    template = random_text(rng, 150)
    for n_pages in (300, 600):
        texts = [f"{template} {random_text(rng, 50)}" for _ in range(n_pages)]
        texts += [
            replace_random_words(rng, text, 1 + i % 7)
            for i, text in enumerate(texts[::10])
        ]
        udf_row_counts.append(0)
        groups = find_near_duplicate_groups(
            documents(spark, texts), SetSketch(shingle_words=4), block_bytes=100_000
        )
        assert_same_rows(groups, expected_rows(dict(enumerate(texts)), 4))
    assert udf_row_counts[1] < 2.3 * udf_row_counts[0] and udf_row_counts[1] < 4 * len(
        texts
    ), udf_row_counts


def test_prefix_filter_has_no_false_negatives(spark):
    rng = np.random.default_rng(6)
    sets = [
        set(np.flatnonzero(rng.random(12) < np.linspace(0.1, 0.9, 12)).tolist())
        for _ in range(150)
    ]
    rows = [
        (set_id, set_id // 2, list(elements)) for set_id, elements in enumerate(sets)
    ]
    buckets_df = build_prefix_buckets(
        spark.createDataFrame(rows, "id int, label int, elements array<int>"),
        Fraction(4, 5),
    )
    buckets = defaultdict(set)
    for set_id, bucket in buckets_df.collect():
        buckets[set_id].add(bucket)
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if a // 2 != b // 2]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    candidate_pairs = {(a, b) for a, b in pairs if buckets[a] & buckets[b]}
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(pairs) / 2
    )


def test_edge_case_rows_stay_separate_and_identical_rows_are_deduplicated(odd):
    rows = odd.collect()
    expected = [
        (row.doc_id, len(shingles(row.text, 5)), row.doc_id, True) for row in rows
    ]
    assert_same_rows(find_near_duplicate_groups(odd), expected)
    assert_same_rows(drop_near_duplicates(odd), set(rows))


def test_duplicate_id_with_different_texts_merges_groups(spark):
    rows = [
        (1, "a b c"),
        (5, "a b c"),
        (5, "x y z"),
        (7, "x y z"),
        (8, "one text"),
        (8, "and another"),
    ]
    groups = find_near_duplicate_groups(
        spark.createDataFrame(rows, ["doc_id", "text"])
    ).drop("n_shingles")
    assert_same_rows(
        groups,
        [
            (1, 1, True),
            (5, 1, False),
            (5, 1, False),
            (7, 1, False),
            (8, 8, True),
            (8, 8, True),
        ],
    )


def test_empty_input_returns_no_rows(empty):
    assert drop_near_duplicates(empty).count() == 0


def test_connected_components_handles_long_path_and_star_graph(spark):
    path = np.random.default_rng(4).permutation(200).tolist()
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (5000, 5000),
        (-1, 7000),
        (7000, -1),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "id bigint, other_id bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
