"""Test bottom-k sketch merging and check estimates against exact shingle sets."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from starloom.llm.fingerprints import BottomKSketch, fingerprint_to_hex
from starloom.llm.succession import with_next_text
from starloom.llm.tables import read_corpus_table
from tests.llm.support import documents, random_text, shingles
from tests.support import assert_same_rows, shuffled

SKETCH = BottomKSketch(k=256)
WORDS = random_text(np.random.default_rng(1), 6000).split()


def passage(start: int, stop: int) -> str:
    return " ".join(WORDS[start:stop])


def compare_fingerprints(spark, pairs: list[tuple]) -> list:
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(SKETCH.fingerprint(name).alias(name) for name in "ab")
    )
    estimates = (
        SKETCH.resemblance("a", "b"),
        SKETCH.containment("a", "b"),
        SKETCH.distinct_count("a"),
    )
    return fingerprints_df.select(*estimates).collect()


@pytest.mark.parametrize("scale, tolerance", [(1, 1e-12), (100, 0.13)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_texts(
    spark, scale, tolerance
):
    bounds = [
        (0, 30, 10, 40),
        (10, 25, 0, 50),
        (0, 20, 30, 60),
        (0, 60, 0, 60),
        (0, 50, 20, 35),
    ]
    pairs = [
        (passage(a * scale, b * scale), passage(c * scale, d * scale).upper())
        for a, b, c, d in bounds
    ]
    for texts, (resemblance, containment, count) in zip(
        pairs, compare_fingerprints(spark, pairs)
    ):
        a, b = (shingles(text, 5) for text in texts)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert count == pytest.approx(len(a), rel=tolerance)


def test_estimates_handle_empty_texts_and_undefined_containment(spark):
    pairs = [
        (None, " "),
        ("", "a b"),
        ("a b", None),
        ("far too short", passage(0, 6000)),
    ]
    assert compare_fingerprints(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark):
    chunks = [passage(start, start + 204) for start in range(0, 6000, 200)]
    docs = documents(spark, [*chunks, *chunks[:3], None], [None]).union(
        documents(spark, [""], ["blank"])
    )
    merged_df = SKETCH.merge_groups(
        docs.withColumn("fingerprint", SKETCH.fingerprint("text")), ["source"]
    )
    head, tail, full = (
        SKETCH.fingerprint(lit(passage(*bounds)))
        for bounds in ((0, 1004), (1000, 6000), (0, 6000))
    )
    merged_pair, expected = (
        spark.range(1).select(SKETCH.merge(head, tail), full).first()
    )
    assert merged_pair == expected and dict(merged_df.collect()) == {
        None: expected,
        "blank": [],
    }


def test_fingerprint_depends_only_on_text_for_edge_case_rows(odd, empty):
    fingerprints_df = odd.union(odd.repartition(3)).select(
        "text", SKETCH.fingerprint("text").alias("own")
    )
    rows = (
        fingerprints_df.select("text", fingerprint_to_hex("own")).distinct().collect()
    )
    assert len(rows) == odd.select("text").distinct().count()
    assert all(
        len(hex_digits) == 12 * min(len(shingles(text, 5)), SKETCH.k)
        for text, hex_digits in rows
    )
    assert (
        SKETCH.merge_groups(
            empty.withColumn("fingerprint", SKETCH.fingerprint("text")), ["source"]
        ).count()
        == 0
    )


def successor_rows(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    )
    null_id_rows = [
        (None, text or "", text or "") for doc_id, text in rows if doc_id is None
    ]
    return [
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ] + null_id_rows


def test_corpus_similarity_estimates_are_close_to_exact_jaccard(
    spark, data_dir, given_documents
):
    docs = with_next_text(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "*", "text || next_text AS both"
    )
    rows = (
        BottomKSketch()
        .compare_versions(docs, next="next_text", joined="both")
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in rows],
        successor_rows(
            [(doc_id, row["text"]) for doc_id, row in given_documents.items()]
        ),
    )
    for row in rows:
        for other_text, estimate in (
            (row.next_text, row.near_next),
            (row.both, row.near_joined),
        ):
            a = shingles(row.text, 5)
            b = shingles(other_text, 5)
            jaccard = len(a & b) / len(a | b) if a | b else 1
            tolerance = (
                0
                if max(len(a), len(b)) < 128
                else 4 * (jaccard * (1 - jaccard) / 128) ** 0.5 + 2 / 128
            )
            assert estimate == pytest.approx(jaccard, abs=tolerance + 1e-12)


def test_next_text_and_version_comparison_handle_edge_case_rows(odd, empty):
    assert_same_rows(
        with_next_text(odd.withColumn("run", lit(1))),
        successor_rows([row[:2] for row in odd.collect()]),
    )
    assert (
        SKETCH.compare_versions(odd, same="text").filter("near_same = 1").count()
        == odd.count()
    )
    assert (
        SKETCH.compare_versions(with_next_text(empty), next="next_text").collect() == []
    )


@pytest.mark.parametrize("doc_id", ["id", "xxhash64(id)"])
def test_texts_are_shuffled_once_for_dense_and_hashed_ids(spark, doc_id):
    docs = spark.range(5000).selectExpr(
        f"{doc_id} AS doc_id", "repeat(string(id + 10000), 200) AS text"
    )
    assert (
        shuffled(with_next_text(docs).select(length("next_text")), "dataSize")
        < 1.1 * 5000 * 1000
    )
