"""Test the subword quality classifier, including its accuracy on held-out data."""

from zlib import crc32

import numpy as np
import pytest

from starloom.llm.kernels.subwords import SubwordConfig
from starloom.llm.quality import QualityClassifier
from starloom.llm.queries import quality_scores
from starloom.llm.standard import HOLDOUT_SPLITS, get_training_labels
from starloom.llm.training import labelled_sample
from tests.llm.support import documents, make_labels, random_text


def low_quality_text(rng: np.random.Generator, noise_type: int) -> str:
    """Generate synthetic low-quality text by uppercasing words, repeating them or inserting symbols."""
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} {word} {word}",
        lambda word: f"{word} ~~",
    ][noise_type]
    return " ".join(map(corrupt_word, random_text(rng, rng.integers(10, 60)).split()))


def test_held_out_accuracy_on_corpus(spark, data_dir, given_documents, given_labels):
    rows = quality_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(given_documents)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and given_labels.get(row.doc_id, {}).get("quality") == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_shard_averaged_model_is_accurate_and_consistent_after_reload_and_repartition(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    labels = [int(doc_id % 4 > 0) for doc_id in range(600)]
    texts = [
        (
            random_text(rng, rng.integers(10, 99))
            if label
            else low_quality_text(rng, n % 3)
        )
        for n, label in enumerate(labels)
    ]
    docs = documents(spark, texts)
    model = QualityClassifier.fit(
        docs, make_labels(spark, labels[:400]), shard_bytes=200_000
    )
    model.save(spark, str(tmp_path))
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    reloaded_model = QualityClassifier.load(spark, str(tmp_path))
    reloaded_scores = dict(
        docs.repartition(5).select("doc_id", reloaded_model.score("text")).collect()
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == labels[doc_id] for doc_id in range(400, 600)]
        )
        >= 0.97
    )
    assert reloaded_scores == pytest.approx(scores, abs=1e-6)


def test_fits_and_scores_edge_case_rows(spark, odd):
    labels = make_labels(spark, [0, 0, None, 7, 0, 1, 1, 0, 1]).selectExpr(
        "*", "'mine' AS rank", "'mine' AS text"
    )
    model = QualityClassifier.fit(odd, labels.union(labels))
    rows = odd.select("doc_id", model.score("text")).collect()
    assert len(rows) == odd.count() and all(0 <= score <= 1 for _, score in rows)
    assert dict(rows)[0] == dict(rows)[1]


def test_scores_default_to_one_half_without_training_data(spark, odd, empty):
    model = QualityClassifier.fit(empty, make_labels(spark, [None, 7]))
    assert {score for (score,) in odd.select(model.score("text")).collect()} == {0.5}
    assert empty.select(model.score("text")).collect() == []


def test_labelled_sample_respects_limit_and_deduplicates_ids(spark):
    docs = documents(spark, ["a"] * 50)
    labels = make_labels(spark, [None] * 10 + [0] * 37 + [1] * 30)
    assert labelled_sample(docs.union(docs), labels.union(labels), 99).count() == 40
    assert labelled_sample(docs, labels, 7).count() == 7
    assert (
        sorted(
            row.label
            for row in labelled_sample(docs, labels, 4, per_label=True).collect()
        )
        == [0] * 4 + [1] * 3
    )


@pytest.mark.parametrize("label", HOLDOUT_SPLITS)
def test_training_labels_exclude_holdout_fold(spark, label):
    n_folds, holdout_fold = HOLDOUT_SPLITS[label]
    training_rows = get_training_labels(
        spark.range(-20, 99).selectExpr("id AS doc_id", f"1 AS {label}"), label
    ).collect()
    assert {row.doc_id for row in training_rows} == {
        n for n in range(-20, 99) if crc32(b"%d" % n) % n_folds != holdout_fold
    }


def test_scores_match_per_text_mean_pooling_reference(spark):
    rng = np.random.default_rng(9)
    config = SubwordConfig(bucket_bits=8)
    model = QualityClassifier(
        config, rng.normal(size=len(config.initial_parameters())).astype(np.float32)
    )
    embeddings, output_weights = config.unpack(model.parameters)
    texts = [
        "",
        "x",
        *(low_quality_text(rng, n % 3) for n in range(6)),
        *(random_text(rng, 9 * n) for n in range(6)),
    ]
    for text, (score,) in zip(
        texts, documents(spark, texts).select(model.score("text")).collect()
    ):
        means = [
            embeddings[buckets].sum(axis=0) / max(len(buckets), 1)
            for buckets, _ in config.n_grams([text])
        ]
        negative_logit, positive_logit = output_weights @ np.mean(means, axis=0)
        assert score == pytest.approx(
            1 / (1 + np.exp(negative_logit - positive_logit)), abs=1e-5
        )
