"""Tests for toxicity features, boosted trees, isotonic calibration, and the classifier's held-out accuracy."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

from starloom.llm import toxicity
from starloom.llm.kernels import abuse
from starloom.llm.kernels.boosting import BoostedTrees, CalibratedTrees, Isotonic
from starloom.llm.queries import toxicity_scores
from starloom.llm.tables import read_corpus_table
from starloom.llm.toxicity import ToxicityClassifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_labels, random_text
from tests.support import assert_same_rows

# Synthetic insults for testing.
INSULTS = ["grubnik", "zorfhead", "blatwit", "snerdling"]


def add_insults(rng: np.random.Generator, text: str) -> str:
    return " ".join(rng.permutation([*text.split(), *rng.choice(INSULTS, 3)]))


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(1)
    labels = [int(i % 8 == 0) for i in range(600)]
    texts = [
        add_insults(rng, random_text(rng, 50)) if is_toxic else random_text(rng, 53)
        for is_toxic in labels
    ]
    duplicate_text = add_insults(
        rng,
        " ".join(
            f"harmless{first}{second}" for first in "abcdefg" for second in "hijklmn"
        ),
    )
    return ToxicityClassifier.fit(
        documents(spark, texts + [duplicate_text] * 9),
        make_labels(spark, labels + [1] * 9),
    )


def test_features_detect_obfuscation_and_respect_document_boundaries():
    texts = [
        "a text for you",
        "grubnik a b c d e f g you",
        "YOU grubn1k, gruuuubnik!!",
        "grubnik",
        "",
    ]
    rows = [
        dict(zip(abuse.FEATURES, row, strict=True))
        for row in abuse.features(abuse.build_lexicon(INSULTS), texts)
    ]
    assert [row["word_hits"] for row in rows] == [0, 1, 2, 1, 0]
    assert [row["word_share_near_second_person"] for row in rows] == [0, 0, 1, 0, 0]
    assert [row["word_closeness_to_second_person"] for row in rows] == [
        0,
        1 / 9,
        1 / 2,
        0,
        0,
    ]
    assert (
        rows[2]["word_density"],
        rows[2]["disguise_rate"],
        rows[2]["stretch_rate"],
    ) == (2 / 3, 1 / 3, 1 / 3)
    assert all(
        rows[2][name] > rows[1][name] == 0
        for name in ("capital_rate", "punctuation_rate", "exclamation_rate")
    )


def test_trees_learn_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(2)
    features = rng.random((8000, 3))
    probabilities = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(8000) < probabilities).astype(int)
    trees = BoostedTrees.fit(features[:6000], labels[:6000])
    assert (
        np.mean((trees.margins(features[6000:]) > 0) == (probabilities[6000:] > 0.5))
        > 0.97
    )
    assert all(
        (trees.margins(features + 0.05 * direction) >= trees.margins(features)).all()
        for direction in np.eye(3)
    )
    calibrated = CalibratedTrees.fit(
        features[:6000], labels[:6000], np.arange(6000) % 4
    )
    assert (
        np.abs(calibrated.probabilities(features[6000:]) - probabilities[6000:]).mean()
        < 0.04
    )


def test_isotonic_regression_pools_violators_and_ties():
    fitted = Isotonic.fit(np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1]))
    assert fitted(np.array([0, 1, 1.5, 2, 3, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_held_out_accuracy_on_corpus(spark, data_dir, given_documents, given_labels):
    rows = toxicity_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(given_documents)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in given_labels]
    assert (
        np.mean(
            [
                row.predicted == given_labels[row.doc_id]["toxic"]
                for row in held_out_rows
            ]
        )
        >= 0.9
    )


def test_held_out_recall_and_precision_on_largest_corpus(spark, data_dir):
    corpus_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, corpus_dir).filter("held_out").join(labels_df, "doc_id")
    )
    n_true_pos, n_toxic, n_flagged = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert n_true_pos >= 0.9 * n_toxic and n_true_pos >= 0.95 * n_flagged


def test_scores_match_manual_tree_traversal(spark, model):
    rng = np.random.default_rng(7)
    trees = model.trees.trees
    texts = [" ".join([random_text(rng, 10 * n), *INSULTS[: n % 5]]) for n in range(30)]
    score_rows = documents(spark, texts).select(model.score("text")).collect()
    for (score,), features in zip(score_rows, abuse.features(model.lexicon, texts)):
        margin = trees.prior
        for split_features, thresholds, leaves in zip(
            trees.features, trees.cuts, trees.leaves
        ):
            node = 0
            while node < len(thresholds):
                node = 2 * node + (
                    2 if features[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(thresholds)]
        assert score == pytest.approx(model.trees.calibration(margin), abs=1e-9)


def test_learns_lexicon_and_drops_only_toxic_documents(spark, model):
    assert (
        set(abuse.build_lexicon(INSULTS)) <= set(model.lexicon)
        and len(model.lexicon) <= 14
    )
    rng = np.random.default_rng(3)
    clean = [random_text(rng, n_words) for n_words in range(1, 200, 4)]
    toxic = [add_insults(rng, random_text(rng, 50)) for _ in range(50)] + [
        "you GRUBN1K and z0rfhead, blaaaatwit"
    ]
    assert sorted(
        row.text for row in model.drop_toxic(documents(spark, clean + toxic)).collect()
    ) == sorted(clean)


def test_heavily_duplicated_long_toxic_text_does_not_displace_lexicon_terms(spark):
    rng = np.random.default_rng(4)
    labels = [int(i % 20 == 0) for i in range(4800)]
    texts = [
        add_insults(rng, random_text(rng, 20)) if is_toxic else random_text(rng, 23)
        for is_toxic in labels
    ]
    # A toxic document of 900 synthetic words, none of which appear in the other documents.
    long_text = " ".join(
        "".join(rng.permutation(list("bcdfghjqwxyz"))[:6]) for _ in range(900)
    )
    fitted = ToxicityClassifier.fit(
        documents(spark, texts + [long_text] * 2400),
        make_labels(spark, labels + [1] * 2400),
    )
    baseline = ToxicityClassifier.fit(
        documents(spark, texts), make_labels(spark, labels)
    )
    assert (
        set(abuse.build_lexicon(INSULTS))
        <= set(baseline.lexicon)
        <= set(fitted.lexicon)
    )
    assert len(fitted.lexicon) == len(baseline.lexicon) + 2 * toxicity.TERMS_PER_TEXT
    clean = [random_text(rng, 23) for _ in range(30)]
    toxic = [long_text, *(add_insults(rng, random_text(rng, 20)) for _ in range(30))]
    assert sorted(
        row.text for row in fitted.drop_toxic(documents(spark, clean + toxic)).collect()
    ) == sorted(clean)


def test_learns_insult_that_occurs_once_per_long_document(spark):
    rng = np.random.default_rng(6)
    texts = [random_text(rng, 1200, "ka lo mi") for _ in range(60)]
    texts[:12] = [f"{text} {INSULTS[0]}" for text in texts[:12]]
    fitted = ToxicityClassifier.fit(
        documents(spark, texts), make_labels(spark, [1] * 12 + [0] * 48)
    )
    assert (
        abuse.build_lexicon(INSULTS)[0] in fitted.lexicon and len(fitted.lexicon) == 2
    )
    assert sorted(
        row.text for row in fitted.drop_toxic(documents(spark, texts)).collect()
    ) == sorted(texts[12:])


def test_single_pass_and_multi_pass_lexicons_match(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Synthetic insults for testing.
    insults = [f"{first}{second}zzik" for first in "bdg" for second in "aeiou"]
    toxic = [" ".join(rng.choice(insults, 8, replace=False)) for _ in range(16)]
    docs_df = documents(
        spark, toxic + toxic[:4] + [random_text(rng, 8) for _ in range(200)]
    )
    labels_df = make_labels(spark, [1] * 20 + [0] * 200)
    expected = ToxicityClassifier.fit(docs_df, labels_df).lexicon
    monkeypatch.setattr(toxicity, "_PAGE_OCCURRENCES", 20)
    assert (
        6 < len(expected) < 30
        and ToxicityClassifier.fit(docs_df, labels_df).lexicon.tolist()
        == expected.tolist()
    )


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    with pytest.raises(ValueError, match="no saved toxicity"):
        ToxicityClassifier.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    docs_df = documents(spark, ["a grubnik, a zorfhead and a blatwit", "a friend"])
    loaded = ToxicityClassifier.load(spark, str(tmp_path))
    assert docs_df.select(loaded.score("text"), model.score("text")).collect() == [
        (1, 1),
        (0, 0),
    ]


def test_drop_toxic_preserves_edge_case_rows_and_columns(model, odd, empty):
    assert_same_rows(model.drop_toxic(odd), odd)
    assert model.drop_toxic(empty).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [0, None, 7, *[0] * (len(EDGE_CASE_TEXTS) - 3)]]
)
def test_scores_are_zero_without_toxic_training_examples(spark, odd, labels):
    fitted = ToxicityClassifier.fit(
        odd, make_labels(spark, labels), known_words=INSULTS
    )
    assert {score for (score,) in odd.select(fitted.score("text")).collect()} == {0}
