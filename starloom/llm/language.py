"""Hierarchical language identification: predict the language family, then the language within that family."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from starloom.kernels.arrays import flatten_lists
from starloom.llm.columns import apply_text_kernel
from starloom.llm.kernels import svm
from starloom.llm.storage import load_model, save_model
from starloom.llm.training import labelled_sample
from starloom.operators.blocks import by_block
from starloom.sources.scratch import materialize, passing_scratch

MAX_ROWS_PER_LANGUAGE = 1000
# The model is serialized to every task, and each SVM takes 64 KB. This limit allows about 500 languages.
MAX_BINARY_CLASSIFIERS = 4096

# ISO 639-1 codes by family. Unlisted languages are clustered into families by their letter n-gram profiles.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si tg ur".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv mg ms su tl".split(),
    "bantu": "rw sn sw xh zu".split(),
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-level classifier with a linear SVM for each pair of families and each pair of languages within a family."""

    families: svm.OneVsOneClassifier
    members: Mapping[str, svm.OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_language: int = MAX_ROWS_PER_LANGUAGE,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        cost: float = 10.0,
    ) -> "LanguageIdentifier":
        """Train on at most ``max_rows_per_language`` documents for each language in the ``label`` column of ``labels``.

        Each SVM is trained in its own task, with the same row limit applied to each of its two classes. Null ids,
        null labels and texts without letters are skipped. Without training data, the model always predicts ``und``.

        ``families`` is the initial grouping. The most similar families are merged until ``n`` languages have at most
        ``n ** (2 / 3)`` families, which roughly minimises the number of SVMs. Raises ``ValueError`` if the labels
        require more than ``MAX_BINARY_CLASSIFIERS`` SVMs.
        """
        with passing_scratch(docs.sparkSession):
            sample = labelled_sample(
                docs, labels, max_rows_per_language, per_label=True
            )
            profile = apply_text_kernel(
                svm.sparse_profiles, "features array<int>, values array<float>", "text"
            )
            examples = sample.select("label", "rank", profile.alias("profile")).select(
                "label", "rank", "profile.*"
            )
            examples = materialize(examples, "examples").filter("size(features) > 0")

            tags = sorted(
                row.label
                for row in examples.select("label")
                .distinct()
                .take(MAX_BINARY_CLASSIFIERS)
            )
            _check_classifier_count(len(tags) ** (4 / 3) / 2)
            tags_by_family = _merge_similar_families(
                _group_by_family(tags, families),
                examples,
                math.ceil(len(tags) ** (2 / 3)),
            )
            class_sets = [
                list(tags_by_family.values()),
                *(
                    [[tag] for tag in family_tags]
                    for family_tags in tags_by_family.values()
                ),
            ]
            class_pairs = [
                pair for classes in class_sets for pair in combinations(classes, 2)
            ]
            _check_classifier_count(len(class_pairs))
            weights = _train_pairwise_svms(
                examples, class_pairs, max_rows_per_language, cost
            )

        family_weights, *member_weights = np.split(
            weights,
            np.cumsum(
                [len(classes) * (len(classes) - 1) // 2 for classes in class_sets]
            ),
        )
        members = {
            family: svm.OneVsOneClassifier(tuple(tags_by_family[family]), svm_weights)
            for family, svm_weights in zip(tags_by_family, member_weights)
        }
        return cls(
            svm.OneVsOneClassifier(tuple(tags_by_family), family_weights), members
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to the folder, overwriting any existing model."""
        classifiers = [
            self.families,
            *(self.members[family] for family in self.families.classes),
        ]
        weights = {
            str(i): classifier.weights for i, classifier in enumerate(classifiers)
        }
        save_model(
            spark,
            folder,
            "language",
            weights,
            classes=[classifier.classes for classifier in classifiers],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        """Load a model written by :meth:`save`."""
        weights, metadata = load_model(spark, folder, "language")
        families, *members = (
            svm.OneVsOneClassifier(tuple(classes), weights[str(i)])
            for i, classes in enumerate(metadata["classes"])
        )
        return cls(families, dict(zip(families.classes, members)))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``language`` and a ``score`` from 0 to 1 that increases with the SVM margins.

        Null texts and texts without letters get ``und`` with a score of 0. Exact ties resolve to the first class.
        The result depends only on the text, so duplicate rows get the same result and other columns are ignored.
        Empty input produces empty output.
        """
        return apply_text_kernel(
            partial(svm.identify, self.families, self.members),
            "language string, score double",
            text,
        )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Group language tags such as ``pt`` or ``pt-BR`` by language family."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    tags_by_family = defaultdict(list)
    for tag in languages:
        tags_by_family[
            family_by_code.get(tag)
            or family_by_code.get(tag.replace("_", "-").split("-")[0].lower(), tag)
        ].append(tag)
    return tags_by_family


def _merge_similar_families(
    families: dict[str, list[str]], examples: DataFrame, max_families: int
) -> dict[str, list[str]]:
    """Cluster families by the mean n-gram profile of their languages. Each cluster is named after its first family."""
    if len(families) <= max_families:
        return families
    grouped_features = examples.selectExpr(
        "label", "inline(arrays_zip(features, values))"
    ).groupBy("label", "features")
    feature_sums = (
        grouped_features.agg(expr("sum(values) total"))
        .groupBy("label")
        .agg(expr("collect_list((features, total)) own"))
    )
    feature_sums = feature_sums.selectExpr(
        "label", "own.features", "own.total"
    ).toArrow()
    profiles = {}
    for tag, features, totals in zip(*feature_sums.columns):
        profile = np.bincount(features.values, totals.values, svm.N_FEATURES)
        profiles[tag.as_py()] = profile / np.linalg.norm(profile)
    names = list(families)
    members = list(families.values())
    centroids = np.array(
        [np.mean([profiles[tag] for tag in tags], axis=0) for tags in members]
    )
    clusters = svm.ward_clusters(
        centroids, np.array([len(tags) for tags in members]), max_families
    )
    return {
        names[cluster[0]]: sorted(tag for i in cluster for tag in members[i])
        for cluster in clusters
    }


def _check_classifier_count(n_classifiers: float) -> None:
    if n_classifiers > MAX_BINARY_CLASSIFIERS:
        raise ValueError(
            f"so many languages would take more than {MAX_BINARY_CLASSIFIERS} machines"
        )


def _train_pairwise_svms(
    examples: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    max_rows: int,
    cost: float,
) -> np.ndarray:
    """Return one row of SVM weights per class pair. Each class's row limit is split evenly among its languages."""
    if not class_pairs:
        return np.zeros((0, svm.N_FEATURES), np.float32)
    assignments = [
        (
            language,
            classifier_id,
            class_languages is pair[0],
            max(max_rows // len(class_languages), 1),
        )
        for classifier_id, pair in enumerate(class_pairs)
        for class_languages in pair
        for language in class_languages
    ]
    assignments = examples.sparkSession.createDataFrame(
        assignments, "label string, machine int, is_first boolean, n_rows int"
    )
    ranked_examples = examples.withColumn(
        "place", row_number().over(Window.partitionBy("label").orderBy("rank"))
    )
    training_rows = (
        ranked_examples.join(broadcast(assignments), "label")
        .filter("place <= n_rows")
        .withColumn("block", col("machine"))
    )
    models = by_block(training_rows, len(class_pairs)).applyInArrow(
        lambda group: svm.train_binary_svm(cost, group),
        "machine int, weights array<float>",
    )
    return flatten_lists(models.toArrow().sort_by("machine")["weights"]).reshape(
        len(class_pairs), svm.N_FEATURES
    )
