"""Letter n-gram profiles, linear support vector machines (SVMs) and one-vs-one classification."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from starloom.kernels.arrays import bounds, flatten_lists
from starloom.llm.kernels.text import (
    Characters,
    hash_windows,
    to_list_array,
    to_struct_array,
)

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
FEATURE_BITS = 14
N_FEATURES = 1 << FEATURE_BITS
MAX_EPOCHS = 50
TOLERANCE = 0.01

# A decision value of 1, on the SVM's margin boundary, maps to 95% confidence.
_ODDS_PER_MARGIN = 19.0


def compute_ngram_profiles(texts: Sequence[str]) -> np.ndarray:
    """Return unit vectors of square-rooted hashed letter n-gram frequencies, or zeros for a text without letters.

    Letters are lowercased, and all other characters are treated as word boundaries.
    """
    characters = Characters.of(texts)
    letters = characters.translate(
        lambda character: ord(character.lower()[0]) * character.isalpha()
    )
    features_by_order = [
        hashes >> (32 - FEATURE_BITS) for hashes in hash_windows(letters, NGRAM_ORDERS)
    ]
    counts = np.empty((len(texts), N_FEATURES), np.float32)
    for row, start, stop in zip(counts, characters.offsets, characters.offsets[1:]):
        row[:] = np.bincount(
            np.concatenate([features[start:stop] for features in features_by_order]),
            minlength=N_FEATURES,
        )
    counts[:, 0] = characters.total(letters != 0) > 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def sparse_profiles(texts: Sequence[str]) -> pa.StructArray:
    """Return :func:`compute_ngram_profiles` in sparse form: the nonzero ``features`` and their ``values``."""
    dense = compute_ngram_profiles(texts)
    features = [np.flatnonzero(row).astype(np.int32) for row in dense]
    values = [row[indices] for row, indices in zip(dense, features)]
    return to_struct_array(
        features=to_list_array(features), values=to_list_array(values)
    )


def ward_clusters(
    centroids: np.ndarray, sizes: np.ndarray, n_clusters: int
) -> list[list[int]]:
    """Cluster groups, given their centroids and sizes, by agglomerative minimum-variance linkage (Ward, 1963)."""
    clusters = [[i] for i in range(len(centroids))]
    gram = centroids @ centroids.T
    while len(clusters) > n_clusters:
        squared_distances = gram.diagonal() + gram.diagonal()[:, None] - 2 * gram
        costs = squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        costs[np.tril_indices(len(costs))] = np.inf
        pair = target, source = list(np.unravel_index(costs.argmin(), costs.shape))
        gram[target] = np.average(gram[pair], axis=0, weights=sizes[pair])
        gram[:, target] = np.average(gram[:, pair], axis=1, weights=sizes[pair])
        sizes = np.delete(
            sizes + sizes[source] * (np.arange(len(sizes)) == target), source
        )
        gram = np.delete(np.delete(gram, source, axis=0), source, axis=1)
        clusters[target] += clusters.pop(source)
    return clusters


def train_binary_svm(cost: float, examples: pa.Table) -> pa.Table:
    """Train a linear SVM by dual coordinate descent (Hsieh et al., 2008), with ``is_first`` as the positive class.

    Uses squared hinge loss with balanced class weights.
    """
    examples = examples.sort_by("rank")
    split_points = bounds(examples["features"])[1:-1]
    rows = list(
        zip(
            np.split(flatten_lists(examples["features"]), split_points),
            np.split(flatten_lists(examples["values"]), split_points),
        )
    )
    is_positive = examples["is_first"].to_numpy()
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    ridge_terms = (
        np.where(is_positive, is_positive.mean(), 1 - is_positive.mean()) / cost
    ).tolist()

    weights = np.zeros(N_FEATURES, np.float32)
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = (
                signs[i] * float(weights.take(features) @ values)
                - 1
                + ridge_terms[i] * alphas[i]
            )
            if step := max(-gradient / (1 + ridge_terms[i]), -alphas[i]):
                alphas[i] += step
                weights[features] += step * signs[i] * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return (
        examples.select(["machine"])
        .slice(0, 1)
        .append_column("weights", to_list_array([weights]))
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier. ``weights`` has one SVM per class pair, where a positive margin favours the first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def choose(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
        n_classes = len(self.classes)
        first, second = (
            np.array(list(combinations(range(n_classes), 2)), int).reshape(-1, 2).T
        )
        margins = np.full((len(vectors), n_classes, n_classes), np.inf)
        margins[:, first, second] = np.vecdot(vectors[:, None], self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = 1 / (1 + _ODDS_PER_MARGIN ** -margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return (
            np.array(self.classes, object)[predictions],
            confidence[np.arange(len(vectors)), predictions],
        )


def identify(
    family_classifier: OneVsOneClassifier,
    members: Mapping[str, OneVsOneClassifier],
    texts: Sequence[str],
) -> pa.StructArray:
    """Predict each text's language family, then its language within that family."""
    vectors = compute_ngram_profiles(texts)
    languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    if members:
        predicted_families, family_scores = family_classifier.choose(vectors)
        for family in set(predicted_families):
            indices = np.flatnonzero(
                (predicted_families == family) & (vectors[:, 0] > 0)
            )
            languages[indices], language_scores = members[family].choose(
                vectors[indices]
            )
            scores[indices] = family_scores[indices] * language_scores
    return to_struct_array(language=pa.array(languages, pa.string()), score=scores)
