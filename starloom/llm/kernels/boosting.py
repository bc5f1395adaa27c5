"""Gradient-boosted trees for binary classification (Friedman, 2001), with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

N_BINS = 128
GAIN_PER_LOG_ROW = 1.0
MAX_STEP = 10.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. Values above its split threshold go to the latter.
    """

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimize the logistic loss with one Newton step per tree, using histogram-based split finding.

        Predictions are monotonically non-decreasing in every feature, and a split must gain more than expected by
        chance. Both constraints reduce overfitting on small samples.
        """
        edges = np.array([_compute_bin_edges(column, labels) for column in rows.T])
        bins = np.array(
            [
                column_edges.searchsorted(column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), prior)
        trees = []
        for _ in range(n_trees):
            probabilities = 1 / (1 + np.exp(-margins))
            gradients = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            nodes = np.zeros(len(labels), int)
            bounds = np.array([-1, 1]) * MAX_STEP
            features = []
            thresholds = []
            for _ in range(depth):
                split_features, split_bins, split_bounds = _find_best_splits(
                    bins, nodes, bounds, gradients, hessians
                )
                nodes = 2 * nodes + (
                    bins[split_features[nodes], np.arange(len(nodes))]
                    > split_bins[nodes]
                )
                bounds = np.sort([*bounds, *split_bounds])
                features += list(split_features)
                thresholds += list(edges[split_features, split_bins])
            steps = np.bincount(nodes, gradients, 1 << depth) / (
                np.bincount(nodes, hessians, 1 << depth) + 1
            )
            leaves = learning_rate * steps.clip(bounds[:-1], bounds[1:])
            margins += leaves[nodes]
            trees.append((features, thresholds, leaves))
            if not nodes.any():
                break
        return cls(prior, *map(np.array, zip(*trees)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class."""
        tree_ids = np.arange(len(self.cuts))
        n_internal_nodes = self.cuts.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return self.prior + self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise-linear map from margins to probabilities, constant outside the fitted range."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit using the pool adjacent violators algorithm. With no training data, every margin maps to 0."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools = []
        for low, positives, size in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            high = low
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                low, _, prev_positives, prev_size = pools.pop()
                positives, size = positives + prev_positives, size + prev_size
            pools.append((low, high, positives, size))
        points = {
            margin: positives / size
            for *endpoints, positives, size in pools
            for margin in endpoints
        } or {0.0: 0.0}
        return cls(np.array(list(points)), np.array(list(points.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees fitted on all rows and calibrated on out-of-fold predictions."""

    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> "CalibratedTrees":
        """Fit one model per held-out fold for calibration, then the final model on all rows."""
        out_of_fold_margins = np.zeros(len(labels))
        for fold in np.unique(folds):
            is_held_out = folds == fold
            out_of_fold_margins[is_held_out] = BoostedTrees.fit(
                rows[~is_held_out], labels[~is_held_out]
            ).margins(rows[is_held_out])
        return cls(
            BoostedTrees.fit(rows, labels), Isotonic.fit(out_of_fold_margins, labels)
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the calibrated probability of the positive class."""
        return self.calibration(self.trees.margins(rows))


def _compute_bin_edges(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute upper bin edges, midway between values, from per-class quantiles so that a rare class is represented."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    quantile_levels = np.linspace(0, 1, N_BINS // 2 - 2)
    edges = []
    for label in np.unique(labels):
        indices = unique_values.searchsorted(
            np.quantile(values[labels == label], quantile_levels, method="lower")
        )
        edges += [midpoints[indices[0] - 1], *midpoints[indices]]
    edges = np.unique(edges)
    return np.append(edges, np.full(N_BINS - len(edges), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    bounds: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node in a level, return the split feature, the last left bin and the value bound between its children.

    To enforce monotonicity, leaf values under node ``i`` stay between ``bounds[i]`` and ``bounds[i + 1]``. A node
    with too little gain to split sends all rows left.
    """
    n_nodes = len(bounds) - 1
    histogram_indices = bins + nodes * N_BINS

    def sum_by_side(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, n_nodes * N_BINS)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(len(bins), n_nodes, N_BINS)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )
        return np.array([left, left[:, :, -1:] - left]).reshape(2, n_nodes, -1)

    g = sum_by_side(gradients)
    h = sum_by_side(hessians) + 1
    steps = (g / h).clip(bounds[:-1, None], bounds[1:, None])
    scores = 2 * g * steps - h * steps**2
    gains = ((scores.sum(axis=0) - scores[0, :, -1:]) * (steps[0] < steps[1])).round(9)
    is_split = gains.max(axis=1) > GAIN_PER_LOG_ROW * np.log1p(len(nodes))
    best = np.where(is_split, gains.argmax(axis=1), N_BINS - 1)
    return *np.divmod(best, N_BINS), np.where(
        is_split, steps.mean(axis=0)[np.arange(n_nodes), best], bounds[1:]
    )
