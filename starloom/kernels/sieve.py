"""Bound the mean of a user's ``k`` nearest ratings for every item in a block, using one byte per similarity.

A single block-wide bound would be loose, because each item selects different ratings. Instead, each item's neighbours
are sorted once and quantized into equal-sized levels. For each user-item pair, a binary search over the levels finds
those that contain at most ``k`` of the user's ratings. These ratings are guaranteed to be in the top ``k`` and make up
nearly all of it, so they bound the score tightly. Only pairs that could reach the top-N list are scored exactly.
"""

import numpy as np

from starloom.kernels.rules import NearestRatedMean

_UNLINKED_LEVEL = 255
# Quantization steps across a user's rating range, chosen so that whole and half stars are represented exactly.
_RATING_QUANTIZATION_STEPS = 240
# Tolerance relative to the largest term of a mean, well above its floating-point rounding error.
_EPSILON = 1e-12


class QuantizedSimilarityFilter:
    """Quantized similarities for a block. ``sims`` is non-negative, with a row per item and a column per rated item."""

    def __init__(self, rule: NearestRatedMean, sims: np.ndarray):
        self.rule = rule
        sorted_keys = np.sort(rule.encode(sims) + np.arange(sims.shape[1]))
        columns = sorted_keys & ((1 << rule.PLACE_BITS) - 1)
        weights = -(sorted_keys >> rule.PLACE_BITS)
        n_linked = np.maximum(np.count_nonzero(weights, axis=1), 1)[:, None]

        self.levels = np.empty(sims.shape[::-1], np.uint8)
        sorted_levels = np.where(
            weights > 0,
            np.arange(sims.shape[1]) * _UNLINKED_LEVEL // n_linked,
            _UNLINKED_LEVEL,
        )
        np.put_along_axis(self.levels.T, columns, sorted_levels, axis=1)
        # For each item and level, the ratio of the minimum weight up to that level to the item's maximum weight.
        last_indices = np.minimum(
            (np.arange(1, _UNLINKED_LEVEL + 2) * n_linked - 1) // _UNLINKED_LEVEL,
            n_linked - 1,
        )
        weights = np.maximum(weights, 1)
        self.evenness = (
            np.take_along_axis(weights, last_indices, axis=1) / weights[:, :1]
        )

    def intervals(
        self, columns: np.ndarray, ratings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each user-item pair, given the users' padded rows.

        The score is the user's maximum rating minus the weighted mean of each rating's gap to that maximum. The
        weighted mean differs from the unweighted one by at most the ratio of the largest to the smallest weight.
        """
        rated_levels = self.levels.take(columns.T, axis=0)
        cutoffs, is_certain, n_certain = self._cut(rated_levels)
        n_used = np.where(cutoffs == _UNLINKED_LEVEL, n_certain, self.rule.k)
        weight_ratio = self.evenness[np.arange(cutoffs.shape[1]), cutoffs]

        is_padding = columns == len(self.levels) - 1
        ratings = np.where(is_padding, ratings[:, :1], ratings)
        max_rating = ratings.max(axis=1, keepdims=True)
        min_rating = ratings.min(axis=1, keepdims=True)
        # Halve before subtracting so that the difference of two finite ratings cannot overflow.
        half_range = max_rating / 2 - min_rating / 2
        gaps = (max_rating / 2 - ratings / 2) / np.where(half_range > 0, half_range, 1)
        is_certain *= (gaps * _RATING_QUANTIZATION_STEPS).astype(np.uint8).T[:, :, None]
        n_steps = is_certain.sum(
            axis=0, dtype=np.min_scalar_type(self.rule.k * _RATING_QUANTIZATION_STEPS)
        )

        max_steps = _RATING_QUANTIZATION_STEPS * np.maximum(n_used, 1)
        min_gap = n_steps / max_steps * weight_ratio
        max_gap = np.minimum(
            (n_steps + n_certain + _RATING_QUANTIZATION_STEPS * (n_used - n_certain))
            / max_steps
            / weight_ratio,
            1,
        )
        margin = _EPSILON * np.maximum(np.abs(max_rating), np.abs(min_rating))

        def gap_to_score(gap: np.ndarray, slack: np.ndarray) -> np.ndarray:
            mean = (1 - gap) * max_rating + gap * min_rating + slack
            return np.where(
                n_used > 0,
                np.clip(mean, self.rule.scale.low, self.rule.scale.high),
                self.rule.fallback,
            )

        return gap_to_score(max_gap, -margin), gap_to_score(min_gap, margin)

    def _cut(
        self, rated_levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the highest level with at most ``k`` entries below it, their 0/1 mask, and their count."""
        cutoffs = np.zeros(rated_levels.shape[1:], np.uint8)
        is_below = np.empty(rated_levels.shape, np.uint8)

        def count_below(thresholds: np.ndarray) -> np.ndarray:
            np.less(rated_levels, thresholds, out=is_below.view(bool))
            return is_below.sum(axis=0, dtype=np.min_scalar_type(len(rated_levels)))

        for bit in reversed(range(8)):
            step = np.uint8(1 << bit)
            cutoffs += step * (count_below(cutoffs + step) <= self.rule.k)
        return cutoffs, is_below, count_below(cutoffs).astype(np.int64)
