"""Rules for scoring an item from a user's ratings and item similarities, with upper bounds for pruning.

Scoring is vectorized over users. ``ratings`` has one padded row per user, and ``encoded_sims`` has one or more rows of
the corresponding similarities, with 0 for missing values.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from starloom.kernels.arrays import Scale, rounded

# Similarities have ten decimals, so any smaller sum is floating-point error and is treated as zero.
_MIN_WEIGHT = 5e-11
# Lower than any mean, but finite so that multiplying by a weight of 0 does not produce NaN.
_MEAN_LOWER_BOUND = -1e100


@dataclass(frozen=True)
class BoundTerms:
    """Terms for bounding the scores of (user, item block) pairs without scoring individual items.

    ``visits`` holds the index of each term's pair. A term has one of the user's ratings and the minimum and maximum
    similarity of the rated item to any item in the block, with missing similarities treated as 0.
    """

    visits: np.ndarray
    ratings: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@dataclass(frozen=True)
class WeightedMean:
    """The similarity-weighted mean of a user's positive ratings. Items with no similarity to those rated get no score."""

    # Whether similarities are guaranteed to be positive, so that a mean never exceeds its highest rating.
    has_positive_weights: ClassVar[bool] = False

    scale: Scale

    @property
    def fallback(self) -> float:
        """The score of an item with zero total weight."""
        return -np.inf

    @property
    def fallback_bar(self) -> float:
        """The lowest threshold that the fallback score does not exceed."""
        return float(rounded(self.fallback, self.scale.decimals))

    def votes(self, ratings: np.ndarray) -> np.ndarray:
        """Return a mask of the ratings that contribute to scores."""
        return ratings > 0

    def is_seen(self, ratings: np.ndarray) -> np.ndarray:
        """Return a mask of the ratings whose items are excluded from the user's recommendations."""
        return np.ones(len(ratings), bool)

    def encode(self, sims: np.ndarray) -> np.ndarray:
        """Encode similarities in the format that :meth:`scores` expects."""
        return sims

    def scores(self, encoded_sims: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """Compute a score for each row of encoded similarities."""
        return self._mean(np.vecdot(encoded_sims, ratings), encoded_sims.sum(axis=-1))

    def n_used(self, encoded_sims: np.ndarray) -> np.ndarray:
        """Count the ratings that contribute to each score."""
        return np.count_nonzero(encoded_sims, axis=-1)

    def may_beat(self, thresholds: np.ndarray, terms: BoundTerms) -> np.ndarray:
        """Return, for each (user, block) pair, whether any item in the block could score above the user's threshold.

        With a positive total weight, a mean exceeds a threshold only if the weighted deviations of the ratings from that
        threshold have a positive sum. The sum is maximized by giving ratings above the threshold their maximum
        similarities and ratings below it their minimum.
        """

        def sum_per_pair(values: np.ndarray) -> np.ndarray:
            return np.bincount(terms.visits, values, len(thresholds))

        margins = (
            terms.ratings
            - np.maximum(self._mean_needed(thresholds), _MEAN_LOWER_BOUND)[terms.visits]
        )
        max_margin_sums = sum_per_pair(
            np.maximum(self._least_weights(terms) * margins, terms.highs * margins)
        )
        may_lack_weight = sum_per_pair(terms.lows) < _MIN_WEIGHT
        is_unbounded = may_lack_weight & (
            (thresholds < self.fallback_bar) | (sum_per_pair(terms.lows < 0) > 0)
        )
        return (thresholds < self.scale.high) & ((max_margin_sums > 0) | is_unbounded)

    def _mean(self, weighted_sums: np.ndarray, total_weights: np.ndarray) -> np.ndarray:
        has_weight = np.abs(total_weights) > _MIN_WEIGHT
        return np.divide(
            weighted_sums,
            total_weights,
            out=np.full(total_weights.shape, self.fallback),
            where=has_weight,
        )

    def _mean_needed(self, thresholds: np.ndarray) -> np.ndarray:
        """Return a value slightly below the lowest mean that scores above each threshold."""
        return thresholds + 10.0**-self.scale.decimals / 4

    def _least_weights(self, terms: BoundTerms) -> np.ndarray:
        return terms.lows


class RoundedWeightedMean(WeightedMean):
    """The weighted mean rounded to whole stars, or 0 if the total weight is zero. Items rated 0 can be recommended."""

    @property
    def fallback(self) -> float:
        return 0.0

    def is_seen(self, ratings: np.ndarray) -> np.ndarray:
        return ratings != 0

    def scores(self, encoded_sims: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        mean = super().scores(encoded_sims, ratings)
        return np.where(
            rounded(mean, self.scale.decimals) == 0, 0.0, self.scale.whole_stars(mean)
        )

    def _mean_needed(self, thresholds: np.ndarray) -> np.ndarray:
        return np.where(thresholds > 0, thresholds + 0.4999, -np.inf)


@dataclass(frozen=True)
class NearestRatedMean(WeightedMean):
    """The clipped weighted mean of a user's ratings of the ``k`` most similar items, falling back to ``mean_rating``."""

    has_positive_weights = True

    k: int
    mean_rating: float

    # A similarity with ten decimals takes 34 bits. The low bits below it break ties by position in the row.
    PLACE_BITS = 29

    @property
    def fallback(self) -> float:
        return float(np.clip(self.mean_rating, self.scale.low, self.scale.high))

    def votes(self, ratings: np.ndarray) -> np.ndarray:
        return np.ones(len(ratings), bool)

    def encode(self, sims: np.ndarray) -> np.ndarray:
        return -(np.rint(sims * 1e10).astype(np.int64) << self.PLACE_BITS)

    def scores(self, encoded_sims: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        encoded_sims = np.add(
            encoded_sims, np.arange(ratings.size).reshape(ratings.shape), order="C"
        )
        if encoded_sims.shape[-1] > self.k:
            encoded_sims.partition(self.k - 1)
            encoded_sims = encoded_sims[..., : self.k].copy()
        weights = (encoded_sims >> self.PLACE_BITS).astype(np.float64)
        encoded_sims &= (1 << self.PLACE_BITS) - 1
        neighbour_ratings = ratings.ravel()[encoded_sims]
        mean = self._mean(
            np.einsum("...j,...j", weights, neighbour_ratings),
            np.einsum("...j->...", weights),
        )
        return np.clip(mean, self.scale.low, self.scale.high)

    def n_used(self, encoded_sims: np.ndarray) -> np.ndarray:
        return np.minimum(super().n_used(encoded_sims), self.k)

    def _least_weights(self, terms: BoundTerms) -> np.ndarray:
        """Return the minimum weights: 0 for pairs with more than ``k`` terms, as any of them may miss the top ``k``."""
        return terms.lows * (np.bincount(terms.visits) <= self.k)[terms.visits]
