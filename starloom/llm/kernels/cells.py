"""Multi-probe locality-sensitive hashing with random cells on the unit sphere (Becker et al., 2016).

Each cell center is a sum of random directions, one per level, so the nearest cells can be found level by level even
when there are very many. Two vectors collide if they probe a common cell. Similar vectors collide with far fewer
probes than banded sign-bit hashing would need, and the probe count grows only slowly with the number of cells.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_PROBES = 32
# Random pairs used to calibrate a table: enough to estimate a miss rate of ``MIN_MISS_RATE`` to about 10%.
CALIBRATION_PAIRS = 4096
MIN_MISS_RATE = 0.02
# Calibration is capped at this dimensionality, since higher-dimensional vectors need no additional probes.
_CALIBRATION_DIMENSIONS = 256
# Approximate element limit for a level's direction matrix and for its product with a batch of vectors.
_LEVEL_NUMBERS = 1 << 22
# Typical probe count for a one-level table. A two-level table needs four times as many.
_TYPICAL_PROBES = 6
_MIN_CELLS = 2
_LANES = 32


@dataclass(frozen=True)
class TableSize:
    """Hash table parameters: the number of levels, directions per level and probes per vector."""

    n_levels: int
    n_directions: int
    n_probes: int

    @classmethod
    def calibrated(
        cls,
        n_partitions: int,
        n_dimensions: int,
        cosine: float,
        miss_rate: float,
        rng: np.random.Generator,
    ) -> "TableSize":
        """Choose parameters so that a pair with similarity ``cosine`` is missed with probability at most ``miss_rate``.

        Each cell receives about ``1 / n_partitions`` of uniformly distributed vectors. Directions are sampled
        uniformly on the sphere, so random pairs are representative of any dataset. In low dimensions such a pair can
        be many cells apart, in which case the cell count is reduced to stay within ``MAX_PROBES``.
        """
        if n_dimensions == 1:
            return cls(1, 1, 1)
        pairs = _sample_pairs_at_cosine(
            cosine, min(n_dimensions, _CALIBRATION_DIMENSIONS), rng
        )
        expected_misses = miss_rate * CALIBRATION_PAIRS
        allowed_misses = max(
            0, math.floor(expected_misses - 2 * math.sqrt(expected_misses))
        )
        n_cells = _TYPICAL_PROBES * n_partitions
        while True:
            n_levels = math.ceil(
                math.log(n_cells, max(MAX_PROBES, _LEVEL_NUMBERS // n_dimensions))
            )
            size = cls(
                n_levels,
                math.ceil((n_cells * n_levels**2) ** (1 / n_levels)),
                min(MAX_PROBES, n_cells),
            )
            required_probes = size.drawn(pairs[0].shape[1], rng).probes_to_meet(*pairs)
            if (
                n_probes := int(np.sort(required_probes)[-1 - allowed_misses])
            ) <= size.n_probes:
                return replace(size, n_probes=n_probes)
            n_cells = max(_MIN_CELLS, n_cells // 4)

    def drawn(self, n_dimensions: int, rng: np.random.Generator) -> "CellTable":
        """Sample a random table with these parameters."""
        points = rng.standard_normal(
            (self.n_levels, self.n_directions, n_dimensions), np.float32
        )
        return CellTable(
            points / np.linalg.norm(points, axis=-1, keepdims=True), self.n_probes
        )


@dataclass(frozen=True)
class CellTable:
    """A multi-probe hash table, defined by each level's ``directions`` and the number of probes per vector."""

    directions: np.ndarray
    n_probes: int

    @property
    def n_cells(self) -> int:
        """The total number of cells. Cell ids start at 0."""
        return self.directions.shape[1] ** len(self.directions)

    def probe(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the cells probed by each unit vector, nearest first."""
        vectors, step = vectors.astype(np.float32), max(
            1, min(512, _LEVEL_NUMBERS // self.directions.shape[1])
        )
        return np.vstack(
            [
                self._probe(vectors[start : start + step])
                for start in range(0, len(vectors), step)
            ]
        )

    def _probe(self, vectors: np.ndarray) -> np.ndarray:
        cells, scores = _top_n_per_row(vectors @ self.directions[0].T, self.n_probes)
        for level in self.directions[1:]:
            level_ids, level_scores = _top_n_per_row(vectors @ level.T, self.n_probes)
            # Prune by rank: the a-th best cell plus the b-th best direction is outscored by a * b - 1 other sums.
            rank_products = np.outer(
                *(np.arange(1, ids.shape[1] + 1) for ids in (cells, level_ids))
            )
            cell_ranks, level_ranks = np.nonzero(rank_products <= self.n_probes)
            top_indices, scores = _top_n_per_row(
                scores[:, cell_ranks] + level_scores[:, level_ranks], self.n_probes
            )
            cells = np.take_along_axis(
                cells[:, cell_ranks] * len(level) + level_ids[:, level_ranks],
                top_indices,
                axis=1,
            )
        return cells

    def probes_to_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum probe count at which each pair collides, or ``n_probes + 1`` if it never does."""
        probe_counts = np.arange(1, self.n_probes + 1, dtype=np.uint8)
        is_collision = self.probe(left)[:, :, None] == self.probe(right)[:, None]
        return np.where(
            is_collision,
            np.maximum.outer(probe_counts, probe_counts),
            self.n_probes + 1,
        ).min(axis=(1, 2))


def _sample_pairs_at_cosine(
    cosine: float, n_dimensions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, orthogonal = rng.standard_normal((2, CALIBRATION_PAIRS, n_dimensions))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= np.vecdot(orthogonal, anchors)[:, None] * anchors
    return anchors, cosine * anchors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def _top_n_per_row(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``n`` largest elements per row, in descending order."""
    n_columns = values.shape[1]
    rows = np.arange(len(values))[:, None]
    n = min(n, n_columns)
    n_groups = n_columns // _LANES
    if n_groups > 2 * n:
        # The top n values must be in the n groups with the largest maxima or in the ungrouped trailing columns.
        maxima = (
            values[:, : n_groups * _LANES].reshape(-1, _LANES, n_groups).max(axis=1)
        )
        group_columns = _top_n_per_row(maxima, n)[0][:, :, None] + n_groups * np.arange(
            _LANES
        )
        trailing_columns = np.tile(
            np.arange(n_groups * _LANES, n_columns), (len(values), 1)
        )
        columns = np.hstack([group_columns.reshape(len(values), -1), trailing_columns])
        columns = columns[rows, np.argpartition(values[rows, columns], -n)[:, -n:]]
    else:
        columns = np.argpartition(values, -n)[:, -n:]
    columns = columns[rows, np.argsort(-values[rows, columns])]
    return columns, values[rows, columns]
