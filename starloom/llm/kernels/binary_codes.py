"""Binary quantization of randomly rotated vectors (RaBitQ; Gao and Long, 2024) and per-tile near-duplicate linking."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.kernels.arrays import (
    bounds,
    distinct,
    flatten_lists,
    matrix,
    concat_ranges,
    chunk_rows,
)
from starloom.llm.kernels.cells import MIN_MISS_RATE, CellTable, TableSize
from starloom.llm.kernels.text import to_list_array, to_struct_array

# Low-dimensional vectors are zero-padded before rotation, which gives more bits and tighter error bounds.
MIN_CODE_BITS = 256
SMALLEST_BLOCK, LARGEST_BLOCK = 1024, 65536
# Target cell size as a fraction of the block size, so that only oversized cells are split into tiles.
CELL_SHARE = 0.25
_PAIRS_PER_CHUNK = 1 << 21


def choose_block_size(n_vectors: int, max_size: int = LARGEST_BLOCK) -> int:
    """Scale the block size with ``sqrt(n_vectors)`` to balance the costs of cell assignment and cell search."""
    return max(SMALLEST_BLOCK, min(16 * math.isqrt(n_vectors), max_size, LARGEST_BLOCK))


@dataclass(frozen=True)
class BinaryCodes:
    """Quantizes and buckets vectors, and finds near duplicates by cosine similarity.

    A code holds the sign bits of a randomly rotated unit vector, and its correction factor is the cosine between
    the two. Applying the inverse rotation and dividing by that factor gives an unbiased estimate of the vector. Each
    vector gets two codes from independent rotations, so the dot product of one vector's first estimate and another's
    second is an unbiased estimate of their cosine similarity that needs neither original vector.
    """

    threshold: float
    miss_rate: float
    n_parts: int
    seed: int
    confidence: float = 3.0
    _table_sizes: dict = field(default_factory=dict, repr=False, compare=False)
    _drawn_rotations: dict = field(default_factory=dict, repr=False, compare=False)
    _drawn_tables: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def for_size(
        cls,
        n_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int,
        block_size: int | None = None,
    ) -> "BinaryCodes":
        """Size cells to fit in a block. A pair at the threshold shares no cell with probability ``miss_rate``."""
        if not (0 < miss_rate < 1 and -1 <= threshold <= 1):
            raise ValueError(
                f"no cells reach a miss rate of {miss_rate} at a cosine of {threshold}"
            )
        cell_size = CELL_SHARE * (block_size or choose_block_size(n_vectors))
        return cls(threshold, miss_rate, max(1, math.ceil(n_vectors / cell_size)), seed)

    @property
    def n_tables(self) -> int:
        """The number of tables needed to keep each table's miss rate high enough to measure during calibration.

        Tables are independent, so their miss rates multiply.
        """
        return math.ceil(math.log(self.miss_rate, MIN_MISS_RATE))

    def calibrate(self, n_dimensions: int) -> TableSize:
        """Calibrate and cache the table size for a dimensionality. Call on the driver so tasks do not repeat it."""
        if n_dimensions not in self._table_sizes:
            rng = np.random.default_rng([self.seed, n_dimensions, 1])
            table_miss_rate = self.miss_rate ** (1 / self.n_tables)
            size = TableSize.calibrated(
                self.n_parts, n_dimensions, self.threshold, table_miss_rate, rng
            )
            self._table_sizes[n_dimensions] = size
        return self._table_sizes[n_dimensions]

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Compute codes, correction factors and sorted cell keys for finite, nonzero vectors of any dimensionality."""
        lengths = pc.list_value_length(vectors).to_numpy()
        codes, factors, keys = [], [], []
        for n_dimensions in np.unique(lengths).tolist():
            group = vectors.filter(lengths == n_dimensions)
            rotations, tables = self._rotations(n_dimensions), self._tables(
                n_dimensions
            )
            for chunk in chunk_rows(len(group), rotations.shape[1]):
                unit_vectors = _l2_normalize(matrix(group[chunk]))
                rotated = unit_vectors @ rotations.transpose(0, 2, 1)
                codes += [
                    row.tobytes() for row in np.packbits(np.hstack(rotated > 0), axis=1)
                ]
                factors += list(
                    (
                        np.abs(rotated).sum(axis=2).T / math.sqrt(rotations.shape[1])
                    ).astype(np.float32)
                )
                cells = [
                    i * table.n_cells + table.probe(unit_vectors)
                    for i, table in enumerate(tables)
                ]
                keys += list(np.sort(np.hstack(cells)))
        encoded = to_struct_array(
            codes=codes, factors=to_list_array(factors), keys=to_list_array(keys)
        )
        return encoded.take(np.argsort(np.argsort(lengths, kind="stable")))

    def estimate(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate pairwise cosines between two sets of encoded vectors, with confidence interval half-widths."""
        (a, a_variance), (b, b_variance) = self._reconstruct(left), self._reconstruct(
            right
        )
        return a @ _swap_and_halve(b).T, self._half_widths(
            a_variance[:, None], b_variance, a.shape[1] // 2
        )

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows in at least one candidate pair, using only the codes."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right in self._open_pairs(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs using exact cosine similarity.

        Return each linked vector with its link count and the root of its connected component as ``other_id``.
        """
        vectors = _rescale_vectors(matrix(tile["vector"]))
        n_copies = tile["n_copies"].to_numpy()
        squared_norms = np.vecdot(vectors, vectors)
        n_links = np.zeros(len(tile))
        roots = np.arange(len(tile))
        for left, right in self._open_pairs(tile):
            dot_products = np.zeros(len(left))
            for chunk in chunk_rows(len(left), vectors.shape[1]):
                dot_products[chunk] = np.vecdot(
                    vectors[left[chunk]], vectors[right[chunk]]
                )
            is_link = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= self.threshold
            )
            left, right = left[is_link], right[is_link]
            n_links += np.bincount(left, n_copies[right], len(tile)) + np.bincount(
                right, n_copies[left], len(tile)
            )
            roots = _union_components(roots, left, right)
        other_ids = tile["id"].take(roots)
        columns = {
            "node": tile["node"],
            "id": tile["id"],
            "other_id": other_ids,
            "n_links": n_links.astype(np.int64),
        }
        return pa.table(columns).filter(n_links > 0)

    def _open_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of candidate pairs whose cosine upper bound reaches the threshold.

        Pairs that are in the same clique or share an earlier cell are skipped.
        """
        low, high, n_dimensions = (
            tile[name][0].as_py() for name in ("low", "high", "n_dimensions")
        )
        low_rows, high_rows = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        if len(tile) < 2 or not len(low_rows) or not len(high_rows):
            return
        estimates, variances = self._reconstruct(tile)
        high_estimates = _swap_and_halve(estimates[high_rows])
        cliques = tile["clique"].fill_null(-1).to_numpy()
        max_half_widths = self._half_widths(variances, variances.max(), n_dimensions)
        earlier_cells = _EarlierCellIndex(tile["earlier"])
        chunk_size = max(1, min(256, _PAIRS_PER_CHUNK // len(high_rows)))
        for start in range(0, len(low_rows), chunk_size):
            chunk = low_rows[start : start + chunk_size]
            offset = start if low == high else 0
            cosines = estimates[chunk] @ high_estimates[offset:].T
            is_near = cosines >= (self.threshold - max_half_widths[chunk])[:, None]
            if low == high:
                is_near[:, : len(chunk)] &= chunk[:, None] < chunk
            near_cols = np.flatnonzero(is_near.any(axis=0))
            row_idx, col_idx = np.nonzero(
                is_near[:, near_cols]
                & ~earlier_cells.shared(chunk, high_rows[offset + near_cols])
            )
            left = chunk[row_idx]
            right = high_rows[offset + near_cols[col_idx]]
            upper_bounds = cosines[row_idx, near_cols[col_idx]] + self._half_widths(
                variances[left], variances[right], n_dimensions
            )
            is_candidate = (upper_bounds >= self.threshold) & (
                (cliques[left] != cliques[right]) | (cliques[left] < 0)
            )
            yield left[is_candidate], right[is_candidate]

    def _half_widths(
        self, left_var: np.ndarray, right_var: np.ndarray, n_dimensions: int
    ) -> np.ndarray:
        """Compute confidence interval half-widths for estimated cosines from both vectors' coordinate variances."""
        return self.confidence * np.sqrt(
            left_var + right_var + n_dimensions * left_var * right_var
        )

    def _reconstruct(self, encoded: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return both estimates of each vector, concatenated, and a bound on their per-coordinate variance."""
        rotations = self._rotations(encoded["n_dimensions"][0].as_py()).astype(
            np.float32
        )
        n_bits = rotations.shape[1]
        factors = matrix(encoded["factors"]).astype(np.float32).T
        codes = np.frombuffer(b"".join(encoded["codes"].to_numpy()), np.uint8).reshape(
            len(encoded), 2, -1
        )
        estimates = np.empty((len(encoded), 2 * rotations.shape[2]), np.float32)
        for chunk in chunk_rows(len(encoded), n_bits):
            signs = (
                np.unpackbits(codes[chunk].transpose(1, 0, 2), axis=2) * np.float32(2)
                - 1
            )
            estimates[chunk] = np.hstack(
                signs @ rotations / (math.sqrt(n_bits) * factors[:, chunk, None])
            )
        return estimates, (factors.min(axis=0) ** -2 - 1) / (n_bits - 1)

    def _rotations(self, n_dimensions: int) -> np.ndarray:
        """Return the two random rotation matrices for a dimensionality, caching them on first use."""
        if n_dimensions not in self._drawn_rotations:
            rng = np.random.default_rng([self.seed, n_dimensions])
            n_bits = max(MIN_CODE_BITS, 8 * math.ceil(n_dimensions / 8))
            q, r = np.linalg.qr(rng.standard_normal((2, n_bits, n_dimensions)))
            self._drawn_rotations[n_dimensions] = (
                q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            )
        return self._drawn_rotations[n_dimensions]

    def _tables(self, n_dimensions: int) -> list[CellTable]:
        """Return the cell tables for a dimensionality, caching them on first use."""
        if n_dimensions not in self._drawn_tables:
            size = self.calibrate(n_dimensions)
            rng = np.random.default_rng([self.seed, n_dimensions, 2])
            self._drawn_tables[n_dimensions] = [
                size.drawn(n_dimensions, rng) for _ in range(self.n_tables)
            ]
        return self._drawn_tables[n_dimensions]


class _EarlierCellIndex:
    """Index of the lower-keyed cells that a tile's rows also probe, used to deduplicate pairs across cells.

    A pair is only compared in the first cell that both rows share.
    """

    def __init__(self, keys: pa.ChunkedArray):
        lengths, (unique_keys, cell_ids) = np.diff(bounds(keys)), distinct(
            flatten_lists(keys)
        )
        self.padding = len(unique_keys)
        self.cells = np.full((len(keys), max(1, lengths.max())), self.padding, np.int32)
        self.cells[
            np.repeat(np.arange(len(keys)), lengths),
            concat_ranges(np.zeros_like(lengths), lengths),
        ] = cell_ids

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) row pairs that share an earlier cell."""
        left_cells, inverse = np.unique(self.cells[left], return_inverse=True)
        membership = np.zeros((len(left_cells) + 1, len(left)), bool)
        membership[inverse, np.arange(len(left))[:, None]] = True
        cell_to_index = np.full(self.padding + 1, len(left_cells))
        cell_to_index[left_cells], cell_to_index[self.padding] = np.arange(
            len(left_cells)
        ), len(left_cells)
        is_shared = np.zeros((len(right), len(left)), bool)
        for cells in self.cells[right].T:
            is_shared |= membership[cell_to_index[cells]]
        return is_shared.T


def _swap_and_halve(estimates: np.ndarray) -> np.ndarray:
    """Swap and halve each vector's two estimates, so that a dot product averages the two cross terms."""
    return np.roll(estimates, estimates.shape[1] // 2, axis=1) / 2


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision and avoids overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to the union-find array ``roots`` and return the smallest node in each node's connected component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
