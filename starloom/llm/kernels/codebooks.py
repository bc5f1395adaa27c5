"""Nearest-centroid assignment for product quantization, using norm-of-sum bounds (Newling and Fleuret, 2016).

Each subvector stores its assigned centroid, an upper bound on the distance to it, a lower bound on the distance to
any other centroid, and the iteration in which each bound was exact. Bounds are relaxed by the net centroid drift
since that iteration. A centroid that moves away and back therefore adds no slack, whereas summed drift only grows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper_round", "u1"),
        ("lower_round", "u1"),
        ("upper", "<f4"),
        ("lower", "<f4"),
    ]
)

# Relative tolerance applied to the bounds, chosen to exceed their float32 rounding error.
_BOUND_TOLERANCE = 1e-6


def to_fixed_point(
    vectors: pa.Array, scale: int, n_subspaces: int, subspace_dim: int
) -> np.ndarray:
    """Return ``floor(scale * x)`` indexed by vector, subspace and component. Short vectors are zero-padded."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > n_subspaces * subspace_dim:
        raise ValueError(
            f"the codebooks are for vectors of {n_subspaces * subspace_dim} components, not {lengths.max()}"
        )
    points = np.zeros((len(vectors), n_subspaces * subspace_dim), np.int64)
    components = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    points[np.arange(points.shape[1]) < lengths[:, None]] = np.floor(scale * components)
    return points.reshape(len(vectors), n_subspaces, subspace_dim)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each point to each centroid in exact integer arithmetic."""
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def errors(points: np.ndarray, codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Compute each vector's squared reconstruction error from its code."""
    return np.square(points - codebooks[np.arange(len(codebooks)), codes]).sum(
        axis=(1, 2)
    )


def compute_centroid_drift(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's net drift since each iteration, and the maximum drift among the other centroids.

    Both arrays are indexed by iteration, subspace and centroid.
    """
    drift = np.sqrt(np.square(history - history[-1]).sum(axis=3))
    sorted_drift = np.sort(np.pad(drift, [(0, 0), (0, 0), (1, 0)]), axis=2)
    return drift, np.where(
        drift == sorted_drift[..., -1:],
        sorted_drift[..., -2:-1],
        sorted_drift[..., -1:],
    )


def assign(points: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> int:
    """Update ``bounds`` in place for the latest codebooks in ``history``; return the number of rescanned subvectors.

    A subvector skips the rescan only if its centroid is strictly the nearest, so ties are always rescanned and
    resolve to the lower index. All-zero bounds mark an unassigned subvector and always force a rescan.
    """
    iteration, (drift, max_other_drift) = len(history) - 1, compute_centroid_drift(
        history
    )
    n_rescanned = 0
    for subspace, centroids in enumerate(history[-1]):
        state = bounds[:, subspace]
        subvectors = points[:, subspace]
        upper = state["upper"] + drift[state["upper_round"], subspace, state["entry"]]
        lower = (
            state["lower"] * (1 - _BOUND_TOLERANCE)
            - max_other_drift[state["lower_round"], subspace, state["entry"]]
        )

        loose_rows = np.flatnonzero(upper * (1 + _BOUND_TOLERANCE) >= lower)
        distances = np.sqrt(
            np.square(
                subvectors[loose_rows] - centroids[state["entry"][loose_rows]]
            ).sum(axis=1)
        )
        state["upper"][loose_rows], state["upper_round"][loose_rows] = (
            distances,
            iteration,
        )

        rescan_rows = loose_rows[
            distances * (1 + _BOUND_TOLERANCE) >= lower[loose_rows]
        ]
        sq_distances = squared_distances(subvectors[rescan_rows], centroids)
        two_nearest = np.sqrt(
            np.sort(
                np.column_stack([sq_distances, np.full(len(sq_distances), np.inf)]),
                axis=1,
            )[:, :2]
        )
        state["entry"][rescan_rows], state["lower_round"][rescan_rows] = (
            sq_distances.argmin(axis=1),
            iteration,
        )
        state["upper"][rescan_rows], state["lower"][rescan_rows] = two_nearest.T
        n_rescanned += len(rescan_rows)
    return n_rescanned


def sum_by_centroid(
    points: np.ndarray, codes: np.ndarray, mask: np.ndarray, n_centroids: int
) -> np.ndarray:
    """Sum the subvectors selected by ``mask`` per subspace and centroid, appending their count as the last component."""
    rows, subspaces = np.nonzero(mask)
    totals = np.zeros((points.shape[1], n_centroids, points.shape[2] + 1), np.int64)
    np.add.at(
        totals,
        (subspaces, codes[rows, subspaces]),
        np.column_stack([points[rows, subspaces], np.ones_like(rows)]),
    )
    return totals


@dataclass(frozen=True)
class KMeansIteration:
    """Executor-side tasks for one k-means assignment step.

    ``history`` holds all codebooks so far, indexed by iteration, subspace, centroid and component.
    """

    history: np.ndarray
    scale: int
    stored_type: str

    def update(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reassign subvectors and yield ``row, points, bounds, changes``.

        ``changes`` is set only on the first row of each batch. It holds the delta to :func:`sum_by_centroid` from the
        reassigned subvectors, followed by the number of rescans.
        """
        for batch in filter(len, batches):
            points, bounds = self._read(batch)
            previous_codes = bounds["entry"].copy()
            n_rescanned = assign(points, bounds, self.history)
            is_first_iteration = len(self.history) == 1
            is_reassigned = bounds["entry"] != previous_codes
            n_centroids = self.history.shape[2]
            added = sum_by_centroid(
                points, bounds["entry"], is_reassigned | is_first_iteration, n_centroids
            )
            removed = sum_by_centroid(
                points,
                previous_codes,
                is_reassigned & (not is_first_iteration),
                n_centroids,
            )
            changes = pa.array(
                [np.append(added - removed, n_rescanned), *[None] * (len(batch) - 1)]
            )
            columns = [
                batch["row"],
                pack_rows(points.astype(self.stored_type)),
                pack_rows(bounds),
                changes,
            ]
            yield pa.record_batch(columns, ["row", "points", "bounds", "changes"])

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the final assignment and yield the ``code`` and reconstruction ``error`` for each ``row``."""
        for batch in filter(len, batches):
            points, bounds = self._read(batch)
            assign(points, bounds, self.history)
            columns = [
                batch["row"],
                pack_rows(bounds["entry"]),
                errors(points, bounds["entry"], self.history[-1]),
            ]
            yield pa.record_batch(columns, ["row", "code", "error"])

    def _read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, n_subspaces, _, subspace_dim = self.history.shape
        if len(self.history) == 1:
            points = to_fixed_point(
                batch["vector"], self.scale, n_subspaces, subspace_dim
            )
            return points, np.zeros((len(batch), n_subspaces), BOUNDS_DTYPE)
        points = unpack_rows(batch["points"], self.stored_type).astype(np.int64)
        return (
            points.reshape(len(batch), n_subspaces, subspace_dim),
            unpack_rows(batch["bounds"], BOUNDS_DTYPE).copy(),
        )


def encode(vectors: pa.Array, scale: int, codebooks: np.ndarray) -> pa.StructArray:
    """Encode new vectors as ``struct<code, error>`` using fitted codebooks. Null vectors map to null."""
    points = to_fixed_point(
        vectors.fill_null([]), scale, codebooks.shape[0], codebooks.shape[2]
    )
    bounds = np.zeros(points.shape[:2], BOUNDS_DTYPE)
    assign(points, bounds, codebooks[None])
    fields = [pack_rows(bounds["entry"]), errors(points, bounds["entry"], codebooks)]
    return pa.StructArray.from_arrays(fields, ["code", "error"], mask=vectors.is_null())


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Serialize each row of a non-empty array as a binary value."""
    packed = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    return packed.cast(pa.binary())


def unpack_rows(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` into a 2D array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
