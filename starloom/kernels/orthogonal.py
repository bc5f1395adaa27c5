"""Kernels for a tall-and-skinny matrix whose rows are distributed across tasks in the array column ``columns``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.kernels.arrays import matrix


def triangular_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the R factor of the QR decomposition of all rows. Reapply to stacked R factors to merge them (TSQR)."""
    r_factor = None
    for batch in filter(len, batches):
        rows = matrix(batch["columns"])
        r_factor = np.linalg.qr(
            rows if r_factor is None else np.vstack([r_factor, rows]), mode="r"
        )
    if r_factor is not None:
        yield pa.record_batch([_as_lists(r_factor)], ["columns"])


def times(columns: pa.Array, factor: np.ndarray) -> pa.Array:
    """Right-multiply each row by the small matrix ``factor``."""
    return _as_lists(matrix(columns) @ factor)


def _as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )
