"""Array conversion, indexing and top-N helpers shared by the kernels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of elements processed per chunk, sized to fit in the CPU cache.
CHUNK_CELLS = 1 << 16


@dataclass(frozen=True)
class Scale:
    """Rating scale bounds and the precision at which scores are compared."""

    low: float
    high: float
    decimals: int

    def whole_stars(self, scores: np.ndarray) -> np.ndarray:
        """Round scores to the nearest integer rating, exactly matching the ``whole_stars`` column function."""
        factor = 10.0**self.decimals
        return np.rint(
            np.floor(np.clip(scores, self.low, self.high) * factor + 0.5) / factor
        )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def bounds(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each list in the output of :func:`flatten_lists`, followed by the total length."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return (
        flatten_lists(vectors).astype(np.float64, copy=False).reshape(len(vectors), -1)
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream, so it can be stored and read as one binary value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def expanded(value: pa.Scalar) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Deduplicates first, so only unique values are sorted."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, inverse[encoded.indices.to_numpy()]


def places(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def find(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Like :func:`places`, but uses binary search on a sorted array instead of building a hash table."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def group(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`distinct`, but optimized for integer keys in ``[0, limit)`` with few duplicates."""
    if limit <= 4 * len(keys):
        is_present = np.zeros(limit, bool)
        is_present[keys] = True
        return np.flatnonzero(is_present), is_present.cumsum()[keys] - 1
    index_bits = len(keys).bit_length()
    if int(limit).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Packing each key's index into the low bits and sorting is several times faster than an argsort.
    packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    sorted_keys = packed >> index_bits
    is_run_start = np.diff(sorted_keys, prepend=-1) != 0
    inverse = np.empty(len(keys), np.intp)
    inverse[packed & ((1 << index_bits) - 1)] = is_run_start.cumsum() - 1
    return sorted_keys[np.flatnonzero(is_run_start)], inverse


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1) != 0)


def ranks(values: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its run of equal values. Values must be non-negative."""
    starts = find_run_starts(values)
    return np.arange(1, len(values) + 1) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)


def chunk_rows(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a matrix into chunks of about ``CHUNK_CELLS`` cells."""
    step = max(32, CHUNK_CELLS // max(n_columns, 1))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def chunk_rows_by_cost(
    costs: np.ndarray, row_offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` chunks with a total cost of about ``CHUNK_CELLS`` each.

    ``costs`` holds the cost of each entry, and ``row_offsets`` delimits the entries of each row.
    """
    cumulative_costs = np.concatenate([[0], np.cumsum(costs)])[row_offsets[:-1]]
    chunk_starts = find_run_starts(cumulative_costs // CHUNK_CELLS)
    return zip(chunk_starts, [*chunk_starts[1:], len(cumulative_costs)])


def chunk_rows_by_length(lengths: np.ndarray, n_cells: int) -> Iterator[slice]:
    """Split rows sorted by ascending length into chunks of about ``n_cells``, with similar lengths to limit padding."""
    start = 0
    while start < len(lengths):
        bucket_end = np.searchsorted(lengths, lengths[start] * 3 // 2, side="right")
        stop = min(bucket_end, start + max(1, n_cells // max(1, lengths[start])))
        yield slice(start, stop)
        start = stop


def rounded(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero, exactly matching the ``round_to`` column function."""
    scale = 10.0**decimals
    return np.sign(values) * np.floor(np.abs(values) * scale + 0.5) / scale + 0.0


def top_n_per_row(
    scores: np.ndarray, n: int, decimals: int, tie_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``n`` highest rounded scores in each row.

    Ties are broken by each column's ``tie_order``. Scores of -inf are excluded.
    """
    kth = max(scores.shape[1] - n, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None] - 2 * 10.0**-decimals
    candidates = np.flatnonzero(
        scores >= np.maximum(thresholds, np.finfo(np.float64).min)
    )
    rows, columns = np.divmod(candidates, max(scores.shape[1], 1))
    order = np.lexsort(
        (tie_order[columns], -rounded(scores[rows, columns], decimals), rows)
    )
    top_indices = order[ranks(rows) <= n]
    return rows[top_indices], columns[top_indices]


def top_n_per_group(groups: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` highest scores in each group. ``groups`` must be sorted.

    Ties are broken by lowest index. Scores of -inf are excluded.
    """
    starts = find_run_starts(groups)
    lengths = np.diff(starts, append=len(groups))
    # Split each group into n segments. The smallest segment maximum is a lower bound on the group's top n scores,
    # which leaves few candidates to sort.
    n_segments = np.minimum(lengths, n)
    offsets = concat_ranges(np.zeros_like(starts), n_segments) * np.repeat(
        lengths // n_segments, n_segments
    )
    maxima = np.maximum.reduceat(scores, np.repeat(starts, n_segments) + offsets)
    thresholds = np.minimum.reduceat(maxima, np.cumsum(n_segments) - n_segments)
    candidates = np.flatnonzero(
        scores >= np.repeat(np.maximum(thresholds, np.finfo(np.float64).min), lengths)
    )
    order = np.lexsort((-scores[candidates], groups[candidates]))
    return candidates[order[ranks(groups[candidates]) <= n]]
