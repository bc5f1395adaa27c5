"""Vectorized text processing: batches of texts as code point arrays, with word and character n-gram hashing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 256

# Spaces around each text, so that no word or n-gram of up to five characters spans two texts.
PADDING = "    "

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def chunk_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Split a string column into chunks of whole texts that fit in the CPU cache. An oversized text gets its own chunk.

    Nulls become empty strings, and invalid UTF-8 bytes become replacement characters.
    """
    column = column.cast(pa.large_binary())
    byte_offsets = np.cumulative_sum(
        pc.binary_length(column).fill_null(0).to_numpy(), include_initial=True
    )
    start = 0
    while start < len(column):
        max_stop = (
            np.searchsorted(byte_offsets, byte_offsets[start] + CHUNK_BYTES, "right")
            - 1
        )
        stop = min(max(int(max_stop), start + 1), start + CHUNK_TEXTS)
        yield [
            (text or b"").decode(errors="replace")
            for text in column[start:stop].to_pylist()
        ]
        start = stop


@dataclass(frozen=True)
class Characters:
    """Per-character values for a batch of texts. Text ``i``, including its leading padding, starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        """Encode the texts as one padded array of code points."""
        code_points = np.frombuffer(
            PADDING.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(
            code_points, np.cumsum([0, *(len(PADDING) + len(text) for text in texts)])
        )

    def translate(
        self, func: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Apply a function to every character, calling it once per distinct character."""
        lookup = np.bincount(self.values)
        code_points = np.flatnonzero(lookup)
        lookup[code_points] = [
            func(chr(code_point)) for code_point in code_points.tolist()
        ]
        return lookup.astype(dtype).take(self.values)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted positions fall within each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def total(self, per_character: np.ndarray) -> np.ndarray:
        """Sum per-character values for each text."""
        return np.add.reduceat(
            per_character[: self.offsets[-1]], self.offsets[:-1], dtype=np.float64
        )

    def without(self, positions: np.ndarray) -> "Characters":
        """Return a copy with the characters at the sorted positions removed."""
        return Characters(
            np.delete(self.values, positions),
            self.offsets - np.searchsorted(positions, self.offsets),
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by spaces, tabs, line breaks or page breaks."""
        return spans(
            (self.values != 0x20) & (self.values - np.uint32(0x09) > 0x0D - 0x09)
        )


def spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. The mask must begin and end with false."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[0::2].copy(), edges[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each nonempty span, by summing position-salted hashes of its code point pairs."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    pair_view = np.ndarray(
        len(code_points) - 1, "<u8", code_points, strides=(code_points.itemsize,)
    )
    lengths = ends - starts
    n_pairs = (lengths + 1) >> 1
    pair_offsets = np.cumulative_sum(n_pairs, include_initial=True)
    pair_indices = np.arange(pair_offsets[-1]) - np.repeat(pair_offsets[:-1], n_pairs)
    pairs = pair_view[np.repeat(starts, n_pairs) + 2 * pair_indices]
    pairs[pair_offsets[1:][lengths & 1 == 1] - 1] &= np.uint64(0xFFFFFFFF)
    return np.add.reduceat(
        mix64(pairs + (pair_indices + 1).view(np.uint64) * GOLDEN_RATIO_64),
        pair_offsets[:-1],
    )


def hash_windows(values: np.ndarray, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the sliding-window hashes for each window size in ascending order. An all-zero window hashes to zero."""
    multiplier = GOLDEN_RATIO_64.astype(values.dtype)
    hashes = values * multiplier
    for size in range(1, max(sizes) + 1):
        if size > 1:
            hashes = (hashes[:-1] + values[size - 1 :]) * multiplier
        if size in sizes:
            yield hashes


def compute_shingle_sets(texts: Sequence[str], n_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles of ``n_words`` words, with A-Z lowercased.

    A shorter text has a single shingle containing all its words. A text without words has none.
    """
    characters = Characters.of(texts)
    is_uppercase = characters.values - np.uint32(ord("A")) < 26
    starts, ends = characters.words()
    word_hashes = hash_spans(
        characters.values | (is_uppercase.view(np.uint8) << 5), starts, ends
    )

    word_counts = characters.count(starts)
    offsets = np.cumulative_sum(word_counts + n_words, include_initial=True)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(np.arange(len(texts)) * n_words, word_counts)
    ] = word_hashes
    shingles = mix64(*hash_windows(padded, [n_words]))
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return [
        sorted_unique(shingles[offset : offset + n])
        for offset, n in zip(offsets.tolist(), n_shingles.tolist())
    ]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array. At least one array is required."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length sequences, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def measure(texts: Sequence[str]) -> pa.StructArray:
    """Return each text's word count and the fraction of its non-whitespace characters that are non-uppercase letters."""
    characters = Characters.of(texts)
    starts, ends = characters.words()
    n_non_whitespace = np.diff(
        np.cumulative_sum(ends - starts, include_initial=True)[
            starts.searchsorted(characters.offsets)
        ]
    )
    n_prose_letters = characters.total(
        characters.translate(
            lambda character: character.isalpha() > character.isupper(), bool
        )
    )
    return to_struct_array(
        n_words=characters.count(starts),
        prose_share=n_prose_letters / np.maximum(n_non_whitespace, 1),
    )
