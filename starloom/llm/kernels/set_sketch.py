"""SetSketch (Ertl, 2021): register computation, joint likelihood estimation and per-tile near-duplicate linking."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starloom.llm.kernels.text import (
    GOLDEN_RATIO_64,
    chunk_texts,
    to_list_array,
    mix64,
    compute_shingle_sets,
    to_struct_array,
)

# The paper's 16-bit configuration: register levels are a factor BASE apart, and hashes are exponential with RATE.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# A pair is pruned without verification only if its estimated similarity is this many times more likely than the
# threshold. The false negative rate for pairs at or above the threshold is then below the inverse of this ratio.
DECISIVE_ODDS_THRESHOLD = 1e6


def compute_registers(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Sketches merge by element-wise maximum.

    Each element seeds an ascending sequence of exponentially spaced points, each assigned to a random register.
    A register stores the quantized logarithm of its minimum point. An element stops generating points once they
    exceed all of its set's minima, so a large set costs about one point per element.
    """
    minima = np.full((len(sets), n_registers), np.inf)
    seeds = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    last_points = np.zeros(len(seeds))
    n_drawn = 0
    while len(seeds):
        draws = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64) + 1
        bits = mix64(seeds + draws[:, None] * GOLDEN_RATIO_64)
        points = last_points - np.cumsum(np.log(((bits >> 32) + 0.5) / 2**32), axis=0)
        register_indices = ((bits & 0xFFFFFFFF) * n_registers >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_indices * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        seeds = seeds[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        n_drawn += len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / math.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


@dataclass(frozen=True)
class JointLikelihood:
    """Likelihood of the Jaccard similarities between one sketch and others, based on register-wise comparison."""

    n_above: np.ndarray
    n_below: np.ndarray
    n_equal: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> "JointLikelihood":
        """Compare the sketches of nonempty sets with known cardinalities."""
        n_above = (registers > other_registers).sum(axis=1)
        n_below = (registers < other_registers).sum(axis=1)
        return cls(
            n_above,
            n_below,
            len(registers) - n_above - n_below,
            size / (size + other_sizes),
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarities, using the closed form that holds for a base close to 1."""
        u, v = self.own_share, 1 - self.own_share
        left = u**2 * (self.n_equal + self.n_below)
        right = v**2 * (self.n_equal + self.n_above)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self.n_above * self.n_below * (u * v) ** 2
        )
        return (left + right - root) / (
            2 * (self.n_above + self.n_below + self.n_equal) * u * v
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the given similarity."""
        u, v = self.own_share, 1 - self.own_share
        exclusive = np.maximum([u - v * similarity, v - u * similarity], 0)
        p_above, p_below = -np.log1p(-exclusive * (BASE - 1) / BASE) / math.log(BASE)
        probabilities = np.maximum(
            [p_above, p_below, 1 - p_above - p_below], np.finfo(float).tiny
        )
        return (
            np.array([self.n_above, self.n_below, self.n_equal]) * np.log(probabilities)
        ).sum(axis=0)


@dataclass(frozen=True)
class SetSketch:
    """Shingling, LSH banding and similarity threshold settings for near-duplicate detection.

    With the default bands, a pair with a similarity of exactly 0.8 shares no band with a probability of 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 42
    band_registers: int = 6

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a rational number, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the hashes of each text's distinct shingles."""
        return to_list_array(
            [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(texts, self.shingle_words)
            ]
        )

    def sketch(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the cardinality, digest and registers of each text's shingle set."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            digest=[
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            registers=[
                row.tobytes()
                for row in compute_registers(
                    shingle_sets, self.n_bands * self.band_registers
                )
            ],
        )

    def link_tile(self, table: pa.Table) -> pa.Table:
        """Return edges from each ``label`` in a tile to the smallest label in its near-duplicate component.

        The edges give the same connected components as all of the tile's true pairs, with at most one row per document.
        """
        tile = _DocumentTile(self, table)
        blocks = table["block"].to_numpy()
        is_diagonal = table["low"][0] == table["high"][0]
        low_indices = np.flatnonzero(blocks == table["low"][0].as_py())
        for doc_index in np.flatnonzero(blocks == table["high"][0].as_py()):
            tile.link(
                doc_index, low_indices[:doc_index] if is_diagonal else low_indices
            )
        edges = np.unique(
            np.column_stack([table["label"].to_numpy(), tile.labels]), axis=0
        )
        edges = edges[edges[:, 0] != edges[:, 1]]
        return pa.table({"id": edges[:, 0], "other_id": edges[:, 1]})


class _DocumentTile:
    """The documents of a tile, with component labels that are merged as near-duplicate pairs are verified."""

    def __init__(self, method: SetSketch, table: pa.Table):
        self.threshold = method.exact_threshold
        self.labels = table["label"].to_numpy().copy()
        self.registers = np.frombuffer(
            b"".join(table["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(len(table), -1)
        multipliers = mix64(np.arange(1, method.band_registers + 1, dtype=np.uint64))
        self.bands = (
            self.registers.reshape(len(table), method.n_bands, -1) @ multipliers
        )

        shingle_sets = [
            shingles
            for texts in chunk_texts(table["text"])
            for shingles in compute_shingle_sets(texts, method.shingle_words)
        ]
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self.sets = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes)[:-1])
        self.is_marked = np.zeros(len(encoded.dictionary), bool)

    def link(self, doc_index: int, candidates: np.ndarray) -> None:
        """Merge a document's component with those of its near duplicates, verifying the most similar candidates first."""
        candidates = self._candidates(
            doc_index, self._unconnected(doc_index, candidates)
        )
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            matches = batch[self._verify(doc_index, batch)]
            if len(matches):
                merged_labels = self.labels[[doc_index, *matches]]
                self.labels[np.isin(self.labels, merged_labels, kind="sort")] = (
                    merged_labels.min()
                )
                candidates = self._unconnected(doc_index, candidates)
            batch_size *= 8

    def _unconnected(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self.labels[candidates] != self.labels[doc_index]]

    def _candidates(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            (self.bands[candidates] == self.bands[doc_index]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        doc_sketch = self.registers[doc_index], self.sizes[doc_index]
        likelihood = JointLikelihood.of(
            *doc_sketch, self.registers[candidates], self.sizes[candidates]
        )
        estimate = likelihood.estimate()
        threshold = float(self.threshold)
        is_inconclusive = likelihood.log_at(estimate) - likelihood.log_at(
            threshold
        ) < math.log(DECISIVE_ODDS_THRESHOLD)
        plausible = np.flatnonzero((estimate >= threshold) | is_inconclusive)
        return candidates[plausible[np.argsort(-estimate[plausible])]]

    def _verify(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self.sizes[candidates]
        self.is_marked[self.sets[doc_index]] = True
        is_shared = self.is_marked.take(
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        )
        self.is_marked[self.sets[doc_index]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        union_sizes = self.sizes[doc_index] + sizes - intersection_sizes
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
