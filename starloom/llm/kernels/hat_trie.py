"""A HAT-trie (Askitis and Sinha, 2007) for counting fixed-length phrases of word ids in batches.

Each node range-partitions the word ids at its depth, and each range has a container: a hash table small enough to
fit in the CPU cache. A container bursts when it exceeds its size limit. If it holds several distinct ids at that
depth, it is split into containers with narrower ranges; otherwise it becomes a node one level deeper. As a result,
only frequent prefixes get a node. Containers are unsorted but ranges are ordered, so sorted traversal is cheap.

Phrases are stored as the columns of an array with one row per word position.
"""

from collections.abc import Iterator

import numpy as np

from starloom.llm.kernels.text import GOLDEN_RATIO_64

SortedRun = tuple[np.ndarray, np.ndarray]


def hash_phrases(phrases: np.ndarray) -> np.ndarray:
    """Hash each phrase, assuming its word ids are pseudorandom. A single word hashes to its own id."""
    hashes = phrases[0]
    for word_ids in phrases[1:]:
        hashes = hashes * GOLDEN_RATIO_64 + word_ids
    return hashes


def argsort_phrases(phrases: np.ndarray) -> np.ndarray:
    """Return the indices that sort phrases lexicographically by word id. Presorted runs are only merged."""
    sort_keys = np.ascontiguousarray(phrases.T, ">u8").view(f"S{8 * len(phrases)}")
    return np.argsort(sort_keys.ravel(), kind="stable")


def joined(runs: list[SortedRun]) -> SortedRun:
    """Concatenate runs without sorting or deduplicating them."""
    phrases, counts = zip(*runs)
    return np.hstack(phrases), np.concatenate(counts)


def merged(runs: list[SortedRun]) -> SortedRun:
    """Merge non-empty runs into one sorted run, summing the counts of duplicate phrases."""
    phrases, counts = joined(runs)
    order = argsort_phrases(phrases)
    phrases = phrases[:, order]
    group_starts = np.flatnonzero(
        np.append(True, (phrases[:, 1:] != phrases[:, :-1]).any(axis=0))
    )
    return phrases[:, group_starts], np.add.reduceat(counts[order], group_starts)


class HashContainer:
    """An open-addressing hash table of phrases with a maximum load factor of 0.5. A count of 0 marks an empty slot."""

    def __init__(self, n_words: int):
        self.phrases = np.zeros((n_words, 0), np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.size = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add a batch of phrase counts, resolving collisions with vectorized linear probing."""
        if 2 * (self.size + len(counts)) > len(self.counts):
            phrases, counts = joined([self.entries(), (phrases, counts)])
            n_slots = 2 << len(counts).bit_length()
            self.phrases, self.counts = np.zeros(
                (len(phrases), n_slots), np.uint64
            ), np.zeros(n_slots, np.int64)
        slots = (hash_phrases(phrases) >> (65 - len(self.counts).bit_length())).view(
            np.int64
        )
        slot_owners = np.empty(len(self.counts), np.int64)
        while len(slots):
            candidates = np.flatnonzero(self.counts[slots] == 0)
            slot_owners[slots[candidates]] = candidates
            inserted = candidates[slot_owners[slots[candidates]] == candidates]
            is_match = np.ones(len(slots), bool)
            for stored_ids, word_ids in zip(self.phrases, phrases):
                stored_ids[slots[inserted]] = word_ids[inserted]
                is_match &= stored_ids[slots] == word_ids
            np.add.at(self.counts, slots, counts * is_match)
            self.size += len(inserted)
            pending = np.flatnonzero(~is_match)
            phrases = phrases.take(pending, axis=1)
            counts = counts[pending]
            slots = (slots[pending] + 1) % len(self.counts)

    def entries(self) -> SortedRun:
        """Return the phrases and their counts in arbitrary order."""
        occupied_slots = np.flatnonzero(self.counts)
        return self.phrases.take(occupied_slots, axis=1), self.counts[occupied_slots]

    def run(self) -> SortedRun:
        """Return the phrases and their counts as a sorted run."""
        phrases, counts = self.entries()
        order = argsort_phrases(phrases)
        return phrases[:, order], counts[order]


class TrieNode:
    """A node for phrases with a common prefix of ``depth`` words. Child ``i``'s id range starts at ``lowest[i]``."""

    def __init__(self, n_words: int, burst_size: int, depth: int = 0):
        self.n_words = n_words
        self.burst_size = burst_size
        self.depth = depth
        self.lowest = np.zeros(1, np.uint64)
        self.children: list[HashContainer | TrieNode] = [HashContainer(n_words)]

    @property
    def size(self) -> int:
        """The number of distinct phrases in this subtree."""
        return sum(child.size for child in self.children)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Partition a batch among the children and burst any container that exceeds ``burst_size``."""
        child_indices = np.searchsorted(self.lowest, phrases[self.depth], "right") - 1
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self.children))), kind="stable"
        )
        partitions = np.split(order, np.cumsum(np.bincount(child_indices)[:-1]))
        for index in reversed(range(len(partitions))):
            if len(partitions[index]):
                child = self.children[index]
                child.add(
                    phrases.take(partitions[index], axis=1), counts[partitions[index]]
                )
                if isinstance(child, HashContainer) and child.size > self.burst_size:
                    self._burst(index)

    def run(self) -> SortedRun:
        """Return all phrases in this subtree and their counts as a sorted run."""
        return joined([child.run() for child in self.children])

    def spill(self, max_retained: int) -> Iterator[SortedRun]:
        """Evict the largest subtrees until at most ``max_retained`` phrases remain, yielding their runs in key order."""
        sizes = np.array([child.size for child in self.children])
        smallest_first = np.argsort(sizes)
        for index in np.sort(
            smallest_first[np.cumsum(sizes[smallest_first]) > max_retained]
        ):
            subtree, self.children[index] = self.children[index], HashContainer(
                self.n_words
            )
            yield subtree.run()

    def _burst(self, index: int) -> None:
        phrases, counts = self.children[index].entries()
        word_ids = np.sort(phrases[self.depth])
        median = word_ids[len(word_ids) // 2]
        if word_ids[0] < word_ids[-1]:
            self._cut(
                index,
                [
                    (
                        median
                        if median > word_ids[0]
                        else word_ids[np.searchsorted(word_ids, median, "right")]
                    )
                ],
            )
        else:
            self._cut(
                index,
                [median, *([median + 1] if median < np.iinfo(np.uint64).max else [])],
            )
            node_index = np.searchsorted(self.lowest, median)
            self.children[node_index] = TrieNode(
                self.n_words, self.burst_size, self.depth + 1
            )
        self.add(phrases, counts)

    def _cut(self, index: int, split_points: list) -> None:
        """Replace a child with empty containers, starting a new range at each id in ``split_points``."""
        lower_bounds = np.union1d(self.lowest, np.array(split_points, np.uint64))
        n_ranges = len(lower_bounds) - len(self.lowest) + 1
        self.lowest, self.children[index : index + 1] = lower_bounds, [
            HashContainer(self.n_words) for _ in range(n_ranges)
        ]
