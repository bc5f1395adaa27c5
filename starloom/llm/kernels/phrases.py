"""Executor-side phrase counting: tokenize texts into word ids, count n-grams into sorted runs, and merge the runs."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.kernels.hat_trie import (
    TrieNode,
    SortedRun,
    hash_phrases,
    joined,
    merged,
)
from starloom.llm.kernels.text import GOLDEN_RATIO_64, mix64, spans

# Both separators and delimiters end a word. Phrases never span a delimiter.
WORD_SEPARATORS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

WORDS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "word": pa.binary(),
        "word_id": pa.int64(),
        "count": pa.int64(),
    }
)
RUNS_SCHEMA = pa.schema(
    {"block": pa.int32(), "phrases": pa.binary(), "counts": pa.binary()}
)
TOTALS_SCHEMA = pa.schema(
    {"word_ids": pa.list_(pa.int64()), "key": pa.int64(), "count": pa.int64()}
)

_CHUNK_BYTES = 1 << 21
_NORMALIZATION_TABLE = bytes.maketrans(
    WORD_SEPARATORS + PHRASE_DELIMITERS,
    b" " * len(WORD_SEPARATORS) + b"." * len(PHRASE_DELIMITERS),
).lower()
# Mask n keeps the first n bytes of a little-endian integer, for n from 0 to 8.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Each word is a span of ``data`` with a source text index and a word id."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Words":
        """Tokenize the binary ``text`` column. Each id is a hash of the ASCII-lowercased word and its row's ``salt``."""
        texts = batch["text"].to_pylist()
        data = np.frombuffer(
            b".".join([b"", *texts, b"." * 8]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        starts, ends = spans((data != ord(" ")) & (data != ord(".")))
        word_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        salts = batch["salt"].to_numpy().view(np.uint64)[text_indices]
        return cls(
            data,
            starts,
            ends,
            text_indices,
            _hash_words(data, starts, ends - starts, salts),
        )

    def continues(self) -> np.ndarray:
        """Return a mask over adjacent word pairs that is true where no phrase delimiter separates them."""
        follows_delimiter = np.zeros(len(self.ids) + 1, bool)
        follows_delimiter[
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord(".")))
        ] = True
        return ~follows_delimiter[1:-1]

    def spellings(self) -> pa.Array:
        """Return the normalized words as a binary array."""
        word_bytes = self.data.tobytes().translate(None, b" .")
        offsets = np.cumulative_sum(
            self.ends - self.starts, include_initial=True
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.ids),
            [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
        )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Hash each word by summing salted, position-dependent hashes of its 8-byte chunks. Most words fit in one chunk."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    salts = salts + lengths.view(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64((windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salts)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * (
        np.arange(1, len(word_indices) + 1)
        - np.repeat(np.cumsum(n_extra_chunks) - n_extra_chunks, n_extra_chunks)
    )
    chunks = (
        windows[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(chunks + mix64(salts[word_indices] + offsets.view(np.uint64))),
    )
    return hashes


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole texts that start within the same ``_CHUNK_BYTES`` window."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // _CHUNK_BYTES, prepend=-1)
        )
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch[start:stop]


def count_words(
    batches: Iterator[pa.RecordBatch], max_buffered_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts in ``WORDS_SCHEMA``, flushing whenever the buffer exceeds ``max_buffered_rows``."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(
            WORDS_SCHEMA.names[:-1], use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(WORDS_SCHEMA.names)
            .to_batches()
        )

    buffer = []
    for chunk in _chunk_batches(batches):
        words = Words.of(chunk)
        tokens = words.spellings().dictionary_encode()
        group_ids = chunk["group"].dictionary_encode().indices.to_numpy()
        keys = group_ids[words.texts].astype(np.int64) << 32 | tokens.indices.to_numpy()
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        counts = np.bincount(key_ids)
        representatives = np.empty_like(counts)
        representatives[key_ids] = np.arange(len(key_ids))
        key_columns = [
            chunk["group"].take(words.texts[representatives]),
            tokens.take(representatives).dictionary_decode(),
        ]
        buffer.append(
            pa.table(
                [*key_columns, words.ids[representatives].view(np.int64), counts],
                schema=WORDS_SCHEMA,
            )
        )
        if sum(map(len, buffer)) > max_buffered_rows:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


@dataclass(frozen=True)
class NgramLevel:
    """Map and reduce tasks for counting phrases of ``n_words`` words.

    Phrases are hash-partitioned into blocks by their shortest prefix whose hash is not in ``hot``. This reduces skew
    by spreading the phrases that start with a very frequent word across all blocks.
    """

    n_words: int
    n_blocks: int
    hot: np.ndarray
    burst_size: int
    most_held: int

    def count(
        self, batches: Iterator[pa.RecordBatch], frequent_bitmap: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Count candidate phrases in the texts and yield sorted runs in ``RUNS_SCHEMA``.

        A phrase is a candidate only if both of its (n-1)-grams have their bit set in ``frequent_bitmap``.
        """
        trie = TrieNode(self.n_words, self.burst_size)
        for chunk in _chunk_batches(batches):
            phrases = self._candidates(Words.of(chunk), frequent_bitmap)
            trie.add(phrases, np.ones(phrases.shape[1], np.int64))
            if trie.size > self.most_held:
                yield self._dealt(joined(list(trie.spill(self.most_held // 2))))
        if trie.size:
            yield self._dealt(joined(list(trie.spill(0))))

    def merge(
        self, batches: Iterator[pa.RecordBatch], min_count: int
    ) -> Iterator[pa.RecordBatch]:
        """Incrementally merge a block's runs and yield the totals of at least ``min_count`` in ``TOTALS_SCHEMA``."""
        runs, n_pending = [], 0
        for batch in batches:
            for phrases, counts in zip(
                batch["phrases"].to_pylist(), batch["counts"].to_pylist()
            ):
                phrases = np.frombuffer(phrases, "<u8").reshape(self.n_words, -1)
                runs.append(
                    (
                        phrases,
                        np.frombuffer(
                            counts, f"<u{len(counts) // phrases.shape[1]}"
                        ).astype(np.int64),
                    )
                )
                n_pending += phrases.shape[1]
                if n_pending > max(self.most_held, len(runs[0][1])):
                    runs, n_pending = [merged(runs)], 0
        phrases, counts = merged(runs)
        phrases = phrases[:, counts >= min_count]
        counts = counts[counts >= min_count]
        offsets = np.arange(len(counts) + 1, dtype=np.int32) * self.n_words
        word_ids = pa.ListArray.from_arrays(offsets, phrases.T.ravel().view(np.int64))
        yield pa.record_batch(
            [word_ids, hash_phrases(phrases).view(np.int64), counts],
            schema=TOTALS_SCHEMA,
        )

    def _candidates(self, words: Words, frequent_bitmap: np.ndarray) -> np.ndarray:
        if len(words.ids) < self.n_words:
            return np.zeros((self.n_words, 0), np.uint64)
        keys = hash_phrases(
            np.lib.stride_tricks.sliding_window_view(words.ids, self.n_words - 1).T
        )
        bit_indices = (keys >> (65 - (8 * len(frequent_bitmap)).bit_length())).view(
            np.int64
        )
        may_be_frequent = (
            frequent_bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)
        is_candidate = may_be_frequent[:-1] & may_be_frequent[1:]
        is_contiguous = words.continues()
        for offset in range(self.n_words - 1):
            is_candidate &= is_contiguous[offset : offset + len(is_candidate)]
        return words.ids[
            np.flatnonzero(is_candidate) + np.arange(self.n_words)[:, None]
        ]

    def _dealt(self, run: SortedRun) -> pa.RecordBatch:
        """Partition a sorted run into one serialized sorted run per block."""
        phrases, counts = run
        prefix_hashes = np.zeros(len(counts), np.uint64)
        active = np.arange(len(counts))
        for word_ids in phrases:
            prefix_hashes[active] = (
                prefix_hashes[active] * GOLDEN_RATIO_64 + word_ids[active]
            )
            active = active[
                pc.is_in(prefix_hashes[active], pa.array(self.hot)).to_numpy(
                    zero_copy_only=False
                )
            ]
        block_ids = ((prefix_hashes >> 32) % self.n_blocks).astype(
            np.min_scalar_type(self.n_blocks)
        )
        block_sizes = np.bincount(block_ids)
        partitions = np.split(
            np.argsort(block_ids, kind="stable"),
            np.cumsum(block_sizes[block_sizes > 0])[:-1],
        )
        count_dtype = np.min_scalar_type(counts.max()).newbyteorder("<")
        packed = [
            (
                phrases.take(indices, axis=1).tobytes(),
                counts[indices].astype(count_dtype).tobytes(),
            )
            for indices in partitions
        ]
        return pa.record_batch(
            [np.flatnonzero(block_sizes), *zip(*packed)], schema=RUNS_SCHEMA
        )
