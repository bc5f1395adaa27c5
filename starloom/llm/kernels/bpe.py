"""Streaming byte-pair encoding (BPE) and decoding, with memory usage independent of text length."""

import codecs
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from starloom.llm.kernels import unicode_versions
from starloom.llm.kernels.text import to_list_array, to_struct_array

FRAGMENT_CHARS = 1 << 16
FRAGMENT_TOKENS = 1 << 16
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_CHARS = 32
TOKEN_ID_DTYPE = np.dtype("<i4")

# Maximum characters the pre-tokenizer patterns read from the start of a piece to classify it, as in "'ll".
_SPLIT_CONTEXT = 3
_NO_MERGE_RANK = 1 << 29
# Searches backwards for the last normalization boundary. Further input cannot change the NFC form before it.
_LAST_STARTER_PATTERN = (
    r"(?r)(?=\p{NFC_Quick_Check=Yes})\p{Canonical_Combining_Class=0}"
)


@dataclass(frozen=True)
class Vocabulary:
    """The definition of a byte-level BPE tokenizer as plain data.

    ``merges`` has one row of (left, right, merged) token ids per merge rule, in rank order.
    ``byte_ids`` maps each byte to its token id, and ``last_byte_ids`` does so for the last byte of a piece.
    Decoding looks up each id in ``spellings`` and joins the results with ``separator``.
    """

    merges: np.ndarray
    byte_ids: list[int]
    last_byte_ids: list[int]
    special_ids: dict[str, int]
    lookahead: int
    split_pattern: str
    composes: bool
    lowers: bool
    spellings: list[bytes]
    separator: bytes


def compute_required_lookahead(merges: np.ndarray) -> int:
    """Compute how many bytes must follow a token before further input can no longer change it.

    New input can only merge directly with the last token. Consuming or extending that token changes how a later
    rule applies to its left neighbor, and the effect can cascade. The lookahead is the length in bytes of the longest
    such chain of rules with increasing rank (Berglund and van der Merwe, 2023).
    """
    lengths, lookaheads, used_tokens = {}, {}, set()
    for left, right, merged in merges.tolist():
        if merged in used_tokens:
            raise ValueError(
                "a rule uses a token before the rule that makes it, so lookahead has no known bound"
            )
        used_tokens.update((left, right))
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
        lookaheads[left] = max(
            lookaheads.get(left, 0), lengths.get(left, 1) + lookaheads.get(right, 0)
        )
        lookaheads[merged] = max(lookaheads.get(merged, 0), lookaheads[left])
    return max(lookaheads.values(), default=0)


class BpeMerger(dict):
    """Applies BPE merges to the bytes of pre-tokenized pieces. Key lookup encodes a whole piece and caches short ones.

    Tokens are returned as a string whose code points are the token ids, which is compact and fast to concatenate.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.byte_id = vocabulary.byte_ids.__getitem__
        self.merged = vocabulary.merges[:, 2].tolist()
        self.lengths = [1] * len(vocabulary.spellings)
        self.ranks = [{} for _ in vocabulary.spellings]
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            self.ranks[left][right] = rank
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
        self.window_bytes = 2 * vocabulary.lookahead + max(self.lengths)

    def advance(self, data: bytes) -> tuple[str, bytes]:
        """Return the stable leading tokens of an incomplete piece and the bytes to buffer until more input arrives."""
        tokens, start = [], 0
        while len(data) - start > self.window_bytes:
            stable_end = start + self.window_bytes - self.vocabulary.lookahead
            for token in self._merge(
                list(map(self.byte_id, data[start : start + self.window_bytes]))
            ):
                if start + self.lengths[token] > stable_end:
                    break
                tokens.append(chr(token))
                start += self.lengths[token]
        return "".join(tokens), data[start:]

    def finish(self, data: bytes) -> str:
        """Encode the final bytes of a piece and return all of their tokens."""
        stable_tokens, remaining = (
            self.advance(data) if len(data) > self.window_bytes else ("", data)
        )
        tokens = list(map(self.byte_id, remaining))
        tokens[-1] = self.vocabulary.last_byte_ids[remaining[-1]]
        return stable_tokens + "".join(map(chr, self._merge(tokens)))

    def __missing__(self, piece: str) -> str:
        tokens = self.finish(piece.encode())
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            self[piece] = tokens
        return tokens

    def _merge(self, tokens: list[int]) -> list[int]:
        pair_ranks = self.ranks
        merged_by_rank = self.merged
        no_merge = _NO_MERGE_RANK
        ranks = [
            pair_ranks[left].get(right, no_merge) for left, right in pairwise(tokens)
        ]
        while ranks and (rank := min(ranks)) != no_merge:
            i = ranks.index(rank)
            tokens[i] = merged = merged_by_rank[rank]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = pair_ranks[tokens[i - 1]].get(merged, no_merge)
            if i < len(ranks):
                ranks[i] = pair_ranks[merged].get(tokens[i + 1], no_merge)
        return tokens


class StreamingEncoder:
    """Encodes text from arbitrarily split fragments, emitting token ids as soon as they are stable.

    Each stage buffers only what the next fragment could change: a partial special token, a letter with
    its combining marks, the last characters of a piece, and one window of unmerged bytes. Once a text contains
    a character whose handling depends on the Unicode version, the rest is processed with the slower, pinned tables.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merger = BpeMerger(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special_pattern = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self.special_context = max(map(len, special_tokens), default=1) - 1
        self.split_pattern = regex.compile(vocabulary.split_pattern)
        self.pinned_split_pattern = regex.compile(
            unicode_versions.exclude_newer_letters(vocabulary.split_pattern)
        )
        self.starter_pattern = regex.compile(_LAST_STARTER_PATTERN)
        self.unmatched = self.uncomposed = self.unsplit = ""
        self.unmerged = b""
        self.is_pinned = False

    def feed(self, fragment: str, is_last: bool = False) -> bytes:
        """Consume a fragment and return the packed ids that are now stable. ``is_last`` flushes and resets the state."""
        text = self.unmatched + fragment
        start = 0
        ids = []
        self.is_pinned = self.is_pinned or unicode_versions.has_newer_characters(
            fragment
        )
        stable_end = len(text) if is_last else len(text) - self.special_context
        for special_match in self.special_pattern.finditer(text):
            if special_match.start() >= stable_end:
                break
            ids.append(
                self._normalise(text[start : special_match.start()], is_last=True)
            )
            ids.append(chr(self.vocabulary.special_ids[special_match[0]]))
            start = special_match.end()
        stable_end = max(stable_end, start)
        self.unmatched = text[stable_end:]
        ids.append(self._normalise(text[start:stable_end], is_last))
        self.is_pinned = self.is_pinned and not is_last
        return "".join(ids).encode("utf-32-le", "surrogatepass")

    def encode(self, text: str) -> bytes:
        """Encode a full text as token ids packed into little-endian 32-bit integers."""
        ends = range(FRAGMENT_CHARS, len(text) + FRAGMENT_CHARS, FRAGMENT_CHARS)
        return b"".join(
            [
                self.feed(text[end - FRAGMENT_CHARS : end], end >= len(text))
                for end in ends
            ]
        )

    def _normalise(self, text: str, is_last: bool) -> str:
        if self.vocabulary.composes:
            text = self.uncomposed + text
            starter = None if is_last else self.starter_pattern.search(text)
            stable_end = len(text) if is_last else starter.start() if starter else 0
            text, self.uncomposed = text[:stable_end], text[stable_end:]
            text = (
                unicode_versions.normalize_nfc(text)
                if self.is_pinned
                else unicodedata.normalize("NFC", text)
            )
        if self.vocabulary.lowers:
            # Lowercasing is per character, so prevent str.lower() from producing a word-final sigma.
            text = text.replace("Σ", "σ").lower()
            text = (
                unicode_versions.lowercase_newer_letters(text)
                if self.is_pinned
                else text
            )
        return self._split(text, is_last)

    def _split(self, text: str, is_last: bool) -> str:
        text, self.unsplit, partial_piece = self.unsplit + text, "", ""
        pattern = self.pinned_split_pattern if self.is_pinned else self.split_pattern
        if is_last:
            pieces = pattern.findall(text, concurrent=False)
        else:
            pieces = []
            for piece in pattern.finditer(text, concurrent=False):
                if piece.end() > len(text) - _SPLIT_CONTEXT:
                    split_index = max(piece.start(), piece.end() - _SPLIT_CONTEXT)
                    partial_piece, self.unsplit = (
                        text[piece.start() : split_index],
                        text[split_index:],
                    )
                    break
                pieces.append(piece[0])
        flushed_tokens = ""
        if self.unmerged and pieces:
            flushed_tokens, self.unmerged = (
                self.merger.finish(self.unmerged + pieces.pop(0).encode()),
                b"",
            )
        partial_tokens, self.unmerged = self.merger.advance(
            self.unmerged + partial_piece.encode()
        )
        return (
            flushed_tokens
            + "".join(map(self.merger.__getitem__, pieces))
            + partial_tokens
        )


class StreamingDecoder:
    """Decodes fragments of token ids, emitting text as soon as its UTF-8 sequences are complete.

    The only state is whether a token has been seen yet, and up to three bytes of an incomplete character.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.spellings = pa.array(
            [vocabulary.separator + token for token in vocabulary.spellings],
            pa.binary(),
        )
        self.separator_bytes = self.n_to_skip = len(vocabulary.separator)
        self.characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray, is_last: bool = False) -> str:
        """Consume ids and return the newly completed text. Unknown ids are skipped and invalid UTF-8 is replaced."""
        token_bytes = self.spellings.take(ids[(ids >= 0) & (ids < len(self.spellings))])
        data = b""
        if len(token_bytes):
            data, self.n_to_skip = (
                token_bytes.buffers()[2][
                    self.n_to_skip : token_bytes.total_values_length
                ].to_pybytes(),
                0,
            )
        if is_last:
            self.n_to_skip = self.separator_bytes
        return self.characters.decode(data, is_last)

    def decode(self, ids: np.ndarray) -> str:
        """Decode a full sequence of token ids to text."""
        ends = range(FRAGMENT_TOKENS, len(ids) + FRAGMENT_TOKENS, FRAGMENT_TOKENS)
        return "".join(
            [
                self.feed(ids[end - FRAGMENT_TOKENS : end], end >= len(ids))
                for end in ends
            ]
        )


def encode_chunks(
    vocabulary: Vocabulary, packed: bool, chunks: Iterable[Sequence[str]]
) -> Iterator[pa.Array]:
    """Encode each text to token ids, yielding one array per chunk."""
    encoder = StreamingEncoder(vocabulary)
    for texts in chunks:
        yield _build_id_column([encoder.encode(text) for text in texts], packed)


def round_trip_chunks(
    vocabulary: Vocabulary, packed: bool, chunks: Iterable[Sequence[str]]
) -> Iterator[pa.Array]:
    """Encode and then decode each text, yielding one struct array of ``token_ids`` and ``decoded`` per chunk."""
    encoder = StreamingEncoder(vocabulary)
    decoder = StreamingDecoder(vocabulary)
    for texts in chunks:
        encoded = [encoder.encode(text) for text in texts]
        decoded = [
            decoder.decode(np.frombuffer(ids, TOKEN_ID_DTYPE)) for ids in encoded
        ]
        yield to_struct_array(
            token_ids=_build_id_column(encoded, packed), decoded=decoded
        )


def decode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Decode each list of token ids to text, yielding one array per batch."""
    decoder = StreamingDecoder(vocabulary)
    for batch in batches:
        texts = [
            decoder.decode(ids.values.drop_null().to_numpy()) if ids.is_valid else ""
            for ids in batch
        ]
        yield pa.array(texts, pa.string())


def _build_id_column(encoded: list[bytes], packed: bool) -> pa.Array:
    return (
        pa.array(encoded, pa.binary())
        if packed
        else to_list_array([np.frombuffer(ids, TOKEN_ID_DTYPE) for ids in encoded])
    )
