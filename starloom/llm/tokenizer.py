"""Encode and decode texts with a byte-level BPE tokenizer, given in the JSON format of the ``tokenizers`` library."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starloom.llm.columns import as_column, apply_stateful_text_kernel
from starloom.llm.kernels import bpe

# The two split patterns the encoder can resume from any position: one keeps whitespace, the other drops it.
KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COMPOSE = {"type": "NFC"}
_LOWER = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_DROP_WHITESPACE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": DROP_WHITESPACE_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class BpeTokenizer:
    """Column functions for streaming BPE encoding and decoding of texts of any length. Null is treated as empty.

    Token ids are returned as ``array<int>``, or ``packed`` into the little-endian int32 format that training jobs read.
    Special tokens are recognised in the text but never added. Results depend only on the text, so duplicate rows get
    the same result, other columns are ignored, and empty input gives empty output. The encoder's state is bounded,
    except that NFC normalisation must buffer each run of combining marks in full.
    """

    vocabulary: bpe.Vocabulary

    @classmethod
    def from_file(cls, path: str, readable: bool = False) -> "BpeTokenizer":
        """Load a tokenizer from a local file. It is serialised with the job, so executors do not need the file.

        If the file defines no decoder, decoding joins the token strings with spaces; set ``readable`` to decode their
        bytes instead. Raises ``ValueError`` for settings that this encoder does not support.
        """
        return cls(
            _build_vocabulary(
                json.loads(Path(path).read_text(encoding="utf-8")), readable
            )
        )

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode a text column as token ids."""
        return apply_stateful_text_kernel(
            partial(bpe.encode_chunks, self.vocabulary, packed), _id_type(packed), text
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text, skipping null and unknown ids and replacing invalid UTF-8."""
        vocabulary = self.vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from bpe.decode_batches(vocabulary, batches)

        return arrow_udf(decode_batches, "string")(
            as_column(token_ids).cast("array<bigint>")
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode a text in a single pass, returning a struct of ``token_ids`` and ``decoded``."""
        kernel = partial(bpe.round_trip_chunks, self.vocabulary, packed)
        return apply_stateful_text_kernel(
            kernel, f"token_ids {_id_type(packed)}, decoded string", text
        )


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(0x100)
    ]


def _id_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _build_vocabulary(config: dict, readable: bool) -> bpe.Vocabulary:
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalizers = _steps(config["normalizer"], "normalizers")
    split_pattern = _get_split_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
    # Collapsing whitespace is a no-op when the split pattern drops it anyway.
    supported_normalizers = (
        [_COMPOSE, _COLLAPSE_WHITESPACE_NORMALIZER, _LOWER]
        if split_pattern == DROP_WHITESPACE_PATTERN
        else [_COMPOSE, _LOWER]
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    _require_supported(
        model["type"] == "BPE" and not any(unsupported_options), "model or added tokens"
    )
    _require_supported(
        normalizers == [step for step in supported_normalizers if step in normalizers],
        "normalizer",
    )
    _require_supported(
        not config["decoder"] or config["decoder"]["type"] == "ByteLevel", "decoder"
    )

    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = byte_alphabet()
    rules = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules],
        np.int32,
    ).reshape(-1, 3)
    special_ids = {token["content"]: token["id"] for token in added_tokens}

    decode_as_bytes = readable or bool(config["decoder"])
    byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
    token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
    for token, token_id in (vocab | special_ids).items():
        if decode_as_bytes and token not in special_ids:
            token_text = (
                token.removesuffix(suffix) + " "
                if suffix and token.endswith(suffix)
                else token
            )
            token_bytes[token_id] = token_text.translate(byte_decoder).encode("latin-1")
        else:
            token_bytes[token_id] = token.encode()

    return bpe.Vocabulary(
        merges=merges,
        byte_ids=[vocab[character] for character in alphabet],
        last_byte_ids=[vocab[character + suffix] for character in alphabet],
        special_ids=special_ids,
        lookahead=bpe.compute_required_lookahead(merges),
        split_pattern=split_pattern,
        composes=_COMPOSE in normalizers,
        lowers=_LOWER in normalizers,
        spellings=token_bytes,
        separator=b"" if decode_as_bytes else b" ",
    )


def _steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _get_split_pattern(steps: list[dict]) -> str:
    _require_supported(
        bool(steps)
        and steps[-1]["type"] == "ByteLevel"
        and not steps[-1]["add_prefix_space"],
        "pre-tokenizer",
    )
    keeps_whitespace = steps[-1].get("use_regex", True)
    _require_supported(
        steps[:-1] == ([] if keeps_whitespace else [_DROP_WHITESPACE_PRE_TOKENIZER]),
        "pre-tokenizer",
    )
    return KEEP_WHITESPACE_PATTERN if keeps_whitespace else DROP_WHITESPACE_PATTERN


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(
            f"the tokenizer's {component} has settings that are not supported"
        )
