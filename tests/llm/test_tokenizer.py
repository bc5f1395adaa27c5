"""Tests that the streaming encoder and decoder match the ``tokenizers`` library regardless of chunk size."""

import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.kernels.bpe import (
    TOKEN_ID_DTYPE,
    StreamingDecoder,
    StreamingEncoder,
    compute_required_lookahead,
)
from starloom.llm.queries import token_digests
from starloom.llm.standard import TOKENIZER_FILE
from starloom.llm.tokenizer import BpeTokenizer
from tests.support import assert_same_rows

WORD_LEVEL, LOSSLESS = (
    str(Path(os.environ["TOKENIZER_DIR"], name))
    for name in (TOKENIZER_FILE, "byte_bpe_50k.json")
)
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
    "'",
    "'ll",
    "re",
    "s",
    " ",
    "   ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
]
TEXT_FRAGMENTS += [
    "e",
    "\u0301",
    "\u0323",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "\u1100",
    "\u1161",
    "\u11a8",
    "漢",
    "🎧",
    "!!",
    "12",
    "½",
    "\x00",
]
TEXT_FRAGMENTS += ["the", "ing", "Internationalisation" * 9, "a" * 170, "=" * 200]
# Combining marks, letters, a digit and uppercase letters whose properties differ between Unicode versions.
TEXT_FRAGMENTS += [
    "\u07fd",
    "\u1df9",
    "\U00011935\U00011930",
    "\u088f",
    "\U000323b0",
    "\U00011de0",
    "\ua7cb",
    "\U00016ea0",
]


@pytest.fixture(
    scope="module", params=[WORD_LEVEL, LOSSLESS], ids=["word_level", "lossless"]
)
def both(request):
    vocabulary = BpeTokenizer.from_file(request.param).vocabulary
    return (
        StreamingEncoder(vocabulary),
        StreamingDecoder(vocabulary),
        Tokenizer.from_file(request.param),
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25),
    step=st.sampled_from([1, 2, 3, 7, 50, 10_000]),
)
def test_encoding_matches_reference_for_any_chunk_size(both, parts, step):
    encoder, _, reference = both
    text = "".join(parts)
    packed = b"".join(
        encoder.feed(text[offset : offset + step])
        for offset in range(0, len(text), step)
    )
    packed += encoder.feed("", is_last=True)
    assert (
        np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=30),
    step=st.integers(1, 5),
)
def test_decoding_matches_reference_for_any_chunk_size(both, ids, step):
    _, decoder, reference = both
    text = "".join(
        decoder.feed(np.array(ids[offset : offset + step]))
        for offset in range(0, len(ids), step)
    )
    assert text + decoder.feed(np.zeros(0, int), is_last=True) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_unicode_normalisation_and_pre_tokenization_match_reference(both):
    encoder, _, reference = both
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [f"a{chr(cp)}\u0334 1{chr(cp)}!\u0345{chr(cp)}" for cp in code_points]
    expected = reference.encode_batch_fast(texts, add_special_tokens=False)
    actual = (
        np.frombuffer(encoder.encode(text), TOKEN_ID_DTYPE).tolist() for text in texts
    )
    assert [
        f"{cp:04X}"
        for cp, ids, encoding in zip(code_points, actual, expected)
        if ids != encoding.ids
    ] == []


def test_long_word_is_streamed_in_constant_memory(both):
    encoder, _, reference = both
    text = "".join(
        np.random.default_rng(1).choice(
            ["the", "ing", "a", "aa", "tion", "é", "漢", "s"], 20_000
        )
    )
    packed, max_buffered = b"", 0
    for offset in range(0, len(text), 100):
        packed += encoder.feed(text[offset : offset + 100])
        buffers = (
            encoder.unmatched,
            encoder.uncomposed,
            encoder.unsplit,
            encoder.unmerged,
        )
        max_buffered = max(max_buffered, sum(map(len, buffers)))
    packed += encoder.feed("", is_last=True)
    assert max_buffered <= encoder.merger.window_bytes + 20 < 500
    assert (
        np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_follows_merge_chains_of_increasing_rank():
    a, b, c, d = range(4)
    assert compute_required_lookahead(np.array([(a, b, 4), (b, c, 5), (c, d, 6)])) == 1
    assert compute_required_lookahead(np.array([(c, d, 4), (b, c, 5), (a, b, 6)])) == 3
    assert compute_required_lookahead(np.array([(c, d, 4), (b, 4, 5), (a, 5, 6)])) == 3
    with pytest.raises(ValueError, match="no known bound"):
        compute_required_lookahead(np.array([(a, 5, 4), (b, c, 5)]))


def test_corpus_token_digests_match_reference(spark, data_dir, given_documents):
    reference = Tokenizer.from_file(WORD_LEVEL)
    expected = []
    for doc_id, row in given_documents.items():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_same_rows(token_digests(spark, data_dir), expected)


def test_edge_case_rows_round_trip_losslessly(odd, empty):
    tokenizer = BpeTokenizer.from_file(LOSSLESS)
    rows = odd.select("text", tokenizer.decode(tokenizer.encode("text"))).collect()
    assert len(rows) == odd.count() and all(
        decoded == (text or "") for text, decoded in rows
    )
    assert empty.select(tokenizer.round_trip("text")).collect() == []


def test_encodes_two_columns_in_one_select(odd):
    tokenizer = BpeTokenizer.from_file(LOSSLESS)
    rows = odd.select(
        "text",
        "lang",
        *(tokenizer.round_trip(name)["decoded"] for name in ("text", "lang")),
    ).collect()
    assert all(
        (text or "", lang or "") == tuple(decoded) for text, lang, *decoded in rows
    )


def test_readable_decoding_skips_null_and_out_of_range_ids(spark):
    tokenizer = BpeTokenizer.from_file(WORD_LEVEL, readable=True)
    ids = np.frombuffer(
        StreamingEncoder(tokenizer.vocabulary).encode("Größere  Wörter"), TOKEN_ID_DTYPE
    ).tolist()
    ids_df = spark.createDataFrame(
        [([*ids, None, -1, 10**6],), (None,), ([],)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "größere wörter ",
        "",
        "",
    ]


def test_rejects_unsupported_config(tmp_path):
    config = json.loads(Path(WORD_LEVEL).read_text()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        BpeTokenizer.from_file(str(tmp_path / "other.json"))
