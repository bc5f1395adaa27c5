"""Test phrase counts and collocations against brute-force reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.collocations import CountingLimits, PhraseCounts
from starloom.llm.kernels import phrases as kernel
from starloom.llm.kernels.hat_trie import HashContainer, TrieNode, joined, merged
from starloom.llm.kernels.text import mix64
from starloom.llm.tables import SCHEMAS
from tests.llm.support import ascii_lower, random_text
from tests.support import assert_same_rows

TIGHT_LIMITS = CountingLimits(burst_size=16, most_held=400, filter_bits=8)


def reference_phrase_counts(rows, max_words: int, min_count: int) -> list[tuple]:
    """Count n-grams in ``(text, group)`` rows and return ``(group, phrase, n_words, count, group_size)`` tuples."""
    counts, group_sizes = Counter(), Counter()
    for text, group in rows:
        group = "und" if group is None else group
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            group_sizes[group] += len(tokens)
            for n in range(1, max_words + 1):
                counts.update(
                    (group, " ".join(tokens[start : start + n]), n)
                    for start in range(len(tokens) - n + 1)
                )
    return [
        (*key, count, group_sizes[key[0]])
        for key, count in counts.items()
        if count >= min_count
    ]


def reference_collocations(
    phrase_rows: list[tuple], top_n: int, percent: int
) -> list[tuple]:
    counts = {(group, phrase): count for group, phrase, _, count, _ in phrase_rows}
    by_group = {}
    for group, phrase, n_words, phrase_count, group_size in phrase_rows:
        longer_phrases = (
            (other, count)
            for other_group, other, length, count, _ in phrase_rows
            if other_group == group and length > n_words
        )
        containing_counts = [
            count for other, count in longer_phrases if f" {phrase} " in f" {other} "
        ]
        if (
            n_words > 1
            and 100 * max(containing_counts, default=0) < percent * phrase_count
        ):
            tokens = phrase.split(" ")
            split_counts = [
                (
                    counts[group, " ".join(tokens[:k])],
                    counts[group, " ".join(tokens[k:])],
                )
                for k in range(1, n_words)
            ]
            score, _, left, right = min(
                (1000 * phrase_count * group_size // (x * y), k, x, y)
                for k, (x, y) in enumerate(split_counts)
            )
            by_group.setdefault(group, []).append(
                (group, phrase, phrase_count, group_size, score, left, right)
            )
    sorted_groups = (
        sorted(rows, key=lambda row: (-row[4], -row[2], row[1].encode()))
        for rows in by_group.values()
    )
    return [
        (*row, rank)
        for rows in sorted_groups
        for rank, row in enumerate(rows[:top_n], start=1)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(6)
    fragments = [
        "New York",
        "ha ha ha ha ha ha ha",
        "É é\tİ 🎧",
        "a\x00 b\xa0c",
        "extraordinarily extraordinarilz",
        "Ａ z",
    ]
    fragments += [
        "one two three four five six",
        "two three",
        ".",
        ",\n",
        "\x0b",
        "?!",
        "  ",
    ]
    texts = [
        " ".join(
            (
                rng.choice(fragments)
                if rng.random() < 0.4
                else random_text(rng, 2, "ka lo")
            )
            for _ in range(40)
        )
        for _ in range(90)
    ]
    rows = [
        (n, text, ["en", "en", "de", None, "und", ""][n % 6], "s", 0)
        for n, text in enumerate([*texts, texts[0]])
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


@pytest.mark.parametrize(
    "limits", [CountingLimits(), TIGHT_LIMITS], ids=["roomy", "tight"]
)
def test_counts_and_collocations_match_reference(corpus, limits):
    counts = PhraseCounts.of(corpus, min_count=6, limits=limits)
    expected = reference_phrase_counts(corpus.select("text", "lang").collect(), 5, 6)
    assert {n_words for _, _, n_words, _, _ in expected} == {1, 2, 3, 4, 5}
    assert_same_rows(counts.phrases, expected)
    top_n, percent = (2000, 100) if limits is TIGHT_LIMITS else (15, 60)
    assert_same_rows(
        counts.collocations(top_n, percent),
        reference_collocations(expected, top_n, percent),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 7 * 10**12 + 3
    group_size = 10**15 + 9
    rows = [
        ("g", "x", 1, left, group_size),
        ("g", "y", 1, right, group_size),
        ("g", "x y", 2, phrase_count, group_size),
    ]
    counts_df = spark.createDataFrame(
        rows,
        "group string, phrase string, n_words int, count bigint, group_size bigint",
    )
    assert PhraseCounts(
        counts_df
    ).collocations().first().score == 1000 * phrase_count * group_size // (left * right)


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    counts = PhraseCounts.of(
        odd.withColumn("salt", odd.doc_id), max_words=2, min_count=2
    )
    assert_same_rows(
        counts.phrases,
        reference_phrase_counts(odd.select("text", "lang").collect(), 2, 2),
    )
    assert PhraseCounts.of(empty).collocations().collect() == []


def test_trie_bursts_at_frequent_prefixes_and_spills_sorted_runs():
    rng = np.random.default_rng(7)
    trie = TrieNode(3, burst_size=50)
    expected = Counter()
    runs = []
    word_ids = np.append(
        np.array([0, 2**64 - 1], np.uint64), mix64(np.arange(1, 200, dtype=np.uint64))
    )

    def collect_containers(node: TrieNode) -> list[tuple[int, HashContainer]]:
        per_child = (
            (
                collect_containers(child)
                if isinstance(child, TrieNode)
                else [(node.depth, child)]
            )
            for child in node.children
        )
        return [entry for entries in per_child for entry in entries]

    for _ in range(8):
        batch = word_ids[np.minimum(rng.zipf(1.4, (3, 3000)) - 1, 200)]
        expected.update(map(tuple, batch.T.tolist()))
        trie.add(batch, np.ones(3000, np.int64))
        assert {depth for depth, _ in collect_containers(trie)} >= {0, 1} and all(
            c.size <= 50 for _, c in collect_containers(trie)
        )
        runs.append(joined(list(trie.spill(600))))
        assert 0 < trie.size <= 600 and runs[-1][0].T.tolist() == sorted(
            runs[-1][0].T.tolist()
        )
    phrases, counts = merged([*runs, trie.run()])
    assert list(zip(map(tuple, phrases.T.tolist()), counts.tolist())) == sorted(
        expected.items()
    )


def test_phrases_with_hot_first_word_are_spread_across_blocks():
    batch = pa.record_batch(
        {"text": [" ".join(f"the w{n}" for n in range(8000)).encode()], "salt": [1]}
    )

    def get_max_block_fraction(hot_word_ids: np.ndarray) -> float:
        (runs,) = kernel.NgramLevel(2, 16, hot_word_ids, 1000, 10**6).count(
            [batch], np.full(8, 255, np.uint8)
        )
        sizes = [len(counts) for counts in runs["counts"].to_pylist()]
        return max(sizes) / sum(sizes)

    word_ids = kernel.Words.of(batch).ids
    assert (
        get_max_block_fraction(word_ids[:0]) > 0.5
        and get_max_block_fraction(word_ids[:1]) < 0.08
    )
