"""Test benchmark contamination detection against a brute-force sliding-window comparison."""

import math
import re
from hashlib import sha256

import numpy as np
import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    find_contamination,
    find_candidate_matches,
    scan_shingles,
    build_window_sets,
)
from starloom.llm.queries import benchmark_contamination
from starloom.llm.tables import SCHEMAS
from starloom.sources.tables import table_path
from tests.llm.support import (
    LONG_TEXT,
    documents,
    replace_random_words,
    ascii_lower,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_report(
    text: str | None, items: list[tuple], overlap: OverlapCriteria
) -> tuple:
    """Return the expected ``(n_words, n_hit, spans, item_ids)`` for one document."""
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        window_size = min(len(item_words), overlap.window_words or len(item_words))
        shingle_size = min(window_size, overlap.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for window in (
            item_words[item_start : item_start + window_size]
            for item_start in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(doc_words) - window_size + 1):
                n_shared = sum(
                    doc_words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                )
                if n_shared >= math.ceil(round(overlap.containment * len(offsets), 9)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    spans = zip(
        sorted(hit_positions - {pos + 1 for pos in hit_positions}),
        sorted({pos + 1 for pos in hit_positions} - hit_positions),
    )
    return len(doc_words), len(hit_positions), list(spans), sorted(matched_ids - {None})


def planted() -> tuple[list[str], list[tuple]]:
    rng = np.random.default_rng(8)
    passages = [random_text(rng, n) for n in (30, 24, 11, 10, 9, 6)]
    items = list(
        enumerate(
            [*passages, "Émile zola", "lonely", "la " * 12, passages[0], " ?! ", None],
            start=5,
        )
    )
    items += [(5, random_text(rng, 12)), (None, random_text(rng, 12)), items[1]]
    texts = [
        f"{random_text(rng, 3)} {text} {random_text(rng, 4)}" for _, text in items
    ] + [text for _, text in items]
    passage_words = passages[0].split()
    texts += [
        " ".join(passage_words[:9]),
        " ".join(passage_words[4:14]),
        "-".join(passage_words).upper(),
        " ".join(passage_words[:12] + passage_words[13:]),
    ]
    texts += [replace_random_words(rng, passages[n % 2], 1) for n in range(8)]
    return [
        *texts,
        "émile Zola, Émile_ZOLA",
        "la " * 9,
        "la " * 25,
        " ".join(passages),
        random_text(rng, 80),
    ], items


@pytest.mark.parametrize(
    "overlap",
    [OverlapCriteria(), OverlapCriteria(None, 3, 0.8), OverlapCriteria(8, 1, 0.7)],
    ids=str,
)
def test_injected_contamination_matches_reference(spark, overlap, request):
    if overlap.window_words is None:
        request.getfixturevalue("as_on_a_cluster")
    texts, items = planted()
    report_df = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, SCHEMAS["benchmark"]),
        overlap,
    )
    assert_same_rows(
        report_df,
        [(n, *reference_report(text, items, overlap)) for n, text in enumerate(texts)],
    )


def test_common_phrase_alone_generates_no_candidates(spark):
    rng = np.random.default_rng(9)
    common_phrase = "which one of the following statements is true"
    items = [(n, f"{common_phrase} {random_text(rng, 2)} {n}") for n in range(60)]
    texts = [
        f"{common_phrase} of {random_text(rng, 20)} {common_phrase}" for _ in range(200)
    ] + [items[7][1]]
    _, tokens = build_window_sets(
        spark.createDataFrame(items, SCHEMAS["benchmark"]), OverlapCriteria()
    )
    postings = scan_shingles(documents(spark, texts), tokens).filter(
        "shingle IS NOT NULL"
    )
    assert (
        postings.join(tokens, "shingle").count() > 100_000
        and find_candidate_matches(postings, tokens).count() == 2
    )


def test_item_list_is_built_once_for_documents_sharing_a_passage(spark, monkeypatch):
    rng = np.random.default_rng(10)
    original_item_listings = decontamination.item_listings
    row_counts = []
    preamble = random_text(rng, 14)
    items = [
        (f'item "{n}", part', f"{preamble} {n} {random_text(rng, 2)}")
        for n in range(20)
    ]
    texts = [f"{random_text(rng, 3)} {preamble}" for _ in range(60)] + [
        items[7][1],
        random_text(rng, 20),
    ]

    def spy_item_listings(*tables):
        outputs = original_item_listings(*tables)
        row_counts.extend(table.count() for table in outputs)
        return outputs

    monkeypatch.setattr(decontamination, "item_listings", spy_item_listings)
    report_df = find_contamination(
        documents(spark, texts), spark.createDataFrame(items, ["item_id", "text"])
    )
    assert_same_rows(
        report_df,
        [
            (n, *reference_report(text, items, OverlapCriteria()))
            for n, text in enumerate(texts)
        ],
    )
    assert row_counts == [61, 2]


def test_handles_edge_case_rows_and_empty_input(spark, odd, empty):
    items = [
        (1, " ".join(LONG_TEXT.split()[-10:])),
        (2, "Said once, and then"),
        (3, "id at all"),
        (4, "A b"),
    ]
    benchmark = with_clashing_columns(
        spark.createDataFrame(items, SCHEMAS["benchmark"])
    )
    rows = odd.collect()
    reports = [reference_report(row.text, items, OverlapCriteria()) for row in rows]
    assert_same_rows(
        find_contamination(odd, benchmark),
        [(row.doc_id, *report) for row, report in zip(rows, reports)],
    )
    assert_same_rows(
        drop_contaminated(odd, benchmark),
        [row for row, report in zip(rows, reports) if not report[1]],
    )
    assert find_contamination(empty, benchmark).collect() == []
    assert find_contamination(odd, benchmark.limit(0)).filter(
        "n_hit = 0"
    ).count() == len(rows)


def test_query_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    benchmark = spark.createDataFrame([(9, "one"), (10, "two")], SCHEMAS["benchmark"])
    benchmark.write.parquet(table_path(str(tmp_path), "benchmark"))
    expected = [
        (0, 2, 2, 2, sha256(b"10,9").hexdigest(), True),
        (1, 0, 0, 0, sha256().hexdigest(), False),
    ]
    assert_same_rows(benchmark_contamination(spark, str(tmp_path)), expected)
