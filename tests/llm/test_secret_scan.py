"""Tests for trigram queries, the trigram index, and secret detection and redaction against a plain regex scan."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.queries import secret_findings
from starloom.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from starloom.llm.trigrams import MATCH_ALL, Query, TrigramIndex
from tests.llm.support import LONG_TEXT, documents
from tests.support import assert_same_rows

# All credentials in this module are fake.
ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    ACCESS,
    ACCESS[:-1],
    HEX,
    HEX[:23],
    "PassWord",
    "token",
    "api_key",
    "APIKEY",
    "secret",
    "=",
    ": ",
    '"',
    " ",
]
TEXT_FRAGMENTS += [
    "abc",
    "abcdef",
    "🎧",
    "İé",
    "\n",
    "\ufeff",
    "ſecret=",
    "ghp_" + "x" * 36,
    "xoxb-" + "1" * 12,
    "=",
    "token=",
]
TEXT_FRAGMENTS += [
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    " eyJaaaaaaaa.eyJbbbbbbbb.cccccccc",
]
PATTERNS = [
    r"(abc|de)f?g{2,5}(hi)+",
    r"a[bc]d|x*yz\d{2}",
    r"(?i:ke[xy])s{3}\b.end",
    r"ab(cd){0,2}ef[^g]hij(k|)lm",
]


def spans(text: str | None, rules=RULES, whole=()) -> list[tuple]:
    return sorted(
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    random_texts = [
        "".join(rng.choice(TEXT_FRAGMENTS, rng.integers(1, 14))) for _ in range(700)
    ]
    return [
        *random_texts,
        "token=token =abcdef",
        f"{LONG_TEXT} passwd: hunter22",
        f"é {HEX} " * 5000,
    ]


def test_query_requires_mandatory_trigrams_or_matches_all():
    assert Query.of("AKIA[A-Z0-9]+") == Query(True, frozenset({"aki", "kia"}))
    query = Query.of(BASE_RULES[0].pattern)
    assert (
        holds(query, "API_KEY")
        and holds(query, "passwd")
        and not holds(query, "pass the api a key")
    )
    for pattern in (
        "[0-9a-f]{24,}",
        "abc|x",
        "(abc)?d",
        r"\p{L}abc",
        "[a[bcd]efg]",
        "[a-z&&[^b]]xyz",
        "(?iu)sss",
    ):
        assert Query.of(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern", [*PATTERNS, BASE_RULES[0].pattern, "xox[abprs]-[0-9]{3}"]
)
@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    alphabet = st.characters(codec="ascii")
    assert holds(
        Query.of(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet=alphabet)),
    )


def test_spans_match_full_scan(spark, texts, either_size):
    actual = dict(
        find_secrets(documents(spark, texts)).select("doc_id", "secrets").collect()
    )
    assert actual == {doc_id: spans(text) for doc_id, text in enumerate(texts)}


def test_assignment_span_covers_only_value_and_ties_follow_rule_order(spark):
    secrets = find_secrets(documents(spark, [f'é token = "{HEX}"'])).first().secrets
    assert [(span.kind, span.start, span.end) for span in secrets] == [
        ("assign", 11, 43),
        ("hex", 11, 43),
    ]


def test_full_index_supports_new_rules_and_partial_index_raises(spark, texts):
    docs_df = documents(spark, texts[:200])
    rule = SecretRule("custom", "(?i)abcdef|apikey=")
    index = TrigramIndex.build(docs_df)
    query = Query.of(rule.pattern)
    marked_rows = index.mark_candidates(docs_df, [query], "marks").collect()
    assert all(row.marks == [holds(query, row.text)] for row in marked_rows)
    assert {row.marks[0] for row in marked_rows} == {True, False}
    assert all(
        row.secrets == spans(row.text, [rule])
        for row in find_secrets(docs_df, [rule], index).collect()
    )
    with pytest.raises(ValueError, match="without the trigrams"):
        find_secrets(docs_df, [rule], TrigramIndex.build(docs_df, ["abc"]))


def test_redaction_merges_overlapping_spans(spark, texts):
    expected = []
    for doc_id, text in enumerate(texts):
        segments, max_end = [], 0
        for start, _, end, _ in spans(text):
            segments += [text[max_end:start]] if start >= max_end else []
            max_end = max(max_end, end)
        expected.append((doc_id, "#".join([*segments, text[max_end:]])))
    assert_same_rows(
        redact_secrets(documents(spark, texts), marker="#").select("doc_id", "text"),
        expected,
    )


def test_corpus_findings_match_reference_without_python_udfs(
    spark, data_dir, given_documents
):
    def format_spans(matches: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in matches)

    expected = []
    for doc_id, row in given_documents.items():
        base_spans, all_spans = (
            spans(row["text"], rules, whole=BASE_RULES) for rules in (BASE_RULES, RULES)
        )
        counts = [
            sum(kind == rule.kind for *_, kind in base_spans) for rule in BASE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(all_spans),
            )
        )
    findings_df = secret_findings(spark, data_dir)
    assert_same_rows(findings_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_findings_report_full_assignment_when_value_meets_min_length(spark, tmp_path):
    documents(spark, [f'é token = "{HEX}" password=short']).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = "assign:2:43,hex:11:43"
    assert_same_rows(
        secret_findings(spark, str(tmp_path)),
        [(0, 1, 0, 1, sha256(expected.encode()).hexdigest(), expected)],
    )


def test_redaction_preserves_edge_case_rows_and_allows_null_or_duplicate_ids(
    spark, odd, empty
):
    assert_same_rows(redact_secrets(odd), odd)
    assert redact_secrets(empty).count() == 0
    duplicate_ids_df = spark.createDataFrame(
        [(None, ACCESS), (-7, ACCESS), (-7, "AKIA")], "doc_id bigint, text string"
    )
    assert_same_rows(
        redact_secrets(duplicate_ids_df, marker="#"),
        [(None, "#"), (-7, "#"), (-7, "AKIA")],
    )
