"""Synthetic text, edge-case rows and brute-force reference implementations shared by the corpus tests."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.llm.tables import SCHEMAS

# Possible input column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = """id label rank fold score size key weight mix epoch secrets digest registers kept component_id listed_id
    trigram shelf document bytes start hash mix_source mix_drawn secrets_candidates coded a.b""".split()

_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_text(
    rng: np.random.Generator,
    n_words: int,
    syllables: str = "ka lo mi ren tus ve or an shi po",
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choice(syllables.split(), rng.integers(1, 5)))
        for _ in range(n_words)
    )


def replace_random_words(rng: np.random.Generator, text: str, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.integers(0, len(tokens), n_edits):
        tokens[index] = f"edit{rng.integers(10**6)}"
    return " ".join(tokens)


LONG_TEXT = " ".join(f"word{i % 70_001}" for i in range(120_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "a\x00b c\xa0d\x1ce",
    "ΟΔΟΣ İ ß 🎧 é 漢字",
    "z" * 3000,
    LONG_TEXT,
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] = ("s",),
) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0 and sources assigned round-robin."""
    rows = [
        (i, text, "en", sources[i % len(sources)], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents covering ``EDGE_CASE_TEXTS``, a duplicate row, null and boundary ids, and clashing columns."""
    duplicate_row = (100, "said once and then said again", "en", "t", 29)
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (None, "no id at all", None, None, None),
        (None,) * 5,
    ]
    extra_rows += [
        (-(2**63), "the lowest id", "de", None, 13),
        (2**63 - 1, "the highest id", None, "", None),
    ]
    return with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS).union(
            spark.createDataFrame(extra_rows, SCHEMAS["documents"])
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CLASHING_COLUMNS``."""
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def make_labels(
    spark: SparkSession, labels: Sequence, label_type: str = "int"
) -> DataFrame:
    """Build a labels DataFrame with document ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(labels)), f"doc_id bigint, label {label_type}"
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    tokens = words(ascii_lower(text))
    return (
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
        }
        if tokens
        else set()
    )


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def jaccard_components(texts: dict[int, str | None], n: int) -> dict[int, int]:
    """Find connected components at a Jaccard similarity threshold of 0.8 by comparing all pairs."""
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, n))
    ]
    edges = [
        (id_a, id_b)
        for index, (id_a, a) in enumerate(shingle_sets)
        for id_b, b in shingle_sets[:index]
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return components(texts, edges)
