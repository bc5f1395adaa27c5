"""An inverted trigram index that prefilters documents for regular expression search (Cox, 2012).

The index is built and searched using only DataFrame functions. Text is lowercased and trigrams are hashed. Both can
only add false positives, which the regex itself then rejects.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from starloom.llm.columns import unique_column_name
from starloom.operators.relational import broadcast_if_small
from starloom.sources.scratch import materialize_with_metrics

# A subexpression is expanded to its exact match set only while that set has at most this many strings.
MAX_EXACT_STRINGS = 8

# A posting is a bitmap over a block of 64 documents whose ids differ only in their low bits. ``shelf`` is the block id.
_BITMAP_OFFSET_BITS = 6
_BYTES_PER_BITMAP = 96
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Java and Python interpret differently: nested or intersected classes, and flags other than i, m and s.
_JAVA_ONLY_SYNTAX = re.compile(
    r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-zA-Z-]*[uUx]"
)


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset["Query | str"] = frozenset()

    @classmethod
    def of(cls, pattern: str) -> "Query":
        """Build a query that every text matching ``pattern`` satisfies. Unsupported syntax adds no constraints."""
        if _JAVA_ONLY_SYNTAX.search(pattern):
            return MATCH_ALL
        try:
            return _as_query(_analyse_sequence(syntax.parse(pattern)))
        except re.error:
            return MATCH_ALL

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for operand in self.parts
            for trigram in (
                [operand] if isinstance(operand, str) else operand.trigrams()
            )
        }

    def as_sql(self, posting_sql: Callable[[str], str]) -> str:
        """Render the query as a bitwise SQL expression over trigram bitmaps. Requires at least one trigram."""
        bitmaps = sorted(
            (
                posting_sql(operand)
                if isinstance(operand, str)
                else operand.as_sql(posting_sql)
            )
            for operand in self.parts
        )
        return "(" + (" & " if self.needs_all else " | ").join(bitmaps) + ")"


MATCH_ALL = Query(needs_all=True)


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index whose ``postings`` hold one ``documents`` bitmap per ``trigram`` and block (``shelf``).

    The postings can be persisted and reused. Even a trigram that occurs in every text has just one small row per
    block, so no task has to collect a full posting list.
    """

    postings: DataFrame
    vocabulary: frozenset[str] | None = None

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: Collection[str] | None = None
    ) -> "TrigramIndex":
        """Index the full ``text`` of every row. Pass ``vocabulary`` to index only the trigrams known queries need."""
        texts = docs.select(
            _document_key().alias("document"),
            lower("text").cast("binary").alias("bytes"),
        )
        positions = texts.withColumn(
            "start", explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
        )
        occurrences = positions.selectExpr(
            "document", "hash(substring(bytes, start, 3)) AS trigram"
        )
        if vocabulary is not None:
            vocabulary = frozenset(vocabulary)
            occurrences = occurrences.filter(_trigram_filter_sql(vocabulary))
        grouped = occurrences.groupBy("trigram", _shelf(col("document")).alias("shelf"))
        return cls(
            grouped.agg(bit_or(_document_bitmask(col("document"))).alias("documents")),
            vocabulary,
        )

    def search(self, queries: Sequence[Query]) -> DataFrame:
        """Return each block (``shelf``) that has candidates, with ``bitmaps`` of the documents matching each query."""
        required_trigrams = {
            trigram for query in queries for trigram in query.trigrams()
        }
        if self.vocabulary is not None and not required_trigrams <= self.vocabulary:
            raise ValueError(
                f"the index was built without the trigrams {sorted(required_trigrams - self.vocabulary)}"
            )
        postings = map_from_entries(collect_list(struct("trigram", "documents")))
        blocks = (
            self.postings.filter(_trigram_filter_sql(required_trigrams))
            .groupBy("shelf")
            .agg(postings.alias("postings"))
        )

        def build_posting_sql(trigram: str) -> str:
            return f"coalesce(postings[{_trigram_hash_sql(trigram)}], 0L)"

        bitmaps = [
            expr("0L" if query == MATCH_ALL else query.as_sql(build_posting_sql))
            for query in queries
        ]
        candidates = blocks.select("shelf", array(*bitmaps).alias("bitmaps"))
        return candidates.filter(exists("bitmaps", lambda bitmap: bitmap != 0))

    def mark_candidates(
        self, docs: DataFrame, queries: Sequence[Query], output_col: str
    ) -> DataFrame:
        """Add a boolean array column indicating whether the row may match each query.

        Rows with the same id share postings, which can only add false positives.
        """
        candidates, metrics = materialize_with_metrics(
            self.search(queries), "candidates", n="count(*)"
        )
        block_col = unique_column_name(docs, f"{output_col}_shelf")
        bitmaps_col = unique_column_name(docs, f"{output_col}_bitmaps")
        candidates = broadcast_if_small(
            candidates.toDF(block_col, bitmaps_col),
            metrics["n"] * (_BYTES_PER_BITMAP + 8 * len(queries)),
        )
        conditions = [
            (
                lit(True)
                if query == MATCH_ALL
                else col(bitmaps_col)[i].bitwiseAND(_document_bitmask(_document_key()))
                != 0
            )
            for i, query in enumerate(queries)
        ]
        candidate_flags = array(
            *(coalesce(condition, lit(False)) for condition in conditions)
        )
        joined = docs.join(
            candidates, _shelf(_document_key()) == col(block_col), "left"
        )
        return joined.withColumn(output_col, candidate_flags).drop(
            block_col, bitmaps_col
        )


def _document_key() -> Column:
    """Return a row's index key: its integer id, falling back to a hash of its text."""
    return coalesce(col("doc_id").try_cast("bigint"), xxhash64("text"))


def _shelf(doc_key: Column) -> Column:
    return shiftright(doc_key, _BITMAP_OFFSET_BITS)


def _document_bitmask(doc_key: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(doc_key, 1 << _BITMAP_OFFSET_BITS).cast("int"),
    )


def _trigram_hash_sql(trigram: str) -> str:
    return f"hash(X'{trigram.encode().hex()}')"


def _trigram_filter_sql(trigrams: Collection[str]) -> str:
    return (
        f"trigram IN ({', '.join(map(_trigram_hash_sql, sorted(trigrams)))})"
        if trigrams
        else "false"
    )


# The result of analysing a subexpression: either the exact set of lowercased strings it matches, or a query.
_MatchInfo = set[str] | Query


def _analyse_sequence(nodes: Sequence[tuple]) -> _MatchInfo:
    """Concatenate the exact sets of adjacent nodes while the result stays small, since trigrams can span nodes."""
    exact_strings, clauses = {""}, []
    for info in map(_analyse_node, nodes):
        if isinstance(info, Query):
            exact_strings, clauses = {""}, [*clauses, _as_query(exact_strings), info]
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            exact_strings, clauses = info, [*clauses, _as_query(exact_strings)]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return _all_of([*clauses, _as_query(exact_strings)]) if clauses else exact_strings


def _analyse_node(node: tuple) -> _MatchInfo:
    opcode, value = node
    if opcode is syntax.LITERAL and " " <= chr(value) <= "~":
        return {chr(value).lower()}
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
        return _analyse_alternation(
            [
                _analyse_node((syntax.LITERAL, code_point))
                for code_point in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _analyse_alternation([_analyse_node(member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyse_alternation([_analyse_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_alternation([{""}, _analyse_sequence(body)])
        required_info = _analyse_sequence(list(body) * min(min_repeats, 3))
        return (
            required_info
            if min_repeats == max_repeats <= 3
            else _as_query(required_info)
        )
    return MATCH_ALL


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(info, set) for info in branches)
        and len(exact_strings := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _any_of([_as_query(info) for info in branches])


def _as_query(info: _MatchInfo) -> Query:
    if isinstance(info, Query):
        return info
    return _any_of(
        [
            Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in info
        ]
    )


def _all_of(queries: list[Query]) -> Query:
    return Query(
        True,
        frozenset(
            operand
            for query in queries
            for operand in (query.parts if query.needs_all else [query])
        ),
    )


def _any_of(queries: list[Query]) -> Query:
    """Combine queries with OR, dropping any AND clause whose operands are a strict superset of another's."""
    minimal_queries = {
        query
        for query in queries
        if not any(
            query.needs_all and other.needs_all and other.parts < query.parts
            for other in queries
        )
    }
    if MATCH_ALL in minimal_queries:
        return MATCH_ALL
    return (
        minimal_queries.pop()
        if len(minimal_queries) == 1
        else Query(False, frozenset(minimal_queries))
    )
