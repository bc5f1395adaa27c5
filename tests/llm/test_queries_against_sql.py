"""Test that corpus queries with a SQL equivalent match it exactly on the test tables."""

import pytest

from starloom.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS_SQL,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.embedding_codes: queries_sql.EMBEDDING_CODES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    actual = query(spark, data_dir)
    expected = duck.sql(SQL_BY_QUERY[query])
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
