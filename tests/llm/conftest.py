"""Fixtures for the input corpus, an edge-case corpus and an empty corpus."""

import pyarrow.parquet as pq
import pytest

from starloom.sources.tables import table_path
from tests.llm.support import documents, edge_case_documents


@pytest.fixture(scope="session")
def given_documents(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    }


@pytest.fixture(scope="session")
def given_labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    edge_case_documents(spark).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark):
    return documents(spark, [])
