"""Tests that reading an aggregate table shuffles little more than the changed rows."""

from starloom.sources.totals import AggregateTable
from tests.support import assert_same_rows, shuffled


def test_unchanged_keys_are_not_shuffled(spark, tmp_path, as_on_a_cluster):
    table = AggregateTable(
        spark, str(tmp_path / "totals"), "key string, n bigint", {"n": "sum"}
    )
    table.upsert("history", spark.range(3000).selectExpr("string(id) AS key", "1 AS n"))
    table.upsert(
        "day-1", spark.range(2900, 3100).selectExpr("string(id) AS key", "2 AS n")
    )
    assert shuffled(table.read()) < 1000
    assert_same_rows(
        table.read(),
        [(str(key), (key < 3000) + 2 * (key >= 2900)) for key in range(3100)],
    )
