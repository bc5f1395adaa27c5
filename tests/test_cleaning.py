"""Tests for cleaning and data quality reports, using a hand-computed example and hot keys."""

import pytest
from starloom.operators import cleaning, data_quality
from starloom.operators.cleaning import Thresholds
from starloom.operators.splits import leave_last_out_split
from starloom.plans import preparation
from starloom.sources.rating_files import RAW_SCHEMA, read_lines, read_raw_ratings
from tests.support import assert_same_rows

# Synthetic data with a duplicate user-item pair, an invalid rating, invalid timestamps and a missing user ID.
EXAMPLE_RATINGS = """
    u1,a,5,100  u1,b,3,200  u1,c,4,50  u1,a,4,300  u2,a,2,10  u2,b,1,20  u2,d,5,5
    u3,b,4,11   u3,c,5,12   u3,d,4,13  u3,e,1,14   u4,a,3,9   u4,e,2,8
    u5,a,abc,1  u5,b,3,xyz  ,b,2,1     u6,a,5,1    u6,c,3,xyz u6,f,4,2
"""
THRESHOLDS = Thresholds(min_user=3, min_item=2)
EXPECTED_CLEAN = {
    "u1": [("a", 4.5, 300), ("b", 3.0, 200), ("c", 4.0, 50)],
    "u2": [("a", 2.0, 10), ("b", 1.0, 20), ("d", 5.0, 5)],
    "u3": [("b", 4.0, 11), ("c", 5.0, 12), ("d", 4.0, 13)],
    "u6": [("a", 5.0, 1), ("c", 3.0, None)],
}


@pytest.fixture
def example(tmp_path) -> str:
    path = tmp_path / "ratings.csv"
    path.write_text("\n".join(EXAMPLE_RATINGS.split()))
    return str(path)


def test_each_filter_runs_once(spark, example, tmp_path, either_size):
    clean_df = preparation.clean(spark, example, str(tmp_path / "clean"), THRESHOLDS)
    assert_same_rows(
        clean_df,
        [(user, *row) for user, rows in EXPECTED_CLEAN.items() for row in rows],
    )


def test_funnel_counts_every_stage(spark, example):
    expected = [
        ("raw", 19, 6, 6),
        ("valid", 17, 6, 6),
        ("merged", 16, 6, 6),
        ("active_users", 13, 4, 6),
    ]
    funnel = data_quality.cleaning_funnel(read_raw_ratings(spark, example), THRESHOLDS)
    assert_same_rows(funnel, [*expected, ("clean", 11, 4, 4)])


def test_every_line_is_accepted_or_quarantined(spark, example, tmp_path):
    assert (
        preparation.ingest_deliveries(
            read_lines(spark, example), str(tmp_path / "out")
        ).count()
        == 17
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine")).filter(
        "file_name LIKE '%/ratings.csv'"
    )
    assert_same_rows(
        quarantined_df.drop("file_name"),
        [("u5,a,abc,1", "bad_rating"), (",b,2,1", "missing_id")],
    )


def test_duplicates_do_not_count_towards_user_activity(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 'bot', 'fan')", "'a'", "'5'", "string(id)"
    )
    extra_df = spark.createDataFrame(
        [("fan", "b", "1", None), ("fan", "a", "bad", "99999")], RAW_SCHEMA
    )
    clean_df = cleaning.clean_ratings(
        extra_df.union(duplicates_df), Thresholds(min_user=2, min_item=1)
    )
    assert_same_rows(clean_df, [("fan", "a", 5.0, 59_999), ("fan", "b", 1.0, None)])


def test_k_core_prunes_entire_chain(spark):
    core = [(user, item) for user in ("p", "q") for item in ("x", "i0")]
    chain = [(f"u{n}", f"i{n + offset}") for n in range(4) for offset in (0, 1)]
    raw_df = spark.createDataFrame(
        [(*pair, "4", "1") for pair in core + chain], RAW_SCHEMA
    )
    assert_same_rows(
        cleaning.compute_k_core(raw_df, Thresholds(2, 2)),
        [(*pair, 4.0, 1) for pair in core],
    )
