"""Edge-case tests for parsing and star rating functions."""

import csv
import itertools
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from starloom.functions import parsing, stars
from starloom.sources.rating_files import parse_csv_lines
from tests.support import settings


def evaluate(spark, function, data_type: str, values) -> dict:
    df = spark.createDataFrame(zip(values), f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "4": 4,
        " 4.0\t": 4,
        "+4": 4,
        "4e0": 4,
        ".5": 0.5,
        "3.": 3,
        "-1": -1,
        "1E1": 10,
        "4\r\n": 4,
        "1e-999": 0,
    }
    # Synthetic, deliberately malformed ratings.
    invalid = [
        None,
        "",
        " ",
        ".",
        "e1",
        "NaN",
        "inf",
        "4f",
        "3d",
        "0x4",
        "4,5",
        "4.0.0",
        "\uff14",
        "1e999",
        "4\x00",
    ]
    invalid += [
        "4\N{LINE SEPARATOR}",
        "\xa04",
        "4 4",
        "--4",
        "9" * 400,
        "1" * 100_000 + "x",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_number, "string", expected) == expected


def test_timestamps_are_truncated_to_int64_or_null(spark):
    expected = {
        "1700000000": 1700000000,
        " 1700000000.75 ": 1700000000,
        "13870656e2": 1387065600,
        "-1.9": -1,
        ".9": 0,
        "0." + "9" * 60: 0,
        "0" * 60 + "7": 7,
        "1e-999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "-9223372036854775809",
                "1e30",
                "1e999",
                "2020-01-01",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, parsing.parse_whole_number, "string", expected) == expected


def test_dates_are_utc_regardless_of_session_time_zone(spark):
    expected = {
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        4102444799: date(2099, 12, 31),
    }
    expected |= dict.fromkeys([-1, 4102444800, 2**63 - 1, None])
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert evaluate(spark, parsing.utc_date, "bigint", expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            stars.whole_stars,
            {
                0.0: 1,
                1.5: 2,
                2.5: 2,
                3.5: 4,
                4.5 + 1e-12: 4,
                3.5 - 1e-12: 4,
                1e300: 5,
                None: None,
            },
        ),
        (stars.clamp, {-3.0: 1, 2.25: 2.25, 7.0: 5, None: None}),
        (
            stars.star_bin,
            {
                0.49: None,
                0.5: 1,
                1.5: 2,
                2.5: 3,
                5.5: 5,
                5.51: None,
                1e300: None,
                None: None,
            },
        ),
    ],
)
def test_star_rounding_clamping_and_binning(spark, function, expected):
    assert evaluate(spark, function, "double", expected) == expected


def is_well_formed(line: str) -> bool:
    transitions = {
        "start": {'"': "quoted", ",": "start", None: "bare"},
        "bare": {'"': "broken", ",": "start", None: "bare"},
        "quoted": {'"': "closed", None: "quoted"},
        "closed": {'"': "quoted", ",": "start", None: "broken"},
        "broken": {None: "broken"},
    }
    state = "start"
    for character in line:
        state = transitions[state].get(character, transitions[state][None])
    return state not in ("quoted", "broken")


def test_parse_csv_lines_matches_strict_csv_parser(spark):
    # Synthetic input: every short combination of a letter and CSV special characters, plus some very long lines.
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r', repeat=length)
    ]
    lines += [
        '"' + 'x""' * 50_000 + '",b,4',
        "a," * 50_000 + '"z"',
        ' a , "b",4',
        '"a,b","c""d",5,6,"7,8"\r',
    ]
    rows = parse_csv_lines(
        spark.createDataFrame(zip([*lines, None]), "raw_line string")
    ).collect()
    for row in rows:
        record = (row.raw_line or "").removesuffix("\r")
        assert row.damage == (
            "blank" if not record else None if is_well_formed(record) else "malformed"
        )
        fields = [] if row.damage else next(csv.reader([record.replace("\r", "R")]))
        actual = [
            (field or "").replace("\r", "R")
            for field in (row.user_id, row.item_id, row.rating, row.rated_at)
        ]
        assert actual == [*fields, "", "", "", ""][:4]
