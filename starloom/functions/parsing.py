"""Parse untrusted text into numbers, dates and CSV fields without failing the job on malformed input."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on very long text.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_SHORT_DIGITS_PATTERN = r"\A\d{1,18}+\z"
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"

_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = (date(2100, 1, 1) - date(1970, 1, 1)).days * _SECONDS_PER_DAY


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``inf`` and ``4f``.
    """
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_whole_number(text: Column) -> Column:
    """Parse a number and truncate it to a bigint, returning null if it is invalid or overflows 64 bits.

    Casts through decimal because a double has only 53 bits of precision.
    """
    magnitude = F.abs(text.try_cast("double"))
    one_decimal = regexp_replace(text, r"(\.\d)\d*+\s*+\z", "$1")
    truncated = when(magnitude < 0.5, 0).when(
        magnitude < 1e19, one_decimal.try_cast("decimal(38,19)").try_cast("bigint")
    )
    return when(text.rlike(_SHORT_DIGITS_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN), truncated
    )


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date regardless of the session time zone; null outside the years 1970 to 2099."""
    in_range = seconds.between(0, _MAX_EPOCH_SECONDS - 1)
    return date_from_unix_date(
        when(in_range, floor(seconds / _SECONDS_PER_DAY)).cast("int")
    )


def is_csv_record(line: Column) -> Column:
    """Check that every double quote in the line either encloses a whole field or is escaped by doubling inside one."""
    return ~line.contains('"') | line.rlike(_CSV_RECORD_PATTERN)


def split_csv_fields(line: Column, count: int) -> Column:
    """Split a well-formed CSV line into an array that starts with its first ``count`` fields, unquoted.

    Spark's CSV reader silently repairs broken quoting, which would let malformed lines pass as valid records.
    """
    fields = F.slice(
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),")),
        1,
        count,
    )
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ",", count + 1))
