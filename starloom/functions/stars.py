"""Rounding, and the rules that put a real number on the star scale. Nulls stay null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, signum, when

from starloom.defaults import MAX_STARS, MIN_STARS, SCORE_DECIMALS


def round_to(value: Column, decimals: int) -> Column:
    """Round a similarity or score half away from zero, without the decimal conversion of ``round``."""
    scale = 10.0**decimals
    return signum(value) * floor(F.abs(value) * scale + 0.5) / scale + 0.0


def clamp(
    value: Column, low: Column | int = MIN_STARS, high: Column | int = MAX_STARS
) -> Column:
    """Limit a value to the rating scale."""
    return (
        when(value < low, low).when(value > high, high).otherwise(value.cast("double"))
    )


def whole_stars(
    score: Column, low: Column | int = MIN_STARS, high: Column | int = MAX_STARS
) -> Column:
    """The nearest whole rating on the scale, halves going to the even one."""
    return rint(round_to(clamp(score, low, high), SCORE_DECIMALS)).cast("int")


def star_bin(rating: Column) -> Column:
    """The histogram bin of a rating: one unit wide around each star, the last one closed, else null."""
    on_scale = when(rating.between(MIN_STARS - 0.5, MAX_STARS + 0.5), rating)
    return clamp(floor(on_scale + 0.5)).cast("int")
