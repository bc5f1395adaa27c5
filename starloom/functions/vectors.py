"""Vector arithmetic on array columns, computed in double precision regardless of element type."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def total(values: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    return total(zip_with(left, right, lambda x, y: x.cast("double") * y))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector, vector))
