"""Hold-out splits, folds and samples of ratings that are unique per user and item.

Randomness comes from a seeded hash of the ids, so results do not depend on row order,
partitioning or task retries.
"""

from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from starloom.defaults import N_FOLDS, SEED
from starloom.operators.blocks import spread_by
from starloom.operators.cleaning import PAIR_KEYS
from starloom.operators.relational import id_bytes_sql, can_broadcast, with_row_index
from starloom.session import small_input_splits
from starloom.sources.scratch import materialize

_BUCKET_BITS = 10


def get_last_ratings(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Materialize and return each user's last row, ordered by ``by`` and then ``item_id``. Nulls sort first."""
    sort_columns = dict.fromkeys([*by, "item_id", *ratings.drop("user_id").columns])
    last_rows = ratings.groupBy("user_id").agg(
        expr(f"max(struct({', '.join(sort_columns)})) AS last")
    )
    with small_input_splits(ratings.sparkSession):
        return materialize(
            last_rows.select("user_id", "last.*").select(ratings.columns), "held_out"
        )


def hold_out_last(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add an ``is_test`` flag that is true for the rows selected by :func:`get_last_ratings`."""
    return _mark_held_out(
        ratings, get_last_ratings(ratings.select(*PAIR_KEYS, *by), by), "is_test"
    ).fillna({"is_test": False})


def leave_last_out_split(
    ratings: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into ``(train, test)``, holding out the rows selected by :func:`get_last_ratings`."""
    test = get_last_ratings(ratings, by)
    return (
        _mark_held_out(ratings, test, "is_held_out")
        .filter("is_held_out IS NULL")
        .drop("is_held_out"),
        test,
    )


def user_folds(
    ratings: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, assigning each user's rows round-robin in random order. Larger folds come first."""
    _validate_n_folds(n_folds)
    indexed = with_row_index(
        ratings,
        [_random_sort_key(seed), "item_id"],
        within=["user_id"],
        n_rows=ratings.count(),
    )
    return indexed.withColumn("fold", expr(f"int(position % {n_folds}) + 1")).drop(
        "position"
    )


def global_folds(
    ratings: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, splitting all rows evenly in a global random order. Larger folds come first."""
    _validate_n_folds(n_folds)
    order = _RandomOrder(ratings, seed)
    fold_size, remainder = divmod(order.n_rows, n_folds)
    boundary_conditions = order.is_at_or_after(
        [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]
    )
    return ratings.withColumn(
        "fold",
        sum((condition.cast("int") for condition in boundary_conditions), start=lit(1)),
    )


def sample_exactly(ratings: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Randomly sample exactly ``fraction`` of the rows without replacement, rounding the size half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    order = _RandomOrder(ratings, seed)
    (is_excluded,) = order.is_at_or_after(
        [round(Fraction(str(fraction)) * order.n_rows)]
    )
    return ratings.filter(~is_excluded)


class _RandomOrder:
    """A random ordering of ratings that can be split at exact positions without a full shuffle.

    A fixed-size histogram of the random sort keys locates the bucket containing a position. Only that bucket is sorted.
    """

    def __init__(self, ratings: DataFrame, seed: int):
        self._key = struct(_random_sort_key(seed), *PAIR_KEYS)
        self._rows = ratings.select(
            shiftright(_random_sort_key(seed), 64 - _BUCKET_BITS), self._key
        ).toDF("bucket", "key")
        self._histogram = sorted(self._rows.groupBy("bucket").count().collect())
        *self._starts, self.n_rows = accumulate(
            (count for _, count in self._histogram), initial=0
        )

    def is_at_or_after(self, positions: Sequence[int]) -> list[Column]:
        """Return one predicate per 0-based position, true for ratings at or after that position."""
        locations = {
            position: self._spot(position)
            for position in positions
            if position < self.n_rows
        }
        candidates = self._rows.filter(
            col("bucket").isin([bucket for bucket, _ in locations.values()])
        )
        indexed = with_row_index(candidates, ["key"], within=["bucket"])
        boundary_rows = indexed.filter(
            col("position").isin([offset for _, offset in locations.values()])
        ).collect()
        conditions = {
            (row.bucket, row.position): self._key >= struct(*map(lit, row.key))
            for row in boundary_rows
        }
        return [
            conditions[locations[position]] if position in locations else lit(False)
            for position in positions
        ]

    def _spot(self, position: int) -> tuple[int, int]:
        index = bisect_right(self._starts, position) - 1
        return self._histogram[index].bucket, position - self._starts[index]


def _mark_held_out(
    ratings: DataFrame, held_out: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for pairs in the materialized ``held_out`` table and null otherwise.

    Ratings are shuffled only if ``held_out`` is too large to broadcast.
    """
    n_bytes = held_out.selectExpr(
        f"nvl({id_bytes_sql('concat(user_id, item_id)')}, 0)"
    ).first()[0]
    held_out = held_out.selectExpr(*PAIR_KEYS, f"true AS {flag_column}")
    if can_broadcast(ratings.sparkSession, n_bytes):
        return ratings.join(broadcast(held_out), PAIR_KEYS, "left")
    return spread_by(ratings, ratings.count(), *PAIR_KEYS).join(
        held_out.hint("shuffle_hash"), PAIR_KEYS, "left"
    )


def _random_sort_key(seed: int) -> Column:
    return xxhash64(lit(seed), *PAIR_KEYS)


def _validate_n_folds(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError(f"a split needs at least two folds, not {n_folds}")
