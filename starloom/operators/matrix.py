"""Sparse rating matrix stored as packed rows, the training input for every model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from starloom.operators.blocks import task_capacity
from starloom.operators.cleaning import PAIR_KEYS, count_ratings, frequent_ids
from starloom.operators.relational import (
    IdSet,
    broadcast_if_small,
    id_bytes_sql,
    can_broadcast,
    lookup,
    with_row_index,
)
from starloom.session import small_input_splits
from starloom.sources.scratch import materialize, materialize_with_metrics

# SQL predicate: a packed row contains all of its user's ratings.
IS_COMPLETE_LIST = "size(items) = n_ratings"
# Per-row overhead of a broadcast table, excluding its values.
_BYTES_PER_CODE = 56


@dataclass(frozen=True)
class MatrixShape:
    """Matrix statistics used to choose block counts. ``n_products`` is the sum of squared per-user rating counts.

    ``n_item_bytes`` is the broadcast size of the item ids, if known.
    """

    n_users: int
    n_items: int
    n_ratings: int
    n_products: float
    mean_rating: float
    longest_user: int
    longest_item: int
    n_partial_lists: int
    n_item_bytes: int | None = None

    @property
    def most_links(self) -> float:
        """Upper bound on item-item links. Each needs a common rater, so in a large catalogue they scale with ratings."""
        return min(self.n_items**2, self.n_products)


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse rating matrix backed by two materialised tables.

    * ``items``: ``item_id``, ``n_ratings``, the ``norm`` of its ratings, and the integer code ``item``. Codes
      preserve id order but are not contiguous.
    * ``lists``: ``user_id``, the user's ``n_ratings``, and the parallel arrays ``items``, ``ratings`` and
      ``weights`` (ratings divided by their item's norm). Each user has one row, or several if the arrays would be
      too long.
    """

    items: DataFrame
    lists: DataFrame
    shape: MatrixShape

    @classmethod
    def build(cls, ratings: DataFrame, min_item: int = 1) -> "RatingMatrix":
        """Encode ratings deduplicated by user and item, keeping items with at least ``min_item`` ratings."""
        item_stats = ratings.groupBy("item_id").agg(
            expr("count(*) n_ratings"), expr("sqrt(sum(rating * rating)) norm")
        )
        sorted_items = item_stats.filter(f"n_ratings >= {min_item}").orderBy("item_id")
        items, item_metrics = materialize_with_metrics(
            sorted_items.selectExpr("*", "monotonically_increasing_id() AS item"),
            "items",
            n_items="count(*)",
            longest_item="max(n_ratings)",
            n_item_bytes=id_bytes_sql("item_id"),
        )
        return cls._packed(ratings, items, **item_metrics)

    def with_other_users(self, ratings: DataFrame) -> "RatingMatrix":
        """Build a matrix over the same items from other deduplicated ratings, dropping ratings of unknown items."""
        return self._packed(
            ratings,
            self.items,
            self.shape.n_items,
            self.shape.longest_item,
            self.shape.n_item_bytes,
        )

    @classmethod
    def _packed(
        cls,
        ratings: DataFrame,
        items: DataFrame,
        n_items: int,
        longest_item: int,
        n_item_bytes: int | None,
    ) -> "RatingMatrix":
        with small_input_splits(ratings.sparkSession):
            lists, metrics = materialize_with_metrics(
                _pack_user_ratings(
                    ratings, _broadcast_items_if_small(items, n_item_bytes), n_items
                ),
                "lists",
                n_users="bigint(round(sum(size(items) / n_ratings)))",
                n_ratings="sum(size(items))",
                n_products="sum(double(size(items)) * n_ratings)",
                mean_rating="sum(total) / sum(size(items))",
                longest_user="max(n_ratings)",
                n_partial_lists=f"count_if(NOT {IS_COMPLETE_LIST})",
            )
        shape = MatrixShape(
            n_items=n_items,
            longest_item=longest_item,
            n_item_bytes=n_item_bytes,
            **metrics,
        )
        return cls(items, lists.drop("total"), shape)

    def users(self) -> DataFrame:
        """Return ``user_id, n_ratings`` for each user."""
        users = self.lists.select("user_id", "n_ratings")
        return users.distinct() if self.shape.n_partial_lists else users

    def ids(self) -> DataFrame:
        """Return ``side, id, n_ratings`` for all users and items."""
        users = self.users().selectExpr("'user' AS side", "user_id AS id", "n_ratings")
        return users.union(self.items.selectExpr("'item'", "item_id", "n_ratings"))

    def ratings(self) -> DataFrame:
        """Return one ``user_id, item_id, rating`` row per rating."""
        return self.with_item_ids(entries(self.lists), "item").select(
            *PAIR_KEYS, "rating"
        )

    def unrated(self, pairs: DataFrame) -> DataFrame:
        """Return the rows whose ``user_id, item_id`` has no rating. Only the item arrays are joined, unexploded."""
        encoded_pairs = pairs.join(self._codes(), "item_id", "left")
        rated_items = self.lists.selectExpr("user_id AS rater", "items AS rated")
        is_rated = expr("user_id = rater AND array_contains(rated, item)")
        return encoded_pairs.join(rated_items, is_rated, "left_anti").select(
            pairs.columns
        )

    def of_other_users(self, df: DataFrame) -> DataFrame:
        """Return the rows with a known item and an unknown user, without a shuffle if the ids can be broadcast."""
        known_users = IdSet.of(self.users(), "user_id")
        unknown_user_rows = df.join(
            broadcast_if_small(known_users.ids, known_users.n_bytes),
            "user_id",
            "left_anti",
        )
        return unknown_user_rows.join(self._codes(), "item_id", "left_semi").select(
            df.columns
        )

    def appearance_order(self) -> DataFrame:
        """Return ``item, tie_order``, a tie-breaker that orders items by their smallest user id, then by item id."""
        first_raters = (
            entries(self.lists)
            .groupBy("item")
            .agg(expr("min(user_id) AS first_user_id"))
        )
        ordered = first_raters.orderBy("first_user_id", "item")
        return ordered.selectExpr("item", "monotonically_increasing_id() AS tie_order")

    def with_item_code(self, df: DataFrame) -> DataFrame:
        """Replace ``item_id`` with the code ``item``, dropping rows with unknown items."""
        return df.join(self._codes(), "item_id").drop("item_id")

    def with_item_ids(self, df: DataFrame, *code_cols: str) -> DataFrame:
        """Decode each named column of item codes into an added ``<name>_id`` column."""
        for code_col in code_cols:
            df = df.join(
                self._codes().selectExpr(
                    f"item AS {code_col}", f"item_id AS {code_col}_id"
                ),
                code_col,
            )
        return df

    def _codes(self) -> DataFrame:
        return _broadcast_items_if_small(
            self.items.select("item_id", "item"), self.shape.n_item_bytes
        )


@dataclass(frozen=True)
class CentredCells:
    """A mean-centred matrix in coordinate (COO) format: materialised ``rows`` of ``user, item`` codes and ``value``.

    Used by iterative methods that repeatedly join one side's values to the ratings and aggregate by the other side.
    """

    matrix: RatingMatrix
    users: DataFrame
    rows: DataFrame
    total_sq: float

    @classmethod
    def of(cls, matrix: RatingMatrix) -> "CentredCells":
        """Encode the users and materialise the cells. If all ratings are equal, ``total_sq`` is exactly 0."""
        users = materialize(
            matrix.users().selectExpr("*", "monotonically_increasing_id() AS user"),
            "users",
        )
        encoded_ratings = entries(matrix.lists).join(
            users.select("user_id", "user"), "user_id"
        )
        cells = encoded_ratings.select(
            "user", "item", (col("rating") - matrix.shape.mean_rating).alias("value")
        )
        total_sq_expr = "if(min(value) < max(value), sum(value * value), 0)"
        cells, metrics = materialize_with_metrics(
            cells, "cells", total_sq=total_sq_expr
        )
        return cls(matrix, users, cells, float(metrics["total_sq"]))

    def count(self, side: str) -> int:
        """Return the number of users or items."""
        return (
            self.matrix.shape.n_users if side == "user" else self.matrix.shape.n_items
        )

    def joined(self, side_values: DataFrame, side: str, width: int = 1) -> DataFrame:
        """Join the cells to ``width`` values per id of a side, broadcasting the values only if they fit in a task."""
        if can_broadcast(
            self.rows.sparkSession, self.count(side) * (_BYTES_PER_CODE + 8 * width)
        ):
            return self.rows.join(broadcast(side_values), side)
        return lookup(self.rows, side_values, side)

    def named(self, side_values: DataFrame, side: str) -> DataFrame:
        """Add ``side, id, n_ratings`` to rows keyed by user or item code."""
        ids = self.users if side == "user" else self.matrix.items
        return side_values.join(
            ids.selectExpr(side, f"'{side}' AS side", f"{side}_id AS id", "n_ratings"),
            side,
        )


def entries(lists: DataFrame) -> DataFrame:
    """Explode packed lists into ``user_id, n_ratings, item, rating`` rows."""
    return lists.selectExpr(
        "user_id", "n_ratings", "inline(arrays_zip(items, ratings)) AS (item, rating)"
    )


def build_id_vocabulary(ratings: DataFrame) -> DataFrame:
    """Return ``side, id, code``, indexing users and items from 0 by first appearance in the sorted ratings."""
    users = (
        ratings.select("user_id")
        .distinct()
        .selectExpr("'user' AS side", "user_id AS id", "user_id AS first")
    )
    items = (
        ratings.groupBy("item_id")
        .agg(F.min("user_id").alias("first"))
        .selectExpr("'item'", "item_id", "first")
    )
    return with_row_index(users.union(items), ["first", "id"], ["side"]).selectExpr(
        "side", "id", "position AS code"
    )


def _broadcast_items_if_small(items: DataFrame, n_bytes: int | None) -> DataFrame:
    """Broadcast the items if they fit in a task, since ratings, requests and list entries far outnumber them."""
    return items if n_bytes is None else broadcast_if_small(items, n_bytes)


def _pack_user_ratings(ratings: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    encoded = ratings.select(*PAIR_KEYS, "rating").join(
        items.drop("n_ratings"), "item_id"
    )
    max_length = max(1, task_capacity(ratings.sparkSession) // 64)
    group_keys = ["user_id"]
    n_ratings_expr = "bigint(size(entries))"
    if (
        n_items > max_length
        and not frequent_ids(ratings, "user_id", max_length + 1).isEmpty()
    ):
        encoded = lookup(
            encoded,
            count_ratings(encoded, "user_id").filter(f"n_ratings > {max_length}"),
            "user_id",
            "left",
        )
        group_keys += [
            "n_ratings",
            expr(f"pmod(hash(item), ceil(n_ratings / {max_length}))"),
        ]
        n_ratings_expr = f"coalesce(n_ratings, {n_ratings_expr})"
    packed = encoded.groupBy(group_keys).agg(
        expr(
            "collect_list(struct(item, rating, nvl(try_divide(rating, norm), 0) AS weight)) AS entries"
        ),
        expr("sum(rating) AS total"),
    )
    array_exprs = (
        f"entries.{field} AS {field}s" for field in ("item", "rating", "weight")
    )
    return packed.selectExpr(
        "user_id", f"{n_ratings_expr} AS n_ratings", *array_exprs, "total"
    )
