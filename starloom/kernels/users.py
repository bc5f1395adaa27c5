"""Input and output structures for scoring one block of users with a neighbourhood model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.kernels.arrays import bounds, flatten_lists, concat_ranges

# Rows with a rank ``rk`` above 0 belong to the user's top-N list; rows with 0 are predictions for requested pairs.
PREDICTIONS_SCHEMA = pa.schema(
    {
        "user_id": pa.string(),
        "item": pa.int64(),
        "score": pa.float64(),
        "n_used": pa.int32(),
        "rk": pa.int32(),
    }
)


@dataclass(frozen=True)
class ItemsByUser:
    """Items and optional ratings, sorted by user index. ``starts`` holds each user's start offset."""

    starts: np.ndarray
    owners: np.ndarray
    items: np.ndarray
    ratings: np.ndarray

    def of(self, start: int, stop: int) -> slice:
        """Return the slice of entries for the users in ``[start, stop)``."""
        return slice(self.starts[start], self.starts[stop])


@dataclass(frozen=True)
class Users:
    """A block of users with their ``rated`` items and the items to predict for them (``asked``)."""

    ids: pa.Array
    rated: ItemsByUser
    asked: ItemsByUser

    @staticmethod
    def read(rows: pa.Table) -> "Users":
        """Parse rows of ``user_id, items, ratings``, any number per user. Null ratings mark items to predict."""
        encoded = rows["user_id"].combine_chunks().dictionary_encode()
        user_indices = encoded.indices.to_numpy()
        has_ratings = rows["ratings"].is_valid().to_numpy()
        n_users = len(encoded.dictionary)
        rated, requested = (
            _group_by_user(rows.filter(mask), user_indices[mask], n_users)
            for mask in (has_ratings, ~has_ratings)
        )
        return Users(encoded.dictionary, rated, requested)

    def answers(self, chunks: list[tuple[np.ndarray, ...]]) -> pa.Table:
        """Concatenate chunks of prediction columns into the output table, mapping user indices back to ids."""
        if not chunks:
            return PREDICTIONS_SCHEMA.empty_table()
        user_indices, *values = map(np.concatenate, zip(*chunks))
        return pa.table(
            [self.ids.take(user_indices), *values], PREDICTIONS_SCHEMA.names
        ).cast(PREDICTIONS_SCHEMA)


def _group_by_user(
    rows: pa.Table, user_indices: np.ndarray, n_users: int
) -> ItemsByUser:
    offsets = bounds(rows["items"])
    order = np.argsort(user_indices, kind="stable")
    lengths = np.diff(offsets)[order]
    entry_indices = concat_ranges(offsets[order], lengths)
    entry_users = np.repeat(user_indices[order].astype(np.int64), lengths)
    ratings = flatten_lists(rows["ratings"])
    return ItemsByUser(
        np.searchsorted(entry_users, np.arange(n_users + 1)),
        entry_users,
        flatten_lists(rows["items"])[entry_indices],
        ratings[entry_indices] if len(ratings) else ratings,
    )
