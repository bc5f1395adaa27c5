"""Stochastic gradient descent (SGD) on one cell of the rating matrix: a block of users by a block of items.

User vectors are laid out as ``[factors, bias, 1]`` and item vectors as ``[factors, 1, bias]``, so a single dot product
gives the model's full offset from the mean rating. A block's vectors have shape ``(n_ids, n_models, n_factors + 2)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.kernels.least_squares import Objective

SIDES = ("user", "item")
RATING_DTYPE = np.dtype([("user", "<i4"), ("item", "<i4"), ("rating", "<f8")])
CELL_SCHEMA = pa.schema(
    {"block": pa.int32(), "ratings": pa.binary(), "stratum": pa.int32()}
)
STATE_SCHEMA = pa.schema(
    {
        "side": pa.string(),
        "home": pa.int32(),
        "n_ids": pa.int64(),
        "vectors": pa.binary(),
    }
)
VECTORS_SCHEMA = pa.schema(
    {
        "side": pa.string(),
        "home": pa.int32(),
        "slot": pa.int32(),
        "vector": pa.list_(pa.float64()),
    }
)

INIT_STDDEV = 0.1


def pack_cell(rows: pa.Table) -> pa.Table:
    """Pack a cell's ``user, item, rating`` records into one row, sorted so the result is independent of input order."""
    rows = rows.sort_by([(side, "ascending") for side in SIDES])
    ratings = np.rec.fromarrays(
        [rows[name].to_numpy() for name in RATING_DTYPE.names], RATING_DTYPE
    )
    return pa.table(
        [rows["block"][:1], [ratings.tobytes()], rows["stratum"][:1]],
        schema=CELL_SCHEMA,
    )


def split_conflict_free_batches(
    users: np.ndarray, items: np.ndarray
) -> list[np.ndarray]:
    """Split a sequence of ratings into batches in which no user or item appears twice.

    Each rating goes into the earliest batch after all previous ratings with the same user or item. Applying the
    batches in order, each as one vectorized update, is therefore exactly equivalent to sequential SGD.
    """
    next_user_batch = [0] * (users.max() + 1)
    next_item_batch = [0] * (items.max() + 1)
    batch_ids = []
    for user, item in zip(users.tolist(), items.tolist()):
        batch_id = max(next_user_batch[user], next_item_batch[item])
        next_user_batch[user] = next_item_batch[item] = batch_id + 1
        batch_ids.append(batch_id)
    return np.split(np.argsort(batch_ids), np.cumsum(np.bincount(batch_ids))[:-1])


@dataclass(frozen=True)
class SgdTasks:
    """Task functions for fitting one or more models to the same ratings. All randomness derives from ``seed``."""

    objectives: tuple[Objective, ...]
    step: float
    mean_rating: float
    seed: int

    @property
    def n_factors(self) -> int:
        """The largest factor count of any model. Smaller models are zero-padded, and the padding stays zero."""
        return max(objective.n_factors for objective in self.objectives)

    def initial_vectors(self, side: str, block_id: int, n_ids: int) -> np.ndarray:
        """Initialize a block's vectors with normally distributed factors and zero biases."""
        rng = np.random.default_rng([self.seed, SIDES.index(side), block_id])
        vectors = np.zeros((n_ids, len(self.objectives), self.n_factors + 2))
        for model_index, objective in enumerate(self.objectives):
            vectors[:, model_index, : objective.n_factors] = rng.normal(
                0, INIT_STDDEV, (n_ids, objective.n_factors)
            )
        vectors[:, :, -1 - SIDES.index(side)] = 1
        return vectors

    def shuffled(self, n: int, epoch: int, *block_ids: int) -> np.ndarray:
        """Return a seeded permutation of an epoch's ``n`` strata, or of a cell's ``n`` ratings given ``block_ids``."""
        return np.random.default_rng(
            [self.seed, len(SIDES) + len(block_ids), epoch, *block_ids]
        ).permutation(n)

    def apply(self, epoch: int, cell: pa.Table, state: pa.Table) -> pa.Table:
        """Run one SGD step per rating in the cell and return the updated state of its user and item blocks."""
        if not len(cell):
            return state.select(STATE_SCHEMA.names).cast(STATE_SCHEMA)
        blocks = sorted(
            state.select(STATE_SCHEMA.names).to_pylist(),
            key=lambda block: SIDES.index(block["side"]),
        )
        ratings = np.frombuffer(cell["ratings"][0].as_buffer(), RATING_DTYPE)
        vectors = [self._vectors(block) for block in blocks]
        with np.errstate(over="ignore", invalid="ignore"):
            self._descend(
                *vectors,
                ratings[
                    self.shuffled(
                        len(ratings), epoch, *(block["home"] for block in blocks)
                    )
                ],
            )
        if not all(
            (np.abs(block_vectors) <= np.finfo(np.float32).max).all()
            for block_vectors in vectors
        ):
            raise FloatingPointError(
                f"the descent diverged; use a smaller step than {self.step}"
            )
        return pa.Table.from_pylist(
            [
                {**block, "vectors": block_vectors.tobytes()}
                for block, block_vectors in zip(blocks, vectors)
            ],
            STATE_SCHEMA,
        )

    def unpack(self, states: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode block states into one row per id, with the vectors of all models concatenated in ``vector``."""
        for block in (block for state in states for block in state.to_pylist()):
            vectors, slots = self._vectors(block), np.arange(
                block["n_ids"] + 1, dtype=np.int32
            )
            key_columns = [
                pa.repeat(block[name], len(vectors)) for name in ("side", "home")
            ]
            vector_column = pa.ListArray.from_arrays(
                slots * vectors[0].size, vectors.ravel()
            )
            yield pa.record_batch(
                [*key_columns, slots[:-1], vector_column], schema=VECTORS_SCHEMA
            )

    def _descend(
        self, user_vectors: np.ndarray, item_vectors: np.ndarray, ratings: np.ndarray
    ) -> None:
        is_biased = np.array([objective.biased for objective in self.objectives])
        reg_params = np.array([[objective.penalty] for objective in self.objectives])
        user_step_sizes, item_step_sizes = np.full(
            (2, *user_vectors.shape[1:]), self.step
        )
        user_step_sizes[:, -2] = item_step_sizes[:, -1] = self.step * is_biased
        user_step_sizes[:, -1] = item_step_sizes[:, -2] = 0
        targets = ratings["rating"][:, None] - self.mean_rating * is_biased
        user_indices, item_indices = (ratings[side].astype(np.intp) for side in SIDES)

        for batch in split_conflict_free_batches(user_indices, item_indices):
            user_slots = user_indices[batch]
            item_slots = item_indices[batch]
            user_factors = user_vectors.take(user_slots, axis=0)
            item_factors = item_vectors.take(item_slots, axis=0)
            errors = (targets[batch] - np.vecdot(user_factors, item_factors))[..., None]
            user_factors += user_step_sizes * (
                errors * item_factors - reg_params * user_factors
            )
            item_factors += item_step_sizes * (
                errors * user_factors - reg_params * item_factors
            )
            user_vectors[user_slots], item_vectors[item_slots] = (
                user_factors,
                item_factors,
            )

    def _vectors(self, block: dict) -> np.ndarray:
        if block["vectors"] is None:
            return self.initial_vectors(block["side"], block["home"], block["n_ids"])
        return (
            np.frombuffer(block["vectors"])
            .reshape(block["n_ids"], len(self.objectives), -1)
            .copy()
        )
