"""Alternating least squares (ALS) kernels that operate on one block of users or items.

Tasks exchange three kinds of rows, each with its arrays serialized as bytes. A *layout* row holds a block's
ratings and a routing table of the blocks that need its vectors. A *message* row carries vectors to one block. A
*state* row holds solved vectors or, for an id split across blocks, partial moments that still need aggregating.
An id's vector is the concatenation of the factors and bias of each fitted model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.kernels.arrays import distinct, matrix, chunk_rows_by_length

_LAYOUT_DTYPES = {
    "codes": np.int64,
    "counts": np.int64,
    "is_split": np.bool_,
    "means": np.float64,
    "slots": np.int32,
    "ratings": np.float64,
    "route_blocks": np.int32,
    "route_codes": np.int64,
}
LAYOUT_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "arrays": pa.struct(dict.fromkeys(_LAYOUT_DTYPES, pa.binary())),
    }
)
MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "codes": pa.binary(), "vectors": pa.binary()}
)
STATE_SCHEMA = pa.schema(
    [
        *MESSAGE_SCHEMA,
        ("moments", pa.binary()),
        ("squared_error", pa.list_(pa.float64())),
        ("penalty", pa.list_(pa.float64())),
    ]
)

_BATCH_RATINGS = 4096


@dataclass(frozen=True)
class Objective:
    """One model's loss: per rating, the squared error plus ``penalty`` times both ids' squared parameter norms."""

    n_factors: int
    biased: bool
    penalty: float

    def minimise(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Solve the normal equations and return each id's factors and bias, with the total squared error and penalty.

        An id's moments are the sum, over its ratings, of the outer product of
        ``(partner's factors, 1, partner's bias, rating)`` with itself. Biased models use mean-centred ratings.
        """
        k = self.n_factors
        n_params = self.n_factors + self.biased
        counts = moments[:, k, k]
        gram = moments[:, :n_params, :n_params].copy()
        gram[:, range(n_params), range(n_params)] += self.penalty * counts[:, None]
        rhs = moments[:, :n_params, -1:] - moments[:, :n_params, -2:-1]
        vectors = np.zeros((len(moments), k + 1))
        vectors[:, :n_params] = np.linalg.solve(gram, rhs)[:, :, 0]

        solved_penalty = self.penalty * counts @ np.square(vectors).sum(axis=1)
        sq_sums = np.einsum("nii->i", moments)
        target_sq_sum = sq_sums[-1] + sq_sums[-2] - 2 * moments[:, -1, -2].sum()
        squared_error = (
            target_sq_sum - np.vdot(vectors[:, :n_params], rhs) - solved_penalty
        )
        return vectors, np.array(
            [
                squared_error,
                solved_penalty + self.penalty * (sq_sums[:k].sum() + sq_sums[-2]),
            ]
        )


def lay_out(rows: pa.Table) -> pa.Table:
    """Build a block's layout row: its ratings, with ids sorted by ascending rating count, and routes for the ids it owns.

    Rows with a null rating only supply a route for a split id.
    """
    route_keys = ["partner_block", "code"]
    routes = rows.select(route_keys).filter(
        pc.invert(rows["is_split"].fill_null(False))
    )
    routes = (
        routes.group_by(route_keys, use_threads=False)
        .aggregate([])
        .sort_by([(c, "ascending") for c in route_keys])
    )

    ratings = rows.drop_null()
    code, partner, is_split = (
        ratings[name].to_numpy() for name in ("code", "partner", "is_split")
    )
    codes, first_idx, inverse, counts = np.unique(
        code, return_index=True, return_inverse=True, return_counts=True
    )
    id_order = np.argsort(counts, kind="stable")
    rating_order = np.argsort(counts[inverse] * len(codes) + inverse)
    arrays = {
        "codes": codes[id_order],
        "counts": counts[id_order],
        "is_split": is_split[first_idx][id_order],
        "means": ratings["mean"].to_numpy()[first_idx][id_order],
        "slots": distinct(partner)[1][rating_order],
        "ratings": ratings["rating"].to_numpy()[rating_order],
        "route_blocks": routes["partner_block"].to_numpy(),
        "route_codes": routes["code"].to_numpy(),
    }
    row = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _LAYOUT_DTYPES.items()
    }
    return pa.Table.from_pylist(
        [{"block": rows["block"][0].as_py(), "arrays": row}], LAYOUT_SCHEMA
    )


@dataclass(frozen=True)
class AlsTasks:
    """Per-block tasks for fitting one or more ALS models to the same ratings."""

    objectives: tuple[Objective, ...]
    n_blocks: int
    dtype: str

    @property
    def width(self) -> int:
        """The length of an id's vector."""
        return sum(objective.n_factors + 1 for objective in self.objectives)

    def pack(self, rows: pa.Table) -> pa.Table:
        """Serialize a block's ``code, vector`` rows into a state row."""
        row = self._state_row(
            rows["block"][0].as_py(), rows["code"].to_numpy(), matrix(rows["vector"])
        )
        return pa.Table.from_pylist([row], STATE_SCHEMA)

    def unpack(self, states: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deserialize fully solved state rows (see :meth:`settle`) into ``code, vector`` rows."""
        for state in states:
            codes, vectors = self._vectors(state)
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * self.width
            values = vectors.astype(np.float64).ravel()
            yield pa.record_batch(
                [codes, pa.ListArray.from_arrays(offsets, values)], ["code", "vector"]
            )

    def solve(self, layout: pa.Table, messages: pa.Table) -> pa.Table:
        """Compute a block's state from its partners' vectors. Partial moments are keyed by the block that owns the id."""
        if not len(messages):
            return STATE_SCHEMA.empty_table()
        block = _unpack_layout(layout)
        vectors = np.zeros((len(block["codes"]), self.width))
        loss = np.zeros((len(self.objectives), 2))
        rows = []
        for batch, moments in self._moments(block, self._vectors(messages)[1]):
            codes = block["codes"][batch]
            is_split = block["is_split"][batch]
            for i in np.flatnonzero(is_split):
                packed = b"".join(
                    model_moments[i].tobytes() for model_moments in moments
                )
                rows.append(
                    {
                        "block": codes[i] % self.n_blocks,
                        "codes": codes[i].tobytes(),
                        "moments": packed,
                    }
                )
            unsplit = ~is_split if is_split.any() else slice(None)
            vectors[batch][unsplit], batch_loss = self._minimise(
                [model_moments[unsplit] for model_moments in moments]
            )
            loss += batch_loss
        unsplit = ~block["is_split"]
        rows.append(
            self._state_row(
                layout["block"][0].as_py(),
                block["codes"][unsplit],
                vectors[unsplit],
                loss,
            )
        )
        return pa.Table.from_pylist(rows, STATE_SCHEMA)

    def settle(self, state: pa.Table) -> pa.Table:
        """Aggregate the partial moments of the split ids that a block owns, and solve for their vectors."""
        partials = state.filter(state["moments"].is_valid())
        if not len(partials):
            return state
        codes, inverse = np.unique(
            _concat_buffers(partials["codes"], np.int64), return_inverse=True
        )
        dims = [objective.n_factors + 3 for objective in self.objectives]
        ends = np.cumsum(np.square(dims))
        totals = np.zeros((len(codes), ends[-1]))
        np.add.at(
            totals,
            inverse,
            _concat_buffers(partials["moments"], np.float64).reshape(len(partials), -1),
        )
        moments = [
            part.reshape(-1, dim, dim)
            for part, dim in zip(np.hsplit(totals, ends[:-1]), dims)
        ]
        solved = self._state_row(
            state["block"][0].as_py(), codes, *self._minimise(moments)
        )
        return pa.Table.from_pylist(
            [*state.filter(state["moments"].is_null()).to_pylist(), solved],
            STATE_SCHEMA,
        )

    def send(self, layout: pa.Table, state: pa.Table) -> pa.Table:
        """Build one message from this block's state for each block that holds a rating involving its ids."""
        if not len(layout):
            return MESSAGE_SCHEMA.empty_table()
        block = _unpack_layout(layout)
        codes, vectors = self._vectors(self.settle(state))
        route_codes = block["route_codes"]
        dest_blocks, starts = np.unique(block["route_blocks"], return_index=True)
        payloads = (
            _cut(rows, starts)
            for rows in (route_codes, vectors[np.searchsorted(codes, route_codes)])
        )
        return pa.table([dest_blocks, *payloads], schema=MESSAGE_SCHEMA)

    def _moments(
        self, block: dict, partner_vectors: np.ndarray
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield each model's moments per batch of ids. Rating lists are padded to equal length with a zero vector."""
        designs, column = [], 0
        for objective in self.objectives:
            k = objective.n_factors
            design = np.zeros((len(partner_vectors) + 1, k + 3), partner_vectors.dtype)
            design[:-1, :k] = partner_vectors[:, column : column + k]
            design[:-1, k] = 1
            design[:-1, k + 1] = partner_vectors[:, column + k]
            designs.append(design)
            column += k + 1

        counts = block["counts"]
        starts = np.cumsum(counts) - counts
        for batch in chunk_rows_by_length(counts, _BATCH_RATINGS):
            positions = np.arange(counts[batch][-1])
            is_valid = positions < counts[batch, None]
            rating_idx = np.where(is_valid, starts[batch, None] + positions, 0)
            partner_idx = np.where(
                is_valid, block["slots"][rating_idx], len(partner_vectors)
            ).astype(np.intp)
            ratings = block["ratings"][rating_idx]
            moments = []
            for objective, design in zip(self.objectives, designs):
                terms = design.take(partner_idx, axis=0).astype(np.float64, copy=False)
                terms[:, :, -1] = (
                    ratings - objective.biased * block["means"][batch, None]
                ) * is_valid
                moments.append(terms.transpose(0, 2, 1) @ terms)
            yield batch, moments

    def _minimise(self, moments: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        vectors, losses = zip(
            *(
                objective.minimise(model_moments)
                for objective, model_moments in zip(self.objectives, moments)
            )
        )
        return np.hstack(vectors), np.array(losses)

    def _vectors(
        self, rows: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = _concat_buffers(rows["codes"], np.int64)
        order = np.argsort(codes)
        return (
            codes[order],
            _concat_buffers(rows["vectors"], self.dtype).reshape(-1, self.width)[order],
        )

    def _state_row(
        self,
        block: int,
        codes: np.ndarray,
        vectors: np.ndarray,
        loss: np.ndarray | None = None,
    ) -> dict:
        row = {
            "block": block,
            "codes": codes.tobytes(),
            "vectors": vectors.astype(self.dtype).tobytes(),
        }
        return (
            row
            if loss is None
            else {
                **row,
                "squared_error": loss[:, 0].tolist(),
                "penalty": loss[:, 1].tolist(),
            }
        )


def _unpack_layout(layout: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(layout["arrays"][0][name].as_buffer(), dtype)
        for name, dtype in _LAYOUT_DTYPES.items()
    }


def _cut(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the rows at ``starts`` into a zero-copy binary array with one value per slice."""
    offsets = (np.append(starts, len(rows)) * rows[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(rows)]
    )


def _concat_buffers(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
