"""Compute one block of the sparse item-item matrix product, a chunk of items at a time (Gustavson 1978)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.kernels.arrays import (
    top_n_per_group,
    bounds,
    serialize_table,
    distinct,
    expanded,
    flatten_lists,
    group,
    concat_ranges,
    rounded,
    find_run_starts,
    chunk_rows_by_cost,
)


@dataclass(frozen=True)
class SimilarityMeasure:
    """The cosine similarity variant and the pair filters. By default, all pairs that share a user are kept."""

    decimals: int
    over_common_raters: bool = False
    min_sim: float = -np.inf
    without_zeros: bool = False
    later_items_only: bool = False
    largest: int | None = None

    def columns(self, finished: bool) -> list[str]:
        """Return the value columns emitted for each pair: final values if ``finished``, otherwise partial sums."""
        if finished:
            return ["sim", "n_common"] if self.over_common_raters else ["sim"]
        return (
            ["dot", "n_common", "own_squares", "other_squares"]
            if self.over_common_raters
            else ["dot"]
        )

    def terms(
        self, item_weights: np.ndarray, neighbour_weights: np.ndarray
    ) -> list[np.ndarray | None]:
        """Return each common user's contribution to each sum; ``None`` means count the users."""
        return (
            [
                item_weights * neighbour_weights,
                None,
                item_weights * item_weights,
                neighbour_weights * neighbour_weights,
            ]
            if self.over_common_raters
            else [item_weights * neighbour_weights]
        )

    def finish(
        self,
        items: np.ndarray,
        neighbours: np.ndarray,
        dots: np.ndarray,
        *sums: np.ndarray,
    ) -> list:
        """Compute similarities from fully aggregated sums, sorted by item and neighbour, and filter the pairs."""
        cosines, extra_columns = dots, []
        if self.over_common_raters:
            n_common, own_squares, other_squares = sums
            scale = np.sqrt(own_squares * other_squares)
            cosines, extra_columns = np.divide(
                dots, scale, out=np.zeros(len(scale)), where=scale > 0
            ), [n_common]
            cosines[neighbours == items] = 1
        sims = rounded(cosines, self.decimals)
        selected = sims >= self.min_sim
        if self.without_zeros:
            selected &= sims != 0
        if self.later_items_only:
            selected &= neighbours > items
        if self.largest:
            selected = top_n_per_group(
                items,
                np.where(selected & (neighbours != items), sims, -np.inf),
                self.largest,
            )
        return [
            column[selected] for column in (items, neighbours, sims, *extra_columns)
        ]


def make_block_multiplier(measure: SimilarityMeasure, n_blocks: int, finished: bool):
    """Return a task that computes one block of the product.

    Each input row holds one user's ``items`` and ``weights``. The task multiplies them by that user's
    ``own_items`` and ``own_weights`` if present, and otherwise by the listed items that belong to the block.
    If ``is_wish`` is present, flagged rows add nothing to the sums and restrict the output to the pairs they generate.
    Each output row holds an ``item``, an array of its neighbours, and a parallel array for each value column.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users = pa.Table.from_batches(batches)
        user_lists = _UserItemLists(
            *distinct(flatten_lists(users["items"])),
            flatten_lists(users["weights"]),
            bounds(users["items"]),
        )
        yield from _build_link_batches(
            _select_block_entries(users, n_blocks), user_lists, measure, finished
        )

    return run


def make_partition_packer(layouts: Sequence[str]):
    """Return a task that packs a partition into one row of compressed arrays.

    The input has ``user_id, item, weight`` and optionally ``is_wish``. The output has one column for each of the
    ``layouts``, ``by_item`` or ``by_user``, which set the sort order of the entries.
    """

    def run(entries: pa.Table) -> pa.Table:
        users = entries["user_id"].combine_chunks().dictionary_encode()
        items, item_idx = distinct(entries["item"].to_numpy())
        weights, weight_idx = distinct(entries["weight"].to_numpy())
        user_idx = users.indices.to_numpy()

        def serialize(major_idx: np.ndarray, minor_idx: np.ndarray) -> bytes:
            order = np.argsort(major_idx, kind="stable")
            arrays = {
                "users": users.dictionary,
                "items": items,
                "weights": weights,
                "counts": np.bincount(major_idx),
            }
            arrays |= {
                "partners": minor_idx[order].astype(np.int32),
                "levels": weight_idx[order].astype(np.int32),
            }
            if "is_wish" in entries.column_names:
                arrays["is_wish"] = entries["is_wish"].to_numpy()[order]
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            return serialize_table(pa.table(row))

        indices_by_layout = {
            "by_item": (item_idx, user_idx),
            "by_user": (user_idx, item_idx),
        }
        return pa.table(
            {layout: [serialize(*indices_by_layout[layout])] for layout in layouts}
        )

    return run


def make_partition_multiplier(measure: SimilarityMeasure):
    """Return a task that multiplies packed ``by_item`` and ``by_user`` partitions; output as in :func:`make_block_multiplier`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["by_item"], batch["by_user"]):
                yield from _build_link_batches(
                    *_join_on_user(expanded(left), expanded(right)),
                    measure,
                    finished=True,
                )

    return run


@dataclass(frozen=True)
class _UserItemLists:
    """Per-user item lists in CSR format. ``starts`` holds the offsets, and ``columns`` indexes into ``catalogue``."""

    catalogue: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class _ItemEntries:
    """The entries assigned to a task, sorted by item. ``raters`` holds the index of each entry's user list."""

    raters: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    wishes: np.ndarray | None


def _join_on_user(
    left: pa.Table, right: pa.Table
) -> tuple[_ItemEntries, _UserItemLists]:
    """Return the entries of ``left`` whose users also appear in ``right``, and the user lists of ``right``."""
    right_user_idx = pc.index_in(
        pc.list_flatten(left["users"]), pc.list_flatten(right["users"])
    )
    raters = right_user_idx.fill_null(-1).to_numpy()[flatten_lists(left["partners"])]
    matched = np.flatnonzero(raters >= 0)
    items = np.repeat(flatten_lists(left["items"]), flatten_lists(left["counts"]))
    weights = flatten_lists(left["weights"])
    is_request = (
        flatten_lists(left["is_wish"])[matched]
        if "is_wish" in left.column_names
        else None
    )
    offsets = np.concatenate([[0], np.cumsum(flatten_lists(right["counts"]))])
    return (
        _ItemEntries(
            raters[matched],
            items[matched],
            weights[flatten_lists(left["levels"])[matched]],
            is_request,
        ),
        _UserItemLists(
            flatten_lists(right["items"]),
            flatten_lists(right["partners"]),
            flatten_lists(right["weights"])[flatten_lists(right["levels"])],
            offsets,
        ),
    )


def _select_block_entries(users: pa.Table, n_blocks: int) -> _ItemEntries:
    prefix = "own_" if "own_items" in users.column_names else ""
    items = flatten_lists(users[f"{prefix}items"])
    weights = flatten_lists(users[f"{prefix}weights"])
    rows = np.repeat(np.arange(len(users)), np.diff(bounds(users[f"{prefix}items"])))
    selected = (
        np.arange(len(items))
        if prefix
        else np.flatnonzero(items % n_blocks == users["block"][0].as_py())
    )
    selected = selected[np.argsort(items[selected])]
    is_request = (
        users["is_wish"].to_numpy()[rows[selected]]
        if "is_wish" in users.column_names
        else None
    )
    return _ItemEntries(rows[selected], items[selected], weights[selected], is_request)


def _build_link_batches(
    entries: _ItemEntries,
    user_lists: _UserItemLists,
    measure: SimilarityMeasure,
    finished: bool,
) -> Iterator[pa.RecordBatch]:
    names = ["item", "neighbour", *measure.columns(finished)]
    for pairs in _compute_pair_sums(entries, user_lists, measure):
        items, *columns = measure.finish(*pairs) if finished else pairs
        starts = find_run_starts(items)
        offsets = np.append(starts, len(items)).astype(np.int32)
        if len(items):
            yield pa.record_batch(
                [
                    items[starts],
                    *(pa.ListArray.from_arrays(offsets, c) for c in columns),
                ],
                names,
            )


def _compute_pair_sums(
    entries: _ItemEntries, user_lists: _UserItemLists, measure: SimilarityMeasure
) -> Iterator[list[np.ndarray]]:
    """Yield the item, neighbour and sum columns for each chunk of items."""
    (items, item_idx), catalogue = distinct(entries.items), user_lists.catalogue
    starts = user_lists.starts[entries.raters]
    lengths = np.diff(user_lists.starts)[entries.raters]
    width = len(catalogue)

    item_starts = np.append(find_run_starts(item_idx), len(item_idx))
    for first, stop in chunk_rows_by_cost(lengths, item_starts):
        chunk = slice(item_starts[first], item_starts[stop])
        list_idx = concat_ranges(starts[chunk], lengths[chunk])
        keys = (
            np.repeat((item_idx[chunk] - first) * width, lengths[chunk])
            + user_lists.columns[list_idx]
        )
        item_weights = np.repeat(entries.weights[chunk], lengths[chunk])
        if entries.wishes is not None:
            is_request = np.repeat(entries.wishes[chunk], lengths[chunk])
            keep_mask = ~is_request & pc.is_in(
                keys, pa.array(keys[is_request])
            ).to_numpy(zero_copy_only=False)
            keys = keys[keep_mask]
            item_weights = item_weights[keep_mask]
            list_idx = list_idx[keep_mask]
        pair_keys, pair_idx = group(keys, (stop - first) * width)
        terms = measure.terms(item_weights, user_lists.weights[list_idx])
        rows = pair_keys // width
        yield [
            items[first + rows],
            catalogue[pair_keys - rows * width],
            *(np.bincount(pair_idx, term) for term in terms),
        ]
