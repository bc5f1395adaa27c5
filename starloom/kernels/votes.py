"""Score one block of users with a model that stores each item's nearest neighbours.

A positive rating contributes a vote to every item that has the rated item as a neighbour. An item's score
is the similarity-weighted mean of the user's votes for it, rounded to whole stars.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from starloom.kernels.arrays import (
    CHUNK_CELLS,
    Scale,
    bounds,
    serialize_table,
    distinct,
    expanded,
    find,
    flatten_lists,
    group,
    places,
    concat_ranges,
    ranks,
    chunk_rows_by_cost,
)
from starloom.kernels.users import PREDICTIONS_SCHEMA, ItemsByUser, Users


@dataclass(frozen=True)
class _Ballots:
    """Inverted index from each source item to the candidates it votes for, numbered in tie-break order."""

    sources: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    candidates: np.ndarray
    sims: np.ndarray
    items: np.ndarray

    @staticmethod
    def read(links: pa.Table) -> "_Ballots":
        if "neighbours" in links.column_names:
            sources, source_of_link = distinct(flatten_lists(links["neighbours"]))
            target_items = tie_orders = np.repeat(
                links["item"].to_numpy(), np.diff(bounds(links["neighbours"]))
            )
        else:
            sources, source_of_row = distinct(links["neighbour"].to_numpy())
            source_of_link = np.repeat(source_of_row, np.diff(bounds(links["items"])))
            target_items = flatten_lists(links["items"])
            tie_orders = flatten_lists(links["tie_orders"])
        unique_tie_orders, candidates = distinct(tie_orders)
        items = np.empty(len(unique_tie_orders), np.int64)
        items[candidates] = target_items
        keys = source_of_link * len(items) + candidates
        order = np.argsort(keys)
        starts = np.searchsorted(keys[order], np.arange(len(sources) + 1) * len(items))
        return _Ballots(
            sources,
            starts,
            keys[order],
            candidates[order],
            flatten_lists(links["sims"])[order],
            items,
        )


@dataclass(frozen=True)
class _VoteTotals:
    """Vote sums per (user, candidate) pair, sorted by the composite key in ``keys``."""

    keys: np.ndarray
    owners: np.ndarray
    candidates: np.ndarray
    weighted: np.ndarray
    weights: np.ndarray
    n_used: np.ndarray


def make_block_scorer(scale: Scale, n: int):
    """Return a block scorer that predicts the requested pairs with a vote and recommends ``n`` items per user.

    Each row of ``links`` has a ``neighbour`` and the ``items`` it votes for, with ``sims`` and ``tie_orders``.
    If no recommendations are needed, a row may instead have an ``item`` with its ``neighbours`` and ``sims``.
    """

    def score_block(rows: pa.Table, links: pa.Table) -> pa.Table:
        if not len(rows) or not len(links):
            return PREDICTIONS_SCHEMA.empty_table()
        users = Users.read(rows)
        aggregator = _VoteAggregator(users, _Ballots.read(links), scale, n)
        chunks = (
            aggregator.answers(start, stop)
            for start, stop in chunk_rows_by_cost(
                aggregator.n_votes, users.rated.starts
            )
        )
        return users.answers(list(chain.from_iterable(chunks)))

    return score_block


def pack_block(rows: pa.Table) -> pa.Table:
    """Serialize the rows of a block into a single compressed value in the ``packed`` column."""
    return pa.table({"packed": [serialize_table(rows)]})


def make_packed_scorer(scale: Scale, n: int):
    """Like :func:`make_block_scorer`, but for packed ``users`` and ``links``. Also outputs each item's ``tie_order``."""
    score_block = make_block_scorer(scale, n)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(batch["users"], batch["links"]):
                rows, links = map(expanded, packed)
                predictions = score_block(rows, links)
                tie_orders = flatten_lists(links["tie_orders"])[
                    places(
                        predictions["item"].to_numpy(), flatten_lists(links["items"])
                    )
                ]
                yield from predictions.append_column(
                    "tie_order", pa.array(tie_orders, pa.int64())
                ).to_batches(CHUNK_CELLS)

    return score_batches


class _VoteAggregator:
    """Aggregates a block's votes, one chunk of users at a time.

    If an item is a neighbour of every other item, each of its raters would vote for the whole catalogue. However,
    candidates reached only through one source item all get the same score, so only the first ``n`` can be
    recommended. A candidate list longer than all of the user's other lists combined is therefore truncated, and its
    remaining votes are looked up only for candidates that are reached another way. This does not affect the results.
    """

    def __init__(self, users: Users, vote_index: _Ballots, scale: Scale, n: int):
        self.rated = users.rated
        self.asked = users.asked
        self.ballots = vote_index
        self.scale = scale
        self.n = n
        self.width = len(vote_index.items)
        self.seen_keys = np.where(self.rated.ratings != 0, self._keys(self.rated), -1)
        self.asked_keys = self._keys(self.asked)

        # Per rating: its source index and number of votes to count. Per user: the rating whose list was truncated.
        self.sources = np.where(
            self.rated.ratings > 0, places(self.rated.items, vote_index.sources), -1
        )
        lengths = np.where(
            self.sources >= 0, np.diff(vote_index.starts)[self.sources], 0
        )
        max_votes = (
            n
            + np.bincount(self.rated.owners, lengths + 1).astype(np.int64)[
                self.rated.owners
            ]
            - lengths
        )
        self.n_votes = np.minimum(lengths, max_votes)
        self.cut_rating = np.full(len(users.ids), -1)
        self.cut_rating[self.rated.owners[lengths > max_votes]] = np.flatnonzero(
            lengths > max_votes
        )

    def answers(self, start: int, stop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield prediction columns for a chunk of users: first the requested pairs, then the top-N lists."""
        requested_keys = self.asked_keys[self.asked.of(start, stop)]
        totals = self._count(start, stop, requested_keys[requested_keys >= 0])
        self._add_cut_votes(totals)
        has_vote = totals.n_used > 0
        stars = self.scale.whole_stars(
            totals.weighted / np.where(has_vote, totals.weights, 1)
        )

        def build_columns(
            indices: np.ndarray, rk: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            items = self.ballots.items[totals.candidates[indices]]
            return (
                totals.owners[indices],
                items,
                stars[indices],
                totals.n_used[indices],
                rk,
            )

        predicted = np.flatnonzero(has_vote & _isin_sorted(totals.keys, requested_keys))
        yield build_columns(predicted, np.zeros_like(predicted))
        if self.n:
            unseen = np.flatnonzero(
                has_vote
                & ~_isin_sorted(totals.keys, self.seen_keys[self.rated.of(start, stop)])
            )
            ordered = unseen[
                np.argsort(
                    totals.owners[unseen] * (self.scale.high + 1) - stars[unseen],
                    kind="stable",
                )
            ]
            rk = ranks(totals.owners[ordered])
            yield build_columns(ordered[rk <= self.n], rk[rk <= self.n])

    def _keys(self, entries: ItemsByUser) -> np.ndarray:
        candidates = places(entries.items, self.ballots.items)
        return np.where(candidates >= 0, entries.owners * self.width + candidates, -1)

    def _count(self, start: int, stop: int, extra_keys: np.ndarray) -> _VoteTotals:
        chunk = self.rated.of(start, stop)
        vote_indices = concat_ranges(
            self.ballots.starts[self.sources[chunk]], self.n_votes[chunk]
        )
        vote_users, ratings = (
            np.repeat(x[chunk], self.n_votes[chunk])
            for x in (self.rated.owners, self.rated.ratings)
        )
        all_keys = np.concatenate(
            [
                vote_users * self.width + self.ballots.candidates[vote_indices],
                extra_keys,
            ]
        )
        keys, group_ids = group(
            all_keys - start * self.width, (stop - start) * self.width
        )
        keys += start * self.width
        group_ids, sims = (
            group_ids[: len(vote_indices)],
            self.ballots.sims[vote_indices],
        )
        sums = (
            np.bincount(group_ids, terms, len(keys)).astype(float)
            for terms in (sims * ratings, sims, None)
        )
        user_indices = keys // self.width
        return _VoteTotals(keys, user_indices, keys - user_indices * self.width, *sums)

    def _add_cut_votes(self, totals: _VoteTotals) -> None:
        pairs = np.flatnonzero(self.cut_rating[totals.owners] >= 0)
        truncated = self.cut_rating[totals.owners[pairs]]
        vote_indices = find(
            self.sources[truncated] * self.width + totals.candidates[pairs],
            self.ballots.keys,
        )
        is_uncounted = (
            vote_indices
            >= self.ballots.starts[self.sources[truncated]] + self.n_votes[truncated]
        )
        pairs = pairs[is_uncounted]
        sims = self.ballots.sims[vote_indices[is_uncounted]]
        totals.weighted[pairs] += sims * self.rated.ratings[truncated[is_uncounted]]
        totals.weights[pairs] += sims
        totals.n_used[pairs] += 1


def _isin_sorted(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    # The extra last element absorbs the -1 index returned for missing keys.
    found = np.zeros(len(sorted_keys) + 1, bool)
    found[find(lookup_keys, sorted_keys)] = True
    return found[:-1]
