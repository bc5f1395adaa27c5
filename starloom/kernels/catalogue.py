"""Top-N retrieval that avoids scoring the full catalogue, based on block-max WAND (Ding and Suel 2011).

Items are scanned in blocks, in tie-break order, so a later item only enters a full top-N list if it scores above
the last entry. That entry's score is the user's threshold (``bar``). A block is only scored for users whose upper
bound for the block exceeds their threshold. For k-nearest-neighbour scoring, a :class:`QuantizedSimilarityFilter`
also prunes individual items within the block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.kernels.arrays import (
    CHUNK_CELLS,
    bounds,
    distinct,
    find,
    flatten_lists,
    group,
    places,
    concat_ranges,
    rounded,
    find_run_starts,
    chunk_rows_by_cost,
    chunk_rows_by_length,
    chunk_rows,
)
from starloom.kernels.rules import NearestRatedMean, BoundTerms, WeightedMean
from starloom.kernels.sieve import QuantizedSimilarityFilter
from starloom.kernels.users import PREDICTIONS_SCHEMA, Users

ROUTES_SCHEMA = pa.schema({"user_id": pa.string(), "parts": pa.list_(pa.int64())})
BLOCK_ITEMS = 64
# Quantized similarities take one byte each, so a chunk can hold this many times more cells.
_PRUNED_BLOCK_CHUNKS = 16


def make_tile_scorer(rule: WeightedMean, n: int, max_cells: int):
    """Return a task function that scores a tile's requested user-item pairs and finds each user's top ``n`` items."""

    def score_tile(rows: pa.Table, links: pa.Table) -> pa.Table:
        return (
            ScoringTile(rule, rows, links, n).answers(max_cells)
            if len(rows) and len(links)
            else PREDICTIONS_SCHEMA.empty_table()
        )

    return score_tile


def make_user_router(rule: WeightedMean):
    """Return a task function that routes each user to the catalogue partitions that could exceed their threshold.

    Each summary row holds the minimum (``low``) and maximum (``high``) similarity between a ``neighbour`` and the
    ``n_items`` items it is linked to in a partition (``part``). Each partition also has a row with a null neighbour,
    which holds its total item count.
    """

    def route_users(rows: pa.Table, summaries: pa.Table) -> pa.Table:
        if not len(rows) or not len(summaries):
            return ROUTES_SCHEMA.empty_table()
        users = Users.read(rows)
        user_indices, partitions = map(
            np.concatenate,
            zip(
                *_find_candidate_partitions(
                    rule, users, _get_score_thresholds(rows, users), summaries
                )
            ),
        )
        user_starts = find_run_starts(user_indices)
        routes = pa.ListArray.from_arrays(
            np.append(user_starts, len(partitions)).astype(np.int32), partitions
        )
        return pa.table(
            [users.ids.take(user_indices[user_starts]), routes], schema=ROUTES_SCHEMA
        )

    return route_users


def _find_candidate_partitions(
    rule: WeightedMean, users: Users, thresholds: np.ndarray, summaries: pa.Table
) -> Iterator[tuple]:
    """Yield parallel arrays of user indices and their candidate partitions, one chunk of users at a time."""
    partition_sizes = summaries.filter(summaries["neighbour"].is_null())
    neighbour_stats = summaries.drop_null().sort_by("neighbour")
    partitions = partition_sizes["part"].to_numpy()
    neighbours = neighbour_stats["neighbour"].to_numpy()
    partition_indices = places(neighbour_stats["part"].to_numpy(), partitions)
    has_unlinked_items = (
        neighbour_stats["n_items"].to_numpy()
        < partition_sizes["n_items"].to_numpy()[partition_indices]
    )
    min_sims = neighbour_stats["low"].to_numpy()
    max_sims = neighbour_stats["high"].to_numpy()
    min_sims = np.where(has_unlinked_items, np.minimum(min_sims, 0), min_sims)
    max_sims = np.where(has_unlinked_items, np.maximum(max_sims, 0), max_sims)

    rated, n_partitions = users.rated, len(partitions)
    starts = np.searchsorted(neighbours, rated.items)
    lengths = (np.searchsorted(neighbours, rated.items, "right") - starts) * rule.votes(
        rated.ratings
    )
    accepts_fallback = thresholds < rule.fallback_bar
    costs = (
        np.bincount(rated.owners, lengths, len(thresholds))
        + accepts_fallback * n_partitions
    )
    for start, stop in chunk_rows_by_cost(costs, np.arange(len(thresholds) + 1)):
        entries = rated.of(start, stop)
        matches = concat_ranges(starts[entries], lengths[entries])
        keys = (
            np.repeat(rated.owners[entries] - start, lengths[entries]) * n_partitions
            + partition_indices[matches]
        )
        fallback_keys = np.flatnonzero(accepts_fallback[start:stop])[
            :, None
        ] * n_partitions + np.arange(n_partitions)
        candidates, inverse = group(
            np.append(keys, fallback_keys), (stop - start) * n_partitions
        )
        terms = BoundTerms(
            inverse[: len(keys)],
            np.repeat(rated.ratings[entries], lengths[entries]),
            min_sims[matches],
            max_sims[matches],
        )
        candidates = candidates[
            rule.may_beat(thresholds[start + candidates // n_partitions], terms)
        ]
        yield start + candidates // n_partitions, partitions[candidates % n_partitions]


def _get_score_thresholds(rows: pa.Table, users: Users) -> np.ndarray:
    if "bar" not in rows.column_names:
        return np.full(len(users.ids), -np.inf)
    return rows["bar"].take(pc.index_in(users.ids, rows["user_id"])).to_numpy()


@dataclass(frozen=True)
class _SimilarityBlock:
    """Similarities between a block of items and their rated neighbours, along with those neighbours' ratings.

    Ratings are sorted by user index (``owners``), and ``columns`` maps each rating to its column in ``sims``.
    A trailing rating of 0, which maps to an all-zero column, is used for padding.
    """

    first: int
    sims: np.ndarray
    owners: np.ndarray
    columns: np.ndarray
    ratings: np.ndarray

    def n_ratings(self, users: np.ndarray) -> np.ndarray:
        """Count each user's ratings of items linked to this block."""
        return np.searchsorted(self.owners, users, "right") - np.searchsorted(
            self.owners, users
        )

    def padded(
        self, users: np.ndarray, n_cells: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of about ``n_cells`` cells as (indices into ``users``, padded columns, padded ratings)."""
        starts = np.searchsorted(self.owners, users)
        lengths = self.n_ratings(users)
        order = np.argsort(lengths, kind="stable")
        for chunk in chunk_rows_by_length(lengths[order], n_cells):
            batch = order[chunk]
            offsets = np.arange(lengths[batch[-1]])
            entries = np.where(
                offsets < lengths[batch, None], starts[batch, None] + offsets, -1
            )
            yield batch, self.columns[entries], self.ratings[entries]


class _UserItemMask:
    """A tile's user-item pairs, sorted by item index for lookup by block."""

    def __init__(
        self, user_indices: np.ndarray, items: np.ndarray, targets: np.ndarray
    ):
        target_indices = places(items, targets)
        order = np.argsort(target_indices)
        self.owners = user_indices[order]
        self.numbers = target_indices[order]

    def within(self, block: _SimilarityBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the user indices and block-relative item rows of the pairs that fall within the block."""
        block_slice = slice(
            *np.searchsorted(self.numbers, [block.first, block.first + len(block.sims)])
        )
        return self.owners[block_slice], self.numbers[block_slice] - block.first


class ScoringTile:
    """Scores one shard of users against one catalogue partition, whose items are indexed in tie-break order.

    ``rows`` is the input to :class:`Users`, plus each user's threshold (``bar``) if earlier partitions have set one.
    ``links`` holds the partition's packed similarity links, and one row with a ``tie_order`` for each of its items.
    """

    def __init__(self, rule: WeightedMean, rows: pa.Table, links: pa.Table, n: int):
        self.rule, self.users = rule, Users.read(rows)
        self.targets = (
            links.select(["item", "tie_order"])
            .drop_null()
            .sort_by("tie_order")["item"]
            .to_numpy()
        )
        rated = self.users.rated
        requested = self.users.asked
        is_seen = rule.is_seen(rated.ratings)
        contributes = rule.votes(rated.ratings)
        self.seen = _UserItemMask(
            rated.owners[is_seen], rated.items[is_seen], self.targets
        )
        self.asked = _UserItemMask(requested.owners, requested.items, self.targets)

        rated_items, sources = distinct(rated.items[contributes])
        order = np.argsort(rated.owners[contributes] * len(rated_items) + sources)
        self.owners = rated.owners[contributes][order]
        self.ratings = rated.ratings[contributes][order]
        self.sources = sources[order]
        self.by_source, self.n_raters = np.argsort(self.sources), np.bincount(
            self.sources
        )
        self.rater_starts = np.cumsum(self.n_raters) - self.n_raters

        target_indices = places(links["item"].to_numpy(), self.targets)
        links = links.take(np.argsort(target_indices))
        link_sources = places(flatten_lists(links["neighbour"]), rated_items)
        matched_links = np.flatnonzero(link_sources >= 0)
        self.link_targets = np.repeat(
            np.sort(target_indices), np.diff(bounds(links["neighbour"]))
        )[matched_links]
        self.link_sources = link_sources[matched_links]
        self.link_sims = flatten_lists(links["sim"])[matched_links]

        self.bars = np.where(
            np.diff(rated.starts) > 0, _get_score_thresholds(rows, self.users), np.inf
        )
        self.takes_any = np.arange(len(self.bars))
        self.best_scores = np.full((len(self.bars), min(n, len(self.targets))), -np.inf)
        self.best_targets = np.zeros(self.best_scores.shape, np.int32)
        self.n_blocks = self.n_visits = self.n_scored = 0

    def answers(self, max_cells: int) -> pa.Table:
        """Scan all blocks and return the predictions for the requested pairs and each user's top-N items.

        Updates the counters ``n_blocks``, ``n_visits`` (user-block pairs evaluated) and ``n_scored`` (user-item
        pairs scored in those evaluations).
        """
        predictions = []
        for block in self._blocks(max_cells):
            predictions += self._answer_pairs(block)
            if self.best_scores.size:
                self._visit(block, self._visitors(block))
            self.n_blocks += 1
        users, ranks = np.nonzero(self.best_scores > -np.inf)
        items = self.targets[self.best_targets[users, ranks]]
        scores = self.best_scores[users, ranks]
        return self.users.answers(
            [*predictions, (users, items, scores, np.zeros_like(users), ranks + 1)]
        )

    def _blocks(self, max_cells: int) -> Iterator[_SimilarityBlock]:
        """Yield blocks of ``BLOCK_ITEMS`` items, or fewer where the similarity matrix could exceed ``max_cells``."""
        link_starts = np.searchsorted(
            self.link_targets, np.arange(len(self.targets) + 1)
        )
        overflow_indices = np.flatnonzero(
            np.diff(link_starts // max(1, max_cells // BLOCK_ITEMS))
        )
        boundaries = np.unique(
            [
                *range(0, len(self.targets), BLOCK_ITEMS),
                *overflow_indices,
                *overflow_indices + 1,
                len(self.targets),
            ]
        )
        source_to_column = np.empty(len(self.n_raters), np.intp)
        for start, stop in zip(boundaries, boundaries[1:]):
            links = slice(link_starts[start], link_starts[stop])
            sources, columns = group(self.link_sources[links], len(source_to_column))
            sims = np.zeros((stop - start, len(sources) + 1))
            sims[self.link_targets[links] - start, columns] = self.link_sims[links]
            source_to_column[sources] = np.arange(len(sources))
            entries = np.sort(
                self.by_source[
                    concat_ranges(self.rater_starts[sources], self.n_raters[sources])
                ]
            )
            columns = np.append(source_to_column[self.sources[entries]], len(sources))
            yield _SimilarityBlock(
                start,
                sims,
                self.owners[entries],
                columns,
                np.append(self.ratings[entries], 0),
            )

    def _answer_pairs(
        self, block: _SimilarityBlock
    ) -> Iterator[tuple[np.ndarray, ...]]:
        user_indices, rows = self.asked.within(block)
        encoded_sims = self.rule.encode(block.sims).ravel()
        for batch, columns, ratings in block.padded(user_indices, CHUNK_CELLS):
            pair_sims = encoded_sims[rows[batch, None] * block.sims.shape[1] + columns]
            items = self.targets[block.first + rows[batch]]
            n_used = self.rule.n_used(pair_sims)
            yield user_indices[batch], items, self.rule.scores(
                pair_sims, ratings
            ), n_used, np.zeros_like(batch)

    def _visitors(self, block: _SimilarityBlock) -> np.ndarray:
        """Return the users whose threshold could be exceeded by an item in the block.

        Only considers users who have ratings linked to the block or whose threshold is below the fallback threshold.
        """
        self.takes_any = self.takes_any[
            self.bars[self.takes_any] < self.rule.fallback_bar
        ]
        users, inverse = group(np.append(block.owners, self.takes_any), len(self.bars))
        columns = block.columns[:-1]
        min_sims = block.sims.min(axis=0)
        max_sims = block.sims.max(axis=0)
        terms = BoundTerms(
            inverse[: len(columns)],
            block.ratings[:-1],
            min_sims[columns],
            max_sims[columns],
        )
        return users[self.rule.may_beat(self.bars[users], terms)]

    def _visit(self, block: _SimilarityBlock, users: np.ndarray) -> None:
        """Score the block for the given users, merge the results into their top-N lists and update their thresholds."""
        seen_users, rows = self.seen.within(block)
        seen_users = find(seen_users, users)
        is_seen = np.zeros((len(users), len(block.sims)), bool)
        is_seen[seen_users[seen_users >= 0], rows[seen_users >= 0]] = True
        max_neighbours = (
            self.rule.k if isinstance(self.rule, NearestRatedMean) else np.inf
        )
        exceeds_k = block.n_ratings(users) > max_neighbours
        scores = np.empty(is_seen.shape)
        scores[~exceeds_k] = self._all_scores(block, users[~exceeds_k])
        if exceeds_k.any():
            scores[exceeds_k] = self._sieved_scores(
                block, users[exceeds_k], is_seen[exceeds_k]
            )
        scores[is_seen] = -np.inf
        self.n_visits += len(users)

        above_threshold = (
            rounded(scores, self.rule.scale.decimals) > self.bars[users, None]
        )
        needs_update = above_threshold.any(axis=1)
        users = users[needs_update]
        scores = np.where(above_threshold[needs_update], scores[needs_update], -np.inf)
        target_indices = np.broadcast_to(
            block.first + np.arange(len(block.sims)), scores.shape
        )
        scores = np.hstack([self.best_scores[users], scores])
        target_indices = np.hstack([self.best_targets[users], target_indices])
        sort_keys = -rounded(scores, self.rule.scale.decimals)
        top_indices = (
            np.arange(len(users))[:, None],
            np.argsort(sort_keys, kind="stable")[:, : self.best_scores.shape[1]],
        )
        self.best_scores[users], self.best_targets[users] = (
            scores[top_indices],
            target_indices[top_indices],
        )
        self.bars[users] = np.maximum(self.bars[users], -sort_keys[top_indices][:, -1])

    def _all_scores(self, block: _SimilarityBlock, users: np.ndarray) -> np.ndarray:
        encoded_sims = self.rule.encode(block.sims).T.copy()
        scores = np.empty((len(users), len(block.sims)))
        for batch, columns, ratings in block.padded(
            users, CHUNK_CELLS // len(block.sims)
        ):
            scores[batch] = self.rule.scores(
                encoded_sims.take(columns, axis=0).swapaxes(1, 2), ratings[:, None]
            )
        self.n_scored += scores.size
        return scores

    def _sieved_scores(
        self, block: _SimilarityBlock, users: np.ndarray, is_seen: np.ndarray
    ) -> np.ndarray:
        """Score the block with pruning: items that cannot exceed the threshold or reach the top N get -inf."""
        sim_filter = QuantizedSimilarityFilter(self.rule, block.sims)
        encoded_sims = self.rule.encode(block.sims).ravel()
        scores = np.full(is_seen.shape, -np.inf)
        n = self.best_scores.shape[1]
        for batch, columns, ratings in block.padded(
            users, _PRUNED_BLOCK_CHUNKS * CHUNK_CELLS // len(block.sims)
        ):
            lower_bounds, upper_bounds = sim_filter.intervals(columns, ratings)
            lower_bounds[is_seen[batch]] = upper_bounds[is_seen[batch]] = -np.inf
            nth_lower_bound = np.partition(
                np.hstack([self.best_scores[users[batch]], lower_bounds]), -n
            )[:, -n, None]
            upper_bounds, nth_lower_bound = (
                rounded(bound, self.rule.scale.decimals)
                for bound in (upper_bounds, nth_lower_bound)
            )
            candidate_users, rows = np.nonzero(
                (upper_bounds > self.bars[users[batch], None])
                & (upper_bounds >= nth_lower_bound)
            )
            for chunk in chunk_rows(len(candidate_users), columns.shape[1]):
                chunk_users = candidate_users[chunk]
                items = rows[chunk]
                pair_sims = encoded_sims.take(
                    items[:, None] * block.sims.shape[1] + columns[chunk_users]
                )
                scores[batch[chunk_users], items] = self.rule.scores(
                    pair_sims, ratings[chunk_users]
                )
            self.n_scored += len(candidate_users)
        return scores
