"""Dense vector kernels: centroid assignment, silhouette scores, cell probing and top-N search within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.kernels.arrays import (
    CHUNK_CELLS,
    top_n_per_row,
    bounds,
    serialize_table,
    expanded,
    flatten_lists,
    matrix,
    concat_ranges,
    ranks,
    rounded,
    find_run_starts,
    chunk_rows_by_length,
    chunk_rows,
)

MATCHES_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "query_id": pa.string(),
        "match_id": pa.string(),
        "score": pa.float64(),
        "rounded": pa.float64(),
        "rk": pa.int32(),
    }
)
PACKED_SCHEMA = pa.schema({"cluster": pa.int32(), "packed": pa.binary()})
# Inflates norm products by more than the rounding error of a dot product, so they remain upper bounds.
NORM_SAFETY_FACTOR = 1 + 1e-12
# Number of highest-norm members scored per requested match to set a query's initial threshold.
_HEAD_PER_MATCH = 12
# Number of lanes per requested match. A query's approximate scores are striped across lanes,
# and the lane maxima set its threshold.
_LANES_PER_MATCH = 24
# Number of queries per batch when searching the cells of a tile.
_QUERIES_PER_BATCH = 16_384


def find_nearest_centroid(centroids: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Return ``struct<cluster, sq_distance>`` for each vector's nearest centroid."""
    points = matrix(vectors)
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    nearest = np.concatenate(
        [
            (points[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in chunk_rows(len(points), len(centroids))
        ]
    )
    sq_distances = np.square(points - centroids[nearest]).sum(axis=1)
    return pa.StructArray.from_arrays(
        [nearest.astype(np.int32), sq_distances], ["cluster", "sq_distance"]
    )


@dataclass(frozen=True)
class ClusterSummary:
    """Cluster statistics, with one array row per non-empty cluster, sorted by label."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    outermost: np.ndarray

    def describe(self, vectors: pa.Array, labels: pa.Array) -> pa.Array:
        """Return ``struct<cluster, sq_distance, silhouette>`` for each member, with clusters renumbered consecutively.

        The mean squared distance to a cluster's members is the squared distance to their mean plus their
        variance, so no pairwise distances are needed.
        """
        points = matrix(vectors)
        cluster_idx = np.searchsorted(self.labels, labels.to_numpy())
        rows = np.arange(len(points))
        n_others = self.sizes[cluster_idx] - 1
        centroid_dists = np.stack(
            [np.square(points - mean).sum(axis=1) for mean in self.means], axis=1
        )
        mean_member_dists = centroid_dists + self.variances.sum(axis=1)
        intra_dists = (
            mean_member_dists[rows, cluster_idx]
            * self.sizes[cluster_idx]
            / np.maximum(n_others, 1)
        )
        mean_member_dists[rows, cluster_idx] = np.inf
        inter_dists = mean_member_dists.min(axis=1)
        max_dists = np.maximum(intra_dists, inter_dists)
        is_defined = (n_others > 0) & np.isfinite(inter_dists) & (max_dists > 0)
        silhouettes = np.divide(
            inter_dists - intra_dists,
            max_dists,
            out=np.zeros(len(points)),
            where=is_defined,
        )
        fields = [
            cluster_idx.astype(np.int32),
            centroid_dists[rows, cluster_idx],
            silhouettes,
        ]
        return pa.StructArray.from_arrays(
            fields, ["cluster", "sq_distance", "silhouette"]
        )

    def places(self, vectors: pa.Array, labels: pa.Array) -> pa.Array:
        """Return the 1-based rank of the given cluster in each query's probe order."""
        cluster_idx = np.searchsorted(self.labels, labels.to_numpy())
        probe_ranks = []
        for chunk, order in self._by_promise(matrix(vectors)):
            probe_ranks.append((order == cluster_idx[chunk, None]).argmax(axis=1) + 1)
        return pa.array(np.concatenate(probe_ranks), pa.int32())

    def most_promising(
        self, vectors: pa.Array, min_clusters: int, min_members: int
    ) -> pa.Array:
        """Return the clusters each query should probe: its top ``min_clusters``, extended to cover ``min_members``."""
        counts, labels = [[0]], []
        for _, order in self._by_promise(matrix(vectors)):
            members_before = self.sizes[order].cumsum(axis=1) - self.sizes[order]
            is_probed = (np.arange(len(self.labels)) < min_clusters) | (
                members_before < min_members
            )
            counts.append(is_probed.sum(axis=1))
            labels.append(self.labels[order[is_probed]])
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(labels).astype(np.int32)
        )

    def groups(self, n_groups: int) -> np.ndarray:
        """Assign labels to groups of similar size by recursively bisecting the clusters along their principal axis."""
        group_by_label = np.zeros(self.labels.max() + 1, int)

        def bisect(rows: np.ndarray, first_group: int, n: int) -> None:
            if n == 1 or len(rows) == 1:
                group_by_label[self.labels[rows]] = first_group
                return
            centred = self.means[rows] - self.means[rows].mean(axis=0)
            rows = rows[
                np.argsort(
                    centred @ np.linalg.svd(centred, full_matrices=False).Vh[0],
                    kind="stable",
                )
            ]
            cum_sizes = self.sizes[rows].cumsum()
            split_idx = (
                np.abs(cum_sizes[:-1] - cum_sizes[-1] * (n // 2) / n).argmin() + 1
            )
            bisect(rows[:split_idx], first_group, n // 2)
            bisect(rows[split_idx:], first_group + n // 2, n - n // 2)

        bisect(np.arange(len(self.labels)), 0, n_groups)
        return group_by_label

    def _by_promise(self, queries: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query chunk and its probe order, by descending mean member score plus one standard deviation."""
        for chunk in chunk_rows(len(queries), len(self.labels)):
            probe_scores = queries[chunk] @ self.means.T + np.sqrt(
                np.square(queries[chunk]) @ self.variances.T
            )
            yield chunk, np.argsort(-probe_scores, axis=1)


@dataclass(frozen=True)
class TopNRanking:
    """Keep the top ``n`` scores, clipped to ``limits`` if given and rounded to ``decimals``; break ties by id."""

    n: int
    decimals: int
    limits: tuple[float, float] | None = None

    def __post_init__(self):
        if self.n < 1:
            raise ValueError(f"a list needs at least one entry, not {self.n}")

    @property
    def slack(self) -> float:
        """The tie tolerance: scores that differ by this much cannot tie after rounding."""
        return 2 * 10.0**-self.decimals


def search_tile(ranking: TopNRanking):
    """Return a task that finds each query's top members in one tile, excluding those in its ``skip`` list."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return MATCHES_SCHEMA.empty_table()
        return SearchTile(ranking, queries, members).matches()

    return run


def pack_side(rows: pa.Table) -> pa.Table:
    """Serialize a block's queries or members, which must all share one ``cluster``, into a single ``packed`` value."""
    return pa.table(
        {
            "cluster": rows["cluster"][:1],
            "packed": [serialize_table(rows)] if len(rows) else [],
        },
        schema=PACKED_SCHEMA,
    )


def pack_with_skips(queries: pa.Table, excluded: pa.Table) -> pa.Table:
    """Apply :func:`pack_side` to queries after collecting excluded ``query_id, match_id`` rows into ``skip`` lists."""
    query_ids = queries["query_id"].combine_chunks()
    excluded = (
        excluded.append_column("owner", pc.index_in(excluded["query_id"], query_ids))
        .drop_null()
        .sort_by("owner")
    )
    offsets = np.searchsorted(
        excluded["owner"].to_numpy(), np.arange(len(query_ids) + 1)
    ).astype(np.int32)
    skip_lists = pa.ListArray.from_arrays(
        offsets, excluded["match_id"].combine_chunks()
    )
    return pack_side(
        queries.append_column(
            "skip", skip_lists.take(pc.index_in(query_ids, query_ids))
        )
    )


def make_packed_searcher(ranking: TopNRanking):
    """Return a task like :func:`search_tile` that reads rows of serialized ``queries`` and ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(batch["queries"], batch["members"]):
                yield from SearchTile(
                    ranking, *map(expanded, packed)
                ).matches().to_batches(CHUNK_CELLS)

    return run


class SearchTile:
    """Top-N inner product search over a tile of queries and members, with members sorted by descending norm.

    A score is bounded by the query's offset plus the product of the two norms. Once the highest-norm members or earlier
    tiles have set a threshold, each query only needs to scan the members to a certain depth. Those are screened in
    single precision with a bounded error. Only candidates that may reach the threshold are rescored in double precision
    and ranked.
    """

    def __init__(self, ranking: TopNRanking, queries: pa.Table, members: pa.Table):
        self.ranking, self.queries = ranking, queries
        members = members.sort_by("match_id")
        vectors = matrix(members["match_vector"])
        norms = np.linalg.norm(vectors, axis=1)
        self.id_order = np.argsort(-norms, kind="stable")
        self.ids, self.lengths = (
            members["match_id"].take(self.id_order),
            norms[self.id_order],
        )
        self.left = np.column_stack(
            [matrix(queries["vector"]), queries["offset"].to_numpy()]
        )
        self.right = np.vstack([vectors[self.id_order].T, np.ones(len(members))])
        self.skip_starts = bounds(queries["skip"])
        skipped = pc.index_in(pc.list_flatten(queries["skip"]), self.ids)
        self.skip_columns = skipped.fill_null(len(members)).to_numpy().astype(np.intp)
        self.bars, self.query_lengths = queries["bar"].to_numpy(), np.linalg.norm(
            self.left[:, :-1], axis=1
        )
        self.n_lanes = _LANES_PER_MATCH * ranking.n
        self.can_screen = np.isfinite(norms).all() and norms.any()

    def depths(self) -> np.ndarray:
        """Return each query's scan depth: the number of members that could beat or tie its n-th best score."""
        n, thresholds = self.ranking.n, self.bars.copy()
        head_size = _HEAD_PER_MATCH * n
        if head_size < len(self.ids):
            for chunk in chunk_rows(len(thresholds), head_size):
                scores = self._scores(np.arange(chunk.start, chunk.stop), head_size)
                thresholds[chunk] = np.maximum(
                    thresholds[chunk],
                    np.partition(scores, head_size - n)[:, head_size - n],
                )
        thresholds = self._lowest_tying(thresholds)
        safe_norms = self.query_lengths * NORM_SAFETY_FACTOR
        min_norms = np.divide(
            thresholds - self.left[:, -1],
            safe_norms,
            out=np.zeros(len(thresholds)),
            where=safe_norms > 0,
        )
        return np.searchsorted(-self.lengths, -min_norms, "right")

    def matches(self) -> pa.Table:
        """Return the top matches that reach each query's ``bar`` threshold, batching queries of similar depth."""
        depths, results = np.maximum(self.depths(), 1), []
        order = np.argsort(depths, kind="stable")
        for chunk in chunk_rows_by_length(
            depths[order], max(CHUNK_CELLS, 32 * len(self.ids))
        ):
            rows, depth = order[chunk], depths[order[chunk]].max()
            if self.can_screen and depth >= 2 * self.n_lanes:
                rows, *candidates = self._screened(rows, depth)
                results.append(self._best_of(*candidates))
            if len(rows):
                scores = self._scores(rows, depth)
                row_idx, columns = top_n_per_row(
                    scores, self.ranking.n, self.ranking.decimals, self.id_order
                )
                results.append((rows[row_idx], columns, scores[row_idx, columns] + 0.0))
        rows, columns, scores = map(np.concatenate, zip(*results))
        meets_threshold = scores >= self.bars[rows] - self.ranking.slack
        rows, columns, scores, match_ranks = (
            values[meets_threshold] for values in (rows, columns, scores, ranks(rows))
        )
        id_columns = [
            self.queries["cluster"].take(rows),
            self.queries["query_id"].take(rows),
            self.ids.take(columns),
        ]
        return pa.table(
            [*id_columns, scores, rounded(scores, self.ranking.decimals), match_ranks],
            schema=MATCHES_SCHEMA,
        )

    @cached_property
    def _rough_right(self) -> np.ndarray:
        """The member matrix in single precision, scaled to prevent overflow and padded to a multiple of ``n_lanes``."""
        scaled = (self.right[:-1] / self.lengths[0]).astype(np.float32)
        return np.pad(scaled, [(0, 0), (0, -len(self.ids) % self.n_lanes)])

    def _screened(
        self, rows: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows with too many near ties to screen, and the row and column indices of the others' candidates."""
        norms = self.query_lengths[rows, None]
        n_lanes = self.n_lanes
        unit_queries = (self.left[rows, :-1] / np.where(norms > 0, norms, 1)).astype(
            np.float32
        )
        approx_scores = unit_queries @ self._rough_right[:, : depth + -depth % n_lanes]
        approx_scores[:, depth:] = -np.inf
        approx_scores[self._skipped(rows, depth)] = -np.inf
        approx_scores = approx_scores.reshape(len(rows), -1, n_lanes)
        lane_maxima = approx_scores.max(axis=1)
        thresholds = self._rough_bars(
            rows, np.partition(lane_maxima, -self.ranking.n, axis=1)[:, -self.ranking.n]
        )
        is_candidate_lane = lane_maxima >= thresholds[:, None]
        needs_exact = np.isnan(thresholds) | (
            is_candidate_lane.sum(axis=1) > n_lanes // 4
        )
        row_idx, lanes = np.nonzero(is_candidate_lane & ~needs_exact[:, None])
        hits, lane_positions = np.nonzero(
            approx_scores[row_idx, :, lanes] >= thresholds[row_idx, None]
        )
        # Duplicate vectors can fill a few lanes entirely, so limit the total number of candidates too.
        needs_exact |= np.bincount(row_idx[hits], minlength=len(rows)) > n_lanes
        keep_mask = ~needs_exact[row_idx[hits]]
        return (
            rows[needs_exact],
            rows[row_idx[hits[keep_mask]]],
            (lane_positions * n_lanes + lanes[hits])[keep_mask],
        )

    def _rough_bars(self, rows: np.ndarray, nth_scores: np.ndarray) -> np.ndarray:
        """Return screening thresholds, given approximate scores that at least n members reach; NaN if undetermined."""
        scales = self.query_lengths[rows] * self.lengths[0]
        offsets = self.left[rows, -1]
        # For vectors of norm at most 1, the dot product error is below one rounding error per term, plus a few more.
        errors = scales * (len(self.right) + 4) * 2.0**-23 + np.abs(offsets) * 2.0**-50
        with np.errstate(divide="ignore", invalid="ignore"):
            lower_bounds = np.clip(
                nth_scores * scales + offsets - errors,
                *(self.ranking.limits or (-np.inf, np.inf)),
            )
            thresholds = (
                self._lowest_tying(np.maximum(lower_bounds, self.bars[rows]))
                - offsets
                - errors
            ) / scales
        return thresholds.clip(-2, 2).astype(np.float32)

    def _best_of(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.einsum("ij,ij->i", self.left[rows], self.right.T[columns]) + 0.0
        if self.ranking.limits:
            scores.clip(*self.ranking.limits, out=scores)
        order = np.lexsort(
            (self.id_order[columns], -rounded(scores, self.ranking.decimals), rows)
        )
        top_idx = order[ranks(rows[order]) <= self.ranking.n]
        return rows[top_idx], columns[top_idx], scores[top_idx]

    def _lowest_tying(self, thresholds: np.ndarray) -> np.ndarray:
        """Return the lowest unclipped scores that could still tie with the thresholds."""
        lowest = thresholds - self.ranking.slack
        return (
            np.where(lowest <= self.ranking.limits[0], -np.inf, lowest)
            if self.ranking.limits
            else lowest
        )

    def _scores(self, rows: np.ndarray, depth: int) -> np.ndarray:
        scores = self.left[rows] @ self.right[:, :depth]
        if self.ranking.limits:
            scores.clip(*self.ranking.limits, out=scores)
        scores[self._skipped(rows, depth)] = -np.inf
        return scores

    def _skipped(self, rows: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        n_skipped = self.skip_starts[rows + 1] - self.skip_starts[rows]
        columns = self.skip_columns[concat_ranges(self.skip_starts[rows], n_skipped)]
        return (
            np.repeat(np.arange(len(rows)), n_skipped)[columns < depth],
            columns[columns < depth],
        )


def search_cells(ranking: TopNRanking):
    """Return a task like :func:`search_tile` that only searches members whose ``cell`` is in the query's ``cells``."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return MATCHES_SCHEMA.empty_table()
        tile = CellTile(ranking, members)
        starts = range(0, len(queries), _QUERIES_PER_BATCH)
        return pa.concat_tables(
            tile.matches(queries.slice(start, _QUERIES_PER_BATCH)) for start in starts
        )

    return run


class CellTile:
    """The members of multiple cells, sorted by cell. Each query keeps a running top N across the cells it probes."""

    def __init__(self, ranking: TopNRanking, members: pa.Table):
        members = members.sort_by("match_id")
        self.ranking = ranking
        self.id_order = np.argsort(members["cell"].to_numpy(), kind="stable")
        members = members.take(self.id_order)
        self.ids = members["match_id"]
        self.cells = members["cell"].to_numpy()
        self.right = np.vstack(
            [matrix(members["match_vector"]).T, np.ones(len(members))]
        )

    def matches(self, queries: pa.Table) -> pa.Table:
        """Return each query's top members, with their cell in the ``cluster`` column."""
        n = min(self.ranking.n, len(self.cells))
        decimals = self.ranking.decimals
        top_scores = np.full((len(queries), n), -np.inf)
        top_members = np.zeros((len(queries), n), np.intp)
        for rows, columns, scores in self._scores(queries):
            has_candidates = (
                scores.max(axis=1) >= top_scores[rows, -1] - self.ranking.slack
            )
            rows = rows[has_candidates]
            scores = np.hstack([top_scores[rows], scores[has_candidates]])
            members = np.hstack([top_members[rows], np.tile(columns, (len(rows), 1))])
            thresholds = (
                np.partition(scores, -n, axis=1)[:, -n, None] - self.ranking.slack
            )
            row_idx, col_idx = np.nonzero(scores >= thresholds)
            scores = scores[row_idx, col_idx]
            members = members[row_idx, col_idx]
            top_idx = np.lexsort(
                (self.id_order[members], -rounded(scores, decimals), row_idx)
            )[ranks(row_idx) <= n]
            top_scores[rows], top_members[rows] = scores[top_idx].reshape(
                -1, n
            ), members[top_idx].reshape(-1, n)
        rows, positions = np.nonzero(top_scores > -np.inf)
        scores = top_scores[rows, positions] + 0.0
        members = top_members[rows, positions]
        id_columns = [
            self.cells[members],
            queries["query_id"].take(rows),
            self.ids.take(members),
        ]
        return pa.table(
            [*id_columns, scores, rounded(scores, decimals), positions + 1],
            schema=MATCHES_SCHEMA,
        )

    def _scores(
        self, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, member indices and their score matrix for each chunk of the queries probing a cell."""
        left = np.column_stack(
            [matrix(queries["vector"]), queries["offset"].to_numpy()]
        )
        skip_starts = bounds(queries["skip"])
        skip_columns = (
            pc.index_in(pc.list_flatten(queries["skip"]), self.ids)
            .to_numpy()
            .astype(np.intp)
        )
        probed_cells = flatten_lists(queries["cells"])
        order = np.argsort(probed_cells, kind="stable")
        query_rows = np.repeat(
            np.arange(len(queries)), np.diff(bounds(queries["cells"]))
        )[order]
        cell_starts = find_run_starts(probed_cells[order])
        for cell, cell_queries in zip(
            probed_cells[order[cell_starts]], np.split(query_rows, cell_starts[1:])
        ):
            start = np.searchsorted(self.cells, cell)
            stop = np.searchsorted(self.cells, cell, "right")
            if start == stop:
                continue
            for chunk in chunk_rows(len(cell_queries), stop - start):
                rows = cell_queries[chunk]
                scores = left[rows] @ self.right[:, start:stop]
                if self.ranking.limits:
                    scores.clip(*self.ranking.limits, out=scores)
                n_skipped = skip_starts[rows + 1] - skip_starts[rows]
                skipped = skip_columns[concat_ranges(skip_starts[rows], n_skipped)]
                in_cell = (start <= skipped) & (skipped < stop)
                scores[
                    np.repeat(np.arange(len(rows)), n_skipped)[in_cell],
                    skipped[in_cell] - start,
                ] = -np.inf
                yield rows, np.arange(start, stop), scores
