"""Tests for full-catalogue top-N search: pruning is lossless and skips more work as the catalogue grows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starloom.kernels import catalogue
from starloom.kernels.arrays import Scale, rounded
from starloom.kernels.rules import (
    NearestRatedMean,
    BoundTerms,
    WeightedMean,
    RoundedWeightedMean,
)
from starloom.kernels.sieve import QuantizedSimilarityFilter
from starloom.models.neighbours import AllItems, CommonRaterItems
from starloom.operators import similarity
from starloom.operators.blocks import CAPACITY_SETTING
from starloom.operators.catalogue_scoring import WaveSearch
from starloom.operators.matrix import RatingMatrix
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    track_instances,
    edge_case_ratings,
    settings,
)

STAR_SCALE = Scale(1, 5, 9)
SCORING_RULES = {
    "raw": WeightedMean(Scale(-np.inf, np.inf, 9)),
    "whole": RoundedWeightedMean(STAR_SCALE),
    "nearest": NearestRatedMean(STAR_SCALE, 3, 3.7),
}


def random_sims(
    rng: np.random.Generator, rule_name: str, shape: tuple[int, int]
) -> np.ndarray:
    """Generate similarities with ties and varying density. Only the "whole" rule may get negative values."""
    values = [
        0.1,
        0.25,
        0.5,
        1.0,
        *([-0.25] if rule_name == "whole" and rng.random() < 0.5 else []),
    ]
    return rng.choice(values, shape) * (
        rng.random(shape) < rng.choice([0.05, 0.4, 1.0], shape[1])
    )


def make_tile(
    rule: WeightedMean, ratings: list[dict[int, float]], sims: np.ndarray, n: int
) -> catalogue.ScoringTile:
    rows = [
        {"user_id": str(u), "items": list(history), "ratings": list(history.values())}
        for u, history in enumerate(ratings)
    ]
    items = np.arange(len(sims))
    neighbours = [np.flatnonzero(row) for row in sims]
    links = {
        "item": items,
        "tie_order": items,
        "neighbour": neighbours,
        "sim": [row[row != 0] for row in sims],
    }
    return catalogue.ScoringTile(rule, pa.Table.from_pylist(rows), pa.table(links), n)


def reference_score(
    rule_name: str, history: dict[int, float], sims: np.ndarray
) -> float:
    terms = [
        (sims[item], rating) for item, rating in sorted(history.items()) if sims[item]
    ]
    terms = (
        sorted(terms, key=lambda term: -term[0])[:3]
        if rule_name == "nearest"
        else [t for t in terms if t[1] > 0]
    )
    total_weight = round(sum(sim for sim, _ in terms), 10)
    mean = (
        sum(sim * rating for sim, rating in terms) / total_weight
        if total_weight
        else None
    )
    if rule_name == "whole":
        return float(brute_force.stars(mean)) if mean and round(mean, 9) else 0.0
    if rule_name == "nearest":
        return float(min(5, max(1, 3.7 if mean is None else mean)))
    return -np.inf if mean is None else float(mean)


@pytest.mark.parametrize("name", SCORING_RULES)
def test_tile_top_n_matches_exhaustive_scoring(name, monkeypatch):
    monkeypatch.setattr(catalogue, "BLOCK_ITEMS", 4)
    rng = np.random.default_rng(1)
    for capacity in (8, 100, 10**6) * 5:
        sims, n = random_sims(rng, name, (40, 40)), int(rng.choice([1, 3, 50]))
        rated_items = (
            rng.choice(40, rng.integers(1, 9), replace=False).tolist()
            for _ in range(30)
        )
        ratings = [
            {item: float(rng.choice([-1, 0, 1, 2.5, 4, 5, 5, 10])) for item in items}
            for items in rated_items
        ]
        expected = []
        for user, history in enumerate(ratings):
            unseen = (
                item
                for item in range(40)
                if item not in history or (name == "whole" and not history[item])
            )
            scored = [
                (-round(reference_score(name, history, sims[item]), 9), item)
                for item in unseen
            ]
            top_n = [entry for entry in sorted(scored)[:n] if entry[0] < np.inf]
            expected += [
                (str(user), item, -neg_score, 0, rank)
                for rank, (neg_score, item) in enumerate(top_n, start=1)
            ]
        assert_same_rows(
            make_tile(SCORING_RULES[name], ratings, sims, n)
            .answers(capacity)
            .to_pylist(),
            expected,
        )


@pytest.mark.parametrize("name", SCORING_RULES)
def test_block_pruning_is_effective_and_lossless(name):
    rng = np.random.default_rng(2)
    rule = SCORING_RULES[name]
    n_pruned = 0
    for _ in range(1500):
        ratings = rng.choice([0.5, 1.0, 2.0, 4.0, 5.0], rng.integers(1, 6))
        sims = random_sims(rng, name, (3, len(ratings)))
        max_score = rounded(
            rule.scores(rule.encode(sims)[:, None].copy(), ratings[None]), 9
        ).max()
        threshold = rng.choice([-np.inf, 1.0, 2.0, 3.0, 4.0, max_score])
        terms = BoundTerms(
            np.zeros(len(ratings), int), ratings, sims.min(axis=0), sims.max(axis=0)
        )
        (is_candidate,) = rule.may_beat(np.array([threshold]), terms)
        assert is_candidate or max_score <= threshold
        n_pruned += not is_candidate and ratings.max() > threshold
    assert n_pruned > 50


@pytest.mark.parametrize(
    "values",
    [[1, 2, 3, 4, 5], [5], [-1, 0, 0.5, 13 / 3, 10], [4, 5, 1e12], [-1e290, 3, 1e290]],
    ids=str,
)
@pytest.mark.parametrize("k, n_columns", [(1, 9), (3, 40), (20, 700), (300, 700)])
def test_quantized_filter_bounds_contain_exact_scores(k, n_columns, values):
    rng = np.random.default_rng(4)
    rule = NearestRatedMean(STAR_SCALE, k, 3.7)
    for jitter in (0, 0.05, 1):
        sims = random_sims(rng, "nearest", (30, n_columns + 1))
        sims = np.round(sims * (1 - jitter * rng.random(sims.shape)), 10)
        sims[0], sims[:, -1] = 0, 0
        columns = np.sort(
            [
                rng.choice(n_columns, n_columns * 2 // 3, replace=False)
                for _ in range(20)
            ]
        )
        is_rated = np.arange(columns.shape[1]) < rng.integers(
            1, columns.shape[1] + 1, (20, 1)
        )
        columns, ratings = (
            np.where(is_rated, columns, n_columns),
            rng.choice(values, columns.shape) * 1.0 * is_rated,
        )
        lower_bounds, upper_bounds = QuantizedSimilarityFilter(rule, sims).intervals(
            columns, ratings
        )
        scores = rule.scores(
            rule.encode(sims).T[columns].swapaxes(1, 2), ratings[:, None]
        )
        assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()


def test_scored_fraction_decreases_as_dense_catalogue_grows_and_results_stay_exact():
    rule = NearestRatedMean(STAR_SCALE, 20, 4.2)

    def measure_scored_fraction(n_items: int) -> float:
        rng = np.random.default_rng(5)
        sims = np.round(np.minimum(1, rng.uniform(0.85, 1.02, (n_items, n_items))), 10)
        rated_items = (
            np.sort(rng.choice(n_items, 70, replace=False)).tolist() for _ in range(40)
        )
        ratings = [
            {item: float(rng.choice([1, 3, 4, 5, 5])) for item in items}
            for items in rated_items
        ]
        expected = []
        for user, history in enumerate(ratings):
            nearest = np.argsort(-sims[:, list(history)], kind="stable")[:, :20]
            weights = np.take_along_axis(sims[:, list(history)], nearest, axis=1)
            scores = np.average(np.array(list(history.values()))[nearest], 1, weights)
            scores[list(history)] = -np.inf
            top_n = np.argsort(-scores.round(9), kind="stable")[:10].tolist()
            expected += [
                (str(user), item, float(scores[item]), 0, rank)
                for rank, item in enumerate(top_n, start=1)
            ]
        tile = make_tile(rule, ratings, sims, 10)
        assert_same_rows(tile.answers(10**7).to_pylist(), expected)
        return tile.n_scored / (len(ratings) * n_items)

    small = measure_scored_fraction(256)
    large = measure_scored_fraction(2048)
    assert large < small / 3 and large < 0.08, (small, large)


def ratings_with_hot_item(n_items: int) -> list[tuple[str, str, float]]:
    """Generate ratings for `n_items` users, each rating three random items and one shared hot item."""
    rng = np.random.default_rng(n_items)
    return [
        (f"u{user}", item, float(rng.choice([3, 4, 5, 5])))
        for user in range(n_items)
        for item in [
            "hub",
            *(f"i{index:04}" for index in rng.choice(n_items, 3, replace=False)),
        ]
    ]


def test_visited_fraction_decreases_as_catalogue_grows_and_results_stay_exact(
    spark, monkeypatch
):
    searches = track_instances(WaveSearch, monkeypatch)
    fractions = []
    for n_items in (80, 340):
        rows = ratings_with_hot_item(n_items)
        model = CommonRaterItems.fit(
            RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
        ).computed()
        with settings(spark, {CAPACITY_SETTING: "400"}):
            assert_same_rows(
                model.recommend(3),
                brute_force.ItemNeighbourModel(rows, "corated", 20).lists(3),
            )
        fractions.append(searches[-1].n_visits / (n_items * searches[-1].n_parts))
    assert fractions[1] < 0.75 * fractions[0] and fractions[1] < 0.5, fractions


def test_search_computes_similarities_only_for_pending_users(spark, monkeypatch):
    # Most users rate everything four stars, so their searches terminate early. The search for "critic" never does.
    rows = [(user, item, 4.0) for user, item, _ in ratings_with_hot_item(200)] + [
        ("critic", "hub", 1.0),
        ("critic", "i0199", 5.0),
    ]
    searches = track_instances(WaveSearch, monkeypatch)
    reference = brute_force.ItemNeighbourModel(rows, "corated", 20)
    model = CommonRaterItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    )
    with settings(spark, {CAPACITY_SETTING: "400"}):
        assert_same_rows(model.recommend(3), reference.lists(3))
    assert searches[0].n_parts > 4 and searches[0].n_links < 0.4 * len(
        reference.links()
    )


@pytest.mark.parametrize(
    "capacity, unused_plan", [("2000", "_by_pieces"), ("160", "_by_tiles")]
)
def test_similarities_between_item_subsets_match_full_model(
    spark, monkeypatch, capacity, unused_plan
):
    rows = edge_case_ratings(n_users=80)
    items = sorted({item for _, item, _ in rows})
    sources = items[::2] + items[-4:]
    targets = items[5:]
    monkeypatch.delattr(similarity, unused_plan)
    with settings(spark, {CAPACITY_SETTING: capacity}):
        matrix = RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
        subsets = (
            matrix.with_item_code(spark.createDataFrame(zip(ids), ["item_id"]))
            for ids in (sources, targets)
        )
        links = matrix.with_item_ids(
            similarity.explode_links(similarity.all_cosines(matrix, *subsets)),
            "item",
            "neighbour",
        )
        all_links = brute_force.ItemNeighbourModel(rows, "full", 4).links()
        expected = [
            link for link in all_links if link[0] in sources and link[1] in targets
        ]
        assert_same_rows(links.select("item_id", "neighbour_id", "sim"), expected)


def test_wave_search_without_stored_similarities_matches_brute_force_on_edge_cases(
    spark, as_on_a_cluster
):
    rows = edge_case_ratings()
    reference = brute_force.ItemNeighbourModel(rows, "full", 4)
    pairs = [
        (user, item)
        for user in [*reference.by_user, "stranger"]
        for item in reference.by_item
    ][::41]
    model = AllItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    )
    predictions, recommendations = model.predict_and_recommend(
        spark.createDataFrame(pairs, ["user_id", "item_id"]), 3
    )
    assert_same_rows(recommendations, reference.lists(3))
    assert_same_rows(
        predictions,
        [(u, i, *reference.predict(reference.by_user.get(u, {}), i)) for u, i in pairs],
    )


def test_visited_block_fraction_decreases_as_tile_grows():
    def measure_visited_fraction(n_items: int) -> float:
        rng = np.random.default_rng(3)
        sims = rng.random((n_items, n_items)) * (rng.random((n_items, n_items)) < 0.1)
        ratings = [
            {int(i): float(rng.integers(1, 6)) for i in rng.choice(n_items, 8)}
            for _ in range(50)
        ]
        tile = make_tile(SCORING_RULES["whole"], ratings, sims, 10)
        tile.answers(10**6)
        return tile.n_visits / (len(ratings) * tile.n_blocks)

    assert measure_visited_fraction(2048) < measure_visited_fraction(512) / 3


def test_common_rater_model_saves_without_similarities_and_computes_them_on_demand(
    spark, tmp_path
):
    rows = edge_case_ratings()
    model = CommonRaterItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA)), 4
    ).save(str(tmp_path))
    assert (
        model.links is None
        and model.k == 4
        and not list(Path(tmp_path).glob("data/links*"))
    )

    reference = brute_force.ItemNeighbourModel(rows, "corated", 4)
    users = ["loner", "sour"]
    subset_model = model.for_users(spark.createDataFrame(zip(users), ["user_id"]))
    assert_same_rows(
        subset_model.recommend(3),
        reference.lists(3, {user: reference.by_user[user] for user in users}),
    )
    n_required_links = sum(
        len(reference.sims[item]) for user in users for item in reference.by_user[user]
    )
    assert similarity.explode_links(subset_model.links).count() == n_required_links
