"""Brute-force reference implementations of the models and metrics, over ``(user, item, rating)`` tuples."""

import math
from collections import defaultdict

import numpy as np


def stars(value: float) -> int:
    return min(5, max(1, round(round(value, 9))))


def ranking_metrics(
    recommended: list, relevant: set, cutoff: int
) -> tuple[float, float, float, float]:
    hit_ranks = [
        rank
        for rank, item in enumerate(recommended[:cutoff], start=1)
        if item in relevant
    ]
    if not hit_ranks:
        return 0.0, 0.0, 0.0, 0.0
    n_hits = len({recommended[rank - 1] for rank in hit_ranks})
    max_hits = min(len(relevant), cutoff)
    dcg, idcg = (
        sum(1 / math.log2(rank + 1) for rank in ranks)
        for ranks in (hit_ranks, range(1, max_hits + 1))
    )
    return (
        n_hits / cutoff,
        n_hits / len(relevant),
        sum(n / rank for n, rank in enumerate(hit_ranks, 1)) / max_hits,
        dcg / idcg,
    )


def run_sgd(
    ratings: list[tuple],
    factors: dict,
    mean: float | None,
    learning_rate: float,
    reg_param: float,
) -> dict:
    """Run one SGD step per rating, updating ``factors`` in place. Return the biases, empty if ``mean`` is None."""
    biases = defaultdict(float)
    for user, item, rating in ratings:
        keys = ("user", user), ("item", item)
        error = rating - float(factors[keys[0]] @ factors[keys[1]])
        if mean is not None:
            error -= mean + biases[keys[0]] + biases[keys[1]]
            biases.update(
                {
                    key: biases[key] + learning_rate * (error - reg_param * biases[key])
                    for key in keys
                }
            )
        for target, other in (keys, keys[::-1]):
            factors[target] = (1 - learning_rate * reg_param) * factors[
                target
            ] + learning_rate * error * factors[other]
    return dict(biases)


def centred_matrix(ratings: list[tuple]) -> np.ndarray:
    users, items, values = zip(*ratings)
    rows, columns = (
        np.unique(np.array(ids, object), return_inverse=True)[1]
        for ids in (users, items)
    )
    matrix = np.zeros((rows.max() + 1, columns.max() + 1))
    matrix[rows, columns] = np.array(values) - np.mean(values)
    return matrix


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    expected = np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    return (weights - expected)[labels[:, None] == labels].sum() / weights.sum()


class ItemNeighbourModel:
    """A reference item-based collaborative filtering model, with the variant selected by ``kind``."""

    def __init__(self, ratings: list[tuple[str, str, float]], kind: str, k: int):
        self.kind, self.k = kind, k
        self.by_user = defaultdict(dict)
        self.by_item = defaultdict(dict)
        for user, item, rating in ratings:
            self.by_user[user][item] = self.by_item[item][user] = rating
        self.mean = sum(rating for _, _, rating in ratings) / len(ratings)
        self.sims = {item: self._similar_to(item) for item in self.by_item}

    def _cosine(self, item_a: str, item_b: str) -> float:
        a, b = self.by_item[item_a], self.by_item[item_b]
        if self.kind == "corated":
            if item_a == item_b:
                return 1.0
            a, b = {user: a[user] for user in a if user in b}, {
                user: b[user] for user in b if user in a
            }
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        return (
            round(sum(a[user] * b.get(user, 0) for user in a) / norm_product, 10)
            if norm_product
            else 0.0
        )

    def _similar_to(self, item: str) -> dict[str, float]:
        ranked = sorted((-self._cosine(item, other), other) for other in self.by_item)
        if self.kind == "nearest":
            ranked = [(neg_sim, other) for neg_sim, other in ranked if other != item][
                : self.k
            ]
        return {
            other: -neg_sim
            for neg_sim, other in ranked
            if neg_sim < 0 or (neg_sim and self.kind == "full")
        }

    def links(self) -> list[tuple[str, str, float]]:
        return [
            (item, *neighbour)
            for item, sims in self.sims.items()
            for neighbour in sims.items()
        ]

    def predict(self, user_ratings: dict[str, float], item: str) -> tuple[float, int]:
        """Return the predicted rating for ``item`` and the number of the user's ratings it is based on."""
        neighbours = [
            (sim, user_ratings[other])
            for other, sim in self.sims.get(item, {}).items()
            if other in user_ratings
        ]
        neighbours = (
            neighbours[: self.k]
            if self.kind == "corated"
            else [pair for pair in neighbours if pair[1] > 0]
        )
        total_weight = round(sum(sim for sim, _ in neighbours), 10)
        mean = (
            sum(sim * rating for sim, rating in neighbours) / total_weight
            if total_weight
            else None
        )
        if self.kind == "corated":
            return min(5.0, max(1.0, self.mean if mean is None else mean)), len(
                neighbours
            )
        return (stars(mean) if mean and round(mean, 9) else 0), len(neighbours)

    def recommend(
        self, user_ratings: dict[str, float], n: int
    ) -> list[tuple[int, str, float]]:
        """Return the top ``n`` recommendations for a user with the given ratings as ``(rk, item, score)``."""
        if self.kind != "corated" and not any(
            rating > 0 for rating in user_ratings.values()
        ):
            return []
        candidates = []
        for item, raters in self.by_item.items():
            score, n_used = self.predict(user_ratings, item)
            is_seen = (
                item in user_ratings
                if self.kind == "corated"
                else user_ratings.get(item, 0) != 0
            )
            if not is_seen and (n_used or self.kind != "nearest"):
                candidates.append(
                    (
                        -round(score, 9),
                        "" if self.kind == "corated" else min(raters),
                        item,
                        score,
                    )
                )
        return [
            (rk, item, score)
            for rk, (_, _, item, score) in enumerate(sorted(candidates)[:n], start=1)
        ]

    def lists(
        self, n: int, users: dict[str, dict[str, float]] | None = None
    ) -> list[tuple]:
        return [
            (user, *entry)
            for user, ratings in (users or self.by_user).items()
            for entry in self.recommend(ratings, n)
        ]
