"""Item-based collaborative filtering: score an item from the user's ratings of similar items (Sarwar et al. 2001)."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, min_by

from starloom.defaults import (
    TOP_N,
    N_NEIGHBOURS,
    NO_PREDICTION,
    SCORE_DECIMALS,
    DEFAULT_RATING_SCALE,
    RatingScale,
)
from starloom.kernels.arrays import Scale
from starloom.kernels.rules import NearestRatedMean, WeightedMean, RoundedWeightedMean
from starloom.operators import similarity
from starloom.operators.catalogue_scoring import (
    Catalogue,
    DerivedCatalogue,
    score_catalogue,
)
from starloom.operators.cleaning import PAIR_KEYS
from starloom.operators.keyed_tables import KeyedTable, fetch, load_keyed, save_keyed
from starloom.operators.matrix import IS_COMPLETE_LIST, MatrixShape, RatingMatrix
from starloom.operators.nearest_items import nearest_items
from starloom.operators.neighbour_scoring import (
    Request,
    score_with_joins,
    score_in_blocks,
)
from starloom.operators.relational import lookup
from starloom.session import run_concurrently
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
    new_scratch_path,
)
from starloom.sources.versions import Version


@dataclass(frozen=True)
class NeighbourModel(ABC):
    """Base model holding training ratings, item similarities (``links``) and a ``catalogue`` with ``tie_order``.

    If ``links`` is None, similarities are computed on demand. Loaded models also carry their table ``layouts``.
    """

    kind: ClassVar[str]
    # SQL expression for the score column of the recommendations.
    list_value: ClassVar[str] = "int(score) AS score"
    # Whether predictions are integer ratings, computed from positive ratings only.
    is_whole: ClassVar[bool] = True
    # Maps each saved table to its lookup key column.
    saved_keys: ClassVar[Mapping[str, str]]

    matrix: RatingMatrix
    links: DataFrame | None
    catalogue: DataFrame
    k: int | None
    scale: RatingScale = DEFAULT_RATING_SCALE
    layouts: Mapping[str, KeyedTable] = field(default_factory=dict)

    def __post_init__(self):
        if self.is_whole and self.scale.low <= NO_PREDICTION:
            raise ValueError(
                f"a {self.kind} model needs a scale above {NO_PREDICTION}, which stands for no answer"
            )

    def save(self, path: str) -> Self:
        """Atomically overwrite the model at ``path`` and return it reloaded."""
        matrix, shape = self.matrix, self.matrix.shape
        tables = {
            "items": matrix.items,
            "ratings": matrix.lists,
            "catalogue": self.catalogue,
        }
        if "links" in self.saved_keys:
            tables["links"] = self._all_links()
        n_rows = {
            "items": shape.n_items,
            "ratings": shape.n_ratings,
            "catalogue": shape.n_items,
        }
        n_rows["links"] = shape.n_items * self.k if self.k else shape.most_links
        metadata = {
            "kind": self.kind,
            "k": self.k,
            "scale": asdict(self.scale),
            "shape": asdict(shape),
        }
        save_keyed(
            path,
            self.kind,
            tables,
            self.saved_keys,
            {name: 3 * n for name, n in n_rows.items()},
            metadata,
        )
        return self.load(self.catalogue.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model as the class it was saved from, which must be this class or a subclass."""
        version = Version.latest(spark, path)
        model_class = NEIGHBOUR_MODELS.get(version.facts.get("kind"))
        if model_class is None or not issubclass(model_class, cls):
            raise ValueError(f"{path} holds no saved {cls.__name__}")
        layouts = load_keyed(version, model_class.saved_keys)
        tables = {name: keyed_table.rows for name, keyed_table in layouts.items()}
        matrix = RatingMatrix(
            tables["items"], tables["ratings"], MatrixShape(**version.facts["shape"])
        )
        k = version.facts["k"]
        scale = RatingScale(**version.facts["scale"])
        return model_class(
            matrix, tables.get("links"), tables["catalogue"], k, scale, layouts
        )

    def for_lookups(self) -> Self:
        """Return the model with tables bucketed by id, saving it to scratch space if not already bucketed."""
        return (
            self
            if self.layouts
            else self.save(new_scratch_path(self.catalogue.sparkSession, "model"))
        )

    def computed(self) -> Self:
        """Materialize all similarities and the catalogue, for a model that is reused without being saved."""
        jobs = (
            lambda: materialize(self._all_links(), "links"),
            lambda: materialize(self.catalogue, "catalogue"),
        )
        links, catalogue = run_concurrently(self.catalogue.sparkSession, *jobs)
        return replace(self, links=links, catalogue=catalogue, layouts={})

    def similarities(self) -> DataFrame:
        """Return item similarities as ``item_id, neighbour_id, sim``."""
        return similarity.explode_links_with_ids(self.matrix, self._all_links()).select(
            "item_id", "neighbour_id", "sim"
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add the model's prediction and ``n_used``, the number of ratings used, to ``user_id, item_id`` rows."""
        encoded_pairs = materialize(
            self._asked(requests.select(PAIR_KEYS).distinct()), "asked"
        )
        scores = self.matrix.with_item_ids(
            self._score(Request(self.matrix.lists, self.matrix.shape, encoded_pairs)),
            "item",
        )
        return self._as_prediction(
            lookup(
                requests,
                scores.select(*PAIR_KEYS, "score", "n_used"),
                PAIR_KEYS,
                "left",
            )
        )

    def recommend(self, n: int = TOP_N, users: DataFrame | None = None) -> DataFrame:
        """Return ``user_id, rk, item_id`` and a score for the top ``n`` unseen items of ``users`` (default: all)."""
        model = self if users is None else self.for_users(users)
        return model._as_lists(
            model._score(
                Request(
                    model.matrix.lists, model.matrix.shape, n=_validate_list_length(n)
                )
            )
        )

    def for_users(self, users: DataFrame) -> Self:
        """Filter the model's ratings to ``users``, so that recommendation cost scales with the number of users."""
        rating_lists, counts = materialize_with_metrics(
            fetch(self.matrix.lists, users, "user_id", self.layouts),
            "lists",
            n_users="bigint(round(sum(size(items) / n_ratings)))",
            n_ratings="sum(size(items))",
            n_partial_lists=f"count_if(NOT {IS_COMPLETE_LIST})",
        )
        return replace(
            self,
            matrix=replace(
                self.matrix,
                lists=rating_lists,
                shape=replace(self.matrix.shape, **counts),
            ),
        )

    def predict_and_recommend(
        self, pairs: DataFrame, n: int = TOP_N
    ) -> tuple[DataFrame, DataFrame]:
        """Run :meth:`predict` for distinct pairs and :meth:`recommend` for all users in one pass over the model."""
        request = Request(
            self.matrix.lists,
            self.matrix.shape,
            self._asked(pairs),
            _validate_list_length(n),
        )
        scores = materialize(self._score(request), "scores")
        pair_scores = self.matrix.with_item_ids(scores.filter("rk = 0"), "item").select(
            *PAIR_KEYS, "score", "n_used"
        )
        return self._as_prediction(
            pairs.join(pair_scores, PAIR_KEYS, "left")
        ), self._as_lists(scores.filter("rk > 0"))

    @abstractmethod
    def _score(self, request: Request) -> DataFrame:
        """Apply the model's scoring operator."""

    def _all_links(self) -> DataFrame:
        return self.links

    def _stars(self) -> Scale:
        scale = self.scale.whole if self.is_whole else self.scale
        return Scale(scale.low, scale.high, SCORE_DECIMALS)

    def _asked(self, pairs: DataFrame) -> DataFrame:
        return self.matrix.with_item_code(
            pairs.select(PAIR_KEYS).filter("user_id IS NOT NULL")
        )

    def _as_prediction(self, scored: DataFrame) -> DataFrame:
        prediction = f"nvl(int(score), {NO_PREDICTION}) AS prediction"
        return scored.selectExpr(
            "* EXCEPT (score, n_used)", prediction, "nvl(n_used, 0) AS n_used"
        )

    def _as_lists(self, scores: DataFrame) -> DataFrame:
        return self.matrix.with_item_ids(scores, "item").selectExpr(
            "user_id", "rk", "item_id", self.list_value
        )


class NearestItems(NeighbourModel):
    """Item k-NN model that keeps each item's ``k`` nearest neighbours by cosine similarity of their ratings.

    The ``prediction`` is the similarity-weighted mean of the user's positive ratings of the item's neighbours,
    rounded to an integer, or 0 if there are none. Recommendations contain items that have a prediction and that the
    user has not rated, or rated exactly 0. Ties are broken by first appearance in the ratings sorted by user.
    """

    kind = "nearest"
    saved_keys = {
        "items": "item",
        "ratings": "user_id",
        "catalogue": "item",
        "links": "neighbour",
    }

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        k: int = N_NEIGHBOURS,
        scale: RatingScale = DEFAULT_RATING_SCALE,
    ) -> Self:
        """Fit the model to the ratings.

        For a large matrix the links are materialized eagerly. They are far smaller than the intermediate tables and
        shuffle files, which would otherwise stay on disk while the model is in use.
        """
        spark = matrix.lists.sparkSession
        search = partial(nearest_items, matrix, k)
        links = (
            search()
            if similarity.fits_one_block(matrix)
            else materialize_result(spark, search, "nearest")
        )
        return cls(
            matrix,
            matrix.with_item_ids(links, "item", "neighbour"),
            matrix.appearance_order(),
            k,
            scale,
        )

    def similarities(self) -> DataFrame:
        """Return ranked item similarities as ``item_id, neighbour_id, sim, rk``."""
        return self.links.select("item_id", "neighbour_id", "sim", "rk")

    def limited_to(self, k: int) -> Self:
        """Truncate the model to ``k`` neighbours per item, which is equivalent to refitting with that ``k``."""
        if k > self.k:
            raise ValueError(f"the model has only {self.k} neighbours per item")
        return replace(self, links=self.links.filter(f"rk <= {k}"), k=k, layouts={})

    def for_users(self, users: DataFrame) -> Self:
        """Filter the ratings to ``users``, the links to their rated items, and the catalogue to the linked items."""
        matrix = super().for_users(users).matrix
        rated_items = matrix.lists.selectExpr("explode(items) AS neighbour")
        links = fetch(self.links, rated_items, "neighbour", self.layouts)
        links, metrics = materialize_with_metrics(links, "links", n="count(*)")
        items, catalogue = (
            fetch(table, links, "item", self.layouts)
            for table in (matrix.items, self.catalogue)
        )
        matrix = replace(
            matrix,
            items=items,
            shape=replace(
                matrix.shape, n_items=min(metrics["n"], matrix.shape.n_items)
            ),
        )
        return replace(self, matrix=matrix, links=links, catalogue=catalogue)

    def recommend_from(self, ratings: DataFrame, n: int = TOP_N) -> DataFrame:
        """Run :meth:`recommend` for users outside the training set, given their deduplicated ratings."""
        new_user_model = replace(self, matrix=self.matrix.with_other_users(ratings))
        return new_user_model.recommend(n)

    def highest_means(self, ratings: DataFrame, n: int = TOP_N) -> DataFrame:
        """Return ``user_id, item_id, mean`` for each user's top ``n`` unrated items by raw weighted mean.

        ``ratings`` must be deduplicated and may come from any users. Ties are broken by item id. Tasks emit only the
        top items, even if the rated items are neighbours of the entire catalogue.
        """
        matrix = self.matrix.with_other_users(ratings)
        links = self.links.selectExpr(
            "item", "array(neighbour) AS neighbour", "array(sim) AS sim"
        )
        catalogue = Catalogue(
            _tie_order_by_id(matrix), links, matrix.shape.n_items * self.k
        )
        rule = WeightedMean(Scale(-math.inf, math.inf, SCORE_DECIMALS))
        means = score_catalogue(
            Request(matrix.lists, matrix.shape, n=_validate_list_length(n)),
            catalogue,
            rule,
        )
        return matrix.with_item_ids(means, "item").selectExpr(
            *PAIR_KEYS, "score AS mean"
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Return the top contributing neighbour for each distinct ``user_id, item_id`` that has a prediction.

        Adds the most similar item that the user rated above 0, as ``because_item_id`` with ``because_rating`` and
        ``sim``. ``weight_share`` is its fraction of the total weight of all ``n_used`` contributing neighbours.
        """
        source_cols = {
            "because_item": "neighbour",
            "because_rating": "because_rating",
            "sim": "sim",
        }
        neighbour_ratings = self._votes_for(pairs)
        explanations = neighbour_ratings.groupBy(pairs.columns).agg(
            *(
                min_by(source_col, "nearness").alias(alias)
                for alias, source_col in source_cols.items()
            ),
            expr("max(sim) / sum(sim) AS weight_share"),
            expr("int(count(*)) AS n_used"),
        )
        decoded = self.matrix.with_item_ids(explanations, "because_item")
        return decoded.select(
            *pairs.columns,
            "because_item_id",
            "because_rating",
            "sim",
            "weight_share",
            "n_used",
        )

    def weighted_means(self, pairs: DataFrame) -> DataFrame:
        """Return the unrounded, unclamped ``mean`` for each distinct ``user_id, item_id`` that has a prediction."""
        neighbour_ratings = self._votes_for(pairs.select(PAIR_KEYS))
        return neighbour_ratings.groupBy(PAIR_KEYS).agg(
            expr("sum(sim * because_rating) / sum(sim) AS mean")
        )

    def _votes_for(self, pairs: DataFrame) -> DataFrame:
        """Return a row per pair and ``neighbour`` the user rated above 0. Links and ratings are joined as arrays."""
        links = self.links.groupBy("item_id").agg(
            expr("collect_list(struct(neighbour, sim, rk)) AS links")
        )
        links = links.selectExpr(
            "item_id",
            "links.neighbour AS neighbours",
            "links.sim AS sims",
            "links.rk AS ranks",
        )
        joined = pairs.join(links, "item_id").join(
            self.matrix.lists.select("user_id", "items", "ratings"), "user_id"
        )
        neighbour_ratings = joined.selectExpr(
            "*", "explode(array_intersect(items, neighbours)) AS neighbour"
        ).selectExpr(
            *pairs.columns,
            "neighbour",
            "ratings[array_position(items, neighbour) - 1] AS because_rating",
            "sims[array_position(neighbours, neighbour) - 1] AS sim",
            "ranks[array_position(neighbours, neighbour) - 1] AS nearness",
        )
        return neighbour_ratings.filter("because_rating > 0")

    def _score(self, request: Request) -> DataFrame:
        links = self.links.select("item", "neighbour", "sim")
        scale = self._stars()
        links = (
            links.join(self.catalogue, "item")
            if request.n
            else links.selectExpr("*", "item AS tie_order")
        )
        if not request.shape.n_partial_lists:
            return score_in_blocks(request, links, self.k, scale)
        links = materialize(links, "links")
        regular, skewed = (
            request.of_users(predicate)
            for predicate in (IS_COMPLETE_LIST, f"NOT {IS_COMPLETE_LIST}")
        )
        return score_in_blocks(regular, links, self.k, scale).unionByName(
            score_with_joins(skewed, links, scale)
        )


class UnprunedModel(NeighbourModel):
    """Base model with a symmetric similarity between every pair of items that have a common rater."""

    def for_users(self, users: DataFrame) -> Self:
        """Filter the model to ``users``. If it has no stored links, compute them only for the items they rated."""
        subset = super().for_users(users)
        if self.links is not None:
            return subset
        out_links = similarity.explode_links(
            self._derived(subset.matrix.lists.selectExpr("explode(items) AS item"))
        )
        in_links = out_links.selectExpr(
            "neighbour AS item", "array(item) AS neighbour", "array(sim) AS sim"
        )
        return replace(subset, links=materialize(in_links, "links"))

    @abstractmethod
    def _derived(
        self, queries: DataFrame | None = None, targets: DataFrame | None = None
    ) -> DataFrame:
        """Compute links as arrays from the ratings, optionally only for ``queries`` and neighbours in ``targets``."""

    def _all_links(self) -> DataFrame:
        return self._derived() if self.links is None else self.links

    def _score_by(self, rule: WeightedMean, request: Request) -> DataFrame:
        items = self.catalogue if request.n else _tie_order_by_id(self.matrix)
        if self.links is None:
            return score_catalogue(
                request, DerivedCatalogue(items, self.matrix, self._derived), rule
            )
        stored_catalogue = Catalogue(
            items, self.links, self.matrix.shape.most_links, is_written=True
        )
        return score_catalogue(request, stored_catalogue, rule)


class AllItems(UnprunedModel):
    """Model that keeps the cosine similarity of all co-rated item pairs, including negative values and self-pairs.

    Predictions and recommendations match :class:`NearestItems` with every item as a neighbour, except that
    recommendations may include items with score 0. Only users with a positive rating get recommendations.
    """

    kind = "full"
    saved_keys = {
        "items": "item",
        "ratings": "user_id",
        "catalogue": "item",
        "links": "item",
    }

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, scale: RatingScale = DEFAULT_RATING_SCALE
    ) -> Self:
        """Build the model from the ratings. Similarities are computed on demand."""
        return cls(matrix, None, matrix.appearance_order(), None, scale)

    def _derived(
        self, queries: DataFrame | None = None, targets: DataFrame | None = None
    ) -> DataFrame:
        return similarity.all_cosines(self.matrix, queries, targets)

    def _score(self, request: Request) -> DataFrame:
        if request.n:
            eligible_users = request.lists.filter("array_max(ratings) > 0").select(
                "user_id"
            )
            request = replace(
                request,
                lists=request.lists.join(eligible_users, "user_id", "left_semi"),
            )
        return self._score_by(RoundedWeightedMean(self._stars()), request)


class CommonRaterItems(UnprunedModel):
    """Model that computes similarity over common raters only and uses the ``k`` nearest items the user rated.

    The ``estimate`` is their similarity-weighted mean rating, or the global mean if none is similar, clamped to
    the rating scale and not rounded. Recommendations are the unrated items with the highest estimates, with ties
    broken by item id. Saving stores the ratings, ``k`` and the scale, but no similarities.
    """

    kind = "corated"
    list_value = "score AS estimate"
    is_whole = False
    saved_keys = {"items": "item", "ratings": "user_id", "catalogue": "item"}

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        k: int = N_NEIGHBOURS,
        scale: RatingScale = DEFAULT_RATING_SCALE,
    ) -> Self:
        """Build the model from the ratings. Similarities are computed on demand."""
        return cls(matrix, None, _tie_order_by_id(matrix), k, scale)

    def _derived(
        self, queries: DataFrame | None = None, targets: DataFrame | None = None
    ) -> DataFrame:
        links = similarity.common_rater_cosines(
            self.matrix, queries, targets, min_sim=similarity.MIN_POSITIVE_SIMILARITY
        )
        return links.drop("n_common")

    def _score(self, request: Request) -> DataFrame:
        return self._score_by(
            NearestRatedMean(self._stars(), self.k, self.matrix.shape.mean_rating),
            request,
        )

    def _as_prediction(self, scored: DataFrame) -> DataFrame:
        shape = self.matrix.shape
        fallback = (
            float(min(max(shape.mean_rating, self.scale.low), self.scale.high))
            if shape.n_ratings
            else None
        )
        return (
            scored.withColumn("estimate", coalesce("score", lit(fallback)))
            .drop("score")
            .fillna({"n_used": 0})
        )


NEIGHBOUR_MODELS = {
    model.kind: model for model in (NearestItems, AllItems, CommonRaterItems)
}


def _tie_order_by_id(matrix: RatingMatrix) -> DataFrame:
    return matrix.items.selectExpr("item", "item AS tie_order")


def _validate_list_length(n: int) -> int:
    if n < 1:
        raise ValueError(f"a list needs at least one entry, not {n}")
    return n
