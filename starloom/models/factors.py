"""Latent factor models, with or without bias terms (Koren, Bell and Volinsky 2009)."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from starloom.defaults import (
    TOP_N,
    N_ITERATIONS,
    REG_PARAM,
    SCORE_DECIMALS,
    DEFAULT_RATING_SCALE,
    RatingScale,
)
from starloom.functions.stars import clamp, whole_stars
from starloom.functions.vectors import dot
from starloom.kernels.geometry import TopNRanking
from starloom.operators.factorisation import FactorSpec, Training
from starloom.operators.gradient_descent import StratifiedDescent
from starloom.operators.keyed_tables import KeyedTable, fetch, load_keyed, save_keyed
from starloom.operators.matrix import RatingMatrix
from starloom.operators.relational import matching, union_all
from starloom.operators.vector_search import exact_top_k, approx_top_k
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.tables import read_table
from starloom.sources.versions import Version

MODEL_KINDS = ("plain", "biased")
_TABLE_KEYS = {"user_factors": "user_id", "item_factors": "item_id"}
_LISTS_SCHEMA = "model_name string, user_id string, rk int, item_id string, raw_score double, score int"


class UnknownIdError(LookupError):
    """Raised in strict mode when a requested user or item has no factor vector in the model."""


@dataclass(frozen=True)
class ModelInfo:
    """Metadata for one factor model."""

    kind: str
    n_factors: int
    global_mean: float | None
    scale: RatingScale = DEFAULT_RATING_SCALE


@dataclass(frozen=True)
class FactorModels:
    """Named models that share two factor tables with columns ``<side>_id, model_name, bias, features``.

    The raw score is the dot product of the user and item ``features``. A biased model adds its global mean and both
    biases, treating nulls as 0. Only the model metadata is held in driver memory; the vectors are never collected.
    Loaded models also carry their table ``layouts``, which allow lookups by id without a full scan.
    """

    models: Mapping[str, ModelInfo]
    users: DataFrame
    items: DataFrame
    layouts: Mapping[str, KeyedTable] = field(default_factory=dict)

    def __post_init__(self):
        unknown_kinds = {info.kind for info in self.models.values()} - set(MODEL_KINDS)
        if unknown_kinds:
            raise ValueError(f"unknown kinds of factor model: {sorted(unknown_kinds)}")

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        specs: Sequence[FactorSpec],
        n_passes: int = N_ITERATIONS,
    ) -> "FactorModels":
        """Fit several models to the same ratings in one run."""
        return cls.from_training(Training.start(matrix, specs).run_to(n_passes))

    @classmethod
    def from_training(cls, training: Training | StratifiedDescent) -> "FactorModels":
        """Build models from the current training state. The factor tables also include ``n_ratings`` per id."""
        means = {True: training.mean_rating, False: None}
        models = {
            spec.name: ModelInfo(
                MODEL_KINDS[spec.biased], spec.n_factors, means[spec.biased], spec.scale
            )
            for spec in training.specs
        }
        return cls(models, training.vectors("user"), training.vectors("item"))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "FactorModels":
        """Read models from the standard tables, skipping unsupported model kinds."""
        model_rows = (
            read_table(spark, data_dir, "factor_models")
            .filter(col("kind").isin(*MODEL_KINDS))
            .collect()
        )
        models = {
            row.model_name: ModelInfo(row.kind, row.n_factors, row.global_mean)
            for row in model_rows
        }
        return cls(
            models,
            read_table(spark, data_dir, "user_factors"),
            read_table(spark, data_dir, "item_factors"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModels":
        """Load models written by :meth:`save`, reading each model's kind from the saved metadata."""
        version = Version.latest(spark, path)
        if "models" not in version.facts:
            raise ValueError(f"{path} holds no saved factor models")
        models = {
            name: ModelInfo(**RatingScale.restored(info))
            for name, info in version.facts["models"].items()
        }
        layouts = load_keyed(version, _TABLE_KEYS)
        return cls(
            models, layouts["user_factors"].rows, layouts["item_factors"].rows, layouts
        )

    def save(self, path: str, **extra_metadata) -> "FactorModels":
        """Atomically overwrite the models at ``path``, storing any ``extra_metadata``, and return them reloaded."""
        spark = self.users.sparkSession
        tables = {f"{side}_factors": table for side, table in self._sides()}
        row_width = (
            max((info.n_factors for info in self.models.values()), default=0) + 3
        )
        row_counts = run_concurrently(
            spark, *(table.count for table in tables.values())
        )
        n_values = {name: count * row_width for name, count in zip(tables, row_counts)}
        metadata = {
            "models": {name: asdict(info) for name, info in self.models.items()},
            **extra_metadata,
        }
        save_keyed(path, "factors", tables, _TABLE_KEYS, n_values, metadata)
        return self.load(spark, path)

    def for_lookups(self) -> "FactorModels":
        """Return the models with factors bucketed by id, saving them to scratch space if not already bucketed."""
        return (
            self
            if self.layouts
            else self.save(new_scratch_path(self.users.sparkSession, "models"))
        )

    def computed(self) -> "FactorModels":
        """Materialize both factor tables in scratch space, for newly fitted models used without being saved."""
        write_jobs = [
            partial(materialize, table, f"{side}_factors")
            for side, table in self._sides()
        ]
        return FactorModels(
            self.models, *run_concurrently(self.users.sparkSession, *write_jobs)
        )

    def only(self, *names: str) -> "FactorModels":
        """Select models by name, ignoring unknown names."""
        is_selected = col("model_name").isin(*names)
        models = {name: info for name, info in self.models.items() if name in names}
        return FactorModels(
            models, self.users.filter(is_selected), self.items.filter(is_selected)
        )

    def for_requests(self, requests: DataFrame) -> "FactorModels":
        """Filter the factor tables to the ids in ``requests``, so that scoring cost scales with the batch size."""
        fetch_jobs = [
            partial(fetch, table, requests, f"{side}_id", self.layouts)
            for side, table in self._sides()
        ]
        return FactorModels(
            self.models, *run_concurrently(self.users.sparkSession, *fetch_jobs)
        )

    def for_each_model(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per model, adding a ``model_name`` column."""
        return df.withColumn(
            "model_name", explode(lit(list(self.models)).cast("array<string>"))
        )

    def parameters(self) -> DataFrame:
        """Union both factor tables, keyed by ``side`` and ``id``, and add each model's ``kind`` and ``global_mean``."""
        factor_dfs = [
            table.withColumnRenamed(f"{side}_id", "id").withColumn("side", lit(side))
            for side, table in self._sides()
        ]
        kind = self._by_model(
            {name: info.kind for name, info in self.models.items()}, "string"
        )
        return union_all(factor_dfs).withColumns(
            {"kind": kind, "global_mean": self._global_mean()}
        )

    def predict(self, requests: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``status, raw_score, prediction`` to a batch or stream of ``user_id, item_id, model_name``.

        The prediction is an integer rating for status ``ok``, 0 for ``unknown_id`` and null for ``unknown_model``.
        If 0 is a valid rating on the model's scale, unknown ids also get null. With ``strict``, a batch containing
        an unknown id raises :class:`UnknownIdError` before anything is scored.
        """
        if strict and (
            examples := self._unknown(requests)
            .select("model_name", "side", "id")
            .take(3)
        ):
            raise UnknownIdError(
                f"ids without a vector, for example {[tuple(row) for row in examples]}"
            )
        status = (
            when(~coalesce(self._is_known_model(), lit(False)), "unknown_model")
            .when(isnull("interaction"), "unknown_id")
            .otherwise("ok")
        )
        raw_score = when(col("status") == "ok", col("baseline") + col("interaction"))
        rounded_score = whole_stars(col("raw_score"), *self._limits(whole=True))
        fallback = self._by_model(
            {name: info.scale.no_answer for name, info in self.models.items()}, "int"
        )
        prediction = when(col("status") == "unknown_id", fallback).otherwise(
            rounded_score
        )
        scored = (
            self._with_terms(requests)
            .withColumn("status", status)
            .withColumn("raw_score", raw_score)
        )
        return scored.select(
            *requests.columns, "status", "raw_score", prediction.alias("prediction")
        )

    def estimate(self, requests: DataFrame) -> DataFrame:
        """Add ``estimate``, the raw score clamped to the rating scale. Unknown ids contribute no bias or factors."""
        estimate = clamp(expr("baseline + nvl(interaction, 0)"), *self._limits())
        return self._with_terms(requests).select(
            *requests.columns, estimate.alias("estimate")
        )

    def unknown_ids(self, requests: DataFrame) -> DataFrame:
        """Return ``model_name, side, id, n_requests, first_request_id`` for ids with no vector. Null ids become ''."""
        unmatched = self._unknown(requests).fillna({"id": ""})
        return unmatched.groupBy("model_name", "side", "id").agg(
            F.count("*").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )

    def recommend(
        self,
        n: int = TOP_N,
        users: DataFrame | None = None,
        seen: DataFrame | None = None,
        clamped: bool = False,
        miss_rate: float = 0.0,
    ) -> DataFrame:
        """Return each user's top ``n`` items as ``model_name, user_id, rk, item_id, raw_score, score``.

        Covers ``users`` (all known users by default), excludes the pairs in ``seen`` and breaks ties by item id.
        With ``clamped``, raw scores are clamped to the rating scale before ranking. A ``miss_rate`` above 0
        enables a cheaper approximate search that misses about that fraction of the true top items.
        """
        if users is not None:
            subset = replace(
                self, users=fetch(self.users, users, "user_id", self.layouts)
            )
            return subset.recommend(n, None, seen, clamped, miss_rate)
        spark = self.users.sparkSession
        excluded = None if seen is None else _to_match_pairs(seen)
        # Exact searches with the same ranking share a job; approximate search needs a separate index per model.
        model_groups = defaultdict(list)
        for name, info in self.models.items():
            ranking = TopNRanking(
                n, SCORE_DECIMALS, astuple(info.scale) if clamped else None
            )
            model_groups[ranking, name if miss_rate else None].append(name)
        search_jobs = [
            partial(self.only(*names)._recommend, ranking, excluded, miss_rate)
            for (ranking, _), names in model_groups.items()
        ]
        return union_all(
            run_concurrently(spark, *search_jobs)
            or [spark.createDataFrame([], _LISTS_SCHEMA)]
        )

    def best_of_ranges(
        self, name: str, ranges: DataFrame, audience: DataFrame, n: int, seen: DataFrame
    ) -> DataFrame:
        """Return ``user_id, item_id`` for each user's top ``n`` unseen items per assigned range, using model ``name``.

        ``ranges`` maps ``item_id`` to ``range`` and ``audience`` maps ``user_id`` to ``range``. Range ids start at 0.
        """
        joined = replace(
            self,
            users=self.users.join(audience, "user_id"),
            items=self.items.join(ranges, "item_id"),
        )
        model = joined.only(name).computed()
        excluded = _to_match_pairs(matching(seen, model.users, "user_id"))
        matches = exact_top_k(
            *model._search_sides(col("range")), TopNRanking(n, SCORE_DECIMALS), excluded
        )
        return matches.selectExpr("query_id AS user_id", "match_id AS item_id")

    def _search_sides(self, search_id: Column) -> tuple[DataFrame, DataFrame]:
        """Build query (user) and catalogue (item) vectors per ``search_id`` so that search scores equal raw scores."""
        cluster = search_id.cast("int").alias("cluster")
        mean = self._global_mean()
        bias = expr("nvl(bias, 0D)")
        features = col("features").cast("array<double>")

        def build_vector(bias_term: Column | float) -> Column:
            return (
                when(mean.isNull(), features)
                .otherwise(array_append(features, bias_term))
                .alias("vector")
            )

        offset = coalesce(bias + mean, lit(0.0)).alias("offset")
        queries = self.users.select(
            cluster, col("user_id").alias("query_id"), build_vector(1.0), offset
        )
        return queries, self.items.select(
            cluster, col("item_id").alias("match_id"), build_vector(bias)
        )

    def _recommend(
        self, ranking: TopNRanking, excluded: DataFrame | None, miss_rate: float
    ) -> DataFrame:
        model_indices = {name: index for index, name in enumerate(self.models)}
        queries, catalogue = self._search_sides(self._by_model(model_indices, "int"))
        if miss_rate:
            matches = approx_top_k(queries, catalogue, ranking, miss_rate, excluded)
            matches = matches.withColumn("model_name", lit(*self.models))
        else:
            matches = exact_top_k(queries, catalogue, ranking, excluded)
            matches = matches.withColumn(
                "model_name", lit(list(self.models))[col("cluster")]
            )
        rounded_score = whole_stars(col("score"), *self._limits(whole=True))
        recommendations = matches.select(
            "model_name", "query_id", "rk", "match_id", "score", rounded_score
        )
        return recommendations.toDF(
            "model_name", "user_id", "rk", "item_id", "raw_score", "score"
        )

    def _with_terms(self, requests: DataFrame) -> DataFrame:
        """Add the raw score terms ``baseline`` and ``interaction``. The latter is null if either vector is missing."""
        df = requests
        for side, table in self._sides():
            join_keys = [f"{side}_id", "model_name"]
            df = df.join(
                table.selectExpr(
                    *join_keys, f"bias {side}_bias", f"features {side}_features"
                ),
                join_keys,
                "left",
            )
        baseline = coalesce(
            self._global_mean() + expr("nvl(user_bias, 0) + nvl(item_bias, 0)"),
            lit(0.0),
        )
        return df.withColumns(
            {"baseline": baseline, "interaction": dot("user_features", "item_features")}
        )

    def _unknown(self, requests: DataFrame) -> DataFrame:
        known_model_requests = requests.filter(self._is_known_model())
        return union_all(
            known_model_requests.join(
                table, [f"{side}_id", "model_name"], "left_anti"
            ).selectExpr("*", f"'{side}' AS side", f"{side}_id AS id")
            for side, table in self._sides()
        )

    def _sides(self) -> list[tuple[str, DataFrame]]:
        return [("user", self.users), ("item", self.items)]

    def _is_known_model(self) -> Column:
        return col("model_name").isin(list(self.models))

    def _global_mean(self) -> Column:
        """Return the global mean of each row's model, or null if the model has no bias terms."""
        means = {
            name: info.global_mean or 0.0
            for name, info in self.models.items()
            if info.kind == "biased"
        }
        return self._by_model(means, "double")

    def _limits(self, whole: bool = False) -> list[Column]:
        """Return the lower and upper rating bounds of each row's model, or the integer bounds if ``whole`` is set."""
        scales = {
            name: astuple(info.scale.whole if whole else info.scale)
            for name, info in self.models.items()
        }
        return [
            self._by_model(
                {name: float(bounds[i]) for name, bounds in scales.items()}, "double"
            )
            for i in (0, 1)
        ]

    @staticmethod
    def _by_model(values: Mapping[str, float], value_type: str) -> Column:
        value_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
        return try_element_at(
            value_map.cast(f"map<string, {value_type}>"), col("model_name")
        )


def fold_in_users(
    ratings: DataFrame, users: DataFrame, items: DataFrame, reg_param: float = REG_PARAM
) -> DataFrame:
    """Return ``user_id, weights, n_ratings`` for users missing from a plain model, holding its item factors fixed.

    ``users`` and ``items`` are the model's factor tables. Ratings of unknown items are ignored.
    """
    new_user_ratings = ratings.join(items, "item_id", "left_semi").join(
        users, "user_id", "left_anti"
    )
    matrix = RatingMatrix.build(materialize(new_user_ratings, "newcomers"))
    size_row = items.selectExpr("size(features)").first()
    spec = FactorSpec(
        "fold_in",
        biased=False,
        n_factors=size_row[0] if size_row else 1,
        penalty=reg_param,
    )
    item_vectors = items.selectExpr(
        "item_id", "array_append(CAST(features AS array<double>), 0D) AS vector"
    )
    user_factors = Training.start(matrix, [spec], double_precision=True).users_given(
        item_vectors
    )
    return user_factors.selectExpr("user_id", "features AS weights", "n_ratings")


def _to_match_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("user_id AS query_id", "item_id AS match_id")
