"""Confidence intervals for model differences, using a paired Poisson bootstrap over users (Chamandy et al. 2012).

Sampling users with replacement would require collecting them in one place. Instead, each user gets a Poisson(1) weight
in each resample, derived from a hash of the user and the resample number. All models are summed with the same weights
in a single aggregation, so each task shuffles one row per resample regardless of how many users it reads.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    percentile,
    rint,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.defaults import N_RESAMPLES, SCORE_DECIMALS, SEED
from starloom.sources.scratch import materialize

_COMPARISON_KEYS = ["model_a", "model_b", "metric"]
# The probability of a larger weight is less than one in ten trillion.
_MAX_POISSON_WEIGHT = 15


def poisson_weight(random_bits: Column) -> Column:
    """Convert a uniformly distributed 64-bit integer to a Poisson(1) sample."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(weight) for weight in range(_MAX_POISSON_WEIGHT)
    )
    return sum(
        (random_bits >= int(probability * 2**64) - 2**63).cast("int")
        for probability in cdf
    )


def paired_bootstrap(
    scores: DataFrame,
    models: Sequence[str],
    metrics: Sequence[str],
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
    confidence: float = 0.95,
) -> DataFrame:
    """Compare each pair of models, ordered by name, on each metric.

    ``scores`` has one ``value`` per ``user_id, model, metric``; missing values count as 0. Each result row contains
    ``n_users``, ``mean_a``, ``mean_b``, the ``std_error`` of the difference, and its percentile interval ``ci_low`` to
    ``ci_high``. ``winner`` is set only if the interval excludes 0. With no users, all statistics are null.
    Resamples are summed as integers, so intervals and winners depend on ``seed`` but not on row order.
    """
    if n_resamples < 1 or len(set(models)) < 2 or not 0 < confidence < 1:
        raise ValueError(
            "a comparison needs two models, a resample and a confidence between 0 and 1"
        )
    score_columns = {
        key: f"score_{index}" for index, key in enumerate(product(models, metrics))
    }
    comparisons = [
        (*pair, metric)
        for pair in combinations(sorted(set(models)), 2)
        for metric in metrics
    ]

    def build_comparisons(**templates: str) -> Column:
        """Build an array of one struct per comparison, substituting its score columns for ``{a}`` and ``{b}``."""
        structs = []
        for model_a, model_b, metric in comparisons:
            labels = (
                lit(label).alias(name)
                for name, label in zip(_COMPARISON_KEYS, (model_a, model_b, metric))
            )
            pair_columns = {
                "a": score_columns[model_a, metric],
                "b": score_columns[model_b, metric],
            }
            values = (
                expr(sql.format(**pair_columns)).alias(name)
                for name, sql in templates.items()
            )
            structs.append(struct(*labels, *values))
        return array(structs).alias("comparisons")

    def pivot_score(model: str, metric: str) -> Column:
        value = when((col("model") == model) & (col("metric") == metric), col("value"))
        return coalesce(F.max(value), lit(0.0)).alias(score_columns[model, metric])

    user_scores = materialize(
        scores.groupBy("user_id").agg(*(pivot_score(*key) for key in score_columns)),
        "scores",
    )
    std_error = "try_divide(stddev_pop({a} - {b}), sqrt(count(*)))"
    observed = user_scores.agg(
        build_comparisons(
            n_users="count(*)",
            mean_a="avg({a})",
            mean_b="avg({b})",
            std_error=std_error,
        )
    )

    mean_diff = build_comparisons(
        gap=f"try_divide({{a}} - {{b}}, n_drawn) / 1e{SCORE_DECIMALS}"
    )
    diffs = (
        _resampled_sums(user_scores, list(score_columns.values()), n_resamples, seed)
        .select(mean_diff)
        .select(inline("comparisons"))
    )
    quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    intervals = diffs.groupBy(_COMPARISON_KEYS).agg(
        *(percentile("gap", q).alias(name) for name, q in quantiles.items())
    )
    winner = (
        "CASE WHEN ci_low > 0 THEN model_a WHEN ci_high < 0 THEN model_b END AS winner"
    )
    return (
        observed.select(inline("comparisons"))
        .join(intervals, _COMPARISON_KEYS, "left")
        .selectExpr("*", winner)
    )


def _resampled_sums(
    user_scores: DataFrame, columns: Sequence[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return the total weight ``n_drawn`` and each column's fixed-point weighted sum per ``resample``."""
    scaled = user_scores.select(
        xxhash64(lit(seed), "user_id").alias("user"),
        *(
            rint(col(name) * 10.0**SCORE_DECIMALS).cast("bigint").alias(name)
            for name in columns
        ),
    )
    samples = scaled.withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
    samples = samples.withColumn("bits", xxhash64("user", "resample")).withColumn(
        "weight", poisson_weight(col("bits"))
    )
    sums = (F.sum(col("weight") * col(name)).alias(name) for name in columns)
    return samples.groupBy("resample").agg(F.sum("weight").alias("n_drawn"), *sums)
