"""Ranking and rating error metrics as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from starloom.functions.vectors import total

# Maps each per-list metric column to the name its mean is reported under.
RANKING_METRICS = {"prec": "precision", "rec": "recall", "ap": "map", "ndcg": "ndcg"}


def _rank_discount(place: Column) -> Column:
    return 1.0 / log2(place + 1)


def compute_ranking_metrics(
    hits: Column, n_relevant: Column, cutoff: Column
) -> dict[str, Column]:
    """Compute precision, recall, average precision and NDCG at ``cutoff`` for one recommendation list.

    ``hits`` is an array of the list's relevant ``(rk, item_id)`` entries, ordered by rank. Precision
    divides by the cutoff even if the list is shorter. Duplicate items count once for precision and recall,
    and once per occurrence for average precision and NDCG. All four are 0 if there are no relevant items.
    """
    hits = F.filter(hits, lambda hit: hit["rk"] <= cutoff)
    hit_ranks = hits["rk"]
    n_distinct_hits = size(array_distinct(hits["item_id"]))
    max_hits = least(n_relevant, cutoff)
    ideal_dcg = total(
        transform(sequence(lit(1), greatest(max_hits, lit(1))), _rank_discount)
    )
    ratios = {
        "prec": (n_distinct_hits, cutoff),
        "rec": (n_distinct_hits, n_relevant),
        "ap": (
            total(transform(hit_ranks, lambda place, index: (index + 1) / place)),
            max_hits,
        ),
        "ndcg": (total(transform(hit_ranks, _rank_discount)), ideal_dcg),
    }
    return {
        name: when(n_distinct_hits > 0, try_divide(*ratio)).otherwise(0.0)
        for name, ratio in ratios.items()
    }


def compute_single_item_metrics(place: Column, cutoff: int) -> dict[str, Column]:
    """Like :func:`compute_ranking_metrics`, for a single relevant item at rank ``place`` (null for a miss)."""
    hit = place.isNotNull().cast("double")
    return {
        "prec": hit / cutoff,
        "rec": hit,
        "ap": coalesce(1.0 / place, lit(0.0)),
        "ndcg": coalesce(_rank_discount(place), lit(0.0)),
    }


def mean_ranking_metrics() -> list[Column]:
    """Return aggregate expressions that average the four ranking metrics across lists."""
    return [
        avg(name).alias("mean_ap" if name == "ap" else name) for name in RANKING_METRICS
    ]


def squared_error(predicted: str, actual: str = "rating") -> Column:
    """Return the squared difference between two columns."""
    error = col(predicted) - col(actual)
    return error * error


def rmse(sum_of_squares: Column | str, count: Column | str) -> Column:
    """Return the root mean squared error, or null if ``count`` is 0."""
    return sqrt(try_divide(sum_of_squares, count))
