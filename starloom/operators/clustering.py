"""K-means clustering on a ``vector`` column, with per-row distances and silhouette scores."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from starloom.defaults import SEED
from starloom.kernels.geometry import ClusterSummary, find_nearest_centroid
from starloom.sources.scratch import materialize_with_metrics

_MAX_PASSES = 40
_ASSIGNMENT_SCHEMA = "struct<cluster: int, sq_distance: double, silhouette: double>"


def cluster(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Assign rows to ``k`` nonempty clusters, or fewer only if there are fewer than ``k`` distinct vectors.

    Adds a zero-based ``cluster``, the ``sq_distance`` to its centroid, and a ``silhouette`` score based on squared
    Euclidean distance. Identical vectors are assigned to the same cluster.
    """
    points, metrics = materialize_with_metrics(points, "points", n_points="count(*)")
    if not metrics["n_points"]:
        return points.selectExpr(
            "*", f"CAST(NULL AS {_ASSIGNMENT_SCHEMA}) AS found"
        ).select(*points.columns, "found.*")

    centroids = kmeans_centres(points, k, seed=seed, maxIter=_MAX_PASSES, initSteps=4)
    for _ in range(2 * k):
        assigned = assign(points, centroids)
        clusters = summarise_clusters(assigned)
        inertia = clusters.sizes * clusters.variances.sum(axis=1)
        if len(inertia) == k or not inertia.any():
            break
        # Too few clusters: use the farthest point of the cluster with the highest inertia as a new centroid.
        centroids = np.vstack([clusters.means, clusters.outermost[inertia.argmax()]])

    describe_udf = arrow_udf(
        lambda vectors, labels: clusters.describe(vectors, labels), _ASSIGNMENT_SCHEMA
    )
    return assigned.withColumn("found", describe_udf("vector", "cluster")).select(
        *points.columns, "found.*"
    )


def kmeans_centres(points: DataFrame, k: int, **parameters) -> np.ndarray:
    """Fit ``pyspark.ml`` k-means with the given parameters and return up to ``k`` centroids. Input must be nonempty."""
    features = points.select(array_to_vector(col("vector")).alias("features"))
    # The block solver, the default for dense vectors, fails if there are fewer than k distinct points.
    return np.array(
        KMeans(k=k, solver="row", **parameters).fit(features).clusterCenters()
    )


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid, and ``sq_distance`` to that centroid."""
    nearest_udf = arrow_udf(
        lambda vectors: find_nearest_centroid(centroids, vectors),
        "cluster int, sq_distance double",
    )
    return points.withColumn("nearest", nearest_udf("vector")).select(
        *points.columns, "nearest.*"
    )


def summarise_clusters(assigned: DataFrame) -> ClusterSummary:
    """Aggregate the result of :func:`assign` to one summary per cluster."""
    moments = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(col("vector"))
    )
    summary = assigned.groupBy("cluster").agg(
        moments.alias("moments"), expr("max_by(vector, sq_distance) outermost")
    )
    rows = sorted(
        summary.select("*", "moments.*").collect(), key=lambda row: row["cluster"]
    )
    fields = ("cluster", "count", "mean", "variance", "outermost")
    labels, sizes, means, variances, farthest_points = (
        np.array([row[name] for row in rows]) for name in fields
    )
    variances *= ((sizes - 1) / sizes)[:, None]
    return ClusterSummary(labels, sizes, means, variances, farthest_points)
