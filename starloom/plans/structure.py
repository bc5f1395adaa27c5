"""Jobs that analyse the structure of the ratings directly, without a factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starloom.defaults import N_FACTORS, N_NEIGHBOURS, N_SEGMENTS
from starloom.operators.cleaning import DEFAULT_THRESHOLDS, Thresholds
from starloom.operators.co_clustering import co_cluster
from starloom.operators.communities import find_communities
from starloom.operators.nearest_items import nearest_items
from starloom.operators.spectrum import rating_spectrum
from starloom.plans.preparation import load_matrix
from starloom.sources.scratch import releases_scratch
from starloom.sources.tables import write_table


@releases_scratch
def publish_communities(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    k: int = N_NEIGHBOURS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Detect communities in the item ``k``-nearest-neighbour graph; write ``item_id, strength, community, modularity``.

    ``strength`` is the sum of an item's edge similarities, and each ``community`` is labelled with its smallest item id.
    An isolated item forms its own community. ``modularity`` applies to the whole graph and is null if there are no edges.
    """
    matrix = load_matrix(spark, ratings_path, thresholds)
    clustering = find_communities(
        nearest_items(matrix, k).selectExpr(
            "item AS node", "neighbour AS other", "sim AS weight"
        )
    )
    members = matrix.with_item_ids(
        clustering.members.withColumnRenamed("node", "item"), "community"
    )
    communities = matrix.items.join(members, "item", "left").select(
        "item_id",
        expr("nvl(strength, 0) AS strength"),
        expr("nvl(community_id, item_id) AS community"),
        lit(clustering.modularity).cast("double").alias("modularity"),
    )
    return write_table(communities, output_dir)


@releases_scratch
def publish_co_clusters(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    n_user_clusters: int = N_SEGMENTS,
    n_item_clusters: int = N_SEGMENTS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Co-cluster users and items, write the ``members`` and ``blocks`` tables, and return the members."""
    clustering = co_cluster(
        load_matrix(spark, ratings_path, thresholds), n_user_clusters, n_item_clusters
    )
    write_table(clustering.blocks, f"{output_dir}/blocks")
    return write_table(clustering.members, f"{output_dir}/members")


@releases_scratch
def publish_spectrum(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    n_components: int = N_FACTORS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the largest singular values of the centred clean ratings and their explained variance."""
    return write_table(
        rating_spectrum(load_matrix(spark, ratings_path, thresholds), n_components),
        output_dir,
    )
