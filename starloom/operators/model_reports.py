"""Reports that compare neighbour tables and measure the catalogue coverage of recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, isnull, lit, try_divide, when

LINK_KEYS = ["item_id", "neighbour_id"]


def neighbour_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two neighbour tables, returning each link's ``status`` (added, dropped or kept) and old and new values."""
    old_links = old.selectExpr(*LINK_KEYS, "rk AS old_rk", "sim AS old_sim")
    new_links = new.selectExpr(*LINK_KEYS, "rk AS new_rk", "sim AS new_sim")
    status = (
        when(isnull("old_rk"), "added")
        .when(isnull("new_rk"), "dropped")
        .otherwise("kept")
    )
    links = old_links.join(new_links, LINK_KEYS, "full")
    return links.select(
        *LINK_KEYS, status.alias("status"), "old_rk", "new_rk", "old_sim", "new_sim"
    )


def neighbour_overlap(
    items: DataFrame, rating_neighbours: DataFrame, latent_neighbours: DataFrame
) -> DataFrame:
    """Return the sizes of each item's two neighbour lists, their intersection size and their Jaccard similarity."""
    rating_links = rating_neighbours.selectExpr(*LINK_KEYS, "true AS in_rating")
    links = rating_links.join(
        latent_neighbours.selectExpr(*LINK_KEYS, "true AS in_latent"), LINK_KEYS, "full"
    )
    overlap = links.groupBy("item_id").agg(
        expr("int(count(in_rating)) AS n_rating"),
        expr("int(count(in_latent)) AS n_latent"),
        expr("int(count_if(in_rating AND in_latent)) AS n_shared"),
        expr("count_if(in_rating AND in_latent) / count(*) AS jaccard"),
    )
    return (
        items.select("item_id")
        .join(overlap, "item_id", "left")
        .fillna(0, ["n_rating", "n_latent", "n_shared"])
    )


def list_coverage(
    items: DataFrame, recommendations: DataFrame, n_users: int
) -> DataFrame:
    """Return each ``item_id, n_ratings`` with its recommendation frequency and rank across ``n_users`` users."""
    exposure = recommendations.groupBy("item_id").agg(
        count("*").alias("n_lists"),
        expr("count_if(rk = 1) AS n_first"),
        avg("rk").alias("mean_rk"),
    )
    coverage = (
        items.select("item_id", "n_ratings")
        .join(exposure, "item_id", "left")
        .fillna(0, ["n_lists", "n_first"])
    )
    return coverage.withColumn("list_share", try_divide("n_lists", lit(n_users)))
