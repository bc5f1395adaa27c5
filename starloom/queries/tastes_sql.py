"""DuckDB reference SQL for the latent similarity queries."""

from starloom.queries.inputs_sql import top_n_per_group
from starloom.queries.neighbours_sql import KNN_MODEL_CTES

_LATENT_CTES = f"""
    vectors AS (
        SELECT item_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
        FROM item_factors WHERE model_name = 'shop_biased'
    ),
    latent_cosines AS (
        SELECT a.item_id, b.item_id AS neighbour_id, round(list_dot_product(a.v, b.v) / (a.norm * b.norm), 10) AS sim
        FROM vectors a JOIN vectors b ON a.item_id <> b.item_id WHERE a.norm > 0 AND b.norm > 0 AND sim > 0
    ),
    latent AS {top_n_per_group("latent_cosines", "item_id", "sim DESC, neighbour_id", 20)}"""

SIMILAR_ITEMS_LATENT = f"WITH {_LATENT_CTES} SELECT * FROM latent"

NEIGHBOUR_AGREEMENT = f"""
    WITH {KNN_MODEL_CTES}, {_LATENT_CTES},
    shared AS (FROM neighbours SEMI JOIN latent USING (item_id, neighbour_id)),
    sizes AS (
        SELECT item_id,
            (SELECT count(*)::INT FROM neighbours WHERE item_id = vectors.item_id) AS n_rating,
            (SELECT count(*)::INT FROM latent WHERE item_id = vectors.item_id) AS n_latent,
            (SELECT count(*)::INT FROM shared WHERE item_id = vectors.item_id) AS n_shared
        FROM vectors SEMI JOIN clean USING (item_id)
    )
    SELECT *, n_shared / nullif(n_rating + n_latent - n_shared, 0) AS jaccard FROM sizes"""
