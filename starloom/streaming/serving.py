"""Streaming jobs that serve predictions and recommendations from saved models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starloom.defaults import TOP_N
from starloom.models.factors import FactorModels
from starloom.models.neighbours import NearestItems
from starloom.operators.relational import lookup
from starloom.sources.scratch import materialize_with_metrics
from starloom.streaming.sinks import BatchTable, StreamJob, for_each_batch

# Longer lists are computed separately, so one large request does not increase the length computed for every user.
_TYPICAL_LIST_LENGTH = 100
_PREDICTIONS_SCHEMA = "request_id bigint, user_id string, item_id string, model_name string, status string, prediction int"


def serve_predictions(
    models: FactorModels, requests: DataFrame, folder: str
) -> StreamJob:
    """Append a ``status`` and an integer ``prediction`` for every request, including invalid ones.

    A batch reads only the model buckets that contain its users and items.
    """
    table, models = (
        BatchTable(requests.sparkSession, f"{folder}/table", _PREDICTIONS_SCHEMA),
        models.for_lookups(),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        table.append(
            batch,
            models.for_requests(batch_df)
            .predict(batch_df)
            .to(StructType.fromDDL(_PREDICTIONS_SCHEMA)),
        )

    return StreamJob(for_each_batch(requests, folder, process_batch), table.read)


def serve_lists(model: NearestItems, requests: DataFrame, folder: str) -> StreamJob:
    """Append the output of :func:`answer_list_requests` for every request, reading only the required buckets."""
    table, model = (
        BatchTable(requests.sparkSession, f"{folder}/table"),
        model.for_lookups(),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        table.append(batch, answer_list_requests(model, batch_df))

    return StreamJob(for_each_batch(requests, folder, process_batch), table.read)


def answer_list_requests(model: NearestItems, requests: DataFrame) -> DataFrame:
    """Return the ``top_n`` recommendations for each request's user as ``request_id, item_ids, scores``.

    A null ``top_n`` defaults to ``TOP_N``. Unknown users and lengths below 1 get empty arrays. Each user's list
    is computed once, at the maximum length across their requests.
    """
    requests = requests.withColumn("top_n", expr(f"greatest(nvl(top_n, {TOP_N}), 0)"))
    user_limits = requests.groupBy("user_id").agg(F.max("top_n").alias("length"))
    user_limits, metrics = materialize_with_metrics(
        user_limits, "wanted", longest="max(length)"
    )
    max_length = max(1, metrics["longest"])
    entries = model.recommend(
        min(max_length, _TYPICAL_LIST_LENGTH),
        user_limits.filter(f"length <= {_TYPICAL_LIST_LENGTH}"),
    )
    if max_length > _TYPICAL_LIST_LENGTH:
        entries = entries.union(
            model.recommend(
                max_length, user_limits.filter(f"length > {_TYPICAL_LIST_LENGTH}")
            )
        )
    entries = entries.join(user_limits, "user_id").filter("rk <= length")
    lists = entries.groupBy("user_id").agg(
        expr("sort_array(collect_list(struct(rk, item_id, score))) AS entries")
    )
    return lookup(requests, lists, "user_id", "left").selectExpr(
        "request_id",
        "nvl(slice(entries.item_id, 1, top_n), array()) AS item_ids",
        "nvl(slice(entries.score, 1, top_n), array()) AS scores",
    )
