"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, ends the lineage and has a known size, from which Spark decides
whether a join may broadcast it.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.session import eager_shuffle_cleanup
from starloom.sources.files import TempFolder
from starloom.sources.tables import PACKED_ROW_OPTIONS

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scoped_folder: ContextVar[TempFolder | None] = ContextVar(
    "separate_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _get_application_folder(spark: SparkSession) -> TempFolder:
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TempFolder(spark, checkpoint_dir)
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, scoped to the application unless :func:`separate_scratch` is active."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid4().hex}"


@contextmanager
def separate_scratch(spark: SparkSession) -> Iterator[TempFolder]:
    """Write scratch tables created in this context to a dedicated directory that the caller can delete later."""
    folder = TempFolder(spark, get_checkpoint_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield folder
    finally:
        _scoped_folder.reset(token)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Results must be written elsewhere."""
    with separate_scratch(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


class RollingScratch:
    """Scratch storage that retains the output of the last ``n_kept`` iterations and deletes everything on exit."""

    def __init__(self, spark: SparkSession, n_kept: int = 1):
        self._spark = spark
        self._n_kept = n_kept
        self._folders = deque()

    @contextmanager
    def step(self) -> Iterator[None]:
        """Track one iteration's scratch tables, then delete those outside the retention window."""
        with separate_scratch(self._spark) as folder:
            self._folders.append(folder)
            yield
        self._keep(self._n_kept)

    def __enter__(self) -> "RollingScratch":
        return self

    def __exit__(self, *_) -> None:
        self._keep(0)

    def _keep(self, n_steps: int) -> None:
        while len(self._folders) > n_steps:
            self._folders.popleft().remove()


def releases_scratch[Job: Callable](job: Job) -> Job:
    """Decorate a job to run within :func:`passing_scratch`.

    The job must take the session as its first argument, and its result must not depend on its scratch tables.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with passing_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    df: DataFrame,
    label: str,
    session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and read it back in ``session``, which defaults to its own session."""
    spark = session or df.sparkSession
    path = new_scratch_path(spark, label)
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**PACKED_ROW_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **agg_exprs: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect SQL aggregate metrics during the write (0 for empty input)."""
    observation = Observation()
    metric_cols = [F.expr(expr).alias(name) for name, expr in agg_exprs.items()]
    materialized_df = materialize(df.observe(observation, *metric_cols), label)
    metrics = observation.get
    return materialized_df, {name: metrics.get(name) or 0 for name in agg_exprs}


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with passing_scratch(spark):
        result_df = job()
        with eager_shuffle_cleanup(result_df.sparkSession):
            result_df.write.options(**PACKED_ROW_OPTIONS).parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
