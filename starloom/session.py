"""Create and configure Spark sessions, and run independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance and memory usage, but not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# A rating takes about 5 bytes on disk and roughly 20 times that during a sort.
_SORTED_SPLIT_BYTES = 16 << 20
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return _override_conf_if_unset(spark, SHUFFLE_CLEANUP_SETTING, "true")


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the input split size to bound the memory usage of tasks that sort all the ratings they read."""
    return _override_conf_if_unset(spark, SPLIT_SIZE_SETTING, str(_SORTED_SPLIT_BYTES))


@contextmanager
def counting_in_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small input and shuffle partitions when counting high-cardinality keys.

    Keys rarely repeat, so tasks on both sides of the shuffle hold nearly all their input in memory.
    """
    with small_input_splits(spark), _override_conf_if_unset(
        spark, ADVISORY_PARTITION_SIZE_SETTING, str(_SORTED_SPLIT_BYTES)
    ):
        yield


@contextmanager
def _override_conf_if_unset(
    spark: SparkSession, conf_key: str, value: str
) -> Iterator[None]:
    """Temporarily set ``conf_key`` unless the session already has an explicit value for it.

    Overrides are reference-counted, so contexts can overlap across threads.
    """
    override_key = (spark, conf_key)
    with _override_lock:
        should_override = (
            override_key in _override_ref_counts
            or spark.conf.get(conf_key, None) is None
        )
        if should_override:
            spark.conf.set(conf_key, value)
            _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        if should_override:
            with _override_lock:
                _override_ref_counts[override_key] -= 1
                if not _override_ref_counts[override_key]:
                    del _override_ref_counts[override_key]
                    spark.conf.unset(conf_key)
