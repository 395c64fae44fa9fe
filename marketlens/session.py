"""Create and configure a Spark session, and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

_CONCURRENT_JOBS = 4
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    AQE_ENABLED_KEY: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("marketlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_local_settings(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return config overrides tuned for local mode, or an empty dict on a cluster."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {_SHUFFLE_PARTITIONS_KEY: cores} if is_local(spark) else {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_aqe_enabled(spark: SparkSession) -> bool:
    """Return whether Adaptive Query Execution (AQE) is enabled."""
    return spark.conf.get(AQE_ENABLED_KEY).lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[_Item], _Result], items: Iterable[_Item]
) -> dict[_Item, _Result]:
    """Run `job` for each item in a thread pool, so stages with few tasks don't idle executors."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
