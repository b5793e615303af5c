"""SparkSession setup and tuning for the feed. The library also works with any existing session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Partitioning and batching settings that never affect results. See :func:`apply_tuning_conf`.
TUNING_CONF = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and writing many partitions are costly per byte; spread small shuffles over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Response bodies can be megabytes, so the default 4,096 rows per batch would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A Python worker holds several copies of a batch, and bodies quickly fill the default 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The raw zone has many small files; pack more of them into each task.
    "spark.sql.files.openCostInBytes": "256k",
}
DEFAULT_CONF = {
    **TUNING_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load runs dozens of stages, and every micro-batch repeats them, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and storage credentials come from ``spark-submit``."""
    options = {**DEFAULT_CONF, **(overrides or {})}
    return SparkSession.builder.appName("deedmill").config(map=options).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit.

    Options are session-wide, so two threads must not override the same option concurrently.
    """
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_tuning_conf(spark: SparkSession) -> None:
    """Set each option in :data:`TUNING_CONF` that the caller has not already set.

    They are never unset, so they also apply to lazily evaluated results and jobs in other threads.
    """
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results.

    Waits for all actions to finish, then raises the first exception in argument order, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
