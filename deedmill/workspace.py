"""Helpers for materializing intermediate results so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from deedmill.session import apply_tuning_conf
from deedmill.sources.folders import HadoopPath


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="deedmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    apply_tuning_conf(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new scratch path and read them back.

    Unlike a checkpoint, the result supports column pruning and partition pruning on the
    ``partition_by`` column. The files are removed when the application exits.
    """
    spark = rows.sparkSession
    apply_tuning_conf(spark)
    path = new_scratch_path(spark, "table")
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    HadoopPath(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_with_metric(
    rows: DataFrame,
    aggregate: Column,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute ``aggregate`` in the same pass, returning both.

    ``materialize`` can be :func:`checkpoint` or :func:`materialize_as_parquet`.
    """
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    apply_tuning_conf(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
