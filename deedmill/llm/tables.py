"""Helpers for reading corpus tables and broadcasting small objects to executors."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from deedmill.session import apply_tuning_conf
from deedmill.sources.inputs import get_input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name: ``documents``, ``labels`` or ``benchmark``."""
    apply_tuning_conf(spark)
    return spark.read.parquet(get_input_path(data_dir, name))


@dataclass(frozen=True)
class _PickleWithCode:
    """Wrapper that serializes ``value`` with its class definitions and unpickles as ``value``."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to executors without this package installed."""
    return spark.sparkContext.broadcast(_PickleWithCode(value))
