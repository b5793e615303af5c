"""Storage layout of the data lake."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from deedmill.schemas import (
    ADDED_COLUMNS,
    CURATED_SCHEMA,
    MONTH_COLUMNS,
    EVOLVED_CURATED_SCHEMA,
)
from deedmill.sources.folders import HadoopPath
from deedmill.sources.inputs import SCHEMAS, get_input_path
from deedmill.sources.partitioned import PartitionedTable
from deedmill.sources.raw_zone import RawZone
from deedmill.workspace import new_scratch_path

# Marker file in the curated table's directory indicating that it uses the evolved schema.
SCHEMA_EVOLVED_MARKER = "_widened"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Paths to the raw zone, the curated table, and all other job output (``records``)."""

    spark: SparkSession
    raw: str
    curated: str
    records: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        """Create a lake under ``root``, laid out so that reports can read it as input tables."""
        return cls(spark, f"{root}/raw", get_input_path(root, "curated_trades"), root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls.under(spark, new_scratch_path(spark, "lake"))

    @cached_property
    def zone(self) -> RawZone:
        """The raw zone."""
        return RawZone(self.spark, self.raw)

    @property
    def trades(self) -> PartitionedTable:
        """The curated table, including the added columns if its schema has been evolved."""
        if HadoopPath(self.spark, self.curated).has(SCHEMA_EVOLVED_MARKER):
            return PartitionedTable(
                self.spark,
                self.curated,
                EVOLVED_CURATED_SCHEMA,
                MONTH_COLUMNS,
                ADDED_COLUMNS,
            )
        return PartitionedTable(self.spark, self.curated, CURATED_SCHEMA, MONTH_COLUMNS)

    def table(
        self, name: str, schema: str, partition_by: list[str]
    ) -> PartitionedTable:
        """Return the named partitioned table under ``records``."""
        return PartitionedTable(
            self.spark, f"{self.records}/{name}", schema, partition_by
        )

    def log(self, name: str, df: DataFrame) -> None:
        """Append rows to the named input table under ``records``, conformed to its schema."""
        conformed_df = df.to(StructType.fromDDL(SCHEMAS[name]))
        conformed_df.write.parquet(get_input_path(self.records, name), mode="append")

    def record(self, name: str, load_id: str, df: DataFrame) -> int:
        """Overwrite a load's partition of rejected rows or audit results; return the row count."""
        path = f"{self.records}/{name}/load={load_id}"
        observation = Observation()
        observed_df = df.hint("rebalance").observe(
            observation, count("*").alias("n_rows")
        )
        observed_df.write.parquet(path, mode="overwrite")
        _logger.info("%d rows in %s", observation.get["n_rows"], path)
        return observation.get["n_rows"]

    def recorded(self, name: str) -> DataFrame:
        """Read the rows written under ``name`` across all loads."""
        return self.spark.read.parquet(f"{self.records}/{name}")
