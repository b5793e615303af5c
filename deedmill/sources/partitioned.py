"""Snappy-compressed Parquet tables with Hive-style partitioning."""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from deedmill.operators.joins import (
    prepare_lookup,
    skew_safe_join,
    prepare_lookup_with_metric,
)
from deedmill.session import apply_tuning_conf
from deedmill.sources.folders import HadoopPath
from deedmill.workspace import checkpoint

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Target rows per file for compaction. Writes are capped at twice this number per file.
ROWS_PER_FILE = 5_000_000
MAX_ROWS_PER_FILE = 2 * ROWS_PER_FILE
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_STAGED_PARTITIONS_FILE = "_partitions.json"
# Spark embeds the write job's UUID in its output file names.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

# The partition column values that identify one partition directory.
Partition = tuple[int | None, ...]


def _write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options
) -> None:
    options = {
        "compression": "snappy",
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
        **options,
    }
    apply_tuning_conf(df.sparkSession)
    df.write.save(path, "parquet", mode, list(partition_by), **options)


def _parse_partition_value(dir_name: str) -> int | None:
    raw_value = dir_name.partition("=")[2]
    return None if raw_value == NULL_PARTITION else int(raw_value)


def _arranged(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns; AQE splits any oversized partitions."""
    return df.hint("rebalance", *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite everything at ``path`` with ``df``, partitioned by the given columns."""
    rebalanced_df = _arranged(df, partition_by)
    _write_parquet(
        rebalanced_df, path, partition_by, "overwrite", partitionOverwriteMode="static"
    )


class PartitionedTable:
    """A table with an explicit schema, partitioned by integer calendar columns.

    Partition lists are collected to the driver, since their size depends on the date range rather
    than the row count. Concurrent writers are not supported. Any ``optional`` columns missing from
    the input are written as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str],
        optional: Collection[str] = (),
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.path = self.folder.uri
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.optional = set(optional)

    def _name(self, partition: Partition) -> str:
        values = (
            NULL_PARTITION if value is None else f"{value:d}" for value in partition
        )
        return "/".join(
            f"{c}={value}" for c, value in zip(self.partition_by, values, strict=True)
        )

    def _stored(self, partitions: Iterable[Partition]) -> list[str]:
        names = sorted({self._name(partition) for partition in partitions})
        return [self.folder.path(name) for name in names if self.folder.has(name)]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            paths = [self.path] if self.folder.has() else []
        else:
            paths = self._stored(partitions)
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def keys_of(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the distinct ``keys`` of ``df`` as a lookup table, along with their partitions."""
        distinct_df = df.select(*dict.fromkeys([*keys, *self.partition_by])).distinct()
        lookup_df, partitions = prepare_lookup_with_metric(
            distinct_df, collect_set(struct(*self.partition_by))
        )
        return lookup_df.select(*keys), set(map(tuple, partitions))

    def partitions(self) -> list[Partition]:
        """List the existing partitions from directory names, without opening any files."""
        partition_dirs = [((), self.folder)]
        for column in self.partition_by:
            partition_dirs = [
                (
                    (*values, _parse_partition_value(name)),
                    HadoopPath(self.spark, parent_dir.path(name)),
                )
                for values, parent_dir in partition_dirs
                for name in parent_dir.names()
                if name.startswith(f"{column}=")
            ]
        return [values for values, _ in partition_dirs]

    def n_writes(self, partition: Partition) -> int:
        """Count the writes that added files to a partition since it was last replaced."""
        file_names = HadoopPath(
            self.spark, self.folder.path(self._name(partition))
        ).names()
        return len(
            {
                match[1]
                for name in file_names
                if (match := _WRITE_ID_PATTERN.match(name))
            }
        )

    def overwrite(self, df: DataFrame) -> None:
        """Delete everything in the table directory, then write ``df``."""
        write_partitioned(self._declared(df), self.path, self.partition_by)

    def replace_all(self, df: DataFrame) -> None:
        """Replace every partition. Unlike :meth:`overwrite`, a failed write loses no data."""
        self.recover()
        self._replace(df, self.partitions())

    def append(self, df: DataFrame) -> set[Partition]:
        """Append ``df`` without modifying existing files and return the partitions written."""
        self.recover()
        return self._write(_arranged(df, self.partition_by), "append")

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other given ``partitions``.

        Spark swaps the directories only after all tasks have succeeded, so a failed write leaves
        the existing data readable.
        """
        self.recover()
        self._replace(df, partitions)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        These rows have no other copy and Spark's directory swap is not atomic, so the result is
        staged first. :meth:`recover` uses the staged data to finish an interrupted rewrite.
        """
        self.recover()
        with self._staged(transform(self.read(partitions)), partitions) as staged_df:
            self._replace(staged_df, partitions)

    def update(
        self,
        keys_df: DataFrame,
        partitions: Collection[Partition],
        updates_df: DataFrame,
    ) -> None:
        """Delete the rows matching ``keys_df`` (from :meth:`keys_of`) and insert ``updates_df``."""

        def upsert(existing_df: DataFrame) -> DataFrame:
            return skew_safe_join(
                existing_df, keys_df, keys_df.columns, "left_anti"
            ).union(self._declared(updates_df))

        if partitions:
            self.rewrite(partitions, upsert)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Compact small files without changing the data; return the previous :meth:`file_counts`.

        Large partitions are split across tasks by a hash of each row's file path and row index,
        which distributes even duplicate rows evenly.
        """
        self.recover()
        target_file_count = ceil(col("n_rows") / rows_per_file)
        file_counts_df = checkpoint(self.file_counts())
        fragmented_df = file_counts_df.filter(col("n_files") > target_file_count)
        targets_df = prepare_lookup(
            fragmented_df.select(
                *self.partition_by, target_file_count.alias("n_targets")
            )
        )
        partitions = self.partitions_of(targets_df)
        if partitions:
            position_hash = xxhash64(
                "_metadata.file_path", "_metadata.row_index"
            ).alias("place")
            df = skew_safe_join(
                self.read(partitions).select("*", position_hash),
                targets_df,
                self.partition_by,
            )
            salted_df = df.select(
                *self.schema.names, pmod("place", "n_targets").alias("target")
            )
            with self._staged(salted_df, partitions) as staged_df:
                repartitioned_df = staged_df.repartition(*self.partition_by, "target")
                self._write(
                    repartitioned_df, "overwrite", maxRecordsPerFile=2 * rows_per_file
                )
        return file_counts_df

    def file_counts(self) -> DataFrame:
        """Return the row count and file count of each partition."""
        files_df = (
            self.read().groupBy(*self.partition_by, "_metadata.file_path").count()
        )
        return files_df.groupBy(*self.partition_by).agg(
            F.sum("count").alias("n_rows"), count("*").alias("n_files")
        )

    def recover(self) -> None:
        """Finish any rewrite interrupted after staging. Runs before writing to existing data."""
        for name in self._staging.names():
            staging_dir = HadoopPath(self.spark, self._staging.path(name))
            if staging_dir.has("_SUCCESS") and not staging_dir.has("_RECOVERED"):
                manifest = (
                    staging_dir.note(_STAGED_PARTITIONS_FILE)
                    if staging_dir.has(_STAGED_PARTITIONS_FILE)
                    else "[]"
                )
                staged_df = self.spark.read.schema(self.schema).parquet(staging_dir.uri)
                self._replace(staged_df, map(tuple, json.loads(manifest)))
                staging_dir.mark("_RECOVERED")

    @cached_property
    def _staging(self) -> HadoopPath:
        return HadoopPath(self.spark, self.folder.path("_staged"))

    @contextmanager
    def _staged(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> Iterator[DataFrame]:
        with self._staging.scratch() as path:
            HadoopPath(self.spark, path).mark(
                _STAGED_PARTITIONS_FILE, json.dumps(list(partitions))
            )
            _write_parquet(df, path, [], "append", **{_SUCCESS_MARKER_OPTION: "true"})
            yield self.spark.read.schema(df.schema).parquet(path)

    def _replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        written_partitions = self._write(_arranged(df, self.partition_by), "overwrite")
        # Dynamic overwrite cannot truncate a partition, so write an empty DataFrame to its path.
        for path in self._stored(set(partitions) - written_partitions):
            _write_parquet(
                self.read([]).drop(*self.partition_by), path, [], "overwrite"
            )

    def _declared(self, df: DataFrame) -> DataFrame:
        for name in self.optional - set(df.columns):
            df = df.withColumn(name, lit(None).cast(self.schema[name].dataType))
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame, mode: str, **options) -> set[Partition]:
        observation = Observation()
        partitions = collect_set(struct(*self.partition_by)).alias("partitions")
        df = self._declared(df).observe(observation, partitions)
        _write_parquet(
            df,
            self.path,
            self.partition_by,
            mode,
            partitionOverwriteMode="dynamic",
            **options,
        )
        return {tuple(row) for row in observation.get["partitions"]}
