"""Shared file source, checkpointing and startup logic for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from deedmill.lake import Lake
from deedmill.session import apply_tuning_conf
from deedmill.sources.folders import HadoopPath
from deedmill.sources.partitioned import Partition, PartitionedTable
from deedmill.workspace import new_scratch_path

# A state table partition is compacted once more than this many batches have appended to it.
MAX_APPENDS = 32


def compact_state(
    state_table: PartitionedTable,
    partitions: Iterable[Partition],
    compact_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``compact_fn`` to each given partition that has more than ``MAX_APPENDS`` writes."""
    to_compact = [
        partition
        for partition in partitions
        if state_table.n_writes(partition) > MAX_APPENDS
    ]
    if to_compact:
        state_table.rewrite(to_compact, compact_fn)


class StreamingJob(ABC):
    """Incrementally updates a table from Parquet files arriving anywhere under an inbox directory.

    Spark retries interrupted micro-batches, so :meth:`apply` must be idempotent. Together with
    checkpointing, this gives exactly-once semantics across restarts.
    """

    # The name of the job's checkpoint directory in the lake.
    name: str
    # The schema of the input files, and the columns to read from them.
    schema: str
    columns: Sequence[str]

    def __init__(self, lake: Lake):
        self.lake = lake

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the stored result with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def start(
        self, inbox: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running with trigger interval ``every``."""
        reader = self.lake.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(reader.parquet(inbox).select(*self.columns))
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option(
                "checkpointLocation", f"{self.lake.records}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
        )
        apply_tuning_conf(self.lake.spark)
        return writer.start()


def replay(
    job: StreamingJob, df: DataFrame, id_column: str, n_batches: int = 3
) -> DataFrame:
    """Replay a static table through ``job`` and return its result.

    Rows are assigned to batches by a hash of their id, regardless of event time. The job stops
    after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    replay_dir = HadoopPath(spark, new_scratch_path(spark, "replay"))
    batched_df = df.select(
        *job.columns, pmod(xxhash64(id_column), n_batches).alias("delivery")
    )
    batched_df.write.partitionBy("delivery").parquet(replay_dir.path("waiting"))
    for batch_index in range(n_batches):
        if replay_dir.has(f"waiting/delivery={batch_index}"):
            replay_dir.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
            job.start(replay_dir.path("inbox")).awaitTermination()
    return job.result()
