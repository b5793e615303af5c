"""Compute global row positions without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from deedmill.workspace import checkpoint

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def with_global_positions(
    df: DataFrame, order_by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add each row's zero-based ``position`` in ``order_by`` order and the ``total`` row count.

    If a ``weight`` column is given, weights are summed instead of counting rows. Rows are
    range-partitioned and sorted, and only one sum per partition is gathered and broadcast. The
    partitions are checkpointed because their range boundaries come from sampling.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    partitioned_df = checkpoint(
        sorted_df.withColumns({"_range": spark_partition_id(), "_within": local_index})
    )

    sizes_df = partitioned_df.groupBy("_range").agg(
        F.sum(weight or lit(1)).alias("size")
    )
    offsets_df = sizes_df.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("size")).alias("_offset"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    if weight:
        running_total = F.sum(weight).over(
            Window.partitionBy("_range").orderBy("_within")
        )
        partitioned_df = partitioned_df.withColumn(
            "_within", running_total - col(weight)
        )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn("position", col("_offset") + col("_within"))
        .drop("_range", "_offset", "_within")
    )
