"""Compaction and repair of the curated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct

from deedmill.functions.deals import contract_year_month, is_in_wrong_partition
from deedmill.operators.joins import skew_safe_join
from deedmill.schemas import MONTH_COLUMNS
from deedmill.sources.partitioned import ROWS_PER_FILE, PartitionedTable


def compact_table(
    table: PartitionedTable, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the small files left by appends and return per-partition file and row statistics."""
    files_before = table.compact(rows_per_file).selectExpr(
        *MONTH_COLUMNS, "n_files AS files_before"
    )
    files_after = table.file_counts().selectExpr(
        *MONTH_COLUMNS, "n_files AS files_after"
    )
    partition_stats = (
        table.read()
        .groupBy(*table.schema.names)
        .count()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_distinct"),
            expr("coalesce(sum(count * deal_amount), 0) AS amount_sum"),
        )
    )
    return skew_safe_join(
        skew_safe_join(partition_stats, files_before, MONTH_COLUMNS),
        files_after,
        MONTH_COLUMNS,
    )


def repair_table(table: PartitionedTable) -> None:
    """Deduplicate rows and move misplaced ones to their deal date's partition, or the null partition.

    Only the partitions that lose or gain a row are rewritten.
    """
    table.recover()
    row_counts = table.read().groupBy(*table.schema.names).count()
    source_and_target_months = inline(
        array(struct(*MONTH_COLUMNS), struct(*contract_year_month()))
    )
    affected_partitions = table.partitions_of(
        row_counts.filter((col("count") > 1) | is_in_wrong_partition()).select(
            source_and_target_months
        )
    )
    data_columns = [name for name in table.schema.names if name not in MONTH_COLUMNS]
    table.rewrite(
        affected_partitions,
        lambda df: df.select(*data_columns, *contract_year_month()).distinct(),
    )
