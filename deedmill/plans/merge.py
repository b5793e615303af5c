"""Incremental loads (append and upsert) into the curated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from deedmill.functions.deals import is_in_wrong_partition
from deedmill.operators.cleaning import accepted
from deedmill.operators.joins import skew_safe_join
from deedmill.operators.sets import membership
from deedmill.schemas import CURATED_COLUMNS, MONTH_COLUMNS, SALE_KEY
from deedmill.sources.partitioned import Partition, PartitionedTable
from deedmill.workspace import cached, materialize_as_parquet

# Pack ``(fetched_at, item_id)`` into one number; a struct would force a sort-based aggregation.
_RECENCY_EXPR = f"cast(unix_micros(fetched_at) AS decimal(19, 0)) * {2**64} + item_id"


def append_new_rows(table: PartitionedTable, df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table.

    Reads only the batch's month partitions and compares only rows in the batch's regions.
    """
    table.recover()
    with cached(df.select(*CURATED_COLUMNS)) as batch:
        batch_keys, partitions = table.keys_of(batch, [*MONTH_COLUMNS, "sgg_code"])
        existing = skew_safe_join(
            table.read(partitions), batch_keys, batch_keys.columns, "left_semi"
        )
        table.append(membership(batch, existing, CURATED_COLUMNS).filter("NOT in_old"))


def _find_misplaced_partitions(
    table: PartitionedTable, sales: DataFrame
) -> set[Partition]:
    """Return the partitions that contain any of ``sales`` under the wrong month.

    The date range filter lets the scan skip other months' files using their statistics.
    """
    min_date, max_date = sales.agg(F.min("deal_date"), F.max("deal_date")).first()
    misplaced = table.read().filter(
        col("deal_date").between(min_date, max_date) & is_in_wrong_partition()
    )
    return table.partitions_of(skew_safe_join(misplaced, sales, SALE_KEY, "left_semi"))


def upsert(table: PartitionedTable, items: DataFrame) -> None:
    """Upsert raw items by sale key, keeping the latest record for each sale."""
    table.recover()
    valid_items = accepted(items).withColumn("recency", expr(_RECENCY_EXPR))
    latest_amount = max_by("deal_amount", "recency").alias("deal_amount")
    sales = materialize_as_parquet(
        valid_items.groupBy(*SALE_KEY, *MONTH_COLUMNS).agg(latest_amount)
    )
    partitions = table.partitions_of(sales) | _find_misplaced_partitions(table, sales)
    table.update(sales.select(*SALE_KEY), partitions, sales)
