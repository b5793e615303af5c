"""Materialized summary by region and month, refreshed incrementally to avoid full table scans."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from deedmill.functions.months import parse_month
from deedmill.lake import Lake
from deedmill.schemas import MONTH_COLUMNS
from deedmill.sources.partitioned import Partition, PartitionedTable

_SUMMARY_SCHEMA = """
    year int, month int, sgg_code string, n_deals bigint, amount_sum bigint, amount_max int,
    refreshed boolean
"""


def get_summary_table(lake: Lake) -> PartitionedTable:
    """Return the summary table, which is partitioned like the curated table."""
    return lake.table("monthly_summary", _SUMMARY_SCHEMA, MONTH_COLUMNS)


def _aggregate_trades(trades: DataFrame, refreshed: bool) -> DataFrame:
    return trades.groupBy(*MONTH_COLUMNS, "sgg_code").agg(
        count("*").alias("n_deals"),
        F.sum("deal_amount").alias("amount_sum"),
        F.max("deal_amount").alias("amount_max"),
        lit(refreshed).alias("refreshed"),
    )


def build_summary(lake: Lake, trades: DataFrame) -> None:
    """Rebuild the entire summary table from ``trades``."""
    get_summary_table(lake).replace_all(_aggregate_trades(trades, refreshed=False))


def refresh_summary(
    lake: Lake, reloaded_trades: DataFrame, emptied: Iterable[Partition] = ()
) -> None:
    """Overwrite the months present in ``reloaded_trades`` and drop the ``emptied`` partitions."""
    get_summary_table(lake).replace(
        _aggregate_trades(reloaded_trades, refreshed=True), emptied
    )


def refresh_summary_months(lake: Lake, months: Iterable[str]) -> None:
    """Recompute the summary for the given ``YYYYMM`` months from the curated table."""
    partitions = [parse_month(month) for month in months]
    refresh_summary(lake, lake.trades.read(partitions), partitions)
