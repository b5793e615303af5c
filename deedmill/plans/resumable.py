"""Multi-month reload that can resume after an interruption."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from deedmill.functions.months import month_key, parse_month
from deedmill.lake import Lake
from deedmill.operators.cleaning import accepted, deduplicate_trades
from deedmill.operators.versions import get_latest_snapshots


class ResumableReload:
    """Load each month's latest snapshots, marking a month complete only after it is written.

    Incomplete months are overwritten in full, which discards any partial output from an
    interrupted attempt. Use a new ``name`` to start a new reload.
    """

    def __init__(self, lake: Lake, name: str = "reload"):
        self.lake = lake
        self.progress = lake.table(
            f"progress/{name}", "deal_ymd string, finished_in int", ["finished_in"]
        )

    def run(self, items: DataFrame, months_per_step: int = 12) -> None:
        """Load the months in ``items`` that are not yet marked complete."""
        attempt = self._count_start()
        pending_df = (
            items.select("deal_ymd")
            .distinct()
            .join(self.progress.read(), "deal_ymd", "anti")
        )
        pending_months = sorted(row["deal_ymd"] for row in pending_df.collect())
        for offset in range(0, len(pending_months), months_per_step):
            batch_months = pending_months[offset : offset + months_per_step]
            self.write(items, batch_months)
            completed_df = self.lake.spark.range(1).select(
                explode(lit(batch_months)).alias("deal_ymd")
            )
            self.progress.append(completed_df.withColumn("finished_in", lit(attempt)))

    def write(self, items: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the given month partitions without recording progress."""
        partitions = []
        for month in months:
            # Skip invalid month keys; no item's date can fall within one.
            with suppress(ValueError):
                partitions.append(parse_month(month))
        snapshots = get_latest_snapshots(
            items.filter(col("deal_ymd").isin(list(months)))
        )
        self.lake.trades.replace(deduplicate_trades(accepted(snapshots)), partitions)

    def status(self) -> DataFrame:
        """Return the attempt number, stored row count and total amount per completed month."""
        trades_by_month = self.lake.trades.read().groupBy(
            month_key("deal_date").alias("deal_ymd")
        )
        totals = trades_by_month.agg(
            count("*").alias("n_rows"), F.sum("deal_amount").alias("amount_sum")
        )
        return self.progress.read().join(totals, "deal_ymd", "left").fillna(0)

    def _count_start(self) -> int:
        folder = self.progress.folder
        attempt = 1 + sum(name.startswith("_start-") for name in folder.names())
        folder.mark(f"_start-{attempt}")
        return attempt
