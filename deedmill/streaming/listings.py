"""State storage for the streaming jobs that track the latest version of each region-month."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    lit,
    month,
    struct,
    when,
    year,
)

from deedmill.functions.months import month_start
from deedmill.lake import Lake
from deedmill.operators.cleaning import accepted
from deedmill.operators.joins import skew_safe_join, prepare_lookup_with_metric
from deedmill.operators.versions import get_latest_versions
from deedmill.schemas import CURATED_SCHEMA, MONTH_COLUMNS, REGION_MONTH_KEY
from deedmill.session import run_concurrently
from deedmill.sources.partitioned import Partition
from deedmill.workspace import checkpoint_with_metric

# Month partitions are compacted once the average number of versions per region exceeds this.
MAX_VERSIONS = 4


class ListingStore:
    """Stores the cleaned items of each version, partitioned by listing month.

    A narrow versions table tracks the latest version of each region-month. Only those versions are
    parsed and appended from a batch. Superseded versions are filtered out on read and removed by
    compaction. A retried batch appends its rows again, so readers must deduplicate.
    """

    def __init__(self, lake: Lake, name: str, order_columns: Mapping[str, str]):
        """``order_columns`` maps the columns that order a region-month's versions to SQL types."""
        order_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in order_columns.items()
        )
        key_ddl = f"deal_ymd string, lawd_cd string, {order_ddl}"
        self.table = lake.table(
            f"state/{name}", f"{key_ddl}, {CURATED_SCHEMA}", MONTH_COLUMNS
        )
        self.versions = lake.table(
            f"state/{name}_versions", f"{key_ddl}, year int, month int", MONTH_COLUMNS
        )
        self.order = list(order_columns)
        self.version = [*REGION_MONTH_KEY, *order_columns]

    def merge(
        self,
        batch_df: DataFrame,
        to_items: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, set[Partition]]:
        """Merge a batch and return the latest versions in its months, and the changed months.

        A version is flagged ``changed`` if the batch contains rows for it. ``to_items`` converts
        batch rows to raw, string-typed items.
        """
        latest_df, months, avg_versions = self._standing(batch_df)
        changed_df = latest_df.filter("changed")
        items_df = accepted(to_items(self._of(batch_df, changed_df)))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.append(items_df),
            lambda: self.versions.append(changed_df),
        )
        if months and avg_versions > MAX_VERSIONS:
            for state_table in (self.table, self.versions):
                state_table.rewrite(months, lambda df: self._of(df, latest_df))
        return latest_df, months

    def trades(self, versions_df: DataFrame, months: set[Partition]) -> DataFrame:
        """Return the trades for the given versions and months, which may include duplicates."""
        return self._of(self.table.read(months), versions_df)

    def _of(self, df: DataFrame, versions_df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, versions_df.select(*self.version), self.version, "left_semi"
        )

    def _standing(self, batch_df: DataFrame) -> tuple[DataFrame, set[Partition], float]:
        """Return the latest versions, the changed months and the average version count per key."""
        self.versions.recover()
        incoming_df, months = self._arrivals(batch_df)
        existing_df = self.versions.read(months).withColumn("changed", lit(False))
        latest_version = F.max(struct(*self.order, "changed")).alias("latest")
        latest_df = (
            existing_df.unionByName(incoming_df.withColumn("changed", lit(True)))
            .groupBy(*REGION_MONTH_KEY, *MONTH_COLUMNS)
            .agg(latest_version, count("*").alias("n_versions"))
            .select(*REGION_MONTH_KEY, *MONTH_COLUMNS, "latest.*", "n_versions")
        )
        changed_months = collect_set(when(col("changed"), struct(*MONTH_COLUMNS)))
        metrics = struct(changed_months, avg("n_versions"))
        latest_df, (months, avg_versions) = prepare_lookup_with_metric(
            latest_df, metrics
        )
        return latest_df, set(map(tuple, months)), avg_versions

    def _arrivals(self, batch_df: DataFrame) -> tuple[DataFrame, set[Partition]]:
        """Return the batch's latest versions and their months.

        Keys with an invalid month have no trades and are dropped.
        """
        first_day = month_start(col("deal_ymd"))
        versions_df = get_latest_versions(batch_df, self.order).withColumns(
            {"year": year(first_day), "month": month(first_day)}
        )
        incoming_df, months = checkpoint_with_metric(
            versions_df, collect_set(struct(*MONTH_COLUMNS))
        )
        return incoming_df.filter("year IS NOT NULL"), set(map(tuple, months)) - {
            (None, None)
        }
