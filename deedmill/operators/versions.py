"""Select the latest loaded version of each region-month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, row_number, struct

from deedmill.operators.joins import join_lookup
from deedmill.schemas import REGION_MONTH_KEY

# Ties on landed_at are broken by upload_id: the higher ID is treated as the later upload.
UPLOAD_ORDER = ["landed_at", "upload_id"]
SNAPSHOT_KEY = [*REGION_MONTH_KEY, "fetched_at"]


def get_latest_versions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns for each region-month."""
    if len(order_by) == 1:
        return df.groupBy(*REGION_MONTH_KEY).agg(F.max(*order_by).alias(*order_by))
    latest = df.groupBy(*REGION_MONTH_KEY).agg(F.max(struct(*order_by)).alias("latest"))
    return latest.select(*REGION_MONTH_KEY, "latest.*")


def filter_latest_version(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return all rows of each region-month's latest version.

    The latest versions are computed from the key columns alone and then joined back. Unlike a
    window function, this never shuffles a skewed region-month into a single task.
    """
    return join_lookup(
        df,
        get_latest_versions(df, order_by),
        [*REGION_MONTH_KEY, *order_by],
        "left_semi",
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each region-month, even if it is unreadable."""
    return filter_latest_version(uploads, UPLOAD_ORDER)


def get_latest_snapshots(items: DataFrame) -> DataFrame:
    """Return the items in the latest snapshot of each region-month."""
    return filter_latest_version(items, ["fetched_at"])


def build_snapshot_timeline(items: DataFrame) -> DataFrame:
    """Return one row per snapshot, with its sequence number in the region-month and the next fetch time."""
    window = Window.partitionBy(*REGION_MONTH_KEY).orderBy("fetched_at")
    return (
        items.select(*SNAPSHOT_KEY)
        .distinct()
        .select(
            *SNAPSHOT_KEY,
            row_number().over(window).alias("snapshot_no"),
            lead("fetched_at").over(window).alias("next_fetched_at"),
        )
    )
