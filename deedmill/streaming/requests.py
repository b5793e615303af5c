"""Streaming jobs over the API request log.

State is stored in Parquet tables, and each micro-batch recomputes only the keys it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    month,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

from deedmill import schemas
from deedmill.functions.months import batch_month, utc_date
from deedmill.lake import Lake
from deedmill.operators import fetches
from deedmill.operators.joins import skew_safe_join, prepare_lookup_with_metric
from deedmill.schemas import MONTH_COLUMNS, REGION_MONTH_KEY
from deedmill.streaming.runner import StreamingJob, compact_state

# Flag an outage when a window has at least this many failures and a failure rate of 50% or more.
ALERT_MIN_FAILURES = 5
WINDOW_SECONDS = 600

_LOG_SCHEMA = f"{fetches.PAGE_LOG_SCHEMA}, batch_month int"
_STATUS_SCHEMA = """
    deal_ymd string, lawd_cd string, n_fetches bigint, n_complete bigint, ready_fetch_id bigint,
    ready_items bigint, batch_month int
"""
_SEEN_REQUESTS_SCHEMA = """
    request_id bigint, window_start timestamp, day int, failed boolean, retry boolean,
    year int, month int
"""
_WINDOWS_SCHEMA = """
    window_start timestamp, n_requests bigint, n_failed bigint, n_retries bigint, alert boolean,
    year int, month int
"""


class PageCompleteness(StreamingJob):
    """Tracks which complete fetch is ready to land for each region-month.

    Each page is parsed once, on arrival, into a narrow log table. Merging the log is idempotent
    and order-independent, so late and duplicate pages are handled correctly.
    """

    name = "page_completeness"
    schema = schemas.REQUESTS_SCHEMA
    columns = ("request_id", *fetches.PAGE_KEY, "fetched_at", "status_code", "body")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.log = lake.table("state/page_log", _LOG_SCHEMA, ["batch_month"])
        self.status = lake.table("fetch_status", _STATUS_SCHEMA, ["batch_month"])

    def apply(self, batch_df: DataFrame) -> None:
        affected_keys_df, months = self.status.keys_of(
            batch_df.select("*", batch_month()), REGION_MONTH_KEY
        )
        self.log.append(fetches.page_log(batch_df).select("*", batch_month()))
        affected_log_df = skew_safe_join(
            self.log.read(months), affected_keys_df, REGION_MONTH_KEY, "left_semi"
        )
        status_df = fetches.get_region_month_status(
            fetches.fetch_status(fetches.merge_page_logs(affected_log_df))
        )
        ready_df = status_df.selectExpr(
            "*", "fetch_id AS ready_fetch_id", "landed_items AS ready_items"
        )
        self.status.update(
            affected_keys_df, months, ready_df.select("*", batch_month())
        )
        group_keys = [*REGION_MONTH_KEY, "batch_month"]
        compact_state(
            self.log, months, lambda log_df: fetches.merge_page_logs(log_df, group_keys)
        )

    def result(self) -> DataFrame:
        return self.status.read().drop("batch_month")


class FetchHealth(StreamingJob):
    """Counts requests, failures and retries in ten-minute windows and flags outages.

    Each request is counted exactly once, even if it is late or duplicated. Requests are stored
    with their day, so a batch recomputes its affected windows from only the matching days.
    """

    name = "fetch_health"
    schema = schemas.REQUESTS_SCHEMA
    columns = ("request_id", "fetched_at", "status_code", "attempt")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.seen = lake.table(
            "state/seen_requests", _SEEN_REQUESTS_SCHEMA, MONTH_COLUMNS
        )
        self.windows = lake.table("fetch_health", _WINDOWS_SCHEMA, MONTH_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        epoch_seconds = unix_seconds("fetched_at")
        day = utc_date("fetched_at")
        return stream_df.select(
            "request_id",
            timestamp_seconds(
                epoch_seconds - pmod(epoch_seconds, WINDOW_SECONDS)
            ).alias("window_start"),
            unix_date(day).alias("day"),
            fetches.failed().alias("failed"),
            (col("attempt") > 1).alias("retry"),
            year(day).alias("year"),
            month(day).alias("month"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        months = self.seen.append(batch_df.distinct())
        windows_df = batch_df.select("window_start", "day").distinct()
        affected_windows_df, days = prepare_lookup_with_metric(
            windows_df, collect_set("day")
        )
        affected_windows_df = affected_windows_df.select("window_start")
        seen_df = self.seen.read(months).filter(col("day").isin(days))
        counts_df = (
            skew_safe_join(
                seen_df, affected_windows_df, affected_windows_df.columns, "left_semi"
            )
            .distinct()
            .groupBy("window_start", *MONTH_COLUMNS)
            .agg(
                count("*").alias("n_requests"),
                count_if("failed").alias("n_failed"),
                count_if("retry").alias("n_retries"),
            )
        )
        is_outage = expr(
            f"n_failed >= {ALERT_MIN_FAILURES} AND 2 * n_failed >= n_requests"
        )
        self.windows.update(
            affected_windows_df, months, counts_df.withColumn("alert", is_outage)
        )
        # Sort by day so that compacted files can still be skipped using min/max statistics.
        compact_state(self.seen, months, lambda df: df.distinct().orderBy("day"))

    def result(self) -> DataFrame:
        return self.windows.read().drop(*MONTH_COLUMNS)
