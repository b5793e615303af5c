"""Collection reports: retries, runs, and raw zone coverage and freshness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from deedmill.functions.months import previous_month_key, utc_date
from deedmill.operators.fetches import (
    PAGE_KEY,
    failed,
    fetch_status,
    page_log,
    get_region_month_status,
    region_months,
)
from deedmill.operators.joins import join_lookup
from deedmill.schemas import REGION_MONTH_KEY
from deedmill.sources.service import MAX_ATTEMPTS
from deedmill.workspace import checkpoint


def summarize_retries_by_day(requests: DataFrame) -> DataFrame:
    """Count page call outcomes by UTC start date. A call comprises all requests for one page."""
    calls = (
        requests.select("request_id", *PAGE_KEY, "attempt", "fetched_at", "status_code")
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            utc_date(F.min("fetched_at")).alias("fetch_date"),
            count("*").alias("tries"),
            count_if(isnull("status_code")).alias("network_errors"),
            bool_or(~failed()).alias("answered"),
            bool_or(~failed() & (col("attempt") == 1)).alias("at_once"),
        )
    )
    succeeded = col("answered")
    succeeded_first_try = col("at_once")
    retries_exhausted = col("tries") >= MAX_ATTEMPTS
    return calls.groupBy("fetch_date").agg(
        count("*").alias("n_calls"),
        F.sum("tries").alias("n_requests"),
        F.sum("network_errors").alias("n_network_errors"),
        count_if(succeeded_first_try).alias("n_first_try"),
        count_if(succeeded & ~succeeded_first_try).alias("n_recovered"),
        count_if(~succeeded & retries_exhausted).alias("n_gave_up"),
        count_if(~succeeded & ~retries_exhausted).alias("n_open"),
    )


def summarize_requests_by_run(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each run's target month and request counts."""
    run_months = runs.select(
        "run_id", "run_state", previous_month_key("interval_start").alias("deal_ymd")
    )
    distinct_requests = requests.select(
        "request_id", "run_id", *REGION_MONTH_KEY, "status_code"
    ).distinct()
    request_counts = (
        join_lookup(
            distinct_requests,
            run_months.selectExpr("run_id", "deal_ymd AS due_month"),
            ["run_id"],
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_requests"),
            count_if(failed()).alias("n_failed"),
            count_distinct("lawd_cd").alias("n_regions"),
            count_if(expr("NOT deal_ymd <=> due_month")).alias("n_other_month"),
        )
    )
    return run_months.join(request_counts, "run_id", "left").fillna(0)


def compute_raw_zone_coverage(
    regions: DataFrame, uploads: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Classify each listed or uploaded region-month as ``landed``, ``missing`` or ``unlisted``."""
    expected = region_months(regions, months).withColumn("listed", lit(True))
    landed = (
        uploads.filter(col("deal_ymd").isin(*months))
        .groupBy(*REGION_MONTH_KEY)
        .agg(count("*").alias("n_uploads"), F.max("landed_at").alias("last_landed_at"))
    )
    status = when(isnull("listed"), "unlisted").when(isnull("n_uploads"), "missing")
    return expected.join(landed, REGION_MONTH_KEY, "full").select(
        *REGION_MONTH_KEY,
        status.otherwise("landed").alias("status"),
        coalesce("n_uploads", lit(0)).alias("n_uploads"),
        "last_landed_at",
    )


def find_stale_documents(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the region-months whose latest complete fetch never landed in the raw zone."""
    fetched = get_region_month_status(fetch_status(checkpoint(page_log(requests))))
    landed = uploads.groupBy(*REGION_MONTH_KEY).agg(
        F.max("landed_at").alias("landed_at")
    )
    return (
        fetched.filter("n_complete > 0")
        .join(landed, REGION_MONTH_KEY, "left")
        .filter("landed_at IS NULL OR landed_at < fetched_at")
        .selectExpr(
            *REGION_MONTH_KEY,
            "if(landed_at IS NULL, 'never_landed', 'stale') AS status",
            "fetch_id",
            "fetched_at",
            "landed_items AS fetched_items",
            "landed_at",
        )
    )
