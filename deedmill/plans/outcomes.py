"""Classify refresh runs by what they collected, so stale documents are not mistaken for fresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, when

from deedmill.functions.months import batch_month, previous_month_key
from deedmill.lake import Lake
from deedmill.operators.fetches import fetch_status, page_log, get_region_month_status
from deedmill.operators.joins import skew_safe_join
from deedmill.schemas import REGION_MONTH_KEY
from deedmill.sources.partitioned import PartitionedTable
from deedmill.workspace import checkpoint

# Run outcomes: none, some or all of the listed regions it requested were collected.
OUTAGE = "outage"
PARTIAL = "partial"
SUCCESS = "success"

_OUTCOMES_SCHEMA = """
    run_id bigint, deal_ymd string, n_requested bigint, n_collected bigint, n_items bigint,
    n_carried bigint, outcome string, batch_month int
"""
_ATTEMPTS_SCHEMA = """
    run_id bigint, interval_start timestamp, deal_ymd string, lawd_cd string, landed_items bigint,
    batch_month int
"""


def get_outcome_table(lake: Lake) -> PartitionedTable:
    """Return the outcome table: one row per evaluated run, partitioned by the month it loaded."""
    return lake.table("run_outcomes", _OUTCOMES_SCHEMA, ["batch_month"])


def _get_region_attempts(
    runs: DataFrame, requests: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the collected item count per run and requested listed region (null on failure)."""
    run_requests = skew_safe_join(requests, runs, ["run_id", "deal_ymd"], "left_semi")
    group_keys = ["run_id", *REGION_MONTH_KEY]
    pages = checkpoint(
        page_log(
            skew_safe_join(run_requests, regions, ["lawd_cd"], "left_semi"), group_keys
        )
    )
    status = get_region_month_status(fetch_status(pages, group_keys), group_keys)
    return skew_safe_join(
        status.select("run_id", "lawd_cd", "landed_items"), runs, ["run_id"]
    )


def _evaluate_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute each run's outcome; ``n_carried`` counts regions collected earlier but not by it."""
    collected = attempts.filter("landed_items IS NOT NULL")
    first_collected = collected.groupBy(*REGION_MONTH_KEY).agg(
        F.min("interval_start").alias("first_start")
    )
    counts = (
        skew_safe_join(attempts, first_collected, REGION_MONTH_KEY, "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_requested"),
            count("landed_items").alias("n_collected"),
            F.sum("landed_items").alias("n_items"),
            expr(
                "count(if(first_start < interval_start, landed_items, NULL)) AS n_renewed"
            ),
        )
    )
    new_region_counts = first_collected.groupBy(
        "deal_ymd", col("first_start").alias("interval_start")
    ).count()
    # Run rows have a null count, so they sort before regions first collected at the same start.
    cumulative_window = Window.partitionBy("deal_ymd").orderBy(
        "interval_start", asc_nulls_first("count")
    )
    outcome = when(col("n_collected") == 0, OUTAGE)
    outcome = outcome.when(expr("n_collected < n_requested"), PARTIAL).otherwise(
        SUCCESS
    )
    return (
        runs.unionByName(new_region_counts, allowMissingColumns=True)
        .withColumn("n_earlier", F.sum("count").over(cumulative_window))
        .filter("count IS NULL")
        .join(counts, "run_id", "left")
        .fillna(0, [*counts.columns[1:], "n_earlier"])
        .withColumns({"n_carried": expr("n_earlier - n_renewed"), "outcome": outcome})
    )


def log_outcomes(
    lake: Lake, runs: DataFrame, requests: DataFrame, regions: DataFrame
) -> DataFrame:
    """Evaluate ``runs`` from their own requests for the month before their ``interval_start``.

    Upserts the outcomes by run ID and returns the stored rows. Per-region results are also
    persisted, so later runs do not need to reread these requests.
    """
    outcome_table = get_outcome_table(lake)
    attempt_table = lake.table("run_regions", _ATTEMPTS_SCHEMA, ["batch_month"])
    month = previous_month_key("interval_start").alias("deal_ymd")
    runs_with_month = runs.select("run_id", "interval_start", month).select(
        "*", batch_month()
    )
    run_keys, partitions = outcome_table.keys_of(
        runs_with_month, runs_with_month.columns
    )
    run_ids = run_keys.select("run_id")
    attempt_table.update(
        run_ids, partitions, _get_region_attempts(run_keys, requests, regions)
    )
    outcome_table.update(
        run_ids, partitions, _evaluate_runs(run_keys, attempt_table.read(partitions))
    )
    return skew_safe_join(
        outcome_table.read(partitions), run_ids, ["run_id"], "left_semi"
    ).drop("batch_month")
