"""End-to-end refresh pipeline, from API pages through the raw zone to the curated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from deedmill.functions.months import (
    month_range,
    previous_month_key,
    format_month_range,
)
from deedmill.lake import Lake
from deedmill.operators.joins import skew_safe_join, prepare_lookup_with_metric
from deedmill.plans.collect import collect
from deedmill.plans.load import load_documents
from deedmill.plans.reload import restate


def refresh_month(
    lake: Lake,
    month: str,
    requests: DataFrame,
    regions: DataFrame,
    allow_empty: bool = False,
) -> DataFrame:
    """Collect one month, then overwrite its partition from all of its raw zone documents.

    Raises ``EmptyReloadError`` if there are no trades, unless ``allow_empty`` is set. Returns the
    result of :func:`~deedmill.plans.collect.collect`.
    """
    outcome = collect(lake, requests, regions, [month])
    restate(lake, month, lake.zone.read([month]), allow_empty)
    return outcome


def reload_months(lake: Lake, months: Sequence[str]) -> None:
    """Overwrite the given months from the raw zone. Months with no trades are left unchanged."""
    load_documents(
        lake, format_month_range(months), lake.zone.read(months), lake.trades.replace
    )


def refresh_months(
    lake: Lake, months: Sequence[str], requests: DataFrame, regions: DataFrame
) -> None:
    """Collect and reload several months in one pass over the data."""
    collect(lake, requests, regions, months)
    reload_months(lake, months)


def backfill(
    lake: Lake,
    start_month: str,
    end_month: str,
    requests: DataFrame,
    regions: DataFrame,
) -> None:
    """Refresh the months from ``start_month`` to ``end_month``, inclusive."""
    refresh_months(lake, month_range(start_month, end_month), requests, regions)


def replay_runs(
    lake: Lake, runs: DataFrame, requests: DataFrame, regions: DataFrame
) -> None:
    """Replay the successful daily runs, each of which loads the month before its run date.

    A later complete fetch overwrites an earlier one, so all runs can be replayed in one batch.
    """
    successful_runs = runs.filter(
        "run_state = 'success' AND interval_start IS NOT NULL"
    )
    month = previous_month_key("interval_start").alias("deal_ymd")
    run_keys, months = prepare_lookup_with_metric(
        successful_runs.select("run_id", month), collect_set("deal_ymd")
    )
    if months:
        scheduled_requests = skew_safe_join(
            requests, run_keys, run_keys.columns, "left_semi"
        )
        collect(lake, scheduled_requests, regions, months, many_runs=True)
        reload_months(lake, months)
