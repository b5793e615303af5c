"""Scheduled daily job that ingests data from the live service."""

import datetime
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from deedmill.functions.months import get_previous_month
from deedmill.lake import Lake
from deedmill.plans.collect import collect, append_snapshots
from deedmill.plans.fetch import fetch_months
from deedmill.plans.outcomes import OUTAGE, PARTIAL, log_outcomes
from deedmill.plans.refresh import refresh_month, reload_months
from deedmill.plans.summary import refresh_summary_months
from deedmill.sources.catalog import publish
from deedmill.sources.service import Service


class IncompleteRunError(RuntimeError):
    """Raised when a run fails to collect all of the requested region-months."""

    def __init__(self, n_collected: int, n_requested: int):
        super().__init__(
            f"only {n_collected} of {n_requested} region-months could be collected"
        )


def _utc_midnight(day: datetime.date) -> datetime.datetime:
    return datetime.datetime.combine(day, datetime.time(tzinfo=datetime.UTC))


def _utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.UTC)


@contextmanager
def logged_run(lake: Lake, run_date: datetime.date | None = None) -> Iterator[int]:
    """Yield a run ID and log the run's final state to ``job_runs``. Exceptions propagate."""
    run_record = {
        "run_id": time.time_ns() // 1_000,
        "run_type": "scheduled" if run_date else "manual",
        "interval_start": run_date and _utc_midnight(run_date),
        "started_at": _utc_now(),
        "run_state": "failed",
    }
    try:
        yield run_record["run_id"]
        run_record["run_state"] = "success"
    finally:
        columns = {name: lit(value) for name, value in run_record.items()}
        lake.log(
            "job_runs",
            lake.spark.range(1).withColumns({**columns, "ended_at": lit(_utc_now())}),
        )


def _fetch_and_log(
    lake: Lake, service: Service, regions: DataFrame, months: Sequence[str], run_id: int
) -> DataFrame:
    requests = fetch_months(service, regions, months, run_id)
    lake.log("api_pages", requests)
    return requests


def run_daily(
    lake: Lake,
    service: Service,
    regions: DataFrame,
    run_date: datetime.date,
    allow_empty: bool = False,
    keep_history: bool = False,
    publish_as: str | None = None,
) -> None:
    """Fetch the month before ``run_date`` and overwrite it in the curated and summary tables.

    Every request is logged to ``api_pages`` and the run's outcome to ``run_outcomes``. If no region
    is fetched completely, nothing is landed or loaded. If only some are, those are loaded and the
    others keep their previous documents. Both cases raise :class:`IncompleteRunError`.
    With ``keep_history``, the fetched items are also appended to ``raw_items``.
    """
    month = get_previous_month(run_date)
    with logged_run(lake, run_date) as run_id:
        requests = _fetch_and_log(lake, service, regions, [month], run_id)
        interval_start = lit(_utc_midnight(run_date)).alias("interval_start")
        run_df = lake.spark.range(1).select(lit(run_id).alias("run_id"), interval_start)
        run_result = log_outcomes(lake, run_df, requests, regions).first()
        if run_result.outcome != OUTAGE:
            collect_result = refresh_month(lake, month, requests, regions, allow_empty)
            refresh_summary_months(lake, [month])
            if keep_history:
                append_snapshots(lake, collect_result, [month])
            if publish_as:
                publish(lake.trades, publish_as)
        if run_result.outcome in (OUTAGE, PARTIAL):
            raise IncompleteRunError(run_result.n_collected, run_result.n_requested)


def run_months(
    lake: Lake, service: Service, regions: DataFrame, months: Sequence[str]
) -> None:
    """Fetch and overwrite several months in one manual run, raising like :func:`run_daily` if incomplete."""
    with logged_run(lake) as run_id:
        collect_result = collect(
            lake,
            _fetch_and_log(lake, service, regions, months, run_id),
            regions,
            months,
        )
        n_collected, n_requested = collect_result.agg(
            count("fetch_id"), count("*")
        ).first()
        if n_collected:
            reload_months(lake, months)
            refresh_summary_months(lake, months)
        if not 0 < n_collected == n_requested:
            raise IncompleteRunError(n_collected, n_requested)
