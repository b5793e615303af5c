"""Run each batch job from a directory of input tables into a scratch lake and return the result.

These are dry runs: they show what a job would do without modifying a production lake.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deedmill.lake import Lake
from deedmill.operators import cleaning
from deedmill.operators.versions import get_latest_snapshots
from deedmill.plans import collect, load, maintenance, merge, refresh, reload, summary
from deedmill.plans.outcomes import log_outcomes
from deedmill.plans.widening import evolve_schema
from deedmill.schemas import (
    CURATED_SCHEMA,
    MONTH_COLUMNS,
    REGION_MONTH_KEY,
    TRADE_COLUMNS,
)
from deedmill.session import run_concurrently
from deedmill.sources.catalog import publish
from deedmill.sources.inputs import read_input, read_latest_uploads, read_pages
from deedmill.sources.partitioned import PartitionedTable
from deedmill.workspace import checkpoint, new_scratch_path

DEFAULT_MONTH = "202505"

_log = logging.getLogger(__name__)


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with its curated table seeded from the ``curated_trades`` input."""
    lake = Lake.scratch(spark)
    lake.trades.overwrite(read_input(spark, data_dir, "curated_trades"))
    return lake


def register_curated_table(lake: Lake) -> str:
    """Register the curated table in the catalog under a unique name and return that name."""
    table_name = f"trades_{uuid.uuid4().hex}"
    publish(lake.trades, table_name)
    return table_name


def _prepare_lake_and_batch(
    spark: SparkSession, data_dir: str, build_batch: Callable[[], DataFrame]
) -> list:
    """Create a seeded lake and build its input batch concurrently."""
    return run_concurrently(
        spark, lambda: create_lake_with_history(spark, data_dir), build_batch
    )


def _read_latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_snapshots(read_input(spark, data_dir, "raw_items"))


def _read_latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_trades(
        cleaning.accepted(_read_latest_items(spark, data_dir))
    )


def _read_requests_and_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_pages(spark, data_dir), read_input(spark, data_dir, "regions")


@contextmanager
def _suppress_empty_reload() -> Iterator[None]:
    """Log and suppress ``EmptyReloadError``; the unchanged table is still a valid result."""
    try:
        yield
    except load.EmptyReloadError as exc:
        _log.warning("%s", exc)


def monthly_refresh(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Collect a month on top of its existing documents, reload it and return the curated table."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: lake.trades.overwrite(read_input(spark, data_dir, "curated_trades")),
        lambda: lake.zone.put(read_latest_uploads(spark, data_dir, month)),
    )
    with _suppress_empty_reload():
        refresh.refresh_month(lake, month, *_read_requests_and_regions(spark, data_dir))
    return lake.trades.read()


def daily_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the successful daily runs into an empty lake and return the curated table."""
    lake = Lake.scratch(spark)
    runs = read_input(spark, data_dir, "job_runs")
    refresh.replay_runs(lake, runs, *_read_requests_and_regions(spark, data_dir))
    return lake.trades.read()


def refresh_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run by what it collected and return the outcome log."""
    runs = read_input(spark, data_dir, "job_runs")
    return log_outcomes(
        Lake.scratch(spark), runs, *_read_requests_and_regions(spark, data_dir)
    )


def backfill_months(
    spark: SparkSession, data_dir: str, first: str = "202501", last: str = "202604"
) -> DataFrame:
    """Collect and reload a range of months and return the curated table."""
    lake = create_lake_with_history(spark, data_dir)
    refresh.backfill(lake, first, last, *_read_requests_and_regions(spark, data_dir))
    return lake.trades.read()


def collect_month(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Collect one month and report the document landed for each listed region."""
    lake = Lake.scratch(spark)
    outcome = collect.collect(
        lake, *_read_requests_and_regions(spark, data_dir), [month]
    )
    return collect.build_collection_report(lake, outcome, [month]).drop("deal_ymd")


def rebuild_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw zone from the request log and return its file listing."""
    return collect.restore_raw_zone(Lake.scratch(spark), read_pages(spark, data_dir))


def land_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all uploads in the raw zone and return its inventory."""
    zone = Lake.scratch(spark).zone
    zone.land(read_input(spark, data_dir, "raw_documents"))
    return zone.inventory()


def curate_month(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Load all distinct trades from one month's raw files into a new table and return it."""
    lake = Lake.scratch(spark)
    lake.zone.put(read_latest_uploads(spark, data_dir, month))
    reload.curate(lake, month)
    return lake.trades.read()


def restate_month(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Overwrite one month from its latest raw documents and return the curated table."""
    lake, documents = _prepare_lake_and_batch(
        spark, data_dir, lambda: read_latest_uploads(spark, data_dir, month)
    )
    with _suppress_empty_reload():
        reload.restate(lake, month, documents)
    return lake.trades.read()


def restate_region_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each region-month that has a valid document and return the curated table."""
    lake, documents = _prepare_lake_and_batch(
        spark, data_dir, lambda: read_latest_uploads(spark, data_dir)
    )
    reload.restate_regions(lake, documents)
    return lake.trades.read()


def rebuild_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated table from the latest raw documents and return it."""
    lake = Lake.scratch(spark)
    reload.rebuild(lake, read_latest_uploads(spark, data_dir))
    return lake.trades.read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full load's monthly counts of read, quarantined, duplicate and written items."""
    lake = Lake.scratch(spark)
    reload.rebuild(lake, read_latest_uploads(spark, data_dir))
    return lake.recorded("audit").select("deal_ymd", *load.AUDIT_COUNT_COLUMNS)


def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid items to a table and return the quarantined ones with their rejection reason."""
    lake = Lake.scratch(spark)
    target = lake.table("accepted_items", CURATED_SCHEMA, MONTH_COLUMNS)
    load.write_or_quarantine_items(
        lake, "items", read_input(spark, data_dir, "raw_items"), target
    )
    columns = [
        "item_id",
        *REGION_MONTH_KEY,
        *cleaning.DATE_PART_COLUMNS,
        "deal_date",
        "reason",
    ]
    return lake.recorded("quarantine").select(*columns)


def overwrite_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every month partition in an unvalidated batch and return the curated table."""
    lake, items = _prepare_lake_and_batch(
        spark, data_dir, lambda: _read_latest_items(spark, data_dir)
    )
    lake.trades.replace(cleaning.deduplicate_trades(cleaning.clean(items)))
    return lake.trades.read()


def append_new_trades(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Append the same batch repeatedly to simulate redelivery and return the curated table."""
    trades = _read_latest_trades(spark, data_dir)
    lake, batch = _prepare_lake_and_batch(spark, data_dir, lambda: checkpoint(trades))
    for _ in range(num_deliveries):
        merge.append_new_rows(lake.trades, batch)
    return lake.trades.read()


def upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each sale and return the curated table."""
    items = read_input(spark, data_dir, "raw_items")
    lake = create_lake_with_history(spark, data_dir)
    merge.upsert(lake.trades, items)
    return lake.trades.read()


def repair_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the curated table, move misplaced rows to the right partition and return it."""
    table = create_lake_with_history(spark, data_dir).trades
    maintenance.repair_table(table)
    return table.read()


def widen_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the complex code and cancellation columns to the published table and return it."""
    lake = create_lake_with_history(spark, data_dir)
    table_name = register_curated_table(lake)
    evolve_schema(lake, read_input(spark, data_dir, "raw_items"), table_name)
    return spark.table(table_name)


def write_by_deal_parts(
    spark: SparkSession,
    data_dir: str,
    partition_by: tuple[str, ...] = ("deal_year", "deal_month"),
    target: str | None = None,
) -> DataFrame:
    """Write and return the latest items, partitioned by reported (possibly invalid) date parts."""
    date_parts = cleaning.build_spec_columns(cleaning.DATE_PARTS_SPEC)
    trades = (
        cleaning.clean(_read_latest_items(spark, data_dir))
        .select(*TRADE_COLUMNS, *date_parts)
        .distinct()
    )
    table = PartitionedTable(
        spark, target or new_scratch_path(spark, "table"), trades.schema, partition_by
    )
    table.overwrite(trades)
    return table.read()


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the months covered by the latest snapshots and return the summary table."""
    lake = Lake.scratch(spark)
    _, reloaded_trades = run_concurrently(
        spark,
        lambda: summary.build_summary(
            lake, read_input(spark, data_dir, "curated_trades")
        ),
        lambda: _read_latest_trades(spark, data_dir),
    )
    summary.refresh_summary(lake, reloaded_trades)
    return summary.get_summary_table(lake).read()
