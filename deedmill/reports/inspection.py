"""Health checks for a live lake, intended to be scheduled after the load jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from deedmill.functions.months import parse_month, format_month_range
from deedmill.lake import Lake
from deedmill.operators.cleaning import accepted
from deedmill.operators.documents import (
    explode_document_items,
    get_document_status,
    is_invalid_document,
    parse_documents,
)
from deedmill.operators.fetches import region_months
from deedmill.reports.quality import check_partition_health
from deedmill.reports.revisions import compute_pending_changes
from deedmill.schemas import COUNT_ONLY_ITEM_STRUCT, MONTH_COLUMNS, REGION_MONTH_KEY
from deedmill.session import run_concurrently
from deedmill.workspace import checkpoint


def inspect_lake(
    lake: Lake, regions: DataFrame, months: Sequence[str]
) -> dict[str, int]:
    """Run health checks on the given months, record the findings and return their count per check.

    Missing and invalid documents must be re-fetched, out-of-sync region-months must be restated,
    and unhealthy partitions must be repaired or, if their row count is low, reloaded.
    """
    documents = lake.zone.read(months)
    trades = lake.trades.read(map(parse_month, months))
    status = checkpoint(
        get_document_status(parse_documents(documents, COUNT_ONLY_ITEM_STRUCT))
    )
    changes = compute_pending_changes(
        accepted(explode_document_items(parse_documents(documents))), trades
    )
    is_unhealthy = "is_thin OR n_repeats > 0 OR n_misplaced > 0"
    findings = {
        "missing_documents": region_months(regions, months).join(
            status, REGION_MONTH_KEY, "left_anti"
        ),
        "unsound_documents": status.filter(is_invalid_document()),
        "out_of_sync": changes.groupBy(*MONTH_COLUMNS, "sgg_code").count(),
        "damaged_partitions": check_partition_health(trades, regions).filter(
            is_unhealthy
        ),
    }
    tasks = [
        partial(lake.record, name, format_month_range(months), df)
        for name, df in findings.items()
    ]
    return dict(zip(findings, run_concurrently(lake.spark, *tasks), strict=True))
