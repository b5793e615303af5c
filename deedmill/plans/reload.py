"""Reload the curated table from raw documents.

Source data keeps changing after a month ends: sales are reported late, corrected or withdrawn.
Months are therefore overwritten rather than appended to, and every job here is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from deedmill.functions.months import parse_month
from deedmill.lake import Lake
from deedmill.operators.cleaning import clean, deduplicate_trades, validate_items
from deedmill.operators.documents import (
    explode_document_items,
    get_document_status,
    is_invalid_document,
    parse_documents,
)
from deedmill.operators.joins import prepare_lookup, skew_safe_join
from deedmill.plans.load import (
    EmptyReloadError,
    load_documents,
    quarantine_rejected_items,
)
from deedmill.schemas import REGION_MONTH_KEY
from deedmill.session import run_concurrently
from deedmill.sources.partitioned import PartitionedTable
from deedmill.workspace import cached


def replace_month(
    table: PartitionedTable, month: str, trades: DataFrame, allow_empty: bool = False
) -> None:
    """Overwrite one month after checking that ``trades`` is non-empty and all in that month."""
    partition = parse_month(month)
    batch_partitions = table.partitions_of(trades)
    if batch_partitions - {partition}:
        raise ValueError(
            f"the reload of {month} has rows of other months: {batch_partitions - {partition}}"
        )
    if not batch_partitions and not allow_empty:
        raise EmptyReloadError(
            f"the reload of {month} has no rows and may not empty the month"
        )
    table.replace(trades, [partition])


def restate(
    lake: Lake, month: str, documents: DataFrame, allow_empty: bool = False
) -> None:
    """Overwrite one month of the curated table with the trades in that month's ``documents``."""
    overwrite_month = partial(lake.trades.replace, partitions=[parse_month(month)])
    load_documents(
        lake,
        month,
        documents.filter(col("deal_ymd") == month),
        overwrite_month,
        allow_empty,
    )


def rebuild(lake: Lake, documents: DataFrame, allow_empty: bool = False) -> None:
    """Rebuild the curated table from one document per region-month.

    New partitions are written before obsolete ones are cleared, so a failed write loses no data.
    Input with no trades can truncate a non-empty table only if ``allow_empty`` is set.
    """
    allow_empty = allow_empty or not lake.trades.partitions()
    load_documents(lake, "rebuild", documents, lake.trades.replace_all, allow_empty)


def curate(lake: Lake, month: str) -> None:
    """Write all distinct trades from a month's raw files, without validating their dates.

    Intended for an empty table. In a populated table, a single misdated row would overwrite the
    entire partition it falls in; use :func:`restate` instead.
    """
    parse_month(month)
    items = explode_document_items(parse_documents(lake.zone.read([month])))
    lake.trades.replace(deduplicate_trades(clean(items)))


def restate_regions(
    lake: Lake, documents: DataFrame, load_name: str = "regions"
) -> None:
    """Overwrite only the region-months in ``documents``, preserving other rows in their partitions.

    Documents that are unreadable or have fewer items than declared overwrite nothing and are
    recorded as ``skipped``. Items with a mismatched region code are quarantined.
    """
    with cached(parse_documents(documents.select(*REGION_MONTH_KEY, "body"))) as parsed:
        status = get_document_status(parsed)
        valid_keys = prepare_lookup(
            status.filter(~is_invalid_document()).select(*REGION_MONTH_KEY)
        )

        validated = validate_items(
            explode_document_items(
                skew_safe_join(parsed, valid_keys, REGION_MONTH_KEY, "left_semi")
            )
        )
        mismatch_reason = when(
            ~col("sgg_code").eqNullSafe(col("lawd_cd")), "other_region"
        )
        validated = validated.withColumn("reason", coalesce("reason", mismatch_reason))
        overwrite_keys = valid_keys.filter(
            col("deal_ymd").rlike(r"\A[0-9]{6}\z")
        ).selectExpr(
            "try_cast(left(deal_ymd, 4) AS int) AS year",
            "try_cast(right(deal_ymd, 2) AS int) AS month",
            "lawd_cd AS sgg_code",
        )
        trades = deduplicate_trades(validated.filter("reason IS NULL"))
        run_concurrently(
            lake.spark,
            lambda: lake.trades.update(
                overwrite_keys, lake.trades.partitions_of(overwrite_keys), trades
            ),
            lambda: quarantine_rejected_items(lake, load_name, validated),
            lambda: lake.record(
                "skipped", load_name, status.filter(is_invalid_document())
            ),
        )
