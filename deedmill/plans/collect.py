"""Assemble logged API pages into documents in the raw zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from deedmill.functions.months import format_month_range
from deedmill.lake import Lake
from deedmill.operators.documents import (
    explode_document_items,
    get_document_status,
    parse_documents,
)
from deedmill.operators.fetches import (
    build_pruned_page_log,
    build_document_fragments,
    page_log,
    get_latest_complete_pages,
    region_months,
)
from deedmill.operators.joins import prepare_lookup, join_lookup, skew_safe_join
from deedmill.schemas import (
    COUNT_ONLY_ITEM_STRUCT,
    DETAIL_FIELDS,
    FETCH_KEY,
    ITEM_FIELDS,
    REGION_MONTH_KEY,
    build_string_struct,
)
from deedmill.session import run_concurrently
from deedmill.sources.raw_zone import build_document_dir
from deedmill.workspace import checkpoint


def collect(
    lake: Lake,
    requests: DataFrame,
    regions: DataFrame,
    months: Sequence[str],
    many_runs: bool = False,
) -> DataFrame:
    """Write the latest complete fetch of each requested region-month to the raw zone as JSON.

    Returns the requested region-months with the ``fetch_id`` that was written. Those without a
    complete fetch have a null ID, keep their previous document and are recorded as ``uncollected``.
    Set ``many_runs`` when most fetches in ``requests`` are superseded, to save time by not parsing them.
    """
    load_name = format_month_range(months)
    month_requests = requests.filter(col("deal_ymd").isin(*months))
    if many_runs:
        log = build_pruned_page_log(month_requests, regions)
    else:
        log = page_log(
            skew_safe_join(month_requests, regions, ["lawd_cd"], "left_semi")
        )
    pages = prepare_lookup(get_latest_complete_pages(log))
    landed_fetches = pages.filter("page_no = 1").select(*FETCH_KEY)
    collect_result = region_months(regions, months).join(
        landed_fetches, REGION_MONTH_KEY, "left"
    )
    uncollected = collect_result.filter("fetch_id IS NULL").select(*REGION_MONTH_KEY)
    run_concurrently(
        lake.spark,
        lambda: lake.zone.put_pieces(build_document_fragments(pages, month_requests)),
        lambda: lake.record("uncollected", load_name, uncollected),
    )
    return collect_result


def restore_raw_zone(lake: Lake, requests: DataFrame) -> DataFrame:
    """Write the latest complete fetch of every logged region-month to the raw zone, with no region filter.

    Returns each written ``fetch_id`` with its item count and its file's name, size and hash.
    """
    pages = prepare_lookup(get_latest_complete_pages(build_pruned_page_log(requests)))
    lake.zone.put_pieces(build_document_fragments(pages, requests))
    return lake.zone.describe(pages.filter("page_no = 1")).selectExpr(
        *FETCH_KEY, "object_key", "landed_items AS n_items", "body_bytes", "body_sha256"
    )


def append_snapshots(
    lake: Lake, collect_result: DataFrame, months: Sequence[str]
) -> None:
    """Append the items just written by :func:`collect` to ``raw_items``.

    The raw zone keeps only the latest document, so the revision reports rely on this history.
    """
    landed_keys = collect_result.filter("fetch_id IS NOT NULL").select(
        *REGION_MONTH_KEY
    )
    documents = join_lookup(
        lake.zone.read(months), landed_keys, REGION_MONTH_KEY, "left_semi"
    )
    items = explode_document_items(
        parse_documents(documents, build_string_struct([*ITEM_FIELDS, *DETAIL_FIELDS]))
    )
    timestamped_items = items.withColumn("fetched_at", current_timestamp())
    item_id = xxhash64("fetched_at", monotonically_increasing_id())
    lake.log("raw_items", timestamped_items.withColumn("item_id", item_id))


def build_collection_report(
    lake: Lake, collect_result: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Enrich the result of :func:`collect` with each written document's directory and read-back counts."""
    document_status = checkpoint(
        get_document_status(
            parse_documents(lake.zone.read(months), COUNT_ONLY_ITEM_STRUCT)
        )
    )
    is_landed = isnotnull("fetch_id")
    return collect_result.join(document_status, REGION_MONTH_KEY, "left").select(
        *FETCH_KEY,
        when(is_landed, col("total_count")).alias("total_count"),
        when(is_landed, col("n_items")).alias("n_items"),
        when(is_landed, build_document_dir(*map(col, REGION_MONTH_KEY))).alias(
            "folder"
        ),
    )
