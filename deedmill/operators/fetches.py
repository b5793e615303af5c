"""Reassemble paginated responses: identify complete fetches and extract their items.

Completeness is checked on a narrow page log. Page bodies are reread only for the latest complete
fetches, so items from superseded fetches are never shuffled.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from deedmill.functions.xml_json import page_to_json_fragment
from deedmill.operators.joins import prepare_lookup, join_lookup, skew_safe_join
from deedmill.operators.pages import (
    deduplicate_requests,
    explode_page_items,
    parse_pages,
    extract_root_element,
)
from deedmill.operators.versions import get_latest_versions
from deedmill.schemas import (
    COUNT_ONLY_ITEM_STRUCT,
    FETCH_KEY,
    ITEM_COLUMNS,
    REGION_MONTH_KEY,
)
from deedmill.sources.service import MAX_ATTEMPTS
from deedmill.workspace import checkpoint

PAGE_KEY = [*FETCH_KEY, "page_no"]
PAGE_LOG_SCHEMA = """
    deal_ymd string, lawd_cd string, fetch_id bigint, page_no int, requested_at timestamp,
    answer struct<
        fetched_at: timestamp, request_id: bigint, total_count: int, page_size: int, n_items: int>
"""

# Split long page ranges into blocks so that a large fetch is spread across tasks.
_BLOCK_PAGES = 65_536
_FRAGMENTS_PER_BATCH = 16
_FETCH_ORDER = ["fetched_at", "fetch_id"]


def region_months(regions: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return the region-months to fetch: the cross product of distinct regions and ``months``."""
    month_col = explode(lit(list(months)).cast("array<string>")).alias("deal_ymd")
    return regions.select("lawd_cd").distinct().select(month_col, "lawd_cd")


def failed() -> Column:
    """Check whether a request failed with a network error or a non-200 status."""
    return ~col("status_code").eqNullSafe(200)


def page_log(requests: DataFrame, scope: Sequence[str] = REGION_MONTH_KEY) -> DataFrame:
    """Return one row per page with its last request time and latest valid response (``answer``).

    A valid response has status 200 and well-formed XML with a total count and a page size.
    Throughout this module, fetches are identified and compared within each ``scope`` group.
    """
    page_key = [*scope, "fetch_id", "page_no"]
    body = when(col("status_code") == 200, col("body")).alias("body")
    parsed_pages = parse_pages(
        requests.select(*page_key, "fetched_at", "request_id", body),
        COUNT_ONLY_ITEM_STRUCT,
    )
    response = struct(
        "fetched_at",
        "request_id",
        "total_count",
        "page_size",
        size("items").alias("n_items"),
    )
    valid_response = when(expr("total_count >= 0 AND page_size >= 1"), response).alias(
        "answer"
    )
    logs = parsed_pages.select(
        *page_key, col("fetched_at").alias("requested_at"), valid_response
    )
    return merge_page_logs(logs, scope)


def merge_page_logs(
    logs: DataFrame, scope: Sequence[str] = REGION_MONTH_KEY
) -> DataFrame:
    """Merge page logs into one row per page. The merge is idempotent and order-independent."""
    return logs.groupBy(*scope, "fetch_id", "page_no").agg(
        F.max("requested_at").alias("requested_at"), F.max("answer").alias("answer")
    )


def _get_fetch_page_ranges(
    log: DataFrame, scope: Sequence[str] = REGION_MONTH_KEY
) -> DataFrame:
    """Return each fetch's expected page count (from page 1) and last page, which may be empty."""
    fetches = log.groupBy(*scope, "fetch_id").agg(
        F.max("requested_at").alias("fetched_at"),
        expr("max(if(page_no = 1, answer.total_count, NULL)) AS total_count"),
        expr("max(if(page_no = 1, answer.page_size, NULL)) AS page_size"),
        expr(
            "min(if(page_no >= 1 AND answer.n_items = 0, page_no, NULL)) AS first_empty"
        ),
    )
    has_first_page = isnotnull("total_count")
    expected_pages = greatest(ceil(col("total_count") / col("page_size")), lit(1)).cast(
        "int"
    )
    return fetches.select(
        *scope,
        "fetch_id",
        "fetched_at",
        "total_count",
        when(has_first_page, expected_pages).alias("expected_pages"),
        when(has_first_page, least(expected_pages, "first_empty")).alias("last_page"),
    )


def fetch_status(log: DataFrame, scope: Sequence[str] = REGION_MONTH_KEY) -> DataFrame:
    """Compare expected and landed page and item counts for each fetch. Reads ``log`` twice."""
    page_ranges = _get_fetch_page_ranges(log, scope)
    landed_item_count = when(
        expr("page_no BETWEEN 1 AND last_page"), col("answer.n_items")
    )
    fetch_counts = (
        skew_safe_join(log, page_ranges, [*scope, "fetch_id"])
        .groupBy(*page_ranges.columns)
        .agg(
            count(landed_item_count).alias("landed_pages"),
            coalesce(F.sum(landed_item_count), lit(0)).alias("landed_items"),
        )
    )
    return fetch_counts.selectExpr(
        "*",
        "landed_pages <=> last_page AS complete",
        "landed_items <=> total_count AS count_matches",
    )


def get_region_month_status(
    fetches: DataFrame, scope: Sequence[str] = REGION_MONTH_KEY
) -> DataFrame:
    """Return each region-month's fetch counts and latest complete fetch (null if there is none)."""
    fetch_struct = struct(*_FETCH_ORDER, "total_count", "last_page", "landed_items")
    return (
        fetches.groupBy(*scope)
        .agg(
            count("*").alias("n_fetches"),
            count_if("complete").alias("n_complete"),
            F.max(when(col("complete"), fetch_struct)).alias("ready"),
        )
        .select(*scope, "n_fetches", "n_complete", "ready.*")
    )


def build_pruned_page_log(
    requests: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Build the subset of :func:`page_log` needed to find the latest complete fetches.

    A region-month's older fetches are parsed only if its latest is incomplete. The savings
    outweigh the extra stages when the log spans many runs. If ``regions`` is given, only those
    regions are included.
    """
    filtered_requests = (
        requests
        if regions is None
        else skew_safe_join(requests, regions, ["lawd_cd"], "left_semi")
    )
    latest_fetches = get_latest_versions(filtered_requests, _FETCH_ORDER).select(
        *FETCH_KEY
    )
    # Each lookup is a subset of the previous one, so a scan of the bodies only needs the last.
    latest_log = checkpoint(
        page_log(join_lookup(requests, latest_fetches, FETCH_KEY, "left_semi"))
    )
    incomplete_fetches = prepare_lookup(
        fetch_status(latest_log).filter("NOT complete").select(*FETCH_KEY)
    )
    is_older_fetch = expr(
        "deal_ymd <=> _month AND lawd_cd <=> _region AND NOT fetch_id <=> _newest"
    )
    older_requests = requests.join(
        incomplete_fetches.toDF("_month", "_region", "_newest"),
        is_older_fetch,
        "left_semi",
    )
    return latest_log.union(page_log(older_requests))


def get_latest_complete_pages(log: DataFrame) -> DataFrame:
    """Return the pages of each region-month's latest complete fetch.

    Each page includes the request ID of its latest valid response.
    """
    log = checkpoint(log)
    return (
        skew_safe_join(log, get_region_month_status(fetch_status(log)), FETCH_KEY)
        .filter("page_no BETWEEN 1 AND last_page")
        .select(*PAGE_KEY, "answer.request_id", "answer.n_items", "landed_items")
    )


def _with_item_offsets(pages: DataFrame) -> DataFrame:
    """Add each page's item offset in its fetch, using prefix sums within and across blocks."""
    preceding_rows = (Window.unboundedPreceding, -1)
    prior_blocks_window = (
        Window.partitionBy(*FETCH_KEY).orderBy("block").rowsBetween(*preceding_rows)
    )
    prior_pages_window = (
        Window.partitionBy(*FETCH_KEY, "block")
        .orderBy("page_no")
        .rowsBetween(*preceding_rows)
    )
    pages_with_block = pages.withColumn("block", floor(col("page_no") / _BLOCK_PAGES))
    block_offsets = (
        pages_with_block.groupBy(*FETCH_KEY, "block")
        .agg(F.sum("n_items").alias("n_items"))
        .select(
            *FETCH_KEY,
            "block",
            F.sum("n_items").over(prior_blocks_window).alias("carried"),
        )
    )
    page_offsets = pages_with_block.withColumn(
        "within", F.sum("n_items").over(prior_pages_window)
    )
    return skew_safe_join(
        page_offsets, block_offsets, [*FETCH_KEY, "block"]
    ).selectExpr(
        *PAGE_KEY,
        "request_id",
        "coalesce(carried, 0) + coalesce(within, 0) AS items_before",
    )


def assemble_items(requests: DataFrame) -> DataFrame:
    """Return the raw items of each region-month's latest complete fetch, numbered across pages."""
    pages = _with_item_offsets(
        checkpoint(get_latest_complete_pages(build_pruned_page_log(requests)))
    )
    page_bodies = join_lookup(
        deduplicate_requests(requests.select("request_id", "body")),
        pages,
        ["request_id"],
    )
    items = explode_page_items(parse_pages(page_bodies))
    item_no = (col("items_before") + col("item_no")).cast("int").alias("item_no")
    return items.select(
        *REGION_MONTH_KEY, item_no, "fetch_id", "page_no", *ITEM_COLUMNS
    )


def build_document_fragments(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Convert each page from :func:`get_latest_complete_pages` to a JSON fragment (``piece``).

    Pages are converted in the task that scans them, and requests are deduplicated within each task.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_request_ids = set()
        for batch in batches:
            for start in range(0, len(batch), _FRAGMENTS_PER_BATCH):
                chunk = batch.slice(start, _FRAGMENTS_PER_BATCH)
                fragments = []
                for page in chunk.to_pylist():
                    xml = page["body"]
                    is_duplicate = page["request_id"] in seen_request_ids
                    seen_request_ids.add(page["request_id"])
                    fragment = (
                        None
                        if is_duplicate
                        else page_to_json_fragment(
                            xml, page["page_no"], page["continued"]
                        )
                    )
                    fragments.append(fragment)
                yield chunk.select(PAGE_KEY).append_column(
                    "piece", pa.array(fragments, pa.string())
                )

    page_bodies = skew_safe_join(
        requests.select("request_id", "body"), pages, ["request_id"]
    ).select(
        *PAGE_KEY,
        "request_id",
        expr("landed_items > n_items AS continued"),
        extract_root_element(col("body")).alias("body"),
    )
    schema = (
        "deal_ymd string, lawd_cd string, fetch_id bigint, page_no int, piece string"
    )
    return page_bodies.mapInArrow(convert_batches, schema).filter("piece IS NOT NULL")


def find_missing_pages(requests: DataFrame) -> DataFrame:
    """Return the pages missing from each region-month's latest fetch, with a reason for each."""
    latest_fetches = get_latest_versions(requests, _FETCH_ORDER).select(*FETCH_KEY)
    latest_requests = join_lookup(requests, latest_fetches, FETCH_KEY, "left_semi")
    log = checkpoint(page_log(latest_requests))
    attempts = latest_requests.groupBy(*PAGE_KEY).agg(
        count_distinct("request_id").alias("n_requests"),
        bool_or(col("status_code") == 200).alias("answered"),
    )
    expected_pages = (
        _get_fetch_page_ranges(log)
        .selectExpr(*FETCH_KEY, "bigint(coalesce(last_page, 1)) AS last_page")
        .selectExpr(
            "*", f"explode(sequence(1, last_page, {_BLOCK_PAGES})) AS first_page"
        )
        .repartition(
            requests.sparkSession.sparkContext.defaultParallelism,
            *FETCH_KEY,
            "first_page",
        )
        .selectExpr(
            "*", f"int(least(first_page + {_BLOCK_PAGES - 1}, last_page)) AS block_end"
        )
        .selectExpr(
            *FETCH_KEY, "explode(sequence(int(first_page), block_end)) AS page_no"
        )
    )
    missing_pages = skew_safe_join(
        expected_pages,
        log.filter("answer IS NOT NULL").select(*PAGE_KEY),
        PAGE_KEY,
        "left_anti",
    )
    reason = (
        when(isnull("n_requests"), "not_requested")
        .when(col("answered"), "unreadable")
        .when(col("n_requests") >= MAX_ATTEMPTS, "gave_up")
        .otherwise("failed")
    )
    return skew_safe_join(missing_pages, attempts, PAGE_KEY, "left").select(
        *REGION_MONTH_KEY,
        "page_no",
        "fetch_id",
        coalesce("n_requests", lit(0)).alias("n_requests"),
        reason.alias("reason"),
    )
