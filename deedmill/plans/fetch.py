"""Fetch pages from the listing service in parallel on the executors."""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from deedmill.operators.fetches import PAGE_KEY, find_missing_pages, region_months
from deedmill.sources.service import Service
from deedmill.workspace import checkpoint

_ATTEMPTS_SCHEMA = """
    deal_ymd string, lawd_cd string, fetch_id bigint, page_no int,
    attempt int, fetched_at timestamp, status_code int, body string
"""
_ATTEMPT_ARROW_TYPES = {
    "attempt": pa.int32(),
    "fetched_at": pa.timestamp("us", "UTC"),
    "status_code": pa.int32(),
    "body": pa.string(),
}


def request_pages(
    service: Service, pages: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Request the given pages and return the log of all attempts.

    The log is checkpointed because recomputing it would call the service again and could return
    different responses.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.schema, *_ATTEMPT_ARROW_TYPES.items()])
            for page in batch.to_pylist():
                attempts = service.request_page(
                    page["deal_ymd"], page["lawd_cd"], page["page_no"]
                )
                yield pa.RecordBatch.from_pylist(
                    [page | attempt for attempt in attempts], schema
                )

    log = (
        pages.select(*PAGE_KEY)
        .repartition(service.connections, *PAGE_KEY)
        .mapInArrow(fetch_partition, _ATTEMPTS_SCHEMA)
    )
    request_id = xxhash64(*PAGE_KEY, "attempt", "fetched_at").alias("request_id")
    return checkpoint(
        log.select(request_id, lit(run_id).cast("bigint").alias("run_id"), "*")
    )


def fetch_months(
    service: Service,
    regions: DataFrame,
    months: Sequence[str],
    run_id: int | None = None,
) -> DataFrame:
    """Fetch all pages for the given regions and months and return the request log.

    Page 1 of each fetch is requested first to determine the page count. The remaining pages are
    then partitioned by page, so that a large region does not cause a straggler task. A page that
    keeps failing leaves its fetch incomplete without stopping the others.
    """
    fetch_id = xxhash64("deal_ymd", "lawd_cd", lit(uuid.uuid4().hex))
    first_pages = region_months(regions, months).withColumns(
        {"fetch_id": fetch_id, "page_no": lit(1)}
    )
    first_page_requests = request_pages(service, first_pages, run_id)
    remaining_pages = find_missing_pages(first_page_requests).filter(
        "reason = 'not_requested'"
    )
    return first_page_requests.unionByName(
        request_pages(service, remaining_pages, run_id)
    )
