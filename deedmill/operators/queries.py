"""Standalone queries that run each parsing and cleaning step on a directory of input tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deedmill.operators import cleaning, documents, fetches, pages
from deedmill.schemas import CURATED_COLUMNS, ITEM_COLUMNS, REGION_MONTH_KEY
from deedmill.sources.inputs import read_input, read_pages, read_uploads
from deedmill.workspace import checkpoint


def parse_xml_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per item of each successful, well-formed page."""
    parsed = pages.parse_pages(
        pages.get_successful_requests(read_pages(spark, data_dir))
    )
    columns = ["request_id", "item_no", *REGION_MONTH_KEY, "page_no", *ITEM_COLUMNS]
    return pages.explode_page_items(parsed).select(*columns)


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses :func:`parse_xml_pages` cannot parse, with their result code and message."""
    return pages.find_unreadable_responses(read_pages(spark, data_dir))


def xml_pages_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each successful, well-formed page to a JSON document."""
    return pages.convert_pages_to_json(read_pages(spark, data_dir))


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch received all of its pages and items."""
    page_log = checkpoint(fetches.page_log(read_pages(spark, data_dir)))
    return fetches.fetch_status(page_log).drop("fetched_at")


def assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of each region-month's latest complete fetch, numbered in page order."""
    return fetches.assemble_items(read_pages(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages missing from each region-month's latest fetch."""
    return fetches.find_missing_pages(read_pages(spark, data_dir))


def explode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per item of every upload, including superseded uploads."""
    parsed = documents.parse_documents(read_uploads(spark, data_dir))
    columns = ["upload_id", "item_no", *REGION_MONTH_KEY, *ITEM_COLUMNS]
    return documents.explode_document_items(parsed).select(*columns)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw item to the nine typed curated columns."""
    items = read_input(spark, data_dir, "raw_items")
    return cleaning.clean(items).select("item_id", *CURATED_COLUMNS)


def clean_by_column_spec(
    spark: SparkSession,
    data_dir: str,
    spec: Iterable[Sequence[str]] = cleaning.DETAIL_SPEC,
) -> DataFrame:
    """Clean every item according to a list of ``(source, target, rule)`` entries."""
    items = read_input(spark, data_dir, "raw_items")
    return items.select("item_id", "lawd_cd", *cleaning.build_spec_columns(spec))


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned items across all snapshots and count the occurrences of each."""
    return cleaning.count_duplicates(
        cleaning.clean(read_input(spark, data_dir, "raw_items"))
    )
