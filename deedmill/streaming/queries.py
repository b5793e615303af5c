"""Queries that replay an input table through each streaming job, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.lake import Lake
from deedmill.sources.inputs import read_input
from deedmill.streaming.requests import FetchHealth, PageCompleteness
from deedmill.streaming.runner import replay
from deedmill.streaming.trades import DailyVolume, NewTrades, RestateDocuments


def stream_restate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after replaying all uploads, each restating its region-month."""
    uploads_df = read_input(spark, data_dir, "raw_documents")
    return replay(RestateDocuments(Lake.scratch(spark)), uploads_df, "upload_id")


def stream_new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trades across all snapshots."""
    items_df = read_input(spark, data_dir, "raw_items")
    return replay(NewTrades(Lake.scratch(spark)), items_df, "item_id")


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts and amounts per region and contract date, from the latest snapshots."""
    items_df = read_input(spark, data_dir, "raw_items")
    return replay(DailyVolume(Lake.scratch(spark)), items_df, "item_id")


def stream_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region-month's fetch counts and the latest complete fetch ready to land."""
    requests_df = read_input(spark, data_dir, "api_pages")
    return replay(PageCompleteness(Lake.scratch(spark)), requests_df, "request_id")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API request counts, failure counts and outage alerts per ten-minute window."""
    requests_df = read_input(spark, data_dir, "api_pages")
    return replay(FetchHealth(Lake.scratch(spark)), requests_df, "request_id")
