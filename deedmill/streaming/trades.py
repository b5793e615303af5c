"""Streaming jobs over uploads and items.

Revisions arrive months late, so no watermark could bound the state. State is stored in Parquet
tables partitioned by month rather than in executor memory, and each micro-batch reads only the
partitions it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from deedmill import schemas
from deedmill.lake import Lake
from deedmill.operators.cleaning import accepted, deduplicate_trades
from deedmill.operators.documents import explode_document_items, parse_documents
from deedmill.operators.versions import SNAPSHOT_KEY, UPLOAD_ORDER
from deedmill.plans.merge import append_new_rows
from deedmill.schemas import CURATED_COLUMNS, MONTH_COLUMNS, REGION_MONTH_KEY
from deedmill.streaming.listings import ListingStore
from deedmill.streaming.runner import StreamingJob

_DAILY_VOLUME_SCHEMA = """
    lawd_cd string, deal_date date, n_deals bigint, amount_sum bigint, year int, month int
"""


class RestateDocuments(StreamingJob):
    """Keep the curated table in sync with the latest upload for each region-month."""

    name = "restate_documents"
    schema = schemas.UPLOADS_SCHEMA
    columns = (*REGION_MONTH_KEY, *UPLOAD_ORDER, "body")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        order_columns = {"landed_at": "timestamp", "upload_id": "bigint"}
        self.listings = ListingStore(lake, "uploaded_trades", order_columns)

    def apply(self, batch: DataFrame) -> None:
        latest_versions, months = self.listings.merge(
            batch, lambda uploads: explode_document_items(parse_documents(uploads))
        )
        # A trade can appear in several regions, so deduplicate the whole month again.
        self.lake.trades.replace(
            deduplicate_trades(self.listings.trades(latest_versions, months)), months
        )

    def result(self) -> DataFrame:
        return self.lake.trades.read()


class NewTrades(StreamingJob):
    """Append each trade once, when first seen, ignoring its duplicates in later snapshots."""

    name = "new_trades"
    schema = schemas.ITEMS_SCHEMA
    columns = ("deal_ymd", *schemas.ITEM_COLUMNS)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.emitted = lake.table("new_trades", schemas.CURATED_SCHEMA, MONTH_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(*CURATED_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        append_new_rows(self.emitted, batch)

    def result(self) -> DataFrame:
        return self.emitted.read()


class DailyVolume(StreamingJob):
    """Maintain deal counts and amounts per region and contract date from the latest snapshots."""

    name = "daily_volume"
    schema = schemas.ITEMS_SCHEMA
    columns = (*SNAPSHOT_KEY, *schemas.ITEM_COLUMNS)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.listings = ListingStore(lake, "listed_trades", {"fetched_at": "timestamp"})
        self.totals = lake.table("daily_volume", _DAILY_VOLUME_SCHEMA, MONTH_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        latest_versions, months = self.listings.merge(batch)
        changed_versions = latest_versions.filter("changed")
        listed_trades = self.listings.trades(changed_versions, months)
        trades = listed_trades.select("lawd_cd", *CURATED_COLUMNS).distinct()
        daily_totals = trades.groupBy("lawd_cd", "deal_date", *MONTH_COLUMNS).agg(
            count("*").alias("n_deals"),
            coalesce(F.sum("deal_amount"), lit(0)).alias("amount_sum"),
        )
        self.totals.update(
            changed_versions.select("lawd_cd", *MONTH_COLUMNS), months, daily_totals
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop(*MONTH_COLUMNS)
