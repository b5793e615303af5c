"""Entry points that run each report on a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from deedmill.functions.months import month_range
from deedmill.lake import Lake
from deedmill.operators.cleaning import accepted
from deedmill.operators.documents import get_document_status, parse_documents
from deedmill.operators.versions import get_latest_snapshots
from deedmill.plans.queries import create_lake_with_history, register_curated_table
from deedmill.reports import (
    collection,
    complexes,
    market,
    quality,
    revisions,
    serving,
    sketches,
    terms,
)
from deedmill.schemas import COUNT_ONLY_ITEM_STRUCT
from deedmill.sources.inputs import (
    read_input,
    read_latest_uploads,
    read_pages,
    read_uploads,
)
from deedmill.workspace import checkpoint

DEFAULT_AS_OF_TIME = datetime.datetime(2025, 12, 15, tzinfo=datetime.UTC)


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "curated_trades")


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_items")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_pages")


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_documents")


def _register_trades_table(spark: SparkSession, data_dir: str) -> str:
    """Load the input trades into a new lake, register the table and return its catalog name."""
    return register_curated_table(create_lake_with_history(spark, data_dir))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page calls by outcome: first-try success, recovered, failed or pending."""
    return collection.summarize_retries_by_day(_read_requests(spark, data_dir))


def scheduled_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's target month and the requests it made."""
    runs = read_input(spark, data_dir, "job_runs")
    return collection.summarize_requests_by_run(runs, _read_requests(spark, data_dir))


def raw_zone_coverage(
    spark: SparkSession, data_dir: str, first: str = "202501", last: str = "202604"
) -> DataFrame:
    """Report upload coverage for every combination of listed region and month."""
    regions = read_input(spark, data_dir, "regions")
    return collection.compute_raw_zone_coverage(
        regions, _read_raw_documents(spark, data_dir), month_range(first, last)
    )


def stale_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully fetched region-months whose raw document is stale or missing."""
    return collection.find_stale_documents(
        read_pages(spark, data_dir), _read_raw_documents(spark, data_dir)
    )


def scan_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest uploads to a scratch raw zone and report each file's shape and item count."""
    zone = Lake.scratch(spark).zone
    zone.put(read_latest_uploads(spark, data_dir))
    return checkpoint(
        get_document_status(parse_documents(zone.read(), COUNT_ONLY_ITEM_STRUCT))
    )


def discover_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item fields in each month's uploads, including unknown fields."""
    return quality.list_item_fields(read_uploads(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded and malformed values per month and field."""
    return quality.profile_fields(_read_items(spark, data_dir))


def dedup_merged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where deduplicating the latest snapshots merges distinct sales."""
    return quality.find_false_duplicates(
        get_latest_snapshots(_read_items(spark, data_dir))
    )


def quarantine_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that the latest snapshots list only under the wrong month."""
    return quality.find_lost_misdated_trades(
        get_latest_snapshots(_read_items(spark, data_dir))
    )


def thin_region_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag region-months with far fewer deals than expected, e.g. due to a missing upload."""
    return quality.check_region_month_health(_read_trades(spark, data_dir))


def validate_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, misplaced rows and invalid values per partition, and flag low volume."""
    regions = read_input(spark, data_dir, "regions")
    return quality.check_partition_health(_read_trades(spark, data_dir), regions)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the curated table with the latest upload for each region-month."""
    return quality.reconcile(
        read_latest_uploads(spark, data_dir), _read_trades(spark, data_dir)
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reloading from the latest snapshots would add or remove."""
    reloaded = accepted(get_latest_snapshots(_read_items(spark, data_dir)))
    return revisions.compute_pending_changes(reloaded, _read_trades(spark, data_dir))


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods during which the source listed each trade."""
    return revisions.build_version_history(_read_items(spark, data_dir))


def trades_as_of(
    spark: SparkSession, data_dir: str, moment: datetime.datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time view of the curated rows as of ``moment``."""
    return revisions.get_trades_as_of(_read_items(spark, data_dir), moment)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added and removed per snapshot, to identify redundant reloads."""
    return revisions.count_changes_by_snapshot(_read_items(spark, data_dir))


def withdrawn_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously listed sales that have since been removed from the source."""
    return revisions.find_withdrawn_sales(_read_items(spark, data_dir))


def amount_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amount changed between consecutive snapshots."""
    return revisions.find_amount_corrections(_read_items(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between contract date and first listing per region."""
    return revisions.compute_reporting_lag(_read_items(spark, data_dir))


def month_settling_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each month's item count over the 120 days after month end."""
    return revisions.compute_completeness_curve(_read_items(spark, data_dir))


def missed_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes that arrived after the daily job stopped reloading a month."""
    return revisions.compute_late_changes(_read_items(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate per region-month from the latest snapshots."""
    return revisions.summarize_cancellations(
        get_latest_snapshots(_read_items(spark, data_dir))
    )


def cancelled_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record-high prices set by sales that were later cancelled."""
    return terms.find_cancelled_record_highs(
        get_latest_snapshots(_read_items(spark, data_dir))
    )


def direct_deal_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of direct sales with comparable brokered sales per region and year."""
    return terms.compute_direct_sale_discount(
        get_latest_snapshots(_read_items(spark, data_dir))
    )


def complex_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each complex that has an ID with its most common name, district, lot and year built."""
    return terms.build_complex_dimension(
        get_latest_snapshots(_read_items(spark, data_dir))
    )


def buyer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the sales in each region-month's latest upload by buyer type."""
    return terms.summarize_buyer_types(read_latest_uploads(spark, data_dir))


def catalog_month_query(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    months: tuple[int, int] = (3, 5),
    min_amount: int = 50_000,
    areas: tuple[float, float] = (59, 85),
) -> DataFrame:
    """Query the published table by month range, minimum amount and floor area range."""
    table = _register_trades_table(spark, data_dir)
    return serving.search(spark, table, year, months, min_amount, areas)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly dashboard series from the published table."""
    return serving.build_dashboard_panels(
        spark, _register_trades_table(spark, data_dir)
    )


def monthly_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deal counts and the sum, mean, median, min and max amount per region and month."""
    return market.summarize_regions(_read_trades(spark, data_dir))


def district_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price per square metre by district and year, and its ratio to the region average."""
    return market.compute_district_prices(_read_trades(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month deal count change and MoM/YoY mean amount ratios per region."""
    return market.compute_monthly_changes(_read_trades(spark, data_dir))


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive deals per region and month."""
    return market.get_top_deals(_read_trades(spark, data_dir))


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by region, province and nation, per year and overall."""
    return market.compute_area_totals(_read_trades(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per region, with rolling deal counts and mean amount."""
    return market.compute_daily_trend(_read_trades(spark, data_dir))


def size_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deal counts and unit prices by apartment size band, per region and quarter."""
    return market.compute_size_band_prices(_read_trades(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly histogram of deal amounts."""
    return market.compute_amount_histogram(_read_trades(spark, data_dir))


def complex_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest price with the peak price for each complex and apartment size."""
    return complexes.get_latest_prices(_read_trades(spark, data_dir))


def record_high_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a complex and apartment size sold above its previous high."""
    return complexes.find_record_highs(_read_trades(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of apartments with the same complex, area and floor."""
    return complexes.find_repeat_sales(_read_trades(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deal's price per square metre with recent nearby deals of similar size."""
    return complexes.compute_comparable_prices(_read_trades(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each complex, such as data entry errors or gifts."""
    return complexes.find_price_outliers(_read_trades(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly amount percentiles per region and nationwide."""
    return sketches.estimate_amount_quantiles(_read_trades(spark, data_dir))


def approx_active_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct complexes traded per province, by month and trailing 12 months."""
    return sketches.estimate_active_complexes(_read_trades(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most traded apartment names nationwide, with estimated counts."""
    return sketches.estimate_frequent_names(_read_trades(spark, data_dir))
