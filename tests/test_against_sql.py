"""Compare every deterministic query with reference SQL run by DuckDB on the same tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from deedmill.cli import QUERIES
from deedmill.operators import queries as operators
from deedmill.operators import sql as operators_sql
from deedmill.plans import queries as plans
from deedmill.plans import sql as plans_sql
from deedmill.reports import queries as reports
from deedmill.reports import sql as reports_sql
from deedmill.session import session_options
from deedmill.streaming import queries as streaming
from deedmill.streaming import sql as streaming_sql
from tests.compare import LARGE_DATA_CONF, assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    plans.monthly_refresh: plans_sql.TABLE_AFTER_REFRESH,
    plans.daily_scheduled_refresh: plans_sql.TABLE_AFTER_DAILY_RUNS,
    plans.refresh_run_outcomes: plans_sql.RUN_OUTCOMES,
    plans.backfill_months: plans_sql.TABLE_AFTER_BACKFILL,
    plans.collect_month: plans_sql.COLLECTED_DOCUMENTS,
    plans.land_raw_documents: plans_sql.LANDED_DOCUMENTS,
    plans.curate_month: plans_sql.MONTH_TRADES,
    plans.restate_month: plans_sql.TABLE_AFTER_RESTATEMENT,
    plans.restate_region_months: plans_sql.TABLE_AFTER_REGION_RESTATEMENT,
    plans.rebuild_curated_table: plans_sql.REBUILT_TABLE,
    plans.load_audit: plans_sql.LOAD_COUNTS,
    plans.quarantine_items: plans_sql.QUARANTINED_ITEMS,
    plans.overwrite_touched_months: plans_sql.TABLE_AFTER_UNVALIDATED_WRITE,
    plans.append_new_trades: plans_sql.TABLE_AFTER_APPEND,
    plans.upsert_trades: plans_sql.TABLE_AFTER_UPSERT,
    plans.repair_curated_table: plans_sql.TABLE_AFTER_REPAIR,
    plans.widen_curated_table: plans_sql.TABLE_AFTER_SCHEMA_EVOLUTION,
    plans.write_by_deal_parts: plans_sql.TRADES_WITH_DATE_PARTS,
    plans.refresh_monthly_summary: plans_sql.REFRESHED_SUMMARY,
    operators.parse_xml_pages: operators_sql.PAGE_ITEMS,
    operators.unreadable_pages: operators_sql.UNREADABLE_PAGES,
    operators.page_completeness: operators_sql.FETCH_COMPLETENESS,
    operators.assemble_pages: operators_sql.ASSEMBLED_ITEMS,
    operators.pages_to_refetch: operators_sql.MISSING_PAGES,
    operators.explode_documents: operators_sql.DOCUMENT_ITEMS,
    operators.clean_items: operators_sql.CLEANED_ITEMS,
    operators.clean_by_column_spec: operators_sql.SALE_DETAILS,
    operators.dedup_trades: operators_sql.TRADE_DUPLICATE_COUNTS,
    reports.fetch_retry_report: reports_sql.RETRIES_BY_DAY,
    reports.scheduled_run_report: reports_sql.REQUESTS_BY_RUN,
    reports.raw_zone_coverage: reports_sql.ZONE_COVERAGE,
    reports.stale_raw_documents: reports_sql.STALE_DOCUMENTS,
    reports.scan_raw_zone: reports_sql.DOCUMENT_SHAPES,
    reports.discover_item_fields: reports_sql.ITEM_FIELDS_BY_MONTH,
    reports.field_quality_profile: reports_sql.FIELD_PROFILE,
    reports.dedup_merged_sales: reports_sql.FALSE_DUPLICATES,
    reports.quarantine_losses: reports_sql.LOST_MISDATED_TRADES,
    reports.thin_region_months: reports_sql.REGION_MONTH_HEALTH,
    reports.validate_curated_table: reports_sql.PARTITION_HEALTH,
    reports.reconcile_layers: reports_sql.LAYER_DIFFERENCES,
    reports.restatement_diff: reports_sql.PENDING_CHANGES,
    reports.trade_version_history: reports_sql.VERSION_HISTORY,
    reports.trades_as_of: reports_sql.TRADES_AS_OF,
    reports.snapshot_changes: reports_sql.CHANGES_BY_SNAPSHOT,
    reports.withdrawn_sales: reports_sql.WITHDRAWN_SALES,
    reports.amount_corrections: reports_sql.AMOUNT_CORRECTIONS,
    reports.reporting_lag: reports_sql.REPORTING_LAG,
    reports.month_settling_curve: reports_sql.COMPLETENESS_CURVE,
    reports.missed_late_changes: reports_sql.LATE_CHANGES,
    reports.cancellation_rates: reports_sql.CANCELLATIONS,
    reports.cancelled_record_highs: reports_sql.CANCELLED_RECORD_HIGHS,
    reports.direct_deal_discount: reports_sql.DIRECT_SALE_DISCOUNT,
    reports.complex_directory: reports_sql.COMPLEX_DIMENSION,
    reports.buyer_mix: reports_sql.BUYER_TYPES,
    reports.catalog_month_query: reports_sql.SEARCHED_DEALS,
    reports.monthly_region_summary: reports_sql.REGION_SUMMARY,
    reports.district_unit_price: reports_sql.DISTRICT_PRICES,
    reports.month_over_month: reports_sql.MONTHLY_CHANGES,
    reports.top_deals: reports_sql.TOP_DEALS,
    reports.province_rollup: reports_sql.AREA_TOTALS,
    reports.daily_volume_trend: reports_sql.DAILY_TREND,
    reports.size_band_prices: reports_sql.SIZE_BAND_PRICES,
    reports.price_histogram: reports_sql.AMOUNT_HISTOGRAM,
    reports.complex_latest_price: reports_sql.LATEST_PRICES,
    reports.record_high_deals: reports_sql.RECORD_HIGHS,
    reports.repeat_sale_pairs: reports_sql.REPEAT_SALES,
    reports.comparable_sales: reports_sql.COMPARABLE_PRICES,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    streaming.stream_restate_documents: plans_sql.REBUILT_TABLE,
    streaming.stream_new_trades: streaming_sql.EVER_LISTED_TRADES,
    streaming.stream_daily_volume: streaming_sql.DAILY_VOLUME,
    streaming.stream_page_completeness: streaming_sql.READY_FETCHES,
    streaming.stream_fetch_health: streaming_sql.FAILURE_WINDOWS,
}


def on_sample_tables(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)


def on_odd_tables_with_the_plans_of_a_large_run(spark, data_dir, query):
    session = spark.newSession()
    with session_options(session, LARGE_DATA_CONF):
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)


def on_empty_tables(spark, data_dir, query):
    assert query(spark, data_dir).isEmpty()


COMPARISON_CASES = [
    *[(on_sample_tables, "sample_dir", query) for query in REFERENCE_SQL],
    *[
        (on_odd_tables_with_the_plans_of_a_large_run, "odd_dir", query)
        for query in REFERENCE_SQL
    ],
    *[(on_empty_tables, "empty_dir", query) for query in QUERIES.values()],
]


@pytest.fixture(scope="module")
def started(request, spark):
    """Submit the selected checks to a thread pool and yield their futures, keyed by check.

    The checks run concurrently because a single small Spark job leaves most cores idle.
    """
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for check in (test.callspec.params["check"] for test in selected_tests):
        check_fn, data_dir_fixture, query = check
        futures[check] = pool.submit(
            check_fn, spark, request.getfixturevalue(data_dir_fixture), query
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "check", COMPARISON_CASES, ids=lambda check: f"{check[2].__name__}-{check[1]}"
)
def test_query(started, check):
    started[check].result()
