"""DuckDB reference queries for the expected final state of each streaming job, used in tests."""

from deedmill.operators.sql import (
    CURATED_COLUMNS_SQL,
    IN_DEAL_MONTH_FILTER,
    LATEST_ITEMS,
    clean_items_sql,
    fetch_completeness_sql,
    latest_complete_fetches_sql,
    trades,
)

EVER_LISTED_TRADES = f"SELECT * FROM {trades('raw_items')}"

DAILY_VOLUME = f"""
    SELECT lawd_cd, deal_date, count(*) AS n_deals,
        coalesce(sum(deal_amount), 0)::BIGINT AS amount_sum
    FROM (SELECT DISTINCT lawd_cd, {CURATED_COLUMNS_SQL} FROM {clean_items_sql(LATEST_ITEMS)} WHERE {IN_DEAL_MONTH_FILTER})
    GROUP BY ALL"""

READY_FETCHES = f"""
    SELECT deal_ymd, lawd_cd, n_fetches, n_complete, fetch_id AS ready_fetch_id,
        landed_items AS ready_items
    FROM (
        SELECT deal_ymd, lawd_cd, count(*) AS n_fetches, count(*) FILTER (complete) AS n_complete
        FROM {fetch_completeness_sql("api_pages")} GROUP BY ALL)
    LEFT JOIN {latest_complete_fetches_sql("api_pages")} USING (deal_ymd, lawd_cd)"""

FAILURE_WINDOWS = """
    SELECT *, n_failed >= 5 AND n_failed >= n_requests / 2 AS alert FROM (
        SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS n_requests,
            count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed,
            count(*) FILTER (attempt > 1) AS n_retries
        FROM (SELECT DISTINCT * FROM api_pages) GROUP BY ALL)"""
