"""DuckDB reference queries that compute the expected result of each batch job for the tests."""

from deedmill.operators.sql import (
    CURATED_COLUMNS_SQL,
    IN_DEAL_MONTH_FILTER,
    ITEM,
    LATEST_UPLOADS,
    LATEST_ITEMS,
    TRADE_COLUMNS_SQL,
    assemble_items_sql,
    clean_items_sql,
    document_items_sql,
    parse_documents_sql,
    latest_complete_fetches_sql,
    parse_short_date_sql,
    text,
    trades,
    to_utc_sql,
    to_int_sql,
)
from deedmill.schemas import SALE_KEY


def _overwrite_months_sql(batch_sql: str) -> str:
    return f"""
        WITH batch AS MATERIALIZED {batch_sql}
        SELECT {CURATED_COLUMNS_SQL} FROM batch UNION ALL
        SELECT {CURATED_COLUMNS_SQL} FROM curated_trades t WHERE NOT EXISTS (
            SELECT 1 FROM batch b
            WHERE b.year IS NOT DISTINCT FROM t.year AND b.month IS NOT DISTINCT FROM t.month)"""


def _listed_requests_sql(condition: str) -> str:
    return f"(SELECT * FROM api_pages WHERE lawd_cd IN (FROM regions) AND {condition})"


_MONTH_UPLOADS = f"(SELECT * FROM {LATEST_UPLOADS} WHERE deal_ymd = '202505')"
_MONTH_REQUESTS = _listed_requests_sql("deal_ymd = '202505'")
_SCHEDULED_RUN_FILTER = f"""EXISTS (
    SELECT 1 FROM job_runs r WHERE r.run_id = api_pages.run_id AND run_state = 'success'
        AND deal_ymd = strftime({to_utc_sql("interval_start")} - INTERVAL 1 MONTH, '%Y%m'))"""
_SALE_JOIN_CONDITION = " AND ".join(
    f"w.{column} IS NOT DISTINCT FROM t.{column}" for column in SALE_KEY
)

TABLE_AFTER_REFRESH = _overwrite_months_sql(
    trades(
        f"""(
        SELECT deal_ymd, {ITEM} FROM {assemble_items_sql(_MONTH_REQUESTS)} UNION ALL
        SELECT deal_ymd, {ITEM} FROM {document_items_sql(_MONTH_UPLOADS)}
        WHERE lawd_cd NOT IN (SELECT lawd_cd FROM {latest_complete_fetches_sql(_MONTH_REQUESTS)}))"""
    )
)

TABLE_AFTER_DAILY_RUNS = f"SELECT * FROM {trades(assemble_items_sql(_listed_requests_sql(_SCHEDULED_RUN_FILTER)))}"

TABLE_AFTER_BACKFILL = _overwrite_months_sql(
    trades(
        assemble_items_sql(
            _listed_requests_sql("deal_ymd BETWEEN '202501' AND '202604'")
        )
    )
)

COLLECTED_DOCUMENTS = f"""
    SELECT lawd_cd, fetch_id, total_count, landed_items AS n_items,
        if(complete, 'apartment_trade/deal_ymd=202505/lawd_cd=' || lawd_cd, NULL) AS folder
    FROM (SELECT DISTINCT lawd_cd FROM regions)
    LEFT JOIN {latest_complete_fetches_sql(_MONTH_REQUESTS)} USING (lawd_cd)"""

# Add the run ID to the region key so that fetches are compared only within a run.
_RUN_REQUESTS = """(
    SELECT * REPLACE ({'run_id': run_id, 'code': lawd_cd} AS lawd_cd)
    FROM api_pages SEMI JOIN runs USING (run_id, deal_ymd) WHERE lawd_cd IN (FROM regions))"""

RUN_OUTCOMES = f"""
    WITH runs AS (
        SELECT run_id, interval_start,
            strftime({to_utc_sql("interval_start")} - INTERVAL 1 MONTH, '%Y%m') AS deal_ymd
        FROM job_runs),
    own AS MATERIALIZED {_RUN_REQUESTS},
    collected AS MATERIALIZED (
        SELECT r.*, f.lawd_cd.code AS code, landed_items
        FROM {latest_complete_fetches_sql("own")} f JOIN runs r ON r.run_id = f.lawd_cd.run_id),
    counted AS (
        SELECT run_id, deal_ymd,
            (SELECT count(DISTINCT lawd_cd) FROM own WHERE run_id = r.run_id) AS n_requested,
            (SELECT count(*) FROM collected WHERE run_id = r.run_id) AS n_collected,
            (SELECT coalesce(sum(landed_items), 0) FROM collected WHERE run_id = r.run_id)::BIGINT
                AS n_items,
            (SELECT count(DISTINCT code) FROM collected
                WHERE deal_ymd = r.deal_ymd AND interval_start < r.interval_start
                    AND code NOT IN (SELECT code FROM collected WHERE run_id = r.run_id))
                AS n_carried
        FROM runs r)
    SELECT *, CASE WHEN n_collected = 0 THEN 'outage'
        WHEN n_collected < n_requested THEN 'partial' ELSE 'success' END AS outcome
    FROM counted"""

LANDED_DOCUMENTS = f"""
    SELECT deal_ymd, lawd_cd,
        printf('apartment_trade/deal_ymd=%s/lawd_cd=%s/apt_trade_%s_%s.json',
            deal_ymd, lawd_cd, deal_ymd, lawd_cd) AS object_key,
        upload_id, landed_at, n_uploads, strlen(body) AS body_bytes, sha256(body) AS body_sha256
    FROM {LATEST_UPLOADS}
    JOIN (SELECT deal_ymd, lawd_cd, count(*) AS n_uploads FROM raw_documents GROUP BY ALL)
    USING (deal_ymd, lawd_cd)"""

MONTH_TRADES = f"SELECT DISTINCT {CURATED_COLUMNS_SQL} FROM {clean_items_sql(document_items_sql(_MONTH_UPLOADS))}"

TABLE_AFTER_RESTATEMENT = _overwrite_months_sql(
    trades(document_items_sql(_MONTH_UPLOADS))
)

TABLE_AFTER_REGION_RESTATEMENT = f"""
    WITH sound AS (
        SELECT deal_ymd, lawd_cd FROM {parse_documents_sql(LATEST_UPLOADS)}
        WHERE shape <> 'unreadable' AND len(items) >= coalesce(total_count, 0))
    SELECT DISTINCT {CURATED_COLUMNS_SQL}
    FROM {clean_items_sql(document_items_sql(LATEST_UPLOADS))} SEMI JOIN sound USING (deal_ymd, lawd_cd)
    WHERE {IN_DEAL_MONTH_FILTER} AND sgg_code = lawd_cd
    UNION ALL
    SELECT {CURATED_COLUMNS_SQL} FROM curated_trades
    ANTI JOIN sound ON lawd_cd = sgg_code AND deal_ymd = printf('%04d%02d', year, month)"""

REBUILT_TABLE = f"SELECT * FROM {trades(document_items_sql(LATEST_UPLOADS))}"

LOAD_COUNTS = f"""
    WITH items AS MATERIALIZED {clean_items_sql(document_items_sql(LATEST_UPLOADS))},
    screened AS (
        SELECT deal_ymd, count(*) AS n, count(*) FILTER (deal_date IS NULL) AS undated,
            count(*) FILTER (NOT {IN_DEAL_MONTH_FILTER}) AS other, count(*) FILTER ({IN_DEAL_MONTH_FILTER}) AS kept
        FROM items GROUP BY ALL),
    stored AS (
        SELECT deal_ymd, count(*) AS written, count(*) - count(deal_amount) AS no_amount,
            count(*) - count(exclusive_area) AS no_area, count(*) - count(floor_no) AS no_floor
        FROM (SELECT DISTINCT deal_ymd, {CURATED_COLUMNS_SQL} FROM items WHERE {IN_DEAL_MONTH_FILTER}) GROUP BY ALL)
    SELECT deal_ymd, n_documents, n_unreadable, coalesce(n, 0) AS n_items,
        coalesce(undated, 0) AS n_undated, coalesce(other, 0) AS n_other_month,
        coalesce(kept - written, 0) AS n_repeats, coalesce(written, 0) AS n_written,
        coalesce(no_amount, 0) AS n_null_amount, coalesce(no_area, 0) AS n_null_area,
        coalesce(no_floor, 0) AS n_null_floor
    FROM (
        SELECT deal_ymd, count(*) AS n_documents,
            count(*) FILTER (shape = 'unreadable') AS n_unreadable
        FROM {parse_documents_sql(LATEST_UPLOADS)} GROUP BY ALL)
    LEFT JOIN screened USING (deal_ymd) LEFT JOIN stored USING (deal_ymd)"""

QUARANTINED_ITEMS = f"""
    SELECT item_id, deal_ymd, lawd_cd, dealyear, dealmonth, dealday, deal_date,
        CASE WHEN {text("dealyear")} || {text("dealmonth")} || {text("dealday")} IS NULL
                THEN 'missing_date_part'
            WHEN deal_date IS NULL THEN 'invalid_date' ELSE 'other_month' END AS reason
    FROM {clean_items_sql("raw_items")} WHERE deal_date IS NULL OR NOT {IN_DEAL_MONTH_FILTER}"""

TABLE_AFTER_UNVALIDATED_WRITE = _overwrite_months_sql(
    f"(SELECT DISTINCT {CURATED_COLUMNS_SQL} FROM {clean_items_sql(LATEST_ITEMS)})"
)

TABLE_AFTER_APPEND = f"""
    SELECT {CURATED_COLUMNS_SQL} FROM curated_trades UNION ALL
    ({trades(LATEST_ITEMS)} EXCEPT SELECT {CURATED_COLUMNS_SQL} FROM curated_trades)"""

TABLE_AFTER_UPSERT = f"""
    WITH winners AS (
        SELECT {CURATED_COLUMNS_SQL} FROM {clean_items_sql("raw_items")} WHERE {IN_DEAL_MONTH_FILTER}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(SALE_KEY)} ORDER BY fetched_at DESC, item_id DESC) = 1)
    SELECT * FROM winners UNION ALL
    SELECT {CURATED_COLUMNS_SQL} FROM curated_trades t ANTI JOIN winners w ON {_SALE_JOIN_CONDITION}"""

TABLE_AFTER_REPAIR = f"""
    SELECT DISTINCT {TRADE_COLUMNS_SQL}, year(deal_date)::INTEGER AS year, month(deal_date)::INTEGER AS month
    FROM curated_trades"""

TABLE_AFTER_SCHEMA_EVOLUTION = f"""
    WITH refill AS MATERIALIZED (
        SELECT DISTINCT {TRADE_COLUMNS_SQL}, {text("aptseq")} AS complex_code,
            {text("cdealtype")} AS cancel_mark, {parse_short_date_sql("cdealday")} AS cancel_date, year, month
        FROM {clean_items_sql(LATEST_ITEMS)} WHERE {IN_DEAL_MONTH_FILTER})
    SELECT * FROM refill UNION ALL BY NAME
    SELECT {CURATED_COLUMNS_SQL} FROM curated_trades ANTI JOIN refill USING (year, month)"""

TRADES_WITH_DATE_PARTS = f"""
    SELECT DISTINCT {TRADE_COLUMNS_SQL}, {to_int_sql("dealyear")} AS deal_year, {to_int_sql("dealmonth")} AS deal_month,
        {to_int_sql("dealday")} AS deal_day
    FROM {clean_items_sql(LATEST_ITEMS)}"""

REFRESHED_SUMMARY = f"""
    WITH reloaded AS MATERIALIZED {trades(LATEST_ITEMS)}
    SELECT year, month, sgg_code, count(*) AS n_deals, sum(deal_amount)::BIGINT AS amount_sum,
        max(deal_amount) AS amount_max, refreshed
    FROM (
        SELECT {CURATED_COLUMNS_SQL}, true AS refreshed FROM reloaded UNION ALL
        SELECT {CURATED_COLUMNS_SQL}, false FROM curated_trades ANTI JOIN reloaded USING (year, month))
    GROUP BY ALL"""
