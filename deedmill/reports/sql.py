"""Reference DuckDB SQL for each exact report, used by the tests to compute expected results.

These queries favour readability and use joins and subqueries that would not scale.
"""

from deedmill.functions.deals import BROKERED_DEAL, DIRECT_DEAL
from deedmill.operators.sql import (
    CURATED_COLUMNS_SQL,
    IN_DEAL_MONTH_FILTER,
    LATEST_UPLOADS,
    LATEST_ITEMS,
    TRADE_COLUMNS_SQL,
    clean_items_sql,
    document_items_sql,
    parse_documents_sql,
    latest_snapshots_sql,
    latest_complete_fetches_sql,
    parse_short_date_sql,
    text,
    trades,
    to_utc_sql,
    to_int_sql,
)
from deedmill.schemas import ITEM_COLUMNS, ITEM_FIELDS, SALE_KEY, TRADE_COLUMNS


def _null_safe_equal_sql(columns: list[str]) -> str:
    return " AND ".join(
        f"a.{column} IS NOT DISTINCT FROM b.{column}" for column in columns
    )


def deals_sql(condition: str) -> str:
    """Build a subquery of trades with a deal date that match ``condition``, plus derived columns."""
    return f"""(
        SELECT {TRADE_COLUMNS_SQL}, year(deal_date)::INTEGER AS year, month(deal_date)::INTEGER AS month,
            deal_amount / exclusive_area AS price,
            try_cast(floor(exclusive_area) AS BIGINT) AS size_class
        FROM curated_trades WHERE deal_date IS NOT NULL AND {condition})"""


PRICED_FILTER = "sgg_code IS NOT NULL AND deal_amount > 0"
VALID_PRICE_AREA_FILTER = (
    f"{PRICED_FILTER} AND exclusive_area > 0 AND isfinite(exclusive_area)"
)
NAMED_COMPLEX_FILTER = (
    f"{VALID_PRICE_AREA_FILTER} AND umd_name IS NOT NULL AND apt_name IS NOT NULL"
)
_SERIES_KEY_SQL = "sgg_code, umd_name, apt_name, size_class"
_DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM api_pages)"
_SNAPSHOTS = """(
    SELECT *, try_strptime(deal_ymd, '%Y%m')::DATE AS first_day,
        lag(fetched_at) OVER in_time AS previous_at, lead(fetched_at) OVER in_time AS next_at
    FROM (SELECT deal_ymd, lawd_cd, fetched_at, count(*) AS n FROM raw_items GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY deal_ymd, lawd_cd ORDER BY fetched_at))"""
_VALID_MONTH_FILTER = "regexp_full_match(deal_ymd, '[0-9]{4}(0[1-9]|1[0-2])')"

RETRIES_BY_DAY = f"""
    SELECT fetch_date, count(*) AS n_calls, sum(n)::BIGINT AS n_requests,
        sum(errors)::BIGINT AS n_network_errors, count(*) FILTER (class = 1) AS n_first_try,
        count(*) FILTER (class = 2) AS n_recovered, count(*) FILTER (class = 3) AS n_gave_up,
        count(*) FILTER (class = 4) AS n_open
    FROM (
        SELECT {to_utc_sql("min(fetched_at)")}::DATE AS fetch_date, count(*) AS n,
            count(*) - count(status_code) AS errors,
            CASE WHEN bool_or(status_code = 200 AND attempt = 1) THEN 1
                WHEN bool_or(status_code = 200) THEN 2 WHEN count(*) >= 5 THEN 3 ELSE 4 END AS class
        FROM {_DISTINCT_REQUESTS} GROUP BY deal_ymd, lawd_cd, fetch_id, page_no)
    GROUP BY ALL"""

REQUESTS_BY_RUN = f"""
    SELECT run_id, run_state, due AS deal_ymd, count(request_id) AS n_requests,
        count(request_id) FILTER (status_code IS DISTINCT FROM 200) AS n_failed,
        count(DISTINCT lawd_cd) AS n_regions,
        count(request_id) FILTER (p.deal_ymd IS DISTINCT FROM due) AS n_other_month
    FROM (SELECT *, strftime({to_utc_sql("interval_start")} - INTERVAL 1 MONTH, '%Y%m') AS due
        FROM job_runs)
    LEFT JOIN {_DISTINCT_REQUESTS} p USING (run_id) GROUP BY run_id, run_state, due"""

ZONE_COVERAGE = """
    WITH months AS (
        SELECT strftime(m, '%Y%m') AS deal_ymd
        FROM generate_series(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)),
    grid AS (
        SELECT deal_ymd, lawd_cd FROM months, regions UNION
        SELECT deal_ymd, lawd_cd FROM raw_documents WHERE deal_ymd IN (FROM months))
    SELECT deal_ymd, lawd_cd,
        CASE WHEN lawd_cd NOT IN (FROM regions) THEN 'unlisted'
            WHEN count(upload_id) > 0 THEN 'landed' ELSE 'missing' END AS status,
        count(upload_id) AS n_uploads, max(landed_at) AS last_landed_at
    FROM grid LEFT JOIN raw_documents USING (deal_ymd, lawd_cd) GROUP BY deal_ymd, lawd_cd"""

STALE_DOCUMENTS = f"""
    SELECT deal_ymd, lawd_cd, if(landed_at IS NULL, 'never_landed', 'stale') AS status, fetch_id,
        fetched_at, landed_items AS fetched_items, landed_at
    FROM {latest_complete_fetches_sql("api_pages")} LEFT JOIN {LATEST_UPLOADS} USING (deal_ymd, lawd_cd)
    WHERE landed_at IS NULL OR landed_at < fetched_at"""

DOCUMENT_SHAPES = f"""
    SELECT deal_ymd, lawd_cd, shape, len(items) AS n_items, total_count,
        coalesce(len(items) < total_count, false) AS is_short
    FROM {parse_documents_sql(LATEST_UPLOADS)}"""

ITEM_FIELDS_BY_MONTH = f"""
    WITH items AS MATERIALIZED (SELECT deal_ymd, item FROM {document_items_sql("raw_documents")}),
    members AS (
        SELECT deal_ymd, field_name, json_extract(item, '/' || field_name) AS value
        FROM (SELECT *, unnest(json_keys(item)) AS field_name FROM items))
    SELECT deal_ymd, field_name,
        (SELECT count(*) FROM items WHERE items.deal_ymd = members.deal_ymd) AS n_items,
        count(*) AS n_present, count(*) FILTER (json_type(value) = 'NULL') AS n_null,
        (max(length(value ->> '$')) FILTER (json_type(value) = 'VARCHAR'))::INTEGER AS max_length,
        min(deal_ymd) OVER (PARTITION BY field_name) AS first_month,
        field_name IN {tuple(ITEM_FIELDS)} AS is_curated
    FROM members GROUP BY deal_ymd, field_name"""

FIELD_PROFILE = f"""
    SELECT deal_ymd, field_name, count(*) FILTER (value IS NULL) AS n_null,
        count(*) FILTER (trim(value, ' ') = '') AS n_blank,
        count(*) FILTER (trim(value, ' ') <> '' AND NOT valid) AS n_malformed,
        count(*) FILTER (valid) AS n_valid,
        count(*) FILTER (valid AND (value LIKE ' %' OR value LIKE '% ')) AS n_padded
    FROM (
        SELECT *, CASE
            WHEN field_name IN ('aptnm', 'sggcd', 'umdnm') THEN {text("value")} IS NOT NULL
            WHEN field_name = 'excluusear' THEN try_cast(value AS DOUBLE) IS NOT NULL
            WHEN field_name = 'dealamount' THEN {to_int_sql("replace(value, ',', '')")} IS NOT NULL
            ELSE {to_int_sql("value")} IS NOT NULL END AS valid
        FROM (SELECT deal_ymd, unnest({ITEM_COLUMNS}) AS field_name,
            unnest([{", ".join(ITEM_COLUMNS)}]) AS value FROM raw_items))
    GROUP BY ALL"""

FALSE_DUPLICATES = f"""
    SELECT min(item_id) AS first_item_id, {TRADE_COLUMNS_SQL}, count(*) AS n_items,
        count(DISTINCT [{text("aptseq")}, {text("jibun")}, {text("aptdong")}, {text("cdealtype")}])
            AS n_variants
    FROM {clean_items_sql(LATEST_ITEMS)} WHERE deal_date IS NOT NULL GROUP BY ALL HAVING n_variants > 1"""

LOST_MISDATED_TRADES = f"""
    WITH dated AS (FROM {clean_items_sql(LATEST_ITEMS)} WHERE deal_date IS NOT NULL)
    SELECT {TRADE_COLUMNS_SQL}, min(deal_ymd) AS listed_for, count(*) AS n_items
    FROM dated a ANTI JOIN {trades(LATEST_ITEMS)} b ON {_null_safe_equal_sql(TRADE_COLUMNS)} GROUP BY ALL"""

REGION_MONTH_HEALTH = f"""
    WITH counts AS (
        SELECT sgg_code, year, month, count(*) AS n
        FROM {deals_sql("sgg_code IS NOT NULL")} GROUP BY ALL),
    grid AS (
        SELECT sgg_code, year, month, total, national
        FROM (SELECT sgg_code, min(year * 12 + month) AS first, max(year * 12 + month) AS last,
                sum(n) AS total FROM counts GROUP BY ALL)
        JOIN (SELECT year, month, sum(n) AS national FROM counts GROUP BY ALL)
            ON year * 12 + month BETWEEN first AND last)
    SELECT *, n_deals < expected_deals / 2 AND sqrt(expected_deals) - sqrt(n_deals) > 2 AS is_thin
    FROM (
        SELECT sgg_code, year, month, coalesce(n, 0) AS n_deals,
            total / sum(national) OVER (PARTITION BY sgg_code) * national AS expected_deals
        FROM grid LEFT JOIN counts USING (sgg_code, year, month))"""

PARTITION_HEALTH = f"""
    SELECT year, month, count(*) AS n_rows, count(*) - count(DISTINCT row({CURATED_COLUMNS_SQL})) AS n_repeats,
        count(*) FILTER (deal_date IS NULL OR year IS NULL OR month IS NULL
            OR year(deal_date) <> year OR month(deal_date) <> month) AS n_misplaced,
        count(*) FILTER (coalesce(deal_amount, 0) <= 0) AS n_bad_amount,
        count(*) FILTER (coalesce(exclusive_area, 0) <= 0 OR NOT isfinite(exclusive_area))
            AS n_bad_area,
        count(*) FILTER (sgg_code IS NULL OR sgg_code NOT IN (FROM regions)) AS n_unlisted,
        10 * count(*) < median(count(*)) OVER () AS is_thin
    FROM curated_trades GROUP BY year, month"""

LAYER_DIFFERENCES = f"""
    WITH raw AS (
        SELECT DISTINCT deal_ymd, lawd_cd, {TRADE_COLUMNS_SQL} FROM {clean_items_sql(document_items_sql(LATEST_UPLOADS))}
        WHERE {IN_DEAL_MONTH_FILTER} AND sgg_code = lawd_cd),
    stored AS (
        SELECT DISTINCT strftime(deal_date, '%Y%m') AS deal_ymd, sgg_code AS lawd_cd, {TRADE_COLUMNS_SQL}
        FROM curated_trades WHERE sgg_code IS NOT NULL
            AND strftime(deal_date, '%Y%m') IN (SELECT deal_ymd FROM raw_documents))
    SELECT deal_ymd, lawd_cd, count(*) FILTER (side = 'both') AS n_both,
        count(*) FILTER (side = 'raw') AS n_only_raw,
        count(*) FILTER (side = 'stored') AS n_only_stored,
        count(*) FILTER (side IN ('raw', 'stored')) = 0 AS in_sync
    FROM (
        SELECT deal_ymd, lawd_cd, 'both' AS side FROM (FROM raw INTERSECT FROM stored) UNION ALL
        SELECT deal_ymd, lawd_cd, 'raw' FROM (FROM raw EXCEPT FROM stored) UNION ALL
        SELECT deal_ymd, lawd_cd, 'stored' FROM (FROM stored EXCEPT FROM raw) UNION ALL
        SELECT deal_ymd, lawd_cd, 'document' FROM raw_documents)
    GROUP BY deal_ymd, lawd_cd"""

PENDING_CHANGES = f"""
    WITH reloaded AS MATERIALIZED {trades(LATEST_ITEMS)},
    stored AS (SELECT {CURATED_COLUMNS_SQL} FROM curated_trades SEMI JOIN reloaded USING (year, month))
    SELECT *, 'added' AS change_type FROM (FROM reloaded EXCEPT FROM stored) UNION ALL
    SELECT *, 'removed' FROM (FROM stored EXCEPT FROM reloaded)"""

VERSION_HISTORY = f"""
    WITH listed AS MATERIALIZED (
        SELECT DISTINCT deal_ymd, lawd_cd, {TRADE_COLUMNS_SQL}, fetched_at, previous_at, next_at
        FROM {clean_items_sql("raw_items")} JOIN {_SNAPSHOTS} USING (deal_ymd, lawd_cd, fetched_at)),
    starts AS (FROM listed a ANTI JOIN listed b
        ON {_null_safe_equal_sql(["deal_ymd", "lawd_cd", *TRADE_COLUMNS])} AND b.fetched_at = a.previous_at),
    stops AS (FROM listed a ANTI JOIN listed b
        ON {_null_safe_equal_sql(["deal_ymd", "lawd_cd", *TRADE_COLUMNS])} AND b.fetched_at = a.next_at)
    SELECT a.* EXCLUDE (fetched_at, previous_at, next_at), a.fetched_at AS valid_from,
        first(b.next_at ORDER BY b.fetched_at) AS valid_to
    FROM starts a JOIN stops b
    ON {_null_safe_equal_sql(["deal_ymd", "lawd_cd", *TRADE_COLUMNS])} AND b.fetched_at >= a.fetched_at
    GROUP BY ALL"""

TRADES_AS_OF = "SELECT * FROM " + trades(
    latest_snapshots_sql(
        f"(FROM raw_items WHERE {to_utc_sql('fetched_at')} <= TIMESTAMP '2025-12-15')"
    )
)

CHANGES_BY_SNAPSHOT = f"""
    WITH listed AS MATERIALIZED (
        SELECT DISTINCT deal_ymd, lawd_cd, fetched_at, {TRADE_COLUMNS_SQL} FROM {clean_items_sql("raw_items")}),
    carried AS (
        SELECT deal_ymd, lawd_cd, next_at AS fetched_at, {TRADE_COLUMNS_SQL}
        FROM listed JOIN {_SNAPSHOTS} USING (deal_ymd, lawd_cd, fetched_at)
        WHERE next_at IS NOT NULL)
    SELECT deal_ymd, lawd_cd, fetched_at, count(*) FILTER (change = 1) AS n_added,
        count(*) FILTER (change = -1) AS n_removed, count(*) FILTER (change = 0) AS n_rows
    FROM (
        SELECT *, 0 AS change FROM listed UNION ALL
        SELECT *, 1 FROM (FROM listed EXCEPT FROM carried) UNION ALL
        SELECT *, -1 FROM (FROM carried EXCEPT FROM listed))
    GROUP BY ALL"""

WITHDRAWN_SALES = f"""
    SELECT *, (
        SELECT min(fetched_at) FROM raw_items i
        WHERE (i.deal_ymd, i.lawd_cd) = (s.deal_ymd, s.lawd_cd) AND fetched_at > last_listed
    ) AS withdrawn_at
    FROM (
        SELECT deal_ymd, lawd_cd, {", ".join(SALE_KEY)}, min(fetched_at) AS first_listed,
            max(fetched_at) AS last_listed
        FROM {clean_items_sql("raw_items")} WHERE {IN_DEAL_MONTH_FILTER} GROUP BY ALL) s
    WHERE withdrawn_at IS NOT NULL"""

AMOUNT_CORRECTIONS = f"""
    WITH amounts AS MATERIALIZED (
        SELECT deal_ymd, lawd_cd, fetched_at, {", ".join(SALE_KEY)}, previous_at,
            min(deal_amount) AS amount
        FROM {clean_items_sql("raw_items")} JOIN {_SNAPSHOTS} USING (deal_ymd, lawd_cd, fetched_at)
        WHERE deal_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT deal_amount) = 1)
    SELECT b.* EXCLUDE (previous_at, amount), a.amount AS old_amount, b.amount AS new_amount
    FROM amounts a JOIN amounts b
    ON {_null_safe_equal_sql(["deal_ymd", "lawd_cd", *SALE_KEY])} AND a.fetched_at = b.previous_at
    WHERE a.amount <> b.amount"""

REPORTING_LAG = f"""
    SELECT lawd_cd, count(*) AS n_sales, avg(days) AS lag_avg,
        min(days) FILTER (10 * reached >= 5 * n) AS lag_p50,
        min(days) FILTER (10 * reached >= 9 * n) AS lag_p90,
        max(days) AS lag_max, count(*) FILTER (days > 60) AS n_over_60
    FROM (
        SELECT *, count(*) OVER (PARTITION BY lawd_cd) AS n,
            count(*) OVER (PARTITION BY lawd_cd ORDER BY days) AS reached
        FROM (
            SELECT lawd_cd, ({to_utc_sql("min(fetched_at)")}::DATE - deal_date)::INTEGER AS days
            FROM {clean_items_sql("raw_items")} WHERE {IN_DEAL_MONTH_FILTER}
            GROUP BY lawd_cd, umd_name, apt_name, exclusive_area, floor_no, deal_date))
    GROUP BY lawd_cd"""

COMPLETENESS_CURVE = f"""
    SELECT deal_ymd, day_no::INTEGER AS day_no, count(*) FILTER (stands) AS n_regions,
        coalesce(sum(n) FILTER (stands), 0)::BIGINT AS n_items,
        coalesce(sum(n) FILTER (stands), 0) / sum(n) FILTER (next_at IS NULL) AS share
    FROM (
        SELECT *, first_day + INTERVAL 1 MONTH + to_days(day_no) AS day_end,
            {to_utc_sql("fetched_at")} < day_end
                AND coalesce({to_utc_sql("next_at")} >= day_end, true) AS stands
        FROM {_SNAPSHOTS}, generate_series(1, 120) t(day_no) WHERE {_VALID_MONTH_FILTER})
    GROUP BY deal_ymd, day_no"""

LATE_CHANGES = f"""
    WITH ends AS (
        SELECT deal_ymd, lawd_cd,
            max(fetched_at) FILTER ({to_utc_sql("fetched_at")} < first_day + INTERVAL 2 MONTH)
                AS closing_snapshot,
            max(fetched_at) AS newest_snapshot
        FROM {_SNAPSHOTS} WHERE {_VALID_MONTH_FILTER}
        GROUP BY ALL HAVING closing_snapshot < newest_snapshot),
    listed AS MATERIALIZED (
        SELECT ends.*, {TRADE_COLUMNS_SQL}, fetched_at
        FROM {clean_items_sql("raw_items")} JOIN ends USING (deal_ymd, lawd_cd)),
    closing AS (SELECT * EXCLUDE (fetched_at) FROM listed WHERE fetched_at = closing_snapshot),
    latest AS (SELECT * EXCLUDE (fetched_at) FROM listed WHERE fetched_at = newest_snapshot)
    SELECT deal_ymd, lawd_cd, closing_snapshot, newest_snapshot,
        count(*) FILTER (change = 0) AS n_kept, count(*) FILTER (change = 1) AS n_added,
        count(*) FILTER (change = -1) AS n_removed
    FROM (
        SELECT *, 0 AS change FROM (FROM latest INTERSECT FROM closing) UNION ALL
        SELECT *, 1 FROM (FROM latest EXCEPT FROM closing) UNION ALL
        SELECT *, -1 FROM (FROM closing EXCEPT FROM latest))
    GROUP BY ALL"""

CANCELLATIONS = f"""
    SELECT deal_ymd, lawd_cd, count(*) AS n_items, count(*) FILTER (cancelled) AS n_cancelled,
        count(*) FILTER (cancelled) / count(*) AS cancel_rate,
        coalesce(sum(deal_amount) FILTER (cancelled), 0)::BIGINT AS cancelled_amount,
        coalesce(sum(deal_amount) FILTER (NOT cancelled), 0)::BIGINT AS standing_amount
    FROM (SELECT *, coalesce({text("cdealtype")} = 'O', false) AS cancelled
        FROM {clean_items_sql(LATEST_ITEMS)})
    GROUP BY ALL"""

_SERIES_ITEMS = f"""(
    SELECT *, floor(exclusive_area)::BIGINT AS size_class, {text("dealinggbn")} AS kind,
        coalesce({text("cdealtype")} = 'O', false) AS cancelled
    FROM {clean_items_sql(LATEST_ITEMS)} WHERE {IN_DEAL_MONTH_FILTER} AND {NAMED_COMPLEX_FILTER})"""

CANCELLED_RECORD_HIGHS = f"""
    WITH sold AS MATERIALIZED {_SERIES_ITEMS},
    voided AS (
        SELECT {_SERIES_KEY_SQL}, deal_date, deal_amount AS cancelled_amount,
            ({parse_short_date_sql("cdealday")} - deal_date)::INTEGER AS days_listed
        FROM sold WHERE cancelled QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY_SQL}, deal_date
            ORDER BY deal_amount DESC, days_listed DESC NULLS LAST) = 1)
    SELECT v.*, max(deal_amount) FILTER (s.deal_date <= v.deal_date) AS record_amount,
        max(deal_amount) FILTER (s.deal_date > v.deal_date) AS later_amount
    FROM voided v JOIN sold s USING ({_SERIES_KEY_SQL}) WHERE NOT cancelled
    GROUP BY ALL HAVING cancelled_amount > record_amount"""

DIRECT_SALE_DISCOUNT = f"""
    WITH sold AS MATERIALIZED (
        SELECT *, quarter(deal_date) AS quarter, ln(deal_amount / exclusive_area) AS log_price
        FROM {_SERIES_ITEMS} WHERE NOT cancelled),
    brokered AS (
        SELECT {_SERIES_KEY_SQL}, year, quarter, avg(log_price) AS usual, count(*) AS n
        FROM sold WHERE kind = '{BROKERED_DEAL}' GROUP BY ALL),
    cells AS (
        SELECT {_SERIES_KEY_SQL}, year, quarter, n, count(*) AS direct, sum(log_price - usual) AS gaps
        FROM sold JOIN brokered USING ({_SERIES_KEY_SQL}, year, quarter)
        WHERE kind = '{DIRECT_DEAL}' GROUP BY ALL)
    SELECT sgg_code, year, count(*) AS n_cells, sum(direct)::BIGINT AS n_direct,
        sum(n)::BIGINT AS n_brokered, exp(sum(gaps) / sum(direct)) AS price_ratio
    FROM cells GROUP BY ALL"""

_MOST_FREQUENT_VALUES = ", ".join(
    f"""(SELECT {column} FROM listed b WHERE {_null_safe_equal_sql(["complex_code", "lawd_cd"])}
        GROUP BY {column} ORDER BY count({column}) DESC, {column} LIMIT 1) AS {column}"""
    for column in ("apt_name", "umd_name", "lot_no", "build_year")
)
COMPLEX_DIMENSION = f"""
    WITH listed AS MATERIALIZED (
        SELECT *, {text("aptseq")} AS complex_code, {text("jibun")} AS lot_no,
            {to_int_sql("buildyear")} AS build_year
        FROM {clean_items_sql(LATEST_ITEMS)})
    SELECT complex_code, lawd_cd, {_MOST_FREQUENT_VALUES}, n_items, top_floor, first_date, last_date
    FROM (
        SELECT complex_code, lawd_cd, count(*) AS n_items, max(floor_no) AS top_floor,
            min(deal_date) AS first_date, max(deal_date) AS last_date
        FROM listed WHERE complex_code IS NOT NULL GROUP BY ALL) a"""

BUYER_TYPES = f"""
    SELECT *, n_items / sum(n_items) OVER (PARTITION BY deal_ymd, lawd_cd) AS share FROM (
        SELECT deal_ymd, lawd_cd, {text("(item ->> 'buyerGbn')")} AS buyer_kind,
            count(*) AS n_items, (sum(deal_amount) FILTER (deal_amount > 0))::BIGINT AS amount_sum
        FROM {clean_items_sql(document_items_sql(LATEST_UPLOADS))} WHERE {IN_DEAL_MONTH_FILTER} GROUP BY ALL)"""

SEARCHED_DEALS = f"""
    SELECT {CURATED_COLUMNS_SQL} FROM curated_trades WHERE year = 2025 AND month BETWEEN 3 AND 5
        AND deal_amount >= 50000 AND exclusive_area BETWEEN 59 AND 85"""

REGION_SUMMARY = f"""
    SELECT sgg_code, year, month, count(*) AS n_deals, count(amount) AS n_priced,
        sum(amount)::BIGINT AS amount_sum, avg(amount) AS amount_avg,
        median(amount) AS amount_median, min(amount) AS amount_min, max(amount) AS amount_max
    FROM (SELECT *, if(deal_amount > 0, deal_amount, NULL) AS amount FROM {deals_sql("true")})
    GROUP BY ALL"""

DISTRICT_PRICES = f"""
    SELECT sgg_code, umd_name, year, count(*) AS n_deals, avg(price) AS unit_price_avg,
        median(price) AS unit_price_median, avg(price) / min(region_price) AS region_ratio
    FROM (SELECT *, avg(price) OVER (PARTITION BY sgg_code, year) AS region_price
        FROM {deals_sql(VALID_PRICE_AREA_FILTER)})
    GROUP BY ALL"""

MONTHLY_CHANGES = f"""
    WITH months AS (
        SELECT sgg_code, year, month, year * 12 + month AS number, count(*) AS n,
            avg(deal_amount) AS mean
        FROM {deals_sql(PRICED_FILTER)} GROUP BY ALL)
    SELECT m.sgg_code, m.year, m.month, m.n AS n_deals, m.mean AS amount_avg,
        m.n - coalesce(p.n, 0) AS deals_change, m.mean / p.mean AS month_ratio,
        m.mean / y.mean AS year_ratio
    FROM months m
    LEFT JOIN months p ON p.sgg_code = m.sgg_code AND p.number = m.number - 1
    LEFT JOIN months y ON y.sgg_code = m.sgg_code AND y.number = m.number - 12"""

TOP_DEALS = f"""
    SELECT sgg_code, year, month,
        row_number() OVER (PARTITION BY sgg_code, year, month ORDER BY deal_amount DESC, deal_date,
            apt_name NULLS LAST, umd_name NULLS LAST, exclusive_area NULLS LAST, floor_no NULLS LAST
        )::INTEGER AS place,
        deal_amount, deal_date, apt_name, umd_name, exclusive_area, floor_no
    FROM {deals_sql(PRICED_FILTER)} QUALIFY place <= 5"""

AREA_TOTALS = f"""
    SELECT province_code, sgg_code, year, count(*) AS n_deals,
        sum(deal_amount)::BIGINT AS amount_sum, avg(deal_amount) AS amount_avg,
        count(DISTINCT complex) FILTER (umd_name || apt_name IS NOT NULL) AS n_complexes
    FROM (SELECT *, left(sgg_code, 2) AS province_code, [sgg_code, umd_name, apt_name] AS complex
        FROM {deals_sql(PRICED_FILTER)})
    GROUP BY ROLLUP (province_code, sgg_code), ROLLUP (year) HAVING n_deals > 0"""

DAILY_TREND = f"""
    WITH sold AS MATERIALIZED {deals_sql("sgg_code IS NOT NULL")},
    days AS (
        SELECT sgg_code,
            unnest(generate_series(min(deal_date), max(deal_date), INTERVAL 1 DAY))::DATE AS day
        FROM sold GROUP BY sgg_code)
    SELECT days.sgg_code, day AS deal_date, count(*) FILTER (sold.deal_date = day) AS n_deals,
        count(*) FILTER (sold.deal_date > day - 7) AS deals_7d, count(sold.deal_date) AS deals_30d,
        avg(deal_amount) FILTER (deal_amount > 0) AS amount_avg_30d
    FROM days LEFT JOIN sold
    ON sold.sgg_code = days.sgg_code AND sold.deal_date BETWEEN day - 29 AND day
    GROUP BY days.sgg_code, day"""

SIZE_BAND_PRICES = f"""
    SELECT sgg_code, year, quarter(deal_date)::INTEGER AS quarter,
        count(*) FILTER (band = 0) AS n_small, count(*) FILTER (band = 1) AS n_medium,
        count(*) FILTER (band = 2) AS n_large,
        sum(deal_amount) FILTER (band = 0) / sum(exclusive_area) FILTER (band = 0) AS price_small,
        sum(deal_amount) FILTER (band = 1) / sum(exclusive_area) FILTER (band = 1) AS price_medium,
        sum(deal_amount) FILTER (band = 2) / sum(exclusive_area) FILTER (band = 2) AS price_large
    FROM (SELECT *, (exclusive_area > 60)::INTEGER + (exclusive_area > 85)::INTEGER AS band
        FROM {deals_sql(VALID_PRICE_AREA_FILTER)})
    GROUP BY ALL"""

AMOUNT_HISTOGRAM = f"""
    SELECT year, month, bucket_start::INTEGER AS bucket_start,
        count(*) FILTER (bucket = bucket_start) AS n_deals,
        count(*) FILTER (bucket <= bucket_start) / count(*) AS cumulative_share
    FROM (SELECT *, least(deal_amount // 10000 * 10000, 300000) AS bucket
        FROM {deals_sql("deal_amount > 0")}), generate_series(0, 300000, 10000) t(bucket_start)
    GROUP BY year, month, bucket_start"""

LATEST_PRICES = f"""
    SELECT *, last_amount / peak_amount AS peak_ratio FROM (
        SELECT {_SERIES_KEY_SQL}, count(*) AS n_deals, max(deal_date) AS last_date,
            first(deal_amount ORDER BY deal_date DESC, deal_amount DESC) AS last_amount,
            first(deal_date ORDER BY deal_amount DESC, deal_date) AS peak_date,
            max(deal_amount) AS peak_amount
        FROM {deals_sql(NAMED_COMPLEX_FILTER)} GROUP BY ALL)"""

RECORD_HIGHS = f"""
    WITH days AS (
        SELECT {_SERIES_KEY_SQL}, deal_date, max(deal_amount) AS amount FROM {deals_sql(NAMED_COMPLEX_FILTER)} GROUP BY ALL)
    SELECT {_SERIES_KEY_SQL}, a.deal_date, a.amount AS record_amount, max(b.amount) AS previous_amount,
        first(b.deal_date ORDER BY b.amount DESC, b.deal_date) AS previous_date
    FROM days a JOIN days b USING ({_SERIES_KEY_SQL}) WHERE b.deal_date < a.deal_date
    GROUP BY ALL HAVING record_amount > previous_amount"""

REPEAT_SALES = f"""
    SELECT *, (second_date - first_date)::INTEGER AS days_between,
        second_amount / first_amount AS price_ratio
    FROM (
        SELECT sgg_code, umd_name, apt_name, exclusive_area, floor_no,
            lag(deal_date) OVER unit AS first_date, deal_date AS second_date,
            lag(max(deal_amount)) OVER unit AS first_amount, max(deal_amount) AS second_amount
        FROM {deals_sql(f"{NAMED_COMPLEX_FILTER} AND floor_no IS NOT NULL")}
        GROUP BY sgg_code, umd_name, apt_name, exclusive_area, floor_no, deal_date
        WINDOW unit AS (
            PARTITION BY sgg_code, umd_name, apt_name, exclusive_area, floor_no ORDER BY deal_date))
    WHERE first_date IS NOT NULL"""

COMPARABLE_PRICES = f"""
    WITH sold AS MATERIALIZED (
        SELECT DISTINCT * FROM {deals_sql(f"{VALID_PRICE_AREA_FILTER} AND umd_name IS NOT NULL")})
    SELECT {", ".join(f"a.{column}" for column in TRADE_COLUMNS)}, count(b.price) AS n_comparables,
        avg(b.price) AS comparable_price, min(a.price) / avg(b.price) AS price_ratio
    FROM sold a LEFT JOIN sold b ON a.sgg_code = b.sgg_code AND a.umd_name = b.umd_name
        AND b.deal_date BETWEEN a.deal_date - 90 AND a.deal_date - 1
        AND b.size_class BETWEEN a.size_class - 5 AND a.size_class + 5
    GROUP BY ALL"""

PRICE_OUTLIERS = f"""
    SELECT {TRADE_COLUMNS_SQL}, group_median, 0.6745 * (price - group_median) / spread AS score
    FROM (
        SELECT *, count(*) OVER same AS n, median(abs(price - group_median)) OVER same AS spread
        FROM (
            SELECT *,
                median(price) OVER (PARTITION BY sgg_code, umd_name, apt_name, year) AS group_median
            FROM {deals_sql(NAMED_COMPLEX_FILTER)})
        WINDOW same AS (PARTITION BY sgg_code, umd_name, apt_name, year))
    WHERE n >= 5 AND spread >= 0.000001 AND abs(score) > 3.5"""
