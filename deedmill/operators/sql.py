"""DuckDB SQL reference implementations of the parsing and cleaning steps, used by the tests.

DuckDB has no XML reader, so pages are parsed with regexes that assume the service's usual layout.
"""

from deedmill.schemas import CURATED_COLUMNS, ITEM_COLUMNS, ITEM_FIELDS, TRADE_COLUMNS

TRADE_COLUMNS_SQL = ", ".join(TRADE_COLUMNS)
CURATED_COLUMNS_SQL = ", ".join(CURATED_COLUMNS)
ITEM = ", ".join(ITEM_COLUMNS)
IN_DEAL_MONTH_FILTER = "strftime(deal_date, '%Y%m') = deal_ymd"


def text(value: str) -> str:
    """Build SQL that trims surrounding spaces from a value, returning null if it is blank."""
    return f"nullif(trim({value}, ' '), '')"


def to_utc_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def to_int_sql(value: str) -> str:
    """Build SQL that parses a value as a 32-bit integer, returning null if it is invalid."""
    pattern = r"[\s\v]*[+-]?[0-9]+[\s\v]*"
    return f"if(regexp_full_match({value}, '{pattern}'), try_cast({value} AS INTEGER), NULL)"


def parse_short_date_sql(value: str) -> str:
    """Build SQL that parses a ``YY.MM.DD`` value as a date, returning null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text(value)}, '\d\d\.\d\d\.\d\d')
        THEN try_strptime('20' || {text(value)}, '%Y.%m.%d')::DATE END"""


def clean_items_sql(items: str) -> str:
    """Build SQL that adds the curated columns to raw items."""
    year = to_int_sql("dealyear")
    return f"""(
        SELECT *, year(deal_date)::INTEGER AS year, month(deal_date)::INTEGER AS month FROM (
            SELECT *,
                {text("aptnm")} AS apt_name,
                {to_int_sql("replace(dealamount, ',', '')")} AS deal_amount,
                try_cast(excluusear AS DOUBLE) AS exclusive_area,
                {to_int_sql("floor")} AS floor_no,
                {text("sggcd")} AS sgg_code,
                {text("umdnm")} AS umd_name,
                CASE WHEN {year} BETWEEN 1000 AND 9999
                    THEN try(make_date({year}, {to_int_sql("dealmonth")}, {to_int_sql("dealday")}))
                END AS deal_date
            FROM {items}))"""


def trades(items: str) -> str:
    """Build SQL for the distinct curated rows of raw items dated within their ``deal_ymd`` month."""
    return f"(SELECT DISTINCT {CURATED_COLUMNS_SQL} FROM {clean_items_sql(items)} WHERE {IN_DEAL_MONTH_FILTER})"


def latest_snapshots_sql(items: str) -> str:
    """Build SQL for the latest snapshot of each region-month."""
    return f"""(SELECT * FROM {items}
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY deal_ymd, lawd_cd))"""


def parse_documents_sql(uploads: str) -> str:
    """Build SQL that parses each upload into its shape, total count and list of item objects."""
    return f"""(
        SELECT upload_id, deal_ymd, lawd_cd,
            CASE WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_type(listed) = 'ARRAY' AND json_array_length(listed) > 0 THEN 'array'
                WHEN json_type(listed) = 'OBJECT' THEN 'object' ELSE 'empty' END AS shape,
            {to_int_sql("(content ->> 'totalCount')")} AS total_count,
            CASE json_type(listed) WHEN 'OBJECT' THEN [listed]
                WHEN 'ARRAY' THEN
                    [x FOR x IN json_extract(listed, '$[*]') IF json_type(x) = 'OBJECT']
                ELSE [] END AS items
        FROM (
            SELECT *, json_extract(content, '$.items.item') AS listed FROM (
                SELECT *,
                    json_extract(if(json_valid(body), body, NULL), '$.response.body') AS content
                FROM {uploads})))"""


def document_items_sql(uploads: str) -> str:
    """Build SQL that explodes uploads into one raw row per item."""
    fields = ", ".join(
        f"item ->> '{field}' AS {field.lower()}" for field in ITEM_FIELDS
    )
    return f"""(SELECT *, {fields} FROM (
        SELECT upload_id, deal_ymd, lawd_cd, unnest(items) AS item,
            generate_subscripts(items, 1)::INTEGER AS item_no
        FROM {parse_documents_sql(uploads)}))"""


def _xml_element_sql(xml: str, tag: str) -> str:
    value = f"regexp_extract({xml}, '<{tag}>([^<]*)</{tag}>', 1)"
    for entity, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "''",
        "amp": "&",
    }.items():
        value = f"replace({value}, '&{entity};', '{character}')"
    return rf"nullif(trim({value}, E' \t\n\r'), '')"


def _parse_pages_sql(requests: str) -> str:
    return f"""(
        SELECT DISTINCT *, regexp_extract_all(body, '(?s)<item>(.*?)</item>', 1) AS items,
            {to_int_sql(_xml_element_sql("body", "totalCount"))} AS total_count,
            {to_int_sql(_xml_element_sql("body", "numOfRows"))} AS page_size
        FROM {requests} WHERE status_code = 200 AND body LIKE '%</body></response>')"""


def _page_items_sql(pages: str) -> str:
    fields = ", ".join(
        f"{_xml_element_sql('item', field)} AS {field.lower()}" for field in ITEM_FIELDS
    )
    return f"""(SELECT *, {fields} FROM (
        SELECT request_id, deal_ymd, lawd_cd, fetch_id, page_no, unnest(items) AS item,
            generate_subscripts(items, 1)::INTEGER AS place
        FROM {pages}))"""


def _valid_pages_sql(requests: str) -> str:
    return f"""(
        SELECT * FROM {_parse_pages_sql(requests)} WHERE total_count >= 0 AND page_size >= 1
        QUALIFY row_number() OVER (PARTITION BY deal_ymd, lawd_cd, fetch_id, page_no
            ORDER BY fetched_at DESC, request_id DESC) = 1)"""


def fetch_completeness_sql(requests: str) -> str:
    """Build SQL that reports the completeness of each fetch."""
    return f"""(
        WITH good AS {_valid_pages_sql(requests)},
        first_pages AS (
            SELECT deal_ymd, lawd_cd, fetch_id, total_count,
                greatest(ceil(total_count / page_size), 1)::INTEGER AS expected_pages,
                least(expected_pages, (
                    SELECT min(page_no) FROM good e
                    WHERE (e.deal_ymd, e.lawd_cd, e.fetch_id) = (g.deal_ymd, g.lawd_cd, g.fetch_id)
                        AND e.page_no >= 1 AND len(e.items) = 0)) AS last_page
            FROM good g WHERE page_no = 1),
        landed AS (
            SELECT deal_ymd, lawd_cd, fetch_id, count(*) AS pages, sum(len(items)) AS n
            FROM good JOIN first_pages USING (deal_ymd, lawd_cd, fetch_id)
            WHERE page_no BETWEEN 1 AND last_page GROUP BY ALL)
        SELECT deal_ymd, lawd_cd, fetch_id, fetched_at, total_count, expected_pages, last_page,
            coalesce(pages, 0) AS landed_pages, coalesce(n, 0)::BIGINT AS landed_items,
            coalesce(pages = last_page, false) AS complete,
            coalesce(n = total_count, false) AS count_matches
        FROM (SELECT deal_ymd, lawd_cd, fetch_id, max(fetched_at) AS fetched_at
            FROM {requests} GROUP BY ALL)
        LEFT JOIN first_pages USING (deal_ymd, lawd_cd, fetch_id)
        LEFT JOIN landed USING (deal_ymd, lawd_cd, fetch_id))"""


LATEST_FETCH_WINDOW = (
    "PARTITION BY deal_ymd, lawd_cd ORDER BY fetched_at DESC, fetch_id DESC"
)


def latest_complete_fetches_sql(requests: str) -> str:
    """Build SQL for the latest complete fetch of each region-month."""
    return f"""(SELECT * FROM {fetch_completeness_sql(requests)}
        WHERE complete QUALIFY row_number() OVER ({LATEST_FETCH_WINDOW}) = 1)"""


def assemble_items_sql(requests: str) -> str:
    """Build SQL for the items of the latest complete fetches, numbered in page order."""
    return f"""(
        SELECT deal_ymd, lawd_cd,
            row_number() OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY page_no, place)::INTEGER
                AS item_no,
            fetch_id, page_no, {ITEM}
        FROM {_page_items_sql(_valid_pages_sql(requests))}
        JOIN {latest_complete_fetches_sql(requests)} USING (deal_ymd, lawd_cd, fetch_id)
        WHERE page_no BETWEEN 1 AND last_page)"""


LATEST_ITEMS = latest_snapshots_sql("raw_items")
LATEST_UPLOADS = """(SELECT * FROM raw_documents QUALIFY row_number() OVER (
    PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at DESC, upload_id DESC) = 1)"""

PAGE_ITEMS = f"""
    SELECT request_id, place AS item_no, deal_ymd, lawd_cd, page_no, {ITEM}
    FROM {_page_items_sql(_parse_pages_sql("api_pages"))}"""

UNREADABLE_PAGES = f"""
    SELECT DISTINCT request_id, deal_ymd, lawd_cd, fetch_id, page_no,
        strlen(body)::INTEGER AS body_bytes, {_xml_element_sql("body", "resultCode")} AS result_code,
        {_xml_element_sql("body", "resultMsg")} AS result_message
    FROM api_pages ANTI JOIN {_parse_pages_sql("api_pages")} USING (request_id) WHERE status_code = 200"""

FETCH_COMPLETENESS = (
    f"SELECT * EXCLUDE (fetched_at) FROM {fetch_completeness_sql('api_pages')}"
)

ASSEMBLED_ITEMS = f"SELECT * FROM {assemble_items_sql('api_pages')}"

READY_PAGES = f"""
    SELECT deal_ymd, lawd_cd, fetch_id, landed_items, body
    FROM {_valid_pages_sql("api_pages")}
    JOIN {latest_complete_fetches_sql("api_pages")} USING (deal_ymd, lawd_cd, fetch_id)
    WHERE page_no BETWEEN 1 AND last_page ORDER BY page_no"""

MISSING_PAGES = f"""
    WITH wanted AS (
        SELECT deal_ymd, lawd_cd, fetch_id,
            unnest(generate_series(1, coalesce(last_page, 1)))::INTEGER AS page_no
        FROM (SELECT * FROM {fetch_completeness_sql("api_pages")}
            QUALIFY row_number() OVER ({LATEST_FETCH_WINDOW}) = 1))
    SELECT deal_ymd, lawd_cd, page_no, fetch_id, count(DISTINCT request_id) AS n_requests,
        CASE WHEN n_requests = 0 THEN 'not_requested'
            WHEN bool_or(status_code = 200) THEN 'unreadable'
            WHEN n_requests >= 5 THEN 'gave_up' ELSE 'failed' END AS reason
    FROM (FROM wanted
        ANTI JOIN {_valid_pages_sql("api_pages")} USING (deal_ymd, lawd_cd, fetch_id, page_no))
    LEFT JOIN api_pages USING (deal_ymd, lawd_cd, fetch_id, page_no)
    GROUP BY deal_ymd, lawd_cd, page_no, fetch_id"""

DOCUMENT_ITEMS = f"""
    SELECT upload_id, item_no, deal_ymd, lawd_cd, {ITEM} FROM {document_items_sql("raw_documents")}"""

CLEANED_ITEMS = (
    f"SELECT item_id, {CURATED_COLUMNS_SQL} FROM {clean_items_sql('raw_items')}"
)

SALE_DETAILS = f"""
    SELECT item_id, lawd_cd, {text("aptseq")} AS complex_code, {text("aptdong")} AS block_name,
        {text("jibun")} AS lot_no, {text("dealinggbn")} AS deal_kind,
        {text("cdealtype")} AS cancel_mark, {to_int_sql("buildyear")} AS build_year,
        {to_int_sql("replace(dealamount, ',', '')")} AS deal_amount,
        {parse_short_date_sql("cdealday")} AS cancel_date
    FROM raw_items"""

TRADE_DUPLICATE_COUNTS = f"""
    SELECT min(item_id) AS first_item_id, {CURATED_COLUMNS_SQL}, count(*) AS n_copies
    FROM {clean_items_sql("raw_items")} GROUP BY ALL"""
