"""Explicit schemas and key columns. The library never infers a schema from data."""

from collections.abc import Iterable


def build_string_struct(fields: Iterable[str]) -> str:
    """Return the DDL for a struct type in which all the given fields are strings."""
    return "struct<" + ", ".join(f"{field}: string" for field in fields) + ">"


# The month and region parameters of an API request.
REGION_MONTH_KEY = ["deal_ymd", "lawd_cd"]
# Identifies one paginated fetch of a region-month.
FETCH_KEY = [*REGION_MONTH_KEY, "fetch_id"]

# Source fields for the curated columns, as named in the API response.
ITEM_FIELDS = [
    "dealYear",
    "dealMonth",
    "dealDay",
    "aptNm",
    "dealAmount",
    "excluUseAr",
    "floor",
    "sggCd",
    "umdNm",
]
# Column names of the same fields after flattening.
ITEM_COLUMNS = [field.lower() for field in ITEM_FIELDS]
ITEM = build_string_struct(ITEM_FIELDS)
# Additional fields stored in snapshots.
DETAIL_FIELDS = [
    "aptSeq",
    "jibun",
    "aptDong",
    "buildYear",
    "dealingGbn",
    "cdealType",
    "cdealDay",
]
# Minimal schema for readers that only count items.
COUNT_ONLY_ITEM_STRUCT = build_string_struct(["_none"])

TRADE_COLUMNS = [
    "apt_name",
    "deal_amount",
    "exclusive_area",
    "floor_no",
    "sgg_code",
    "umd_name",
    "deal_date",
]
MONTH_COLUMNS = ["year", "month"]
CURATED_COLUMNS = [*TRADE_COLUMNS, *MONTH_COLUMNS]

DISTRICT_KEY = ["sgg_code", "umd_name"]
COMPLEX_KEY = [*DISTRICT_KEY, "apt_name"]
# Groups apartments in a complex by floor area, rounded down to whole square metres.
SERIES_KEY = [*COMPLEX_KEY, "size_class"]
# Natural key of a sale, which stays stable when the API corrects the amount.
SALE_KEY = [*COMPLEX_KEY, "exclusive_area", "floor_no", "deal_date"]

CURATED_SCHEMA = """
    apt_name string, deal_amount int, exclusive_area double, floor_no int, sgg_code string,
    umd_name string, deal_date date, year int, month int
"""
# Columns added to the curated table by schema evolution, and the resulting schema.
ADDED_COLUMNS = ["complex_code", "cancel_mark", "cancel_date"]
EVOLVED_CURATED_SCHEMA = """
    apt_name string, deal_amount int, exclusive_area double, floor_no int, sgg_code string,
    umd_name string, deal_date date, complex_code string, cancel_mark string, cancel_date date,
    year int, month int
"""
REGIONS_SCHEMA = "lawd_cd string"
RUNS_SCHEMA = """
    run_id bigint, run_type string, interval_start timestamp, started_at timestamp,
    ended_at timestamp, run_state string
"""
REQUESTS_SCHEMA = """
    request_id bigint, fetch_id bigint, run_id bigint, deal_ymd string, lawd_cd string,
    page_no int, attempt int, fetched_at timestamp, status_code int, body string
"""
UPLOADS_SCHEMA = "upload_id bigint, deal_ymd string, lawd_cd string, landed_at timestamp, body string"
ITEMS_SCHEMA = """
    item_id bigint, deal_ymd string, lawd_cd string, fetched_at timestamp, aptdong string,
    aptnm string, aptseq string, buildyear string, cdealday string, cdealtype string,
    dealamount string, dealday string, dealmonth string, dealyear string, dealinggbn string,
    excluusear string, floor string, jibun string, sggcd string, umdnm string
"""
