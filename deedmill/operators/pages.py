"""Parse the service's XML responses."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    substring_index,
    when,
)

from deedmill.functions.parsing import evaluate_once, text, whole_number
from deedmill.functions.xml_json import xml_to_json
from deedmill.operators.joins import prepare_lookup, skew_safe_join
from deedmill.schemas import COUNT_ONLY_ITEM_STRUCT, FETCH_KEY, ITEM, ITEM_FIELDS

# Content that XML allows around the root element: whitespace, comments and processing instructions.
_XML_MISC_PATTERN = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_QUOTED_PATTERN = r"\"[^\"]*+\"|'[^']*+'"
_DOCTYPE_PATTERN = rf"<!DOCTYPE(?:{_QUOTED_PATTERN}|\[(?:<!--.*?-->|{_QUOTED_PATTERN}|[^\]])*+]|[^>])*+>"
_PROLOG_PATTERN = rf"(?s)\A\uFEFF?(?:<\?xml\s[^>]*\?>)?{_XML_MISC_PATTERN}(?:{_DOCTYPE_PATTERN}{_XML_MISC_PATTERN})?"
_RESPONSE_PATTERN = (
    rf"{_PROLOG_PATTERN}(<response[\s>].*</response\s*>){_XML_MISC_PATTERN}\z"
)


def extract_root_element(xml: Column) -> Column:
    """Extract the ``response`` element; empty if it is not the root or has invalid content around it.

    A typical response ends with the root's closing tag, so the fast path only runs the regex on
    the short prolog.
    """
    prolog = substring_index(xml, "<response>", 1)
    use_fast_path = xml.endswith("</response>") & prolog.rlike(rf"{_PROLOG_PATTERN}\z")
    after_prolog = substr(xml.cast("binary"), octet_length(prolog) + 1).cast("string")
    return when(use_fast_path, after_prolog).otherwise(
        regexp_extract(xml, _RESPONSE_PATTERN, 1)
    )


def _rename_case_mismatched_tags(xml: Column, schema: str) -> Column:
    """Rename tags that differ from a schema field only in case, by repeating the tag name.

    XML names are case-sensitive, but ``from_xml`` ignores case under the default session config.
    """
    field_pattern = "|".join(re.findall(r"(\w+):", schema))
    mismatch_pattern = (
        rf"/?+(?!(?:{field_pattern})[\s/>])((?iu:{field_pattern}))(?=[\s/>])"
    )
    return regexp_replace(
        xml, rf"(?s)<(?:{mismatch_pattern}|!\[CDATA\[.*?]]>|!--.*?-->)", "$0$1"
    )


def _parse_response_bodies(xml: Column, item_schema: str) -> Column:
    """Parse the ``response/body`` elements using ``item_schema``; null if ``xml`` is malformed.

    ``from_xml`` neither validates the root's name nor reads past its closing tag. The root is
    therefore extracted and parsed inside a wrapper element, which must contain exactly one response.
    """
    items_schema = f"array<struct<item: array<{item_schema}>>>"
    body_schema = (
        f"struct<totalCount: string, numOfRows: string, items: {items_schema}>"
    )
    schema = f"response array<struct<body: array<{body_schema}>>>, _damaged string"
    root = _rename_case_mismatched_tags(extract_root_element(xml), schema)
    options = {"columnNameOfCorruptRecord": "_damaged", "excludeAttribute": "true"}
    page = from_xml(concat(lit("<page>"), root, lit("</page>")), schema, options)
    valid_pages = F.filter(
        array(page), lambda p: p["_damaged"].isNull() & (size(p["response"]) == 1)
    )
    return get(get(valid_pages, 0)["response"], 0)["body"]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate the request log by ``request_id``.

    Duplicates are detected from the IDs alone, so only their response bodies are shuffled or sorted.
    """
    key = ["request_id"]
    duplicate_ids = prepare_lookup(
        requests.groupBy(*key).count().filter("count > 1").select(*key)
    )
    deduplicated = skew_safe_join(
        requests, duplicate_ids, key, "left_semi"
    ).dropDuplicates(key)
    return skew_safe_join(requests, duplicate_ids, key, "left_anti").unionByName(
        deduplicated
    )


def get_successful_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests with HTTP status 200."""
    return deduplicate_requests(requests.filter("status_code = 200"))


def parse_pages(requests: DataFrame, item_schema: str = ITEM) -> DataFrame:
    """Replace each request's ``body`` with the parsed ``total_count``, ``page_size`` and ``items``."""

    def get_int_field(name: str) -> Column:
        return whole_number(get(array_compact(col("bodies")[name]), 0))

    def flatten_children(parents: Column, name: str) -> Column:
        return flatten(array_compact(parents[name]))

    metadata_columns = [column for column in requests.columns if column != "body"]
    parsed = requests.select(
        *metadata_columns,
        evaluate_once(_parse_response_bodies(col("body"), item_schema)).alias("bodies"),
    )
    return parsed.select(
        *metadata_columns,
        get_int_field("totalCount").alias("total_count"),
        get_int_field("numOfRows").alias("page_size"),
        coalesce(
            flatten_children(flatten_children(col("bodies"), "items"), "item"), array()
        ).alias("items"),
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one raw row per item, numbered from 1 per page. Empty strings become null."""
    items = pages.select("*", posexplode("items").alias("position", "item"))
    fields = {
        field.lower(): nullif(col(f"item.{field}"), lit("")) for field in ITEM_FIELDS
    }
    numbered = items.withColumns({"item_no": col("position") + 1, **fields})
    return numbered.drop("items", "position", "item")


def find_unreadable_responses(requests: DataFrame) -> DataFrame:
    """Return HTTP 200 responses with no parseable body, such as truncated XML or an error in the header."""
    bodies = evaluate_once(_parse_response_bodies(col("body"), COUNT_ONLY_ITEM_STRUCT))
    parsed = requests.filter("status_code = 200").withColumn("bodies", bodies)

    def extract_header_field(name: str) -> Column:
        return text(regexp_extract("body", f"<{name}>([^<]*)</", 1))

    unreadable = parsed.filter("bodies IS NULL").select(
        "request_id",
        *FETCH_KEY,
        "page_no",
        octet_length("body").alias("body_bytes"),
        extract_header_field("resultCode").alias("result_code"),
        extract_header_field("resultMsg").alias("result_message"),
    )
    return unreadable.distinct()


def convert_pages_to_json(requests: DataFrame) -> DataFrame:
    """Convert each successful, well-formed response to a JSON ``document``, preserving all elements."""
    document = evaluate_once(xml_to_json(col("body"))).alias("document")
    return (
        get_successful_requests(requests)
        .select("request_id", document)
        .filter("document IS NOT NULL")
    )
