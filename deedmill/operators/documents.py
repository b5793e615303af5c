"""Parse raw-zone JSON documents, regardless of their size or the session configuration.

The item list is an array, a single object or missing, depending on the number of sales. Standard
documents, which have an array, are parsed directly with the declared schema. The rest fall back to
parsing one level at a time as JSON strings, which is slower but accepts any type at each level.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from deedmill.functions.parsing import evaluate_once, whole_number
from deedmill.schemas import ITEM, REGION_MONTH_KEY

UNREADABLE = "unreadable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
# Randomised so that it cannot collide with a key in an input document.
SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
# Captures either an object key with its colon, or the two quotes around a string value.
_JSON_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'


def _parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object with ``fields_ddl``, returning null on invalid JSON or a schema mismatch.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is
    wrapped in an array with a sentinel and accepted only if the sentinel is the second element.
    """
    wrapped_json = concat(
        lit(f'{{"{SENTINEL_KEY}":['), text, lit(f',{{"{SENTINEL_KEY}":true}}]}}')
    )
    schema = f"{SENTINEL_KEY} array<struct<{fields_ddl}, {SENTINEL_KEY}: boolean>>, _misfit string"
    valid_records = F.filter(
        array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        lambda record: record["_misfit"].isNull()
        & get(record[SENTINEL_KEY], 1)[SENTINEL_KEY],
    )
    return get(get(valid_records, 0)[SENTINEL_KEY], 0)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object, with no trailing content."""
    return _parse_json_object(text, "_none: string").isNotNull()


def _parse_response_body(document: Column, items_type: str) -> Column:
    fields_ddl = (
        f"response: struct<body: struct<totalCount: string, items: {items_type}>>"
    )
    return _parse_json_object(document, fields_ddl)["response"]["body"]


def _build_content_struct(shape: Column, total_count: Column, items: Column) -> Column:
    return struct(
        shape.alias("shape"), total_count.alias("total_count"), items.alias("items")
    )


def _extract_standard_content(body: Column) -> Column:
    items = body["items"]["item"]
    shape = when(array_size(items) > 0, "array").otherwise("empty")
    return _build_content_struct(shape, body["totalCount"], items)


def _parse_fallback_content(document: Column, item_type: str) -> Column:
    """Parse the content of a document of any shape, returning null if it is unreadable.

    When parsed as a string, nested JSON is indistinguishable from a string value containing JSON.
    Types are therefore inferred from a masked copy of the document with all string values emptied.
    """

    def extract_item_list(body: Column) -> Column:
        return from_json(body["items"], "item string")["item"]

    def parse_as_array(text: Column) -> Column:
        array_json = when(text.startswith("["), text).otherwise(
            concat(lit("["), text, lit("]"))
        )
        return from_json(array_json, "array<string>")

    def parse_item(item_json: Column, masked_item: Column) -> Column:
        return when(masked_item.startswith("{"), from_json(item_json, item_type))

    def build_content(body: Column, masked_items: Column) -> Column:
        shape = when(masked_items.startswith("{"), "object")
        shape = shape.when(masked_items.rlike(r"\A\[\s*[^\s\]]"), "array").otherwise(
            "empty"
        )
        items = zip_with(
            parse_as_array(extract_item_list(body)),
            parse_as_array(masked_items),
            parse_item,
        )
        return _build_content_struct(shape, body["totalCount"], items)

    def parse_with_mask(body: Column) -> Column:
        masked_items = extract_item_list(
            _parse_response_body(
                regexp_replace(document, _JSON_STRING_PATTERN, "$1$2$3"), "string"
            )
        )
        return when(
            body.isNotNull(),
            zip_with(array(body), array(masked_items), build_content)[0],
        )

    return transform(array(_parse_response_body(document, "string")), parse_with_mask)[
        0
    ]


def parse_documents(documents: DataFrame, item_type: str = ITEM) -> DataFrame:
    """Parse each document, replacing ``body`` with ``shape``, ``total_count`` and ``items``.

    The shape describes the item list as ``array``, ``object`` or ``empty``. It is ``unreadable``
    if the body is not valid JSON with an object at ``response.body``. ``items`` is never null.
    For duplicate JSON keys, the last value is used.
    """
    passthrough_cols = [column for column in documents.columns if column != "body"]
    document = col("body")
    standard_body = col("usual")
    content = when(
        standard_body.isNull(), _parse_fallback_content(document, item_type)
    ).otherwise(_extract_standard_content(standard_body))
    standard_body_expr = _parse_response_body(
        document, f"struct<item: array<{item_type}>>"
    )
    return (
        documents.withColumn("usual", evaluate_once(standard_body_expr))
        .select(*passthrough_cols, inline_outer(array(content)))
        .select(
            *passthrough_cols,
            coalesce("shape", lit(UNREADABLE)).alias("shape"),
            whole_number(col("total_count")).alias("total_count"),
            array_compact(coalesce("items", array())).alias("items"),
        )
    )


def explode_document_items(
    parsed_documents: DataFrame, with_heads: bool = False
) -> DataFrame:
    """Explode parsed documents into one raw row per item, numbered from 1 within each document.

    Each schema field becomes a lowercase column. ``with_heads`` adds a null placeholder item
    numbered 0 to each document, so that a single pass also covers documents with no items.
    """
    items = array_prepend("items", None) if with_heads else col("items")
    item_rows = parsed_documents.select(
        "*", posexplode_outer(items).alias("position", "item")
    )
    field_names = item_rows.schema["item"].dataType.names
    field_cols = {field.lower(): col("item")[field] for field in field_names}
    item_no = col("position") + (0 if with_heads else 1)
    item_rows = item_rows.filter("position IS NOT NULL").withColumns(
        {"item_no": item_no, **field_cols}
    )
    return item_rows.drop("total_count", "items", "position", "item")


def get_document_status(parsed_documents: DataFrame) -> DataFrame:
    """Return each region-month's document shape and whether it has fewer items than declared."""
    # A large file is split into several documents, all with the same shape.
    return (
        parsed_documents.groupBy(*REGION_MONTH_KEY, "shape")
        .agg(
            F.sum(size("items")).alias("n_items"),
            F.max("total_count").alias("total_count"),
        )
        .withColumn("is_short", expr("coalesce(n_items < total_count, false)"))
    )


def is_invalid_document() -> Column:
    """Check whether a :func:`get_document_status` row is for an unreadable or incomplete document."""
    return (col("shape") == UNREADABLE) | col("is_short")
