"""Split documents that are too large for one task into small documents with the same items.

In the landed file format, consecutive items are always separated by the same multiline delimiter.
JSON strings cannot contain raw newlines, so a file can be split on it without parsing. If every
inner record is an object, the file is valid if and only if its first and last records together
form a valid document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    exists,
    expr,
    lit,
    sort_array,
    struct,
)

from deedmill.functions.xml_json import ITEM_LINE_PREFIX
from deedmill.operators.documents import SENTINEL_KEY, is_json_object, parse_documents
from deedmill.operators.joins import prepare_lookup, join_lookup, skew_safe_join
from deedmill.schemas import REGION_MONTH_KEY, build_string_struct
from deedmill.workspace import materialize_as_parquet

ITEM_SEPARATOR = f"{ITEM_LINE_PREFIX}}},{ITEM_LINE_PREFIX}{{"


def split_large_documents(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return documents for files split on :data:`ITEM_SEPARATOR`, and the keys of unsplittable files.

    ``records`` contains each ``value`` and its ``position`` in the file. A file's first and last
    records are combined into one document, and each item between them becomes its own document.
    Unsplittable files have a different layout or corrupt inner records, and must be parsed whole
    to be validated.
    """
    records = materialize_as_parquet(records)
    position_bounds = records.groupBy(*REGION_MONTH_KEY).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    records_with_bounds = join_lookup(records, position_bounds, REGION_MONTH_KEY)
    is_outer = expr("position IN (first, last)")
    inner_records = records_with_bounds.filter(~is_outer).withColumn(
        "item", concat(lit("{"), "value", lit("}"))
    )
    unsplittable_keys = prepare_lookup(
        inner_records.filter(~is_json_object(col("item")))
        .select(*REGION_MONTH_KEY)
        .distinct()
    )

    def concat_outer_records(separator: str) -> DataFrame:
        sorted_values = sort_array(collect_list(struct("position", "value")))["value"]
        outer_records = skew_safe_join(
            records_with_bounds.filter(is_outer),
            unsplittable_keys,
            REGION_MONTH_KEY,
            "left_anti",
        )
        return outer_records.groupBy(*REGION_MONTH_KEY).agg(
            array_join(sorted_values, separator).alias("body")
        )

    def is_sentinel(item: Column) -> Column:
        return item[SENTINEL_KEY].isNotNull()

    # Inner records count as items only if a sentinel in their position parses as an item.
    probe_documents = concat_outer_records(
        f'{ITEM_SEPARATOR}"{SENTINEL_KEY}": ""{ITEM_SEPARATOR}'
    )
    parsed_probes = parse_documents(
        probe_documents, build_string_struct([SENTINEL_KEY])
    )
    verified_keys = parsed_probes.filter(exists("items", is_sentinel)).select(
        *REGION_MONTH_KEY
    )
    body = concat(lit('{"response":{"body":{"items":{"item":['), "item", lit("]}}}}"))
    item_documents = join_lookup(inner_records, verified_keys, REGION_MONTH_KEY).select(
        *REGION_MONTH_KEY, body.alias("body")
    )
    return concat_outer_records(ITEM_SEPARATOR).union(item_documents), unsplittable_keys
