"""Remove boilerplate by deduplicating lines that occur in many documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from deedmill.llm.text import DOCUMENT_KEY, WHITESPACE, ascii_lower, select_keyed_texts
from deedmill.operators.joins import join_lookup
from deedmill.workspace import materialize_as_parquet

# Use two 64-bit hashes, since a single one would collide across the lines of a web-scale corpus.
_HASH_COLUMNS = ["high", "low"]


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the line number and hashes of each normalized line of at least ``min_length``."""
    exploded_lines = posexplode(split(ascii_lower(col("text")), "\n")).alias(
        "line_no", "line"
    )
    return (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, exploded_lines)
        .withColumn("key", btrim("line", lit(WHITESPACE)))
        .filter(length("key") >= min_length)
        .select(
            *DOCUMENT_KEY,
            "line_no",
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
        )
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` without common lines, ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points that occurs under at least ``min_documents`` distinct IDs is removed
    everywhere except from the document with the largest of those IDs. A null or empty text counts
    as one empty line, and null IDs do not count towards the threshold.

    Only hashes and line numbers are shuffled to find the common lines.
    """
    line_hashes_df = materialize_as_parquet(_hash_lines(docs, min_length))
    common_lines_df = (
        line_hashes_df.groupBy(*_HASH_COLUMNS)
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    lines_to_drop_df = (
        join_lookup(line_hashes_df, common_lines_df, _HASH_COLUMNS)
        .filter("NOT doc_id <=> keeper")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )

    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return (
        join_lookup(select_keyed_texts(docs), lines_to_drop_df, DOCUMENT_KEY, "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            coalesce(cleaned_text, "text").alias("text"),
            size("lines").cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        )
    )
