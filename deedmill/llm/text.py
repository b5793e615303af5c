"""Text column expressions and projections shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    transform,
    translate,
    xxhash64,
)

# ASCII whitespace: space, and tab through carriage return.
WHITESPACE = " \t\n\v\f\r"
# The key includes the text hash because rows with the same id, or a null id, may differ in text.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Hash the ``text`` column, treating null as an empty string."""
    return xxhash64(_text_or_empty())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), _text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return :func:`select_texts` with :data:`DOCUMENT_KEY`, for joining results back to rows."""
    return select_texts(docs).select("doc_id", text_hash().alias("text_hash"), "text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array lambda references it."""
    return transform(array(value), func)[0]
