"""Parsers for the API's string values. Invalid values become null and never fail the job.

Spark's casts are too permissive: they accept control characters around a number, ``84f`` and
hexadecimal. Values are therefore validated with a regex. Regexes are slow, so a cheaper check
runs first as a fast path for common values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    lit,
    nullif,
    octet_length,
    replace,
    translate,
    trim,
    try_make_timestamp_ntz,
    when,
)

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_AMOUNT_PATTERN = r"\A[\s,]*[+-]?[0-9,]+[\s,]*\z"
_YEAR_PATTERN = r"\A\s*\+?0*[1-9][0-9]{3}\s*\z"
_DECIMAL_PATTERN = (
    r"(?i)\A\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*\z"
)
_SHORT_DATE_PATTERN = r"\A *[0-9]{2}\.[0-9]{2}\.[0-9]{2} *\z"


def text(value: Column) -> Column:
    """Trim spaces (U+0020 only) and convert empty strings to null."""
    return nullif(trim(value), lit(""))


def _is_safe_to_cast(value: Column) -> Column:
    """Check that the value starts with 1-9 and ends with a digit, in which case casts are strict."""
    return (
        (value >= "1") & (value < ":") & lit("0123456789").contains(value.substr(-1, 1))
    )


def whole_number(value: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; ``3.7`` becomes null."""
    return when(
        _is_safe_to_cast(value) | value.rlike(_INTEGER_PATTERN), value.try_cast("int")
    )


def amount(value: Column) -> Column:
    """Parse an integer that may contain comma separators, such as ``41,250``."""
    is_valid = _is_safe_to_cast(trim(value)) | value.rlike(_AMOUNT_PATTERN)
    return when(is_valid, replace(value, lit(",")).try_cast("int"))


def decimal(value: Column) -> Column:
    """Parse a double that uses a period as its decimal separator; ``84,97`` becomes null."""
    return when(
        _is_safe_to_cast(value) | value.rlike(_DECIMAL_PATTERN),
        value.try_cast("double"),
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer strings, or null if it is invalid or outside years 1000-9999."""
    is_valid_year = (_is_safe_to_cast(year) & (octet_length(year) == 4)) | year.rlike(
        _YEAR_PATTERN
    )
    parts = (
        when(is_valid_year, year.try_cast("int")),
        whole_number(month),
        whole_number(day),
    )
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(*parts, *midnight).cast("date")


def short_date(value: Column) -> Column:
    """Parse ``YY.MM.DD`` as a date in the years 2000-2099."""
    iso_date = concat(lit("20"), translate(trim(value), ".", "-"))
    return when(value.rlike(_SHORT_DATE_PATTERN), iso_date.try_cast("date"))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a page several times. A generator blocks that predicate pushdown. Use one per ``select``.
    """
    return explode_outer(array(value))
