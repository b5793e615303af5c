"""Predicates and measures shared by the reports and models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    month,
    substring,
    trim,
    try_divide,
    when,
    year,
)

# The API's deal type values for direct and brokered sales.
DIRECT_DEAL = "직거래"
BROKERED_DEAL = "중개거래"


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def has_valid_amount() -> Column:
    """Check that the deal amount is positive."""
    return col("deal_amount") > 0


def valid_amount_or_null() -> Column:
    """Return the deal amount if it is positive, otherwise null."""
    return when(has_valid_amount(), col("deal_amount"))


def has_valid_area() -> Column:
    """Check that the floor area is positive and finite. Spark orders NaN above infinity."""
    return (col("exclusive_area") > 0) & (col("exclusive_area") < float("inf"))


def is_valid_deal(*columns: str) -> Column:
    """Check that the deal has a date, a valid amount and area, and no nulls in ``columns``."""
    return all_not_null("deal_date", *columns) & has_valid_amount() & has_valid_area()


def unit_price() -> Column:
    """Return the price per square metre."""
    return try_divide("deal_amount", "exclusive_area")


def area_bucket() -> Column:
    """Return the floor area rounded down to whole square metres."""
    return floor("exclusive_area")


def province_code() -> Column:
    """Return the province code, the first two characters of the region code."""
    return substring("sgg_code", 1, 2)


def contract_year_month() -> list[Column]:
    """Derive ``year`` and ``month`` from the contract date, as a row's partition may be wrong."""
    return [year("deal_date").alias("year"), month("deal_date").alias("month")]


def is_in_wrong_partition() -> Column:
    """Check whether ``year`` or ``month`` differs from the contract date's (null-safe)."""
    return expr("NOT (year <=> year(deal_date) AND month <=> month(deal_date))")


def is_cancelled() -> Column:
    """Check whether the deal is cancelled, which the API flags with the letter O."""
    return trim("cdealtype").eqNullSafe("O")
