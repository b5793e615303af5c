"""Reports on complexes, buyer types and deal terms, using item fields not in the curated table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    log,
    mode,
    quarter,
    struct,
    trim,
    when,
)

from deedmill.functions.deals import (
    BROKERED_DEAL,
    DIRECT_DEAL,
    is_cancelled,
    all_not_null,
    is_valid_deal,
    area_bucket,
    unit_price,
    valid_amount_or_null,
)
from deedmill.functions.parsing import short_date, text
from deedmill.operators.cleaning import DETAIL_SPEC, accepted, clean, build_spec_columns
from deedmill.operators.documents import explode_document_items, parse_documents
from deedmill.schemas import (
    COMPLEX_KEY,
    ITEM_FIELDS,
    REGION_MONTH_KEY,
    SERIES_KEY,
    build_string_struct,
)

_ATTRIBUTE_COLUMNS = ["apt_name", "umd_name", "lot_no", "build_year"]


def _prepare_series_items(items_df: DataFrame) -> DataFrame:
    return (
        accepted(items_df)
        .filter(is_valid_deal(*COMPLEX_KEY))
        .withColumn("size_class", area_bucket())
    )


def build_complex_dimension(items_df: DataFrame) -> DataFrame:
    """Build a dimension table for reports and searches, with one row per complex code and region.

    Typos and blanks make listings inconsistent, so each attribute takes its most frequent value.
    Ties are broken by the lowest value.
    """
    detail_rules = [
        rule
        for rule in DETAIL_SPEC
        if rule.target in ("complex_code", *_ATTRIBUTE_COLUMNS)
    ]
    return (
        clean(items_df)
        .select("*", *build_spec_columns(detail_rules))
        .filter(all_not_null("complex_code"))
        .groupBy("complex_code", "lawd_cd")
        .agg(
            *[
                mode(column, deterministic=True).alias(column)
                for column in _ATTRIBUTE_COLUMNS
            ],
            count("*").alias("n_items"),
            F.max("floor_no").alias("top_floor"),
            F.min("deal_date").alias("first_date"),
            F.max("deal_date").alias("last_date"),
        )
    )


def summarize_buyer_types(documents_df: DataFrame) -> DataFrame:
    """Return the sale count, total amount and share of sales per region-month and buyer type.

    ``buyer_kind`` is null when the API omits it, as it does in all documents before mid-2025.
    """
    parsed_df = parse_documents(
        documents_df, build_string_struct([*ITEM_FIELDS, "buyerGbn"])
    )
    region_month_window = Window.partitionBy(*REGION_MONTH_KEY)
    return (
        accepted(explode_document_items(parsed_df))
        .groupBy(*REGION_MONTH_KEY, text(col("buyergbn")).alias("buyer_kind"))
        .agg(
            count("*").alias("n_items"),
            F.sum(valid_amount_or_null()).alias("amount_sum"),
        )
        .withColumn(
            "share", col("n_items") / F.sum("n_items").over(region_month_window)
        )
    )


def compute_direct_sale_discount(items_df: DataFrame) -> DataFrame:
    """Compute the unit price ratio of direct to brokered sales per region and year.

    Non-cancelled sales are compared within the same complex, area bucket and quarter. Each group
    that has both deal types is weighted by its number of direct sales. A ``price_ratio`` well
    below 1 suggests transfers within families, which distort market prices.
    """
    deal_type = trim("dealinggbn")
    log_price = log(unit_price())
    is_direct = deal_type == DIRECT_DEAL
    is_brokered = deal_type == BROKERED_DEAL
    log_price_diff = avg(when(is_direct, log_price)) - avg(when(is_brokered, log_price))
    return (
        _prepare_series_items(items_df.filter(~is_cancelled()))
        .groupBy(*SERIES_KEY, "year", quarter("deal_date"))
        .agg(
            count_if(is_direct).alias("n_direct"),
            count_if(is_brokered).alias("n_brokered"),
            log_price_diff.alias("gap"),
        )
        .filter("gap IS NOT NULL")
        .groupBy("sgg_code", "year")
        .agg(
            count("*").alias("n_cells"),
            F.sum("n_direct").alias("n_direct"),
            F.sum("n_brokered").alias("n_brokered"),
            expr("exp(sum(gap * n_direct) / sum(n_direct)) AS price_ratio"),
        )
    )


def find_cancelled_record_highs(items_df: DataFrame) -> DataFrame:
    """Find dates on which a later-cancelled sale set a record high for its complex and area bucket.

    Such a sale raises asking prices even though it never closed. It is compared with all
    non-cancelled sales up to and including that date, so a cancelled sale that was refiled is
    excluded. ``later_amount`` is the highest non-cancelled amount after that date.
    """
    cancelled_sale = when(
        is_cancelled(), struct("deal_amount", short_date(col("cdealday")))
    )
    date_asc_window = Window.partitionBy(*SERIES_KEY).orderBy("deal_date")
    # Sort descending: an expanding frame takes one pass, but a shrinking one is recomputed per row.
    date_desc_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("deal_date"))
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _prepare_series_items(items_df)
        .groupBy(*SERIES_KEY, "deal_date")
        .agg(
            F.max(when(~is_cancelled(), col("deal_amount"))).alias("standing"),
            F.max(cancelled_sale.cast("struct<amount: int, day: date>")).alias(
                "cancelled"
            ),
        )
        .select(
            *SERIES_KEY,
            "deal_date",
            col("cancelled.amount").alias("cancelled_amount"),
            datediff("cancelled.day", "deal_date").alias("days_listed"),
            F.max("standing").over(date_asc_window).alias("record_amount"),
            F.max("standing").over(later_dates_window).alias("later_amount"),
        )
        .filter("cancelled_amount > record_amount")
    )
