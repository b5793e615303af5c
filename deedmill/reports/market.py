"""Market metrics by region, district and period, computed from the curated trades.

Windows run over aggregates with at most one row per day or month, never over a region's deals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    floor,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from deedmill.functions.deals import (
    contract_year_month,
    has_valid_amount,
    all_not_null,
    is_valid_deal,
    province_code,
    unit_price,
    valid_amount_or_null,
)
from deedmill.operators.joins import skew_safe_join
from deedmill.operators.medians import aggregate_with_medians
from deedmill.schemas import COMPLEX_KEY, DISTRICT_KEY, MONTH_COLUMNS

# Inclusive upper bounds on floor area for small and medium apartments, in square metres.
SMALL_AREA_LIMIT = 60
MEDIUM_AREA_LIMIT = 85
SIZE_BANDS = ["small", "medium", "large"]


def size_band() -> Column:
    """Bucket the floor area into one of :data:`SIZE_BANDS`."""
    small, medium, large = SIZE_BANDS
    area = col("exclusive_area")
    return (
        when(area <= SMALL_AREA_LIMIT, small)
        .when(area <= MEDIUM_AREA_LIMIT, medium)
        .otherwise(large)
    )


def with_contract_month(trades: DataFrame) -> DataFrame:
    """Derive ``year`` and ``month`` from the contract date, dropping trades without one."""
    return (
        trades.filter(all_not_null("deal_date"))
        .drop(*MONTH_COLUMNS)
        .select("*", *contract_year_month())
    )


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Apply :func:`with_contract_month` and keep trades with a region and a valid amount."""
    return with_contract_month(trades).filter(
        all_not_null("sgg_code") & has_valid_amount()
    )


def summarize_regions(trades: DataFrame) -> DataFrame:
    """Compute deal counts and the sum, mean, median, min and max amount per region and month."""
    deals = with_contract_month(trades).withColumn("amount", valid_amount_or_null())
    group_keys = ["sgg_code", *MONTH_COLUMNS]
    summary = aggregate_with_medians(
        deals,
        group_keys,
        {"amount_median": col("amount")},
        count("*").alias("n_deals"),
        count("amount").alias("n_priced"),
        F.sum("amount").alias("amount_sum"),
        avg("amount").alias("amount_avg"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
    )
    amount_columns = [
        f"amount_{stat}" for stat in ("sum", "avg", "median", "min", "max")
    ]
    return summary.select(*group_keys, "n_deals", "n_priced", *amount_columns)


def compute_district_prices(trades: DataFrame) -> DataFrame:
    """Compute price per square metre by district and year, and its ratio to the region average."""
    deals = with_contract_month(trades).filter(is_valid_deal("sgg_code"))
    district_prices = aggregate_with_medians(
        deals,
        [*DISTRICT_KEY, "year"],
        {"unit_price_median": unit_price()},
        count("*").alias("n_deals"),
        avg(unit_price()).alias("unit_price_avg"),
    )
    region_prices = deals.groupBy("sgg_code", "year").agg(
        avg(unit_price()).alias("region_avg")
    )
    return skew_safe_join(
        district_prices, region_prices, ["sgg_code", "year"]
    ).selectExpr(
        *district_prices.columns, "unit_price_avg / region_avg AS region_ratio"
    )


def compute_monthly_changes(trades: DataFrame) -> DataFrame:
    """Compute the month-over-month deal count change and MoM/YoY mean amount ratios per region."""
    region_window = Window.partitionBy("sgg_code").orderBy(
        col("year") * 12 + col("month")
    )

    def lag_months(column: str, n_months: int) -> Column:
        return F.max(column).over(region_window.rangeBetween(-n_months, -n_months))

    return (
        filter_priced_trades(trades)
        .groupBy("sgg_code", *MONTH_COLUMNS)
        .agg(count("*").alias("n_deals"), avg("deal_amount").alias("amount_avg"))
        .select(
            "*",
            (col("n_deals") - coalesce(lag_months("n_deals", 1), lit(0))).alias(
                "deals_change"
            ),
            (col("amount_avg") / lag_months("amount_avg", 1)).alias("month_ratio"),
            (col("amount_avg") / lag_months("amount_avg", 12)).alias("year_ratio"),
        )
    )


def get_top_deals(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most expensive deals per region and month.

    Spark applies the limit within each task before the shuffle, so even a high-volume region
    shuffles few rows.
    """
    group_keys = ["sgg_code", *MONTH_COLUMNS]
    detail_columns = ["deal_date", "apt_name", "umd_name", "exclusive_area", "floor_no"]
    sort_order = [desc("deal_amount"), *map(asc_nulls_last, detail_columns)]
    rank_window = Window.partitionBy(*group_keys).orderBy(*sort_order)
    return (
        filter_priced_trades(trades)
        .select(
            *group_keys,
            row_number().over(rank_window).alias("place"),
            "deal_amount",
            *detail_columns,
        )
        .filter(col("place") <= top_n)
    )


def compute_area_totals(trades: DataFrame) -> DataFrame:
    """Roll up totals by region, province and nation, per year and overall (null keys mean all).

    Each complex belongs to one region, so after pre-aggregating to one row per complex, a row
    count gives the distinct complex count.
    """
    complex_totals = (
        filter_priced_trades(trades)
        .groupingSets([[*COMPLEX_KEY, "year"], COMPLEX_KEY], *COMPLEX_KEY, "year")
        .agg(count("*").alias("deals"), F.sum("deal_amount").alias("amount"))
        .withColumns(
            {"province_code": province_code(), "is_named": all_not_null(*COMPLEX_KEY)}
        )
    )
    region_keys = ["province_code", "sgg_code", "year"]
    return complex_totals.groupingSets(
        [region_keys, ["province_code", "year"], ["year"]], *region_keys
    ).agg(
        F.sum("deals").alias("n_deals"),
        F.sum("amount").alias("amount_sum"),
        (F.sum("amount") / F.sum("deals")).alias("amount_avg"),
        count_if("is_named").alias("n_complexes"),
    )


def compute_daily_trend(trades: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per region, with rolling deal counts and mean amount."""
    region_window = Window.partitionBy("sgg_code").orderBy("deal_date")
    gap_end_date = coalesce(
        date_sub(lead("deal_date").over(region_window), 1), "deal_date"
    )
    daily_totals = (
        trades.filter(all_not_null("sgg_code", "deal_date"))
        .groupBy("sgg_code", "deal_date")
        .agg(
            count("*").alias("n"),
            count(valid_amount_or_null()).alias("priced"),
            F.sum(valid_amount_or_null()).alias("amount"),
        )
        .withColumn("until", gap_end_date)
        .selectExpr("*", "explode(sequence(0, datediff(until, deal_date))) AS idle")
        .selectExpr(
            "sgg_code",
            "date_add(deal_date, idle) AS deal_date",
            "if(idle = 0, n, 0) AS n_deals",
            "if(idle = 0, priced, 0) AS priced",
            "if(idle = 0, amount, 0) AS amount",
        )
    )

    def rolling_sum(column: str, n_days: int) -> Column:
        return F.sum(column).over(region_window.rowsBetween(1 - n_days, 0))

    return daily_totals.select(
        "sgg_code",
        "deal_date",
        "n_deals",
        rolling_sum("n_deals", 7).alias("deals_7d"),
        rolling_sum("n_deals", 30).alias("deals_30d"),
        try_divide(rolling_sum("amount", 30), rolling_sum("priced", 30)).alias(
            "amount_avg_30d"
        ),
    )


def compute_size_band_prices(trades: DataFrame) -> DataFrame:
    """Pivot deal count and price per square metre by size band, per region and quarter."""

    def sum_for_band(column: str, band: str) -> Column:
        return F.sum(when(col("band") == band, col(column)))

    count_exprs = [
        count_if(col("band") == band).alias(f"n_{band}") for band in SIZE_BANDS
    ]
    price_exprs = [
        (
            sum_for_band("deal_amount", band) / sum_for_band("exclusive_area", band)
        ).alias(f"price_{band}")
        for band in SIZE_BANDS
    ]
    deals = (
        with_contract_month(trades)
        .filter(is_valid_deal("sgg_code"))
        .withColumn("band", size_band())
    )
    quarter = F.quarter("deal_date").alias("quarter")
    return deals.groupBy("sgg_code", "year", quarter).agg(*count_exprs, *price_exprs)


def compute_amount_histogram(
    trades: DataFrame, bucket_width: int = 10_000, n_buckets: int = 31
) -> DataFrame:
    """Compute a monthly histogram of amounts, including empty buckets. The last is open-ended."""
    bucket = least(floor(col("deal_amount") / bucket_width), lit(n_buckets - 1)).cast(
        "int"
    )
    month_window = Window.partitionBy(*MONTH_COLUMNS)
    share = F.sum("n_deals").over(month_window.orderBy("bucket_start")) / F.sum(
        "n_deals"
    ).over(month_window)
    return (
        with_contract_month(trades)
        .filter(has_valid_amount())
        .groupBy(*MONTH_COLUMNS, bucket.alias("bucket"))
        .count()
        .groupBy(*MONTH_COLUMNS)
        .agg(map_from_entries(collect_list(struct("bucket", "count"))).alias("counts"))
        .selectExpr("*", f"explode(sequence(0, {n_buckets - 1:d})) AS bucket")
        .selectExpr(
            *MONTH_COLUMNS,
            f"bucket * {bucket_width:d} AS bucket_start",
            "coalesce(counts[bucket], 0) AS n_deals",
        )
        .withColumn("cumulative_share", share)
    )
