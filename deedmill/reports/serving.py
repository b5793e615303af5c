"""Serving queries on the catalog table: ad-hoc search and the dashboard feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, trunc, when

from deedmill.functions.deals import (
    has_valid_area,
    all_not_null,
    is_valid_deal,
    province_code,
    unit_price,
    valid_amount_or_null,
)
from deedmill.operators.medians import aggregate_with_medians
from deedmill.reports.market import SIZE_BANDS, size_band

SEARCH_QUERY = """
    SELECT * FROM IDENTIFIER(:table)
    WHERE year = :year AND month BETWEEN :first_month AND :last_month
      AND deal_amount >= :min_amount AND exclusive_area BETWEEN :min_area AND :max_area
"""
PARTITION_OVERVIEW_QUERY = """
    SELECT year, month, count(*) AS n_rows, count(DISTINCT sgg_code) AS n_regions,
           min(deal_date) AS first_date, max(deal_date) AS last_date
    FROM IDENTIFIER(:table) GROUP BY year, month
"""


def get_partition_overview(spark: SparkSession, table: str) -> DataFrame:
    """Return the row count, region count and date range of each partition visible through SQL."""
    return spark.sql(PARTITION_OVERVIEW_QUERY, {"table": table})


def search(
    spark: SparkSession,
    table: str,
    year: int,
    months: tuple[int, int],
    min_amount: int,
    areas: tuple[float, float],
) -> DataFrame:
    """Filter deals by year, month range, minimum amount and area range, with partition pruning."""
    params = {"first_month": months[0], "last_month": months[1]}
    params |= {"min_amount": min_amount, "min_area": areas[0], "max_area": areas[1]}
    return spark.sql(SEARCH_QUERY, {"table": table, "year": year, **params})


def build_dashboard_panels(spark: SparkSession, table: str) -> DataFrame:
    """Build all dashboard series in long format: ``(panel, level, area_code, month_start, value)``.

    The level is ``nation``, ``province`` or ``region``, so each chart filters on panel and area.
    Deals without a date are excluded; deals without a region count only at the national level.
    Medians are exact.
    """
    levels_expr = (
        "stack(3, 'nation', NULL, 'province', province_code, 'region', sgg_code)"
    )
    deals = (
        spark.table(table)
        .filter(all_not_null("deal_date"))
        .withColumns(
            {
                "province_code": province_code(),
                "month_start": trunc("deal_date", "month"),
            }
        )
        .selectExpr("*", f"{levels_expr} AS (level, area_code)")
        .filter("level = 'nation' OR area_code IS NOT NULL")
    )
    amount = valid_amount_or_null()
    price = when(is_valid_deal(), unit_price())
    band = when(has_valid_area(), size_band())
    medians = {"median_amount": amount, "median_unit_price": price}
    metrics = {
        "deals": count("*"),
        "turnover": F.sum(amount),
        "highest_amount": F.max(amount),
        **{f"{name}_share": avg((band == name).cast("int")) for name in SIZE_BANDS},
        "unpriced_share": avg(price.isNull().cast("int")),
    }
    group_keys = ["level", "area_code", "month_start"]
    agg_exprs = [metric.cast("double").alias(name) for name, metric in metrics.items()]
    return (
        aggregate_with_medians(deals, group_keys, medians, *agg_exprs)
        .unpivot(group_keys, [*metrics, *medians], "panel", "value")
        .filter("value IS NOT NULL")
        .select("panel", *group_keys, "value")
    )
