"""Approximate metrics from mergeable sketches, which keep the shuffle size per group fixed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from deedmill.functions.deals import all_not_null, province_code
from deedmill.reports.market import with_contract_month, filter_priced_trades
from deedmill.schemas import COMPLEX_KEY, MONTH_COLUMNS

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog buckets give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has a count error below 0.1 percent of its input rows.
_MAX_TRACKED_NAMES = 4_096


def estimate_amount_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate yearly amount percentiles per region and nationwide (null region)."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("deal_amount", fractions, _PERCENTILE_ACCURACY)
    return (
        filter_priced_trades(trades)
        .groupingSets([["sgg_code", "year"], ["year"]], "sgg_code", "year")
        .agg(
            count("*").alias("n_deals"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def estimate_active_complexes(trades: DataFrame) -> DataFrame:
    """Estimate distinct complexes traded per province, by month and trailing 12 months."""
    province_window = Window.partitionBy("province_code").orderBy(
        col("year") * 12 + col("month")
    )
    trailing_sketch = hll_union_agg("sketch").over(province_window.rangeBetween(-11, 0))
    return (
        with_contract_month(trades)
        .filter(all_not_null(*COMPLEX_KEY))
        .groupBy(province_code().alias("province_code"), *MONTH_COLUMNS)
        .agg(
            count("*").alias("n_deals"),
            hll_sketch_agg(xxhash64(*COMPLEX_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "*",
            hll_sketch_estimate("sketch").alias("complexes_month"),
            hll_sketch_estimate(trailing_sketch).alias("complexes_12m"),
        )
        .drop("sketch")
    )


def estimate_frequent_names(trades: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return apartment names whose estimated count is at least ``min_share`` of a year's deals."""
    # Upper bound on the number of names that can reach min_share.
    max_names = int(1 / min_share) + 1
    top_names = expr(
        f"approx_top_k(apt_name, {max_names}, {max(_MAX_TRACKED_NAMES, 8 * max_names)})"
    )
    return (
        with_contract_month(trades)
        .filter(all_not_null("apt_name"))
        .groupBy("year")
        .agg(count("*").alias("year_deals"), top_names.alias("names"))
        .select("year", inline("names").alias("apt_name", "n_deals"), "year_deals")
        .filter(col("n_deals") >= min_share * col("year_deals"))
    )
