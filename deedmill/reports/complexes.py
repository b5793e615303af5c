"""Price reports comparing individual complexes and deals with their history and nearby deals.

To limit skew, each series is pre-aggregated to one row per day before applying a window. Even a
complex with a third of all deals then sends at most one row per series and day to a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    try_add,
    try_divide,
    unix_date,
    year,
)

from deedmill.functions.deals import is_valid_deal, area_bucket, unit_price
from deedmill.operators.joins import skew_safe_join
from deedmill.operators.medians import with_group_medians
from deedmill.schemas import COMPLEX_KEY, DISTRICT_KEY, SERIES_KEY, TRADE_COLUMNS

# Units that share this key are indistinguishable in the curated columns.
UNIT_KEY = [*COMPLEX_KEY, "exclusive_area", "floor_no"]

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
_Z_SCORE_SCALE = 0.6745
_Z_SCORE_THRESHOLD = 3.5
# Groups below this size or median absolute deviation (MAD) have no reliable baseline.
_MIN_GROUP_SIZE = 5
_MIN_MAD = 1e-6


def _prepare_series_deals(trades: DataFrame) -> DataFrame:
    return trades.filter(is_valid_deal(*COMPLEX_KEY)).withColumn(
        "size_class", area_bucket()
    )


def get_latest_prices(trades: DataFrame) -> DataFrame:
    """Compare the latest price with the all-time high for each complex and area bucket."""
    # Pack day and amount into one bigint; comparing structs would force a sort-based aggregation.
    day = "bigint(unix_date(deal_date))"
    amount = "bigint(deal_amount)"
    low_bits_mask = 2**32 - 1
    inverted_day = f"{2**31 - 1} - {day}"
    return (
        _prepare_series_deals(trades)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_deals"),
            expr(f"max(shiftleft({day}, 32) + {amount}) AS latest"),
            expr(f"max(shiftleft({amount}, 32) + ({inverted_day})) AS peak"),
        )
        .selectExpr(
            *SERIES_KEY,
            "n_deals",
            "date_from_unix_date(int(shiftright(latest, 32))) AS last_date",
            f"int(latest & {low_bits_mask}) AS last_amount",
            f"date_from_unix_date(int({2**31 - 1} - (peak & {low_bits_mask}))) AS peak_date",
            "int(shiftright(peak, 32)) AS peak_amount",
        )
        .withColumn("peak_ratio", col("last_amount") / col("peak_amount"))
    )


def find_record_highs(trades: DataFrame) -> DataFrame:
    """Return the dates on which a complex and area bucket exceeded its previous highest price."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("deal_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_high = F.min(
        struct((-col("record_amount")).alias("negated"), "deal_date")
    ).over(preceding_window)
    return (
        _prepare_series_deals(trades)
        .groupBy(*SERIES_KEY, "deal_date")
        .agg(F.max("deal_amount").alias("record_amount"))
        .withColumn("previous", previous_high)
        .selectExpr(
            *SERIES_KEY,
            "deal_date",
            "record_amount",
            "-previous.negated AS previous_amount",
            "previous.deal_date AS previous_date",
        )
        .filter("record_amount > previous_amount")
    )


def find_repeat_sales(trades: DataFrame) -> DataFrame:
    """Pair consecutive sale dates per unit key and compare the highest amount on each date."""
    date_window = Window.partitionBy(*UNIT_KEY).orderBy("deal_date")
    return (
        trades.filter(is_valid_deal(*COMPLEX_KEY, "floor_no"))
        .groupBy(*UNIT_KEY, "deal_date")
        .agg(F.max("deal_amount").alias("amount"))
        .select(
            *UNIT_KEY,
            col("deal_date").alias("first_date"),
            lead("deal_date").over(date_window).alias("second_date"),
            col("amount").alias("first_amount"),
            lead("amount").over(date_window).alias("second_amount"),
        )
        .filter("second_date IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(second_date, first_date) AS days_between",
            "second_amount / first_amount AS price_ratio",
        )
    )


def compute_comparable_prices(
    trades: DataFrame, lookback_days: int = 90, size_margin: int = 5
) -> DataFrame:
    """Compare each distinct deal with similar-sized deals in its district over a lookback window.

    To avoid a pairwise self-join, deals are pre-aggregated by district, area bucket and day. Each
    aggregate is fanned out to the district's nearby buckets, then summed over a rolling window.
    """
    deals = trades.filter(is_valid_deal(*DISTRICT_KEY)).select(*TRADE_COLUMNS)
    bucket_columns = {"size_class": area_bucket(), "day": unix_date("deal_date")}
    bucketed_deals = deals.distinct().withColumns(bucket_columns)
    bucket_key = [*DISTRICT_KEY, "size_class"]
    nearby_buckets = (
        deals.select(*DISTRICT_KEY, area_bucket().alias("wanted"))
        .distinct()
        .withColumn("shift", explode(sequence(lit(-size_margin), lit(size_margin))))
        .select(*DISTRICT_KEY, "wanted", try_add("wanted", "shift").alias("size_class"))
    )
    daily_totals = bucketed_deals.groupBy(*bucket_key, "day").agg(
        count("*").alias("n"), F.sum(unit_price()).alias("prices")
    )
    lookback_window = (
        Window.partitionBy(*DISTRICT_KEY, "wanted")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    rolling_totals = (
        skew_safe_join(daily_totals, nearby_buckets, bucket_key)
        # Repartition so the daily aggregation and the window share a single shuffle.
        .repartition(*DISTRICT_KEY, "wanted")
        .groupBy(*DISTRICT_KEY, "wanted", "day")
        .agg(
            F.sum("n").alias("n"),
            F.sum("prices").alias("prices"),
            expr("bool_or(size_class = wanted) AS sold"),
        )
        .withColumns(
            {
                "n": F.sum("n").over(lookback_window),
                "prices": F.sum("prices").over(lookback_window),
            }
        )
        .filter("sold")
        .withColumnRenamed("wanted", "size_class")
    )
    mean_price = col("prices") / col("n")
    return skew_safe_join(bucketed_deals, rolling_totals, [*bucket_key, "day"]).select(
        *TRADE_COLUMNS,
        coalesce("n", lit(0)).alias("n_comparables"),
        mean_price.alias("comparable_price"),
        (unit_price() / mean_price).alias("price_ratio"),
    )


def find_price_outliers(trades: DataFrame) -> DataFrame:
    """Return deals whose unit price is an outlier for their complex and year by modified z-score."""
    deals = trades.filter(is_valid_deal(*COMPLEX_KEY)).withColumn(
        "year", year("deal_date")
    )
    deviation = unit_price() - col("group_median")
    median_exprs = {"group_median": unit_price(), "spread": F.abs(deviation)}
    z_score = try_divide(_Z_SCORE_SCALE * deviation, "spread").alias("score")
    return (
        with_group_medians(deals, [*COMPLEX_KEY, "year"], median_exprs)
        .filter((col("group_size") >= _MIN_GROUP_SIZE) & (col("spread") >= _MIN_MAD))
        .select(*TRADE_COLUMNS, "group_median", z_score)
        .filter(F.abs("score") > _Z_SCORE_THRESHOLD)
    )
