"""Entry points that fit each model on a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from deedmill.models import cancellations, identity, indexes, prices, segments, volume
from deedmill.operators.versions import get_latest_snapshots
from deedmill.sources.inputs import read_input

DEFAULT_CUTOFF = datetime.date(2025, 10, 1)


def complex_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants and former names in the raw items by complex."""
    return identity.group_spellings(read_input(spark, data_dir, "raw_items"))


def match_renamed_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each complex name in the curated history to its current name."""
    return identity.resolve_current_names(read_input(spark, data_dir, "curated_trades"))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per region from repeat sales of comparable apartments."""
    return indexes.from_repeat_sales(read_input(spark, data_dir, "curated_trades"))


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly mix-adjusted price index per province from all deals."""
    return indexes.mix_adjusted(read_input(spark, data_dir, "curated_trades"))


def region_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the deal amount on area, floor and time for each region."""
    return prices.fit_regional_regression(read_input(spark, data_dir, "curated_trades"))


def price_estimates(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the amount of each deal on or after the cutoff, training on earlier deals."""
    return prices.estimate_amounts(
        read_input(spark, data_dir, "curated_trades"), cutoff
    )


def district_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five market segments."""
    return segments.segment_districts(read_input(spark, data_dir, "curated_trades"))


def region_volume_forecast(
    spark: SparkSession, data_dir: str, first_month: str = "202601"
) -> DataFrame:
    """Return three months of forecast and actual deal counts for each region."""
    return volume.forecast_deals(
        read_input(spark, data_dir, "curated_trades"), first_month
    )


def volume_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final item count for each snapshot of a month that is still being reported."""
    return volume.nowcast_items(read_input(spark, data_dir, "raw_items"))


def cancellation_risk(
    spark: SparkSession, data_dir: str, first_month: str = "202601"
) -> DataFrame:
    """Predict the cancellation probability of each item in the latest snapshots of recent months."""
    items = get_latest_snapshots(read_input(spark, data_dir, "raw_items"))
    return cancellations.score_items(items, first_month)
