"""Regional deal volume: forecasts for future months and nowcasts for partially reported months.

Counts for a single region are too noisy to train on, so both models are fitted on national data.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    day,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from deedmill.functions.deals import all_not_null
from deedmill.functions.months import (
    month_index,
    parse_month,
    previous_month_key,
    utc_date,
    month_index_to_year_month,
)
from deedmill.operators.joins import join_lookup
from deedmill.operators.versions import SNAPSHOT_KEY
from deedmill.reports.quality import LOW_VOLUME_FACTOR
from deedmill.schemas import REGION_MONTH_KEY
from deedmill.workspace import checkpoint

# Half-lives in months. The national level changes quickly, while regional shares change slowly.
_LEVEL_HALF_LIFE = 2
_SHARE_HALF_LIFE = 12
# Day-of-month bucket width. Snapshots in the same bucket are treated as equally complete.
_STAGE_DAYS = 3


def _forecast_national_volume(
    monthly_totals: dict[int, int], forecast_months: range
) -> list[float]:
    """Forecast monthly totals as an exponentially smoothed level times a seasonal factor."""
    history = pd.Series(monthly_totals, dtype=float).reindex(
        range(min(monthly_totals), forecast_months.start)
    )
    # Mask nearly empty months: they indicate a corrupt partition, not real market activity.
    log_totals = np.log(history.where(history * LOW_VOLUME_FACTOR >= history.median()))
    detrended = (
        log_totals - log_totals.rolling(13, center=True, min_periods=12).mean()
    ).groupby(log_totals.index % 12)
    # Add a pseudo-count of one year with no seasonality to avoid overfitting a short history.
    seasonality = (
        (detrended.sum() / (detrended.count() + 1))
        .reindex(range(12), fill_value=0)
        .to_numpy()
    )
    level = (
        (log_totals - seasonality[log_totals.index % 12])
        .ewm(halflife=_LEVEL_HALF_LIFE)
        .mean()
        .iloc[-1]
    )
    return [float(np.exp(level + seasonality[month % 12])) for month in forecast_months]


def forecast_deals(trades: DataFrame, first_month: str, horizon: int = 3) -> DataFrame:
    """Return forecast and actual deal counts per region for ``horizon`` months from ``first_month``.

    Level and seasonality are fitted on the national series of earlier deals. The national forecast
    is then allocated to regions by their recency-weighted share.
    """
    year, month = parse_month(first_month)
    forecast_months = range(year * 12 + month - 1, year * 12 + month - 1 + horizon)
    monthly_counts = checkpoint(
        trades.where(all_not_null("sgg_code", "deal_date"))
        .groupBy("sgg_code", month_index("deal_date").alias("number"))
        .count()
    )
    is_historical = col("number") < forecast_months.start
    national_counts = monthly_counts.where(is_historical).groupBy("number").sum("count")
    monthly_totals = dict(national_counts.collect()) or {forecast_months.start - 1: 1}

    def recency_weight(month_idx):
        return 0.5 ** ((max(monthly_totals) - month_idx) / _SHARE_HALF_LIFE)

    weighted_total = sum(
        recency_weight(month_idx) * total for month_idx, total in monthly_totals.items()
    )
    region_share = (
        F.sum(when(is_historical, recency_weight(col("number")) * col("count")))
        / weighted_total
    )
    forecast_structs = [
        struct(
            lit(month_idx).alias("number"),
            expr(f"sum(if(number = {month_idx}, count, 0)) AS actual_deals"),
            (region_share * national_forecast).alias("forecast_deals"),
        )
        for month_idx, national_forecast in zip(
            forecast_months,
            _forecast_national_volume(monthly_totals, forecast_months),
            strict=True,
        )
    ]
    return (
        monthly_counts.groupBy("sgg_code")
        .agg(when(bool_or(is_historical), array(*forecast_structs)).alias("outlook"))
        .select("sgg_code", inline("outlook"))
        .select(
            "sgg_code",
            *month_index_to_year_month(col("number")),
            "actual_deals",
            "forecast_deals",
        )
    )


def nowcast_items(items: DataFrame) -> DataFrame:
    """For each daily reload snapshot, estimate the item count at its month's final reload.

    Uses the chain-ladder method: each count is multiplied by the growth factor observed for
    snapshots of the same age in earlier months, all of which had closed by then.
    ``closing_items`` is the actual final count.
    """
    region_month_window = Window.partitionBy(*REGION_MONTH_KEY)
    snapshots = checkpoint(
        items.groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("n_items"))
        .where(previous_month_key("fetched_at") == col("deal_ymd"))
        .withColumn(
            "closing_items", max_by("n_items", "fetched_at").over(region_month_window)
        )
        .withColumn("stage", ceil(day(utc_date("fetched_at")) / _STAGE_DAYS))
    )
    stage_window = Window.partitionBy("stage").orderBy("deal_ymd")
    prior_months_window = stage_window.rowsBetween(Window.unboundedPreceding, -1)
    growth = F.sum("closing").over(prior_months_window) / F.sum("listed").over(
        prior_months_window
    )
    growth_factors = (
        snapshots.groupBy("deal_ymd", "stage")
        .agg(F.sum("n_items").alias("listed"), F.sum("closing_items").alias("closing"))
        .select("deal_ymd", "stage", coalesce(growth, lit(1)).alias("growth"))
    )
    return join_lookup(snapshots, growth_factors, ["deal_ymd", "stage"]).selectExpr(
        *SNAPSHOT_KEY, "n_items", "n_items * growth AS expected_items", "closing_items"
    )
