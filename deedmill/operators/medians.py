"""Exact, skew-safe medians for groups of any size.

Spark's ``median`` keeps a count for each distinct value of a group in one task, which can run out
of memory on a skewed group. Clamping the values to a range that contains the middle values does not
change the median. For skewed groups, that range is narrowed with quantile sketches, whose rank
error is bounded, until it contains only a small number of values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    when,
)

from deedmill.operators.joins import prepare_lookup, join_lookup, skew_safe_join
from deedmill.workspace import checkpoint_with_metric

# Session config key and default for the row count above which a group is treated as skewed.
MAX_GROUP_ROWS_CONF = "spark.deedmill.groupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_SKETCH_QUANTILES = 1_000
# Maximum number of quantile intervals that remain within the bounds after one pass.
_RETAINED_QUANTILES = 6


def _narrow_median_bounds(
    df: DataFrame, keys: Sequence[str], column: str, bounds: DataFrame
) -> DataFrame:
    """Run one pass that narrows ``low`` and ``high`` to the approximate quantiles around the median."""
    value = col(column)
    value_in_bounds = when((value > col("low")) & (value < col("high")), value)
    probabilities = F.expr(
        f"array({', '.join(f'{i / _SKETCH_QUANTILES}D' for i in range(_SKETCH_QUANTILES + 1))})"
    )
    sketches = (
        skew_safe_join(df.select(*keys, column), bounds, keys)
        .groupBy(*keys, "low", "high")
        .agg(
            (count(value) / 2 - count_if(value <= col("low"))).alias("middle"),
            greatest(count(value_in_bounds), lit(1)).alias("n_inside"),
            percentile_approx(
                value_in_bounds, probabilities, 10 * _SKETCH_QUANTILES
            ).alias("steps"),
        )
    )
    low_index = floor((col("middle") - 1) * _SKETCH_QUANTILES / col("n_inside")) - 1
    high_index = ceil((col("middle") + 2) * _SKETCH_QUANTILES / col("n_inside")) + 1
    # An out-of-range quantile index yields null, which leaves that bound unchanged.
    low = get(
        "steps", least(greatest(low_index, lit(-1)), lit(_SKETCH_QUANTILES)).cast("int")
    )
    high = get(
        "steps",
        least(greatest(high_index, lit(0)), lit(_SKETCH_QUANTILES + 1)).cast("int"),
    )
    return sketches.select(
        *keys, coalesce(low, "low").alias("low"), coalesce(high, "high").alias("high")
    )


def _find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the keys of groups over the row limit and the number of narrowing passes the largest needs."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )
    group_sizes = df.groupBy(*keys).count()
    skewed_groups, largest_size = checkpoint_with_metric(
        group_sizes.filter(col("count") > max_rows), F.max("count")
    )
    n_in_bounds, n_passes = largest_size or 0, 0
    while n_in_bounds > max_rows:
        n_in_bounds = n_in_bounds * _RETAINED_QUANTILES // _SKETCH_QUANTILES
        n_passes = n_passes + 1
    return skewed_groups.select(*keys), n_passes


def _clamp_skewed_groups(
    df: DataFrame, column: str, skewed_keys: DataFrame, n_passes: int
) -> DataFrame:
    """Clamp a column to reduce its cardinality in skewed groups while preserving their medians."""
    keys = skewed_keys.columns
    bounds = skewed_keys.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    for _ in range(n_passes):
        bounds = prepare_lookup(_narrow_median_bounds(df, keys, column, bounds))
    clamped_value = when(isnotnull(column), least(greatest(column, "low"), "high"))
    return (
        skew_safe_join(df, bounds, keys, "left")
        .withColumn(column, clamped_value)
        .drop("low", "high")
    )


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_exprs: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` plus the exact median of each named expression."""
    skewed_keys, n_passes = _find_skewed_groups(df, keys)
    df = df.withColumns(
        {name: expr.cast("double") for name, expr in median_exprs.items()}
    )
    if n_passes:
        skewed_keys = prepare_lookup(skewed_keys)
        for name in median_exprs:
            df = _clamp_skewed_groups(df, name, skewed_keys, n_passes)
    return df.groupBy(*keys).agg(
        *aggregates, *[median(name).alias(name) for name in median_exprs]
    )


def with_group_medians(
    df: DataFrame, keys: Sequence[str], median_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add ``group_size`` and the exact group median of each named expression to every row.

    An expression may reference earlier medians. Groups within the row limit need a single shuffle
    for all medians. Skewed groups stay distributed, and their medians are aggregated and joined back.
    """
    row_count = count("*")

    def with_window_medians(unskewed_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        for name, expr in median_exprs.items():
            unskewed_df = unskewed_df.withColumn(name, median(expr).over(window))
        return unskewed_df.withColumn("group_size", row_count.over(window))

    skewed_keys, n_passes = _find_skewed_groups(df, keys)
    if not n_passes:
        return with_window_medians(df)
    skewed_keys = prepare_lookup(skewed_keys)
    skewed_df = skew_safe_join(df, skewed_keys, keys, "left_semi")
    for name, expr in median_exprs.items():
        clamped = _clamp_skewed_groups(
            skewed_df.select(*keys, expr.cast("double").alias(name)),
            name,
            skewed_keys,
            n_passes,
        )
        group_medians = clamped.groupBy(*keys).agg(
            median(name).alias(name), row_count.alias("group_size")
        )
        skewed_df = join_lookup(skewed_df.drop("group_size"), group_medians, keys)
    return with_window_medians(
        skew_safe_join(df, skewed_keys, keys, "left_anti")
    ).unionByName(skewed_df)
