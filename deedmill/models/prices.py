"""Apartment price models, fitted from sufficient statistics aggregated in Spark."""

import datetime
import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    exp,
    floor,
    greatest,
    grouping_id,
    least,
    lit,
    log,
)

from deedmill.functions.deals import is_valid_deal, province_code
from deedmill.operators.joins import prepare_lookup, join_lookup, skew_safe_join
from deedmill.schemas import COMPLEX_KEY, TRADE_COLUMNS
from deedmill.workspace import checkpoint

# Maps each coefficient of the regional regression to its feature expression.
_FEATURE_EXPRS = {
    "area_coef": "ln(exclusive_area)",
    "floor_coef": "double(floor_no)",
    "year_coef": "datediff(deal_date, DATE '2021-01-01') / 365.25D",
}
_MIN_DEALS = 30
# Below this correlation matrix determinant, features are collinear up to rounding error.
_MIN_DETERMINANT = 1e-12

# Clip log prices to this distance from the complex median to limit the effect of data entry errors.
_MAX_DEVIATION = 0.4
_PERIOD_DAYS = 91
# Prior weights, in deals: market effects shrink towards zero, location effects towards their parent.
_MARKET_PRIOR = 3
_LOCATION_PRIOR = 0.25


def fit_regional_regression(trades: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log amount on log area, floor and time for each region.

    A single aggregation computes the means and covariances, and the three normal equations are
    solved by cofactor expansion in SQL. Regions with too few deals or no unique solution are dropped.
    """
    feature_indices = range(len(_FEATURE_EXPRS))
    target_index = len(_FEATURE_EXPRS)
    variables = [*_FEATURE_EXPRS.values(), "ln(deal_amount)"]
    index_pairs = itertools.combinations_with_replacement(range(len(variables)), 2)

    def cov_name(i: int, j: int) -> str:
        return f"c{min(i, j)}{max(i, j)}"

    def cofactor_sql(i: int, j: int) -> str:
        (a, b), (c, d) = [((k + 1) % 3, (k + 2) % 3) for k in (i, j)]
        diagonal = f"{cov_name(a, c)} * {cov_name(b, d)}"
        return f"({diagonal} - {cov_name(a, d)} * {cov_name(b, c)})"

    def cofactor_expansion_sql(i: int, column: int) -> str:
        return (
            "("
            + " + ".join(
                f"{cofactor_sql(i, j)} * {cov_name(j, column)}" for j in feature_indices
            )
            + ")"
        )

    determinant = cofactor_expansion_sql(0, 0)
    fitted_mean = " + ".join(
        f"{name} * mean{i}" for i, name in enumerate(_FEATURE_EXPRS)
    )
    explained_variance = " + ".join(
        f"{name} * {cov_name(i, target_index)}" for i, name in enumerate(_FEATURE_EXPRS)
    )
    return (
        trades.filter(is_valid_deal("sgg_code", "floor_no"))
        .selectExpr(
            "sgg_code", *[f"{variable} AS x{i}" for i, variable in enumerate(variables)]
        )
        .groupBy("sgg_code")
        .agg(
            count("*").alias("n_deals"),
            F.expr(
                " AND ".join(f"min(x{i}) < max(x{i})" for i in feature_indices)
            ).alias("inputs_vary"),
            *[avg(f"x{i}").alias(f"mean{i}") for i in range(len(variables))],
            *[
                covar_pop(f"x{i}", f"x{j}").alias(cov_name(i, j))
                for i, j in index_pairs
            ],
        )
        .filter(f"n_deals >= {_MIN_DEALS} AND inputs_vary")
        .filter(f"{determinant} > {_MIN_DETERMINANT} * c00 * c11 * c22")
        .selectExpr(
            "*",
            *[
                f"{cofactor_expansion_sql(i, target_index)} / {determinant} AS {name}"
                for i, name in enumerate(_FEATURE_EXPRS)
            ],
        )
        .selectExpr(
            "sgg_code",
            "n_deals",
            f"mean{target_index} - ({fitted_mean}) AS intercept",
            *_FEATURE_EXPRS,
            f"sqrt(greatest({cov_name(target_index, target_index)} - ({explained_variance}), 0)) AS rmse",
        )
    )


def _aggregate_training_stats(deals: DataFrame) -> DataFrame:
    """Aggregate the estimator's sufficient statistics by complex and period."""
    # Round prices to 0.1 percent so that the exact median needs a bounded number of counters.
    complex_baselines = deals.groupBy(*COMPLEX_KEY).agg(
        F.expr("median(rint(log_price * 1000)) / 1000 AS usual_price"),
        F.expr("avg(log_area) AS usual_area"),
        F.expr("avg(floor_no) AS usual_floor"),
    )
    centred_deals = join_lookup(deals, complex_baselines, COMPLEX_KEY).selectExpr(
        "*",
        f"least(greatest(log_price - usual_price, -{_MAX_DEVIATION}), {_MAX_DEVIATION}) AS dp",
        "log_area - usual_area AS da",
        "coalesce(floor_no - usual_floor, 0) AS df",
    )
    sum_exprs = {
        "price": "usual_price + dp",
        "area": "log_area",
        "floor": "floor_no",
        "no_floor": "int(floor_no IS NULL)",
        "dp": "dp",
        "da": "da",
        "df": "df",
        "dp_da": "dp * da",
        "da_da": "da * da",
        "dp_df": "dp * df",
        "df_df": "df * df",
    }
    return centred_deals.groupBy("province_code", *COMPLEX_KEY, "period").agg(
        count("*").alias("n"),
        *[
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in sum_exprs.items()
        ],
    )


def estimate_amounts(trades: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on deals before ``cutoff`` and return the remaining deals with an ``estimate`` column.

    The log price per square metre is the sum of national area and floor terms, a market effect
    per province and period, and a location effect. Location effects are shrunk hierarchically,
    from complex to district and up to the national level, which is also the fallback for unseen
    locations. Predictions use the market effect of the last period before the cutoff.
    """
    deals = trades.filter(is_valid_deal("sgg_code")).select(
        *TRADE_COLUMNS,
        province_code().alias("province_code"),
        log("exclusive_area").alias("log_area"),
    )
    training_deals = deals.filter(col("deal_date") < cutoff).withColumns(
        {
            "log_price": log("deal_amount") - col("log_area"),
            "period": floor((datediff(lit(cutoff), "deal_date") - 1) / _PERIOD_DAYS),
        }
    )
    training_stats = checkpoint(_aggregate_training_stats(training_deals))
    national_stats = training_stats.selectExpr(
        "sum(dp_da) / (sum(da_da) + 1)",
        "sum(dp_df) / (sum(df_df) + 1)",
        "sum(price) / sum(n)",
        "sum(area) / sum(n)",
        "try_divide(sum(floor), sum(n - no_floor))",
    )
    area_coef, floor_coef, mean_log_price, mean_log_area, mean_floor = (
        value or 0.0 for value in national_stats.first()
    )

    market_residual = F.sum(col("dp") - area_coef * col("da") - floor_coef * col("df"))
    market_effects = prepare_lookup(
        training_stats.groupBy("province_code", "period").agg(
            (market_residual / (F.sum("n") + _MARKET_PRIOR)).alias("market")
        )
    )
    imputed_floor_sum = col("floor") + mean_floor * col("no_floor")
    residual = (
        col("price")
        - area_coef * col("area")
        - floor_coef * imputed_floor_sum
        - F.expr("n * market")
    )
    location_stats = checkpoint(
        skew_safe_join(training_stats, market_effects, ["province_code", "period"])
        .rollup(*COMPLEX_KEY)
        .agg(
            grouping_id().alias("omitted"),
            F.sum("n").alias("n"),
            F.sum(residual).alias("rest"),
        )
    )

    national_level = lit(
        mean_log_price - area_coef * mean_log_area - floor_coef * mean_floor
    )
    holdout_deals = deals.filter(col("deal_date") >= cutoff).withColumn(
        "level", national_level
    )
    shrunk_level = F.expr(
        f"coalesce((rest + {_LOCATION_PRIOR} * level) / (n + {_LOCATION_PRIOR}D), level)"
    )
    for depth in range(1, len(COMPLEX_KEY) + 1):
        join_keys = COMPLEX_KEY[:depth]
        level_stats = location_stats.filter(
            col("omitted") == 2 ** (len(COMPLEX_KEY) - depth) - 1
        )
        holdout_deals = skew_safe_join(
            holdout_deals,
            level_stats.select(*join_keys, "n", "rest"),
            join_keys,
            "left",
        )
        holdout_deals = holdout_deals.withColumn("level", shrunk_level).drop(
            "n", "rest"
        )

    log_amount = (
        F.expr("level + coalesce(market, 0)")
        + (1 + area_coef) * col("log_area")
        + floor_coef * coalesce("floor_no", lit(mean_floor))
    )
    estimate = exp(least(greatest(log_amount, lit(0.0)), lit(math.log(2**31))))
    return skew_safe_join(
        holdout_deals, market_effects.filter("period = 0"), ["province_code"], "left"
    ).select(*TRADE_COLUMNS, estimate.alias("estimate"))
