"""Monthly price indexes that control for changes in the mix of properties sold.

Both indexes are least-squares fits over all deals. Spark aggregates the deals into weighted links
between months, each holding the log price change from one month to the other. This leaves one
linear system per region with one unknown per month, regardless of the number of deals.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, exp, log, struct

from deedmill.functions.deals import (
    is_valid_deal,
    province_code,
    area_bucket,
    unit_price,
)
from deedmill.functions.months import month_index, month_index_to_year_month
from deedmill.reports.complexes import find_repeat_sales
from deedmill.schemas import COMPLEX_KEY, SERIES_KEY

_LINKS_SCHEMA = (
    "area string, first int, second int, weight double, rise double, n bigint"
)
_LEVELS_SCHEMA = "area string, number int, level double, n bigint"


def _solve_index_levels(links: DataFrame, base: str) -> DataFrame:
    """Solve, per ``area``, for the index of each month connected to the base month by links.

    A link has the months ``first`` and ``second``, a ``weight``, the weighted sum ``rise`` of its
    log changes, and a count ``n`` that is added to both months. A self-link only contributes its
    count. ``base`` selects the ``"earliest"`` month or the ``"busiest"`` by that count.
    """

    def fit_levels(links_pdf: pd.DataFrame) -> pd.DataFrame:
        months, endpoints = np.unique(
            links_pdf[["first", "second"]].to_numpy(), return_inverse=True
        )
        weight, log_change, n = np.zeros((3, len(months), len(months)))
        for matrix, column in ((weight, "weight"), (log_change, "rise"), (n, "n")):
            matrix[tuple(endpoints.reshape(-1, 2).T)] = links_pdf[column]
        counts = (n.sum(axis=0) + n.sum(axis=1) - n.diagonal()).astype(np.int64)
        weight = weight + weight.T
        base_idx = counts.argmax() if base == "busiest" else 0

        reachable = frontier = np.arange(len(months)) == base_idx
        while frontier.any():
            frontier = (weight[frontier] > 0).any(axis=0) & ~reachable
            reachable = reachable | frontier
        unknowns = reachable & (np.arange(len(months)) != base_idx)

        laplacian = np.diag(weight.sum(axis=1)) - weight
        rhs = log_change.sum(axis=0) - log_change.sum(axis=1)
        log_level = np.zeros(len(months))
        log_level[unknowns] = np.linalg.solve(
            laplacian[np.ix_(unknowns, unknowns)], rhs[unknowns]
        )
        fitted = {
            "area": links_pdf["area"].iloc[0],
            "number": months,
            "level": log_level,
            "n": counts,
        }
        return pd.DataFrame(fitted)[reachable]

    levels = links.groupBy("area").applyInPandas(fit_levels, _LEVELS_SCHEMA)
    price_index = (100 * exp("level")).alias("price_index")
    return levels.select(
        "area", *month_index_to_year_month(col("number")), price_index, "n"
    )


def from_repeat_sales(trades: DataFrame) -> DataFrame:
    """Compute the Bailey-Muth-Nourse (1963) repeat-sales index per region (first month = 100)."""
    links = (
        find_repeat_sales(trades)
        .groupBy(
            col("sgg_code").alias("area"),
            month_index("first_date").alias("first"),
            month_index("second_date").alias("second"),
        )
        .agg(count("*").alias("n"), F.sum(log("price_ratio")).alias("rise"))
        .where("first != second")
        .withColumn("weight", col("n"))
    )
    return _solve_index_levels(links, "earliest").withColumnsRenamed(
        {"area": "sgg_code", "n": "n_pairs"}
    )


def _build_stratum_links(strata: DataFrame) -> DataFrame:
    """Build the month links that remain after absorbing the stratum fixed effects.

    A stratum links every pair of its months. Matrix products sum those links over a batch of
    strata, which avoids materializing a row per stratum and month pair.
    """

    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            areas = batch["area"].dictionary_encode()
            for area_idx, area in enumerate(areas.dictionary):
                cells = batch["cells"].filter(areas.indices.to_numpy() == area_idx)
                month, n, log_prices = (
                    field.to_numpy() for field in cells.flatten().flatten()
                )
                months, month_idx = np.unique(month, return_inverse=True)
                counts, sums = np.zeros((2, len(cells), len(months)))
                cell_idx = cells.value_parent_indices().to_numpy(), month_idx
                counts[cell_idx], sums[cell_idx] = n, log_prices

                shares = (counts / counts.sum(axis=1, keepdims=True)).T
                weight = shares @ counts
                weighted_sums = shares @ sums
                first, second = np.nonzero(np.triu(weight))
                yield pa.RecordBatch.from_pydict(
                    {
                        "area": pa.repeat(area, len(first)),
                        "first": months[first],
                        "second": months[second],
                        "weight": weight[first, second],
                        "rise": (weighted_sums - weighted_sums.T)[first, second],
                        "n": np.diag(counts.sum(axis=0))[first, second].astype(
                            np.int64
                        ),
                    }
                )

    totals = [F.sum(column).alias(column) for column in ("weight", "rise", "n")]
    return (
        strata.mapInArrow(compute_links, _LINKS_SCHEMA)
        .groupBy("area", "first", "second")
        .agg(*totals)
    )


def mix_adjusted(trades: DataFrame) -> DataFrame:
    """Compute a mix-adjusted index per province (busiest month = 100).

    The index comes from the month effects in a regression of log price per square metre, with one
    fixed effect per complex and floor area bucket.
    """
    strata = (
        trades.where(is_valid_deal(*COMPLEX_KEY))
        .withColumn("size_class", area_bucket())
        .groupBy(*SERIES_KEY, month_index("deal_date").alias("number"))
        .agg(count("*").alias("n"), F.sum(log(unit_price())).alias("log_prices"))
        .groupBy(*SERIES_KEY)
        # The list is bounded: one entry per month, regardless of the stratum's deal count.
        .agg(collect_list(struct("number", "n", "log_prices")).alias("cells"))
        .select(province_code().alias("area"), "cells")
    )
    index = _solve_index_levels(_build_stratum_links(strata), "busiest")
    return index.withColumnsRenamed({"area": "province_code", "n": "n_deals"})
