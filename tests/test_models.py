"""Test the models against brute-force fits and held-out data. Hand-built sales are synthetic."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from deedmill.models import cancellations, indexes, prices, queries, segments, volume
from deedmill.operators.sql import LATEST_ITEMS
from deedmill.reports.sql import REPEAT_SALES
from deedmill.schemas import COMPLEX_KEY, DISTRICT_KEY, TRADE_COLUMNS
from deedmill.sources.inputs import read_input
from tests import feed
from tests.compare import assert_same_rows, run_sql
from tests.feed import MONTH, make_trade

VALID_TRADES_SQL = """
    FROM curated_trades WHERE sgg_code IS NOT NULL AND deal_date IS NOT NULL
        AND deal_amount > 0 AND exclusive_area > 0 AND isfinite(exclusive_area)"""


def _load_deals(data_dir: str, *required_cols: str) -> pd.DataFrame:
    deals = (
        run_sql(VALID_TRADES_SQL, data_dir)
        .to_pandas()
        .dropna(subset=list(required_cols))
    )
    return deals.assign(unit_price=deals.deal_amount / deals.exclusive_area)


def _to_year_month(day: datetime.date) -> tuple[int, int]:
    return day.year, day.month


def _find_connected_months(base_month, groups: list[set]) -> list:
    """Return the other months connected to the base month through overlapping groups."""
    visited = {base_month}
    while (
        frontier := set().union(*(group for group in groups if group & visited))
        - visited
    ):
        visited |= frontier
    return sorted(visited - {base_month})


def _solve_least_squares(design, target) -> np.ndarray:
    return np.linalg.lstsq(np.asarray(design, float), np.asarray(target, float))[0]


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir):
    expected = []
    for region, pairs in (
        run_sql(REPEAT_SALES, data_dir).to_pandas().groupby("sgg_code")
    ):
        pairs = pairs[
            pairs.first_date.map(_to_year_month)
            != pairs.second_date.map(_to_year_month)
        ]
        month_pairs = list(
            zip(
                pairs.first_date.map(_to_year_month),
                pairs.second_date.map(_to_year_month),
                strict=True,
            )
        )
        if month_pairs:
            base_month = min(month_pairs)[0]
            months = _find_connected_months(base_month, list(map(set, month_pairs)))
            design = [
                [(second == m) - (first == m) for m in months]
                for first, second in month_pairs
            ]
            log_levels = [0, *_solve_least_squares(design, np.log(pairs.price_ratio))]
            for month, log_level in zip([base_month, *months], log_levels, strict=True):
                n_pairs = sum(month in pair for pair in month_pairs)
                expected.append((region, *month, 100 * math.exp(log_level), n_pairs))
    assert_same_rows(queries.repeat_sales_index(spark, data_dir), expected, 1e-7)


def test_mix_adjusted_index_matches_fixed_effects_fit(spark, data_dir):
    expected = []
    all_deals = _load_deals(data_dir, *COMPLEX_KEY)
    for province, deals in all_deals.groupby(all_deals.sgg_code.str[:2]):
        stratum = deals.groupby([*COMPLEX_KEY, np.floor(deals.exclusive_area)]).ngroup()
        sale_months = deals.deal_date.map(_to_year_month)
        counts = sale_months.value_counts().to_dict()
        base_month = max(sorted(counts), key=counts.get)
        months = _find_connected_months(
            base_month, list(sale_months.groupby(stratum).agg(set))
        )
        variables = pd.DataFrame(
            [[float(s == m) for m in months] for s in sale_months], index=deals.index
        )
        variables["target"] = np.log(deals.unit_price)
        demeaned = variables - variables.groupby(stratum).transform("mean")
        log_levels = [
            0,
            *_solve_least_squares(demeaned.drop(columns="target"), demeaned.target),
        ]
        for month, log_level in zip([base_month, *months], log_levels, strict=True):
            expected.append(
                (province, *month, 100 * math.exp(log_level), counts[month])
            )
    assert_same_rows(queries.mix_adjusted_index(spark, data_dir), expected, 1e-7)


@pytest.mark.parametrize("index", [indexes.from_repeat_sales, indexes.mix_adjusted])
def test_index_excludes_months_disconnected_from_base_month(spark, index):
    connected = [
        make_trade("2025-01-05", deal_amount=100),
        make_trade("2025-03-05", deal_amount=150),
    ]
    disconnected = [
        make_trade(day, apt_name="늘봄") for day in ("2025-02-05", "2025-04-05")
    ]
    index_df = index(feed.make_df(spark, "curated_trades", [*connected, *disconnected]))
    assert_same_rows(index_df.select("month", "price_index"), [(1, 100.0), (3, 150.0)])


def test_regional_regression_matches_ordinary_least_squares(spark, data_dir):
    expected = []
    for region, deals in _load_deals(data_dir, "floor_no").groupby("sgg_code"):
        years = [
            (day - datetime.date(2021, 1, 1)).days / 365.25 for day in deals.deal_date
        ]
        features = [
            np.ones(len(deals)),
            np.log(deals.exclusive_area),
            deals.floor_no,
            years,
        ]
        design = np.column_stack(features)
        target = np.log(deals.deal_amount)
        if len(deals) >= 30 and np.linalg.matrix_rank(design) == len(features):
            coefficients = _solve_least_squares(design, target)
            rmse = math.sqrt(np.mean((design @ coefficients - target) ** 2))
            expected.append((region, len(deals), *coefficients, rmse))
    assert_same_rows(queries.region_price_regression(spark, data_dir), expected, 1e-7)


def test_regional_regression_excludes_rank_deficient_regions(spark):
    days = [(day, f"2025-05-{day:02d}") for day in range(1, 32)]
    constant_floor = [
        make_trade(date, exclusive_area=50.0 + day % 7) for day, date in days
    ]
    floor_collinear_with_time = [
        make_trade(date, exclusive_area=50.0 + day % 7, floor_no=day, sgg_code="2")
        for day, date in days
    ]
    trades = feed.make_df(
        spark, "curated_trades", [*constant_floor, *floor_collinear_with_time]
    )
    assert prices.fit_regional_regression(trades).isEmpty()


def test_every_holdout_deal_has_finite_estimate(spark, data_dir):
    estimates = queries.price_estimates(spark, data_dir).toArrow()
    holdout_sql = f"SELECT {', '.join(TRADE_COLUMNS)} {VALID_TRADES_SQL} AND deal_date >= '2025-10-01'"
    assert_same_rows(estimates.drop_columns("estimate"), run_sql(holdout_sql, data_dir))
    assert all(
        0 < estimate < math.inf for estimate in estimates["estimate"].to_pylist()
    )


def test_estimates_beat_regional_median_baseline(spark, large_dir):
    holdout = queries.price_estimates(spark, large_dir).toPandas()
    deals = _load_deals(large_dir)
    median_unit_prices = (
        deals[deals.deal_date < queries.DEFAULT_CUTOFF]
        .groupby("sgg_code")
        .unit_price.median()
    )

    def median_relative_error(estimate: pd.Series) -> float:
        return (estimate / holdout.deal_amount - 1).abs().median()

    assert median_relative_error(holdout.estimate) <= 0.5 * median_relative_error(
        holdout.exclusive_area * holdout.sgg_code.map(median_unit_prices)
    )


def test_holdout_amounts_do_not_leak_into_estimates(spark, odd_dir):
    trades = read_input(spark, odd_dir, "curated_trades")
    cutoff = queries.DEFAULT_CUTOFF
    masked_amount = expr(
        f"if(deal_date >= '{cutoff}' AND deal_amount > 0, 1, deal_amount)"
    )
    assert_same_rows(
        *[
            prices.estimate_amounts(df, cutoff).drop("deal_amount")
            for df in (trades, trades.withColumn("deal_amount", masked_amount))
        ]
    )


def test_segments_report_exact_district_statistics(spark, data_dir):
    expected = [
        (
            *district,
            len(deals),
            deals.unit_price.median(),
            deals.exclusive_area.median(),
        )
        for district, deals in _load_deals(data_dir).groupby(DISTRICT_KEY)
        if len(deals) >= 10
    ]
    assert_same_rows(
        queries.district_segments(spark, data_dir).drop("segment"), expected
    )


def test_segments_are_compact_clusters(spark, large_dir):
    districts = queries.district_segments(spark, large_dir).toPandas()
    log_features = np.log(districts[segments.FEATURE_COLUMNS])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(districts.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == districts.segment).mean() >= 0.98
    assert (
        squared_distances[districts.index, districts.segment].sum()
        <= 0.55 * points.size
    )


def test_forecast_beats_last_month_baseline(spark, large_dir):
    forecast = queries.region_volume_forecast(spark, large_dir).toPandas()
    last_month_sql = "FROM curated_trades WHERE strftime(deal_date, '%Y%m') = '202512'"
    last_month_counts = (
        run_sql(last_month_sql, large_dir).to_pandas().sgg_code.value_counts()
    )

    def total_absolute_error(predicted: pd.Series) -> float:
        return (predicted - forecast.actual_deals).abs().sum()

    assert total_absolute_error(forecast.forecast_deals) < total_absolute_error(
        forecast.sgg_code.map(last_month_counts).fillna(0)
    )


def test_constant_history_gives_constant_forecast_regardless_of_holdout(spark):
    # August is a missing partition, not a month with zero sales.
    history = [
        make_trade(f"2025-{month:02d}-01") for month in range(1, 13) if month != 8
    ] * 3
    holdout = [
        *[make_trade("2026-02-01")] * 50,
        make_trade("2026-01-01", sgg_code="new"),
        make_trade(None),
    ]
    forecast = volume.forecast_deals(
        feed.make_df(spark, "curated_trades", history + holdout), "202601"
    )
    expected = [
        (feed.REGION, 2026, month, n, 3.0) for month, n in ((1, 0), (2, 50), (3, 0))
    ]
    assert_same_rows(forecast, expected)


def test_nowcast_scales_counts_by_historical_growth(spark):
    # April's count doubles between May 1 and May 21. Its June reload comes after the month closes.
    april = [feed.listing(day, "202504") for day in (-31, -11, -11, 5, 5, 5)]
    may = [feed.listing(day) for day in (0, 0, 0, 9, 9, 9, 9)]
    items = feed.make_df(spark, "raw_items", [*april, *may, feed.listing(0, "none")])
    assert_same_rows(
        volume.nowcast_items(items).drop("lawd_cd", "fetched_at"),
        [
            ("202504", 1, 1.0, 2),
            ("202504", 2, 2.0, 2),
            (MONTH, 3, 6.0, 4),
            (MONTH, 4, 4.0, 4),
        ],
    )


def test_nowcast_beats_current_count_baseline(spark, large_dir):
    nowcast = queries.volume_nowcast(spark, large_dir).toPandas()
    errors = (
        nowcast[["expected_items", "n_items"]]
        .sub(nowcast.closing_items, axis=0)
        .abs()
        .sum()
    )
    assert errors.expected_items < 0.7 * errors.n_items


def test_every_holdout_item_has_cancellation_probability(spark, data_dir):
    scored = queries.cancellation_risk(spark, data_dir).toArrow()
    holdout_sql = f"""SELECT item_id, trim(cdealtype, ' ') IS NOT DISTINCT FROM 'O'
        FROM {LATEST_ITEMS} WHERE deal_ymd >= '202601'"""
    assert_same_rows(scored.drop_columns("risk"), run_sql(holdout_sql, data_dir))
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


def test_cancellation_risk_meets_minimum_auc(spark, large_dir):
    scored = queries.cancellation_risk(spark, large_dir).toPandas()
    risk = scored.risk.to_numpy()
    cancelled = scored.cancelled.to_numpy()
    assert (np.sign(risk[cancelled, None] - risk[~cancelled]).mean() + 1) / 2 >= 0.62


def test_holdout_cancellations_do_not_leak_into_risk_scores(spark, odd_dir):
    items = read_input(spark, odd_dir, "raw_items")
    masked_cols = {
        c: when(col("deal_ymd") < "202601", col(c)) for c in ("cdealtype", "cdealday")
    }
    assert_same_rows(
        *[
            cancellations.score_items(df, "202601").drop("cancelled")
            for df in (items, items.withColumns(masked_cols))
        ]
    )
