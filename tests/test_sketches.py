"""Test approximate aggregates against exact results."""

import pytest

from deedmill.reports import queries, sketches
from tests.compare import assert_same_rows, collect_rows, run_sql

DATED_TRADES_SQL = "(SELECT * REPLACE (year(deal_date) AS year) FROM curated_trades WHERE deal_date NOT NULL)"


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _is_within_rank_tolerance(
    value: float, values: list[float], quantile: float, tolerance: float
) -> bool:
    n_below = sum(v < value for v in values)
    n_at_or_below = sum(v <= value for v in values)
    return (
        n_below < n_at_or_below
        and n_below / len(values) - tolerance
        <= quantile
        <= n_at_or_below / len(values) + tolerance
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""SELECT sgg_code, year, list(deal_amount) FROM {DATED_TRADES_SQL}
        WHERE sgg_code NOT NULL AND deal_amount > 0 GROUP BY year, ROLLUP (sgg_code)"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(exact_sql, data_dir))}
    for region, year, n_deals, *quantiles in queries.approx_price_quantiles(
        spark, data_dir
    ).collect():
        amounts = groups.pop((region, year))
        assert n_deals == len(amounts) and quantiles == sorted(quantiles)
        for percentile, amount in zip(sketches.PERCENTILES, quantiles, strict=True):
            assert _is_within_rank_tolerance(amount, amounts, percentile / 100, 0.005)
    assert not groups


def test_approx_active_complex_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH deals AS (
            SELECT sgg_code[:2] AS area, year * 12 + month(deal_date) AS number,
                (sgg_code, umd_name, apt_name) AS complex
            FROM {DATED_TRADES_SQL} WHERE sgg_code || umd_name || apt_name NOT NULL)
        SELECT m.area, m.number, m.n, count(DISTINCT complex) FILTER (d.number = m.number),
            count(DISTINCT complex)
        FROM (SELECT area, number, count(*) AS n FROM deals GROUP BY ALL) m
        JOIN deals d ON d.area = m.area AND m.number - d.number BETWEEN 0 AND 11 GROUP BY ALL"""
    groups = {row[:3]: row[3:] for row in collect_rows(run_sql(exact_sql, data_dir))}
    for area, year, month, n_deals, *approx_counts in queries.approx_active_complexes(
        spark, data_dir
    ).collect():
        assert tuple(approx_counts) == pytest.approx(
            groups.pop((area, year * 12 + month, n_deals)), 0.05, 2
        )
    assert not groups


def _assert_frequent_items(actual: list, exact_counts: list[tuple]) -> None:
    estimates = {
        (year, name): (n_deals, total) for year, name, n_deals, total in actual
    }
    for year, name, count, total in exact_counts:
        if (year, name) in estimates:
            assert count >= 0.005 * total
            assert estimates.pop((year, name)) == (
                pytest.approx(count, abs=0.0025 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_sketch_includes_all_frequent_names_and_excludes_rare_names(spark, data_dir):
    exact_sql = f"""SELECT year, apt_name, count(*), (sum(count(*)) OVER (PARTITION BY year))::BIGINT
        FROM {DATED_TRADES_SQL} WHERE apt_name NOT NULL GROUP BY year, apt_name"""
    actual = queries.approx_frequent_names(spark, data_dir).collect()
    _assert_frequent_items(actual, collect_rows(run_sql(exact_sql, data_dir)))


def test_frequent_name_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    trades = spark.range(200_000).selectExpr(
        f"{name_expr} AS apt_name", "DATE '2025-05-01' deal_date"
    )
    _assert_frequent_items(
        sketches.estimate_frequent_names(trades).collect(),
        [(2025, "often", 2_000, 200_000)],
    )


def test_dashboard_panels_match_exact_aggregates_per_area(spark, data_dir):
    exact_sql = f"""
        SELECT level, area_code, date_trunc('month', deal_date)::DATE AS month_start,
            count(*) AS deals, sum(amount) AS turnover, max(amount) AS highest_amount,
            avg((area <= 60)::INT) AS small_share, avg((area > 85)::INT) AS large_share,
            avg((area > 60 AND area <= 85)::INT) AS medium_share,
            avg((amount / area IS NULL)::INT) AS unpriced_share,
            median(amount::DOUBLE) AS median_amount, median(amount / area) AS median_unit_price
        FROM (
            SELECT deal_date, if(deal_amount > 0, deal_amount, NULL) AS amount,
                if(exclusive_area > 0 AND isfinite(exclusive_area), exclusive_area, NULL) AS area,
                unnest(['nation', 'province', 'region']) AS level,
                unnest([NULL, sgg_code[:2], sgg_code]) AS area_code
            FROM {DATED_TRADES_SQL})
        WHERE level = 'nation' OR area_code NOT NULL GROUP BY ALL"""
    area_metrics = run_sql(exact_sql, data_dir)
    expected = {
        (panel, *row[:3]): value
        for row in collect_rows(area_metrics)
        for panel, value in zip(area_metrics.column_names[3:], row[3:], strict=True)
        if value is not None
    }
    actual = collect_rows(queries.dashboard_panels(spark, data_dir))
    assert_same_rows([row[:4] for row in actual], list(expected))
    for *key, value in actual:
        assert value == pytest.approx(float(expected[tuple(key)]), rel=1e-12), key


def test_dashboard_medians_are_deterministic_and_match_monthly_summary(
    spark, large_dir
):
    first_run, second_run = (
        queries.dashboard_panels(spark, large_dir) for _ in range(2)
    )
    assert_same_rows(first_run, second_run, tolerance=0)
    regional_medians = first_run.filter("panel = 'median_amount' AND level = 'region'")
    summary = queries.monthly_region_summary(spark, large_dir)
    summary_medians = summary.selectExpr(
        "sgg_code", "make_date(year, month, 1)", "amount_median"
    ).dropna()
    assert_same_rows(
        regional_medians.select("area_code", "month_start", "value"), summary_medians
    )
