"""Tests for the daily job and the CLI, run against a fake API service.

The URL, API key and all responses are synthetic. No network requests are made.
"""

import datetime
import io
import urllib.error
import urllib.parse
import urllib.request
from pathlib import Path

import pytest

from deedmill import cli
from deedmill.plans import daily, summary
from deedmill.plans.daily import IncompleteRunError
from deedmill.plans.load import EmptyReloadError
from deedmill.plans.outcomes import log_outcomes, get_outcome_table
from deedmill.reports import queries as reports
from deedmill.sources.inputs import read_input
from deedmill.sources.service import Service, http_get
from tests import feed
from tests.compare import assert_same_rows, assert_trades
from tests.feed import MONTH, REGION, make_item, make_page, make_trade

RUN_DATE = datetime.date(2025, 6, 30)


def _create_flaky_service(floor_counts: dict[str, int]) -> Service:
    """Serve one sale per floor per region. Each page fails once; unknown regions always fail."""
    responses = {
        (region, str(offset // 2 + 1)): make_page(
            [
                make_item(sggCd=region, floor=str(floor))
                for floor in range(count)[offset : offset + 2]
            ],
            total=count,
            size=2,
        )
        for region, count in floor_counts.items()
        for offset in range(0, max(count, 1), 2)
    }
    requested_urls = set()

    def fake_get(url: str, _timeout: float) -> tuple[int, str]:
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        if url not in requested_urls:
            requested_urls.add(url)
            raise ConnectionResetError
        body = responses.get((query["LAWD_CD"], query["pageNo"]))
        return (200, body) if body and query["serviceKey"] == "a+b/c" else (503, "busy")

    return Service(
        "https://service.invalid/trades", "a+b/c", 2, pause_seconds=0, get=fake_get
    )


def _create_regions_df(spark, *codes):
    return feed.make_df(spark, "regions", [{"lawd_cd": code} for code in codes])


def test_page_request_is_attempted_at_most_five_times():
    service = _create_flaky_service({REGION: 1})
    statuses = [
        attempt["status_code"] for attempt in service.request_page(MONTH, REGION, 1)
    ]
    assert statuses == [None, 200]
    statuses = [
        attempt["status_code"] for attempt in service.request_page(MONTH, "09999", 1)
    ]
    assert statuses == [None, 503, 503, 503, 503]
    assert service.key not in repr(service)


def test_http_get_returns_error_response_instead_of_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO("한도".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://service.invalid/trades", 1) == (429, "한도")


def test_failed_region_keeps_its_sales_while_others_are_overwritten(spark, lake):
    regions_df = _create_regions_df(spark, REGION, "01120")
    daily.run_daily(
        lake, _create_flaky_service({REGION: 5, "01120": 1}), regions_df, RUN_DATE
    )
    with pytest.raises(IncompleteRunError, match="1 of 2"):
        daily.run_daily(lake, _create_flaky_service({REGION: 3}), regions_df, RUN_DATE)

    retained_trade = make_trade(sgg_code="01120", floor_no=0)
    assert_trades(
        lake.trades,
        [*[make_trade(floor_no=floor) for floor in range(3)], retained_trade],
    )
    totals_df = summary.get_summary_table(lake).read().select("sgg_code", "n_deals")
    assert_same_rows(totals_df, [(REGION, 3), ("01120", 1)])
    assert_same_rows(
        reports.scheduled_run_report(spark, lake.records).drop("run_id"),
        [("success", MONTH, 8, 4, 2, 0), ("failed", MONTH, 9, 7, 2, 0)],
    )


def test_daily_run_history_shows_withdrawn_sale(spark, lake):
    for floor_counts in ({REGION: 3, "01120": 1}, {REGION: 2}):
        regions_df = _create_regions_df(spark, *floor_counts)
        daily.run_daily(
            lake,
            _create_flaky_service(floor_counts),
            regions_df,
            RUN_DATE,
            keep_history=True,
        )
    withdrawn_df = reports.withdrawn_sales(spark, lake.records)
    assert_same_rows(withdrawn_df.select("lawd_cd", "floor_no"), [(REGION, 2)])
    items_df = read_input(spark, lake.records, "raw_items")
    assert items_df.count() == items_df.select("item_id").distinct().count() == 6

    cli.main(["restore", "--lake", lake.records, "--raw", f"{lake.records}/restored"])
    assert feed.hash_data_files(f"{lake.records}/restored") == feed.hash_data_files(
        lake.raw
    )
    cli.main(["widen", "trades_with_history", "--lake", lake.records])
    assert spark.table("trades_with_history").select("cancel_date").count() == 3


def test_run_without_successful_requests_fails_and_is_logged(spark, lake):
    with pytest.raises(IncompleteRunError):
        daily.run_daily(
            lake, _create_flaky_service({}), _create_regions_df(spark, REGION), RUN_DATE
        )
    runs_df = reports.scheduled_run_report(spark, lake.records).select(
        "run_state", "n_failed"
    )
    assert_same_rows(runs_df, [("failed", 5)])


def test_outage_fails_the_run_and_leaves_previous_load_unchanged(spark, lake):
    regions_df = _create_regions_df(spark, REGION)
    daily.run_daily(
        lake, _create_flaky_service({REGION: 3}), regions_df, RUN_DATE.replace(day=29)
    )
    hashes_before = feed.hash_data_files(lake.raw), feed.hash_data_files(lake.curated)
    with pytest.raises(IncompleteRunError):
        daily.run_daily(lake, _create_flaky_service({}), regions_df, RUN_DATE)
    expected_outcomes = [(MONTH, 1, 1, 3, 0, "success"), (MONTH, 1, 0, 0, 1, "outage")]
    assert_same_rows(
        get_outcome_table(lake).read().drop("run_id", "batch_month"), expected_outcomes
    )

    runs_df, requests_df = (
        read_input(spark, lake.records, name) for name in ("job_runs", "api_pages")
    )
    assert_same_rows(runs_df.select("run_state"), [("success",), ("failed",)])
    log_outcomes(lake, runs_df, requests_df, regions_df)
    assert_same_rows(
        get_outcome_table(lake).read().drop("run_id", "batch_month"), expected_outcomes
    )
    with pytest.raises(IncompleteRunError):
        daily.run_months(lake, _create_flaky_service({}), regions_df, [MONTH])
    assert (
        feed.hash_data_files(lake.raw),
        feed.hash_data_files(lake.curated),
    ) == hashes_before


def test_manual_run_loads_multiple_months(spark, lake):
    daily.run_months(
        lake,
        _create_flaky_service({REGION: 1}),
        _create_regions_df(spark, REGION),
        ["202504", MONTH],
    )
    assert_trades(lake.trades, [make_trade(floor_no=0)])
    runs_df = reports.scheduled_run_report(spark, lake.records).select(
        "run_state", "deal_ymd"
    )
    assert_same_rows(runs_df, [("success", None)])


def test_cli_commands_run_end_to_end_on_one_lake(spark, lake, tmp_path):
    tables_dir = feed.write_tables(
        tmp_path / "logged", api_pages=[feed.make_request(make_page([make_item()] * 2))]
    )
    regions_file = tmp_path / "regions.txt"
    regions_file.write_text(f"# codes to collect\n{REGION} \n\n")
    lake_args = ["--lake", lake.records]
    source_args = [
        "--regions",
        str(regions_file),
        "--pages",
        f"{tables_dir}/api_pages.parquet",
    ]

    cli.main(["backfill", "202504", MONTH, *source_args, *lake_args])
    assert_same_rows(summary.get_summary_table(lake).read().select("n_deals"), [(1,)])
    for command in (
        ["restate", MONTH],
        ["rebuild"],
        ["repair"],
        ["compact"],
        ["summarise"],
    ):
        cli.main([*command, *lake_args])
    with pytest.raises(EmptyReloadError):
        cli.main(["rebuild", "--raw", str(tmp_path / "mistyped"), *lake_args])
    args_file = tmp_path / "lake.args"
    args_file.write_text(f"--lake={lake.records}\n--regions={regions_file}\n")
    cli.main(["check", MONTH, MONTH, f"@{args_file}"])
    with pytest.raises(SystemExit, match="found 1 missing_documents;"):
        cli.main(["check", "202504", MONTH, f"@{args_file}"])
    cli.main(["publish", "command_line_trades", *lake_args])
    cli.main(["dashboard", "command_line_trades", *lake_args])
    cli.main(
        ["sql", "SELECT * FROM trades", "--out", str(tmp_path / "all"), *lake_args]
    )
    cli.main(["query", "top_deals", lake.records, "--out", str(tmp_path / "top")])

    assert_same_rows(spark.table("command_line_trades"), [make_trade().values()])
    assert_same_rows(spark.read.parquet(str(tmp_path / "all")), [make_trade().values()])
    turnover_df = lake.recorded("dashboard_panels").filter(
        "panel = 'turnover' AND level = 'nation'"
    )
    assert_same_rows(turnover_df.select("value"), [(41_250.0,)])
    top_deals_df = spark.read.parquet(str(tmp_path / "top"))
    assert_same_rows(
        top_deals_df.select("sgg_code", "place", "deal_amount"), [(REGION, 1, 41_250)]
    )


@pytest.mark.parametrize(
    "command",
    [["restate", "2025-05"], ["daily", "--regions", "list.parquet", "--url", "none"]],
)
def test_cli_fails_fast_on_invalid_month_or_missing_api_key(lake, command, monkeypatch):
    monkeypatch.delenv(cli.SERVICE_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        cli.main([*command, "--lake", lake.records])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    assert [name for name in cli.QUERIES if f"| `{name}` |" not in query_docs] == []
