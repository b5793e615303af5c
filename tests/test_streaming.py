"""Tests for streaming jobs with late, duplicate and multi-batch input, and mid-batch failures."""

import itertools
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from deedmill.plans import merge
from deedmill.streaming import listings, runner
from deedmill.streaming.requests import FetchHealth, PageCompleteness
from deedmill.streaming.trades import DailyVolume, NewTrades, RestateDocuments
from tests import feed
from tests.compare import assert_same_rows
from tests.feed import (
    MONTH,
    REGION,
    days_after_month_end,
    document,
    make_item,
    listing,
    make_page,
    make_request,
    make_trade,
    make_upload,
)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Run a job on a new input file, failing once after the batch is applied to force a replay."""
    input_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    input_dir.mkdir()

    def run_with_replay(job, table: str, *rows: dict):
        pq.write_table(
            feed.make_arrow_table(table, rows),
            input_dir / f"{next(file_counter)}.parquet",
        )
        original_apply = job.apply

        def apply_and_fail(batch_df):
            original_apply(batch_df)
            raise OSError("stopped")

        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(job, "apply", apply_and_fail)
            job.start(str(input_dir)).awaitTermination()
        job.start(str(input_dir)).awaitTermination()
        return job.result()

    return run_with_replay


def test_restate_documents_uses_latest_upload_even_if_unparseable(lake, deliver):
    job = RestateDocuments(lake)
    newer_upload = make_upload(
        document([make_item(), make_item()]), landed_at=days_after_month_end(1)
    )
    assert_same_rows(
        deliver(job, "raw_documents", newer_upload), [make_trade().values()]
    )
    file_hashes = feed.hash_data_files(lake.curated)
    stale_upload = make_upload(
        document([make_item(floor="9")]), landed_at=days_after_month_end(0)
    )
    assert_same_rows(
        deliver(job, "raw_documents", stale_upload), [make_trade().values()]
    )
    assert feed.hash_data_files(lake.curated) == file_hashes
    assert deliver(
        job, "raw_documents", make_upload('""', landed_at=days_after_month_end(2))
    ).isEmpty()


def test_new_trades_deduplicates_and_emits_corrections_as_new_rows(lake, deliver):
    job = NewTrades(lake)
    deliver(job, "raw_items", listing(0), listing(0), listing(0, dealMonth="4"))
    emitted_df = deliver(job, "raw_items", listing(400), listing(400, dealAmount="7"))
    assert_same_rows(
        emitted_df, [make_trade().values(), make_trade(deal_amount=7).values()]
    )


def test_daily_volume_uses_latest_snapshot_across_batches(lake, deliver):
    job = DailyVolume(lake)
    deliver(job, "raw_items", listing(0), listing(0, dealDay="8"))
    deliver(job, "raw_items", listing(1, dealAmount="5"))
    remaining_rows = [
        listing(1, dealAmount="5"),
        listing(1, dealAmount="?"),
        listing(0, dealDay="9"),
    ]
    assert_same_rows(
        deliver(job, "raw_items", *remaining_rows),
        [(REGION, make_trade()["deal_date"], 2, 5)],
    )


def test_superseded_snapshots_are_pruned_when_max_versions_is_exceeded(
    lake, deliver, monkeypatch
):
    monkeypatch.setattr(listings, "MAX_VERSIONS", 1)
    job = DailyVolume(lake)
    deliver(job, "raw_items", listing(0), listing(0, deal_ymd="none"))
    assert deliver(job, "raw_items", listing(1, dealMonth="4")).isEmpty()
    assert job.listings.table.read().isEmpty()
    assert_same_rows(
        job.listings.versions.read().select("fetched_at").distinct(),
        [(days_after_month_end(1),)],
    )


def test_failure_during_snapshot_pruning_preserves_all_regions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(listings, "MAX_VERSIONS", 1)
    job = DailyVolume(lake)
    job.apply(
        feed.make_df(spark, "raw_items", [listing(0), listing(0, lawd_cd="01120")])
    )
    state_table = job.listings.table
    batch_df = feed.make_df(spark, "raw_items", [listing(1)])

    def fail_during_partition_swap(*_):
        state_table.folder.move("year=2025", "_lost")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(state_table, "_replace", fail_during_partition_swap)
        job.apply(batch_df)
    job.apply(batch_df)
    assert_same_rows(
        job.result().select("lawd_cd", "n_deals"), [(REGION, 1), ("01120", 1)]
    )


def test_fetch_is_complete_when_last_missing_page_arrives(lake, deliver):
    job = PageCompleteness(lake)
    second_page = make_request(make_page([make_item()], 3, 2), page_no=2)
    assert_same_rows(
        deliver(job, "api_pages", second_page), [(MONTH, REGION, 1, 0, None, None)]
    )
    first_page = make_request(make_page([make_item()] * 2, 3, 2))
    assert_same_rows(
        deliver(job, "api_pages", first_page, second_page),
        [(MONTH, REGION, 1, 1, 1, 3)],
    )


def test_fetch_health_deduplicates_and_counts_late_requests_by_event_time(
    lake, deliver
):
    job = FetchHealth(lake)
    failed_requests = [
        make_request(None, status_code=None, attempt=attempt) for attempt in range(1, 6)
    ]
    deliver(
        job,
        "api_pages",
        *failed_requests[:4],
        make_request("", fetched_at=days_after_month_end(90)),
    )
    windows_df = deliver(job, "api_pages", *failed_requests[3:], make_request(""))
    assert_same_rows(
        windows_df,
        [
            (days_after_month_end(), 6, 5, 4, True),
            (days_after_month_end(90), 1, 0, 0, False),
        ],
    )


def _write_sentinel(table, column: str) -> None:
    """Overwrite a column with -1 so tests can detect which rows are recomputed."""
    table.rewrite(table.partitions(), lambda df: df.withColumn(column, expr("-1L")))


def test_daily_volume_recomputes_only_affected_regions(spark, lake):
    job = DailyVolume(lake)
    job.apply(
        feed.make_df(spark, "raw_items", [listing(0), listing(0, lawd_cd="01120")])
    )
    _write_sentinel(job.totals, "n_deals")
    job.apply(feed.make_df(spark, "raw_items", [listing(1), listing(1, floor="9")]))
    assert_same_rows(
        job.result().select("lawd_cd", "n_deals"), [(REGION, 2), ("01120", -1)]
    )


def test_page_completeness_recomputes_only_affected_regions_and_compacts_log(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_APPENDS", 1)
    job = PageCompleteness(lake)
    first_request = make_request(make_page([]))
    job.apply(
        feed.make_df(
            spark,
            "api_pages",
            [first_request, make_request(make_page([]), lawd_cd="01120")],
        )
    )
    _write_sentinel(job.status, "n_fetches")
    job.apply(
        feed.make_df(
            spark, "api_pages", [first_request, make_request(make_page([]), fetch_id=2)]
        )
    )
    assert_same_rows(
        job.result().select("lawd_cd", "n_fetches"), [(REGION, 2), ("01120", -1)]
    )
    assert job.log.read().count() == 3


def test_fetch_health_recomputes_only_affected_windows_and_compacts_seen_requests(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_APPENDS", 1)
    job = FetchHealth(lake)
    first_request = make_request("")
    job.apply(
        job.prepare(
            feed.make_df(
                spark,
                "api_pages",
                [first_request, make_request("", fetched_at=days_after_month_end(0.5))],
            )
        )
    )
    _write_sentinel(job.windows, "n_requests")
    job.apply(
        job.prepare(feed.make_df(spark, "api_pages", [first_request, make_request("")]))
    )
    assert_same_rows(
        job.result().select("window_start", "n_requests"),
        [(days_after_month_end(), 2), (days_after_month_end(0.5), -1)],
    )
    assert job.seen.read().count() == 3


def test_new_trades_deduplicates_against_affected_regions_only(
    spark, lake, monkeypatch
):
    job = NewTrades(lake)
    job.apply(
        feed.make_df(
            spark, "curated_trades", [make_trade(), make_trade(sgg_code="01120")]
        )
    )
    monkeypatch.setattr(merge, "membership", Mock(wraps=merge.membership))
    job.apply(feed.make_df(spark, "curated_trades", [make_trade()]))
    assert_same_rows(merge.membership.call_args.args[1], [make_trade().values()])
