"""Tests for the jobs that write to the curated table. Malformed documents are synthetic."""

import uuid

import pytest
from pyspark.sql.functions import raise_error

from deedmill.operators.cleaning import accepted
from deedmill.plans import load, maintenance, merge, reload, summary
from deedmill.plans.resumable import ResumableReload
from deedmill.plans.widening import evolve_schema
from deedmill.reports.inspection import inspect_lake
from deedmill.schemas import CURATED_SCHEMA, MONTH_COLUMNS
from deedmill.sources import partitioned
from tests import feed
from tests.compare import assert_same_rows, assert_trades
from tests.feed import (
    MONTH,
    REGION,
    document,
    make_item,
    listing,
    make_trade,
    make_upload,
)

APRIL_TRADE = make_trade("2025-04-01")
STALE_TRADE = make_trade(deal_amount=1)
OTHER_REGION_TRADE = make_trade(sgg_code="01120")
EXISTING_TRADES = [
    APRIL_TRADE,
    APRIL_TRADE,
    STALE_TRADE,
    OTHER_REGION_TRADE,
    make_trade(None),
]


@pytest.fixture
def filled(lake):
    lake.trades.overwrite(feed.make_df(lake.spark, "curated_trades", EXISTING_TRADES))
    return lake


def _create_raw_documents_df(lake, *rows):
    return feed.make_df(lake.spark, "raw_documents", rows)


def _create_raw_items_df(lake, *rows):
    return feed.make_df(lake.spark, "raw_items", rows)


def _list_april_files(lake) -> dict[str, str]:
    return feed.hash_data_files(f"{lake.curated}/year=2025/month=4")


def test_restate_overwrites_its_month_and_audits_every_item(filled):
    invalid_items = [
        make_item(dealMonth="4"),
        make_item(dealDay="32"),
        make_item(dealDay=" "),
    ]
    documents_df = _create_raw_documents_df(
        filled,
        make_upload(
            document(
                [
                    make_item(),
                    make_item(dealAmount=" 41250"),
                    make_item(floor="B1"),
                    *invalid_items,
                ]
            )
        ),
        make_upload(document([make_item()])[:-4], lawd_cd="01120"),
    )
    april_files = _list_april_files(filled)
    for _ in range(2):
        reload.restate(filled, MONTH, documents_df)

    assert_trades(
        filled.trades,
        [
            APRIL_TRADE,
            APRIL_TRADE,
            make_trade(),
            make_trade(floor_no=None),
            make_trade(None),
        ],
    )
    assert _list_april_files(filled) == april_files
    assert_same_rows(
        filled.recorded("quarantine").select("dealmonth", "dealday", "reason"),
        [
            ("4", "7", "other_month"),
            ("5", "32", "invalid_date"),
            ("5", " ", "missing_date_part"),
        ],
    )
    assert_same_rows(filled.recorded("unreadable").select("lawd_cd"), [("01120",)])
    audit_df = filled.recorded("audit").select(*load.AUDIT_COUNT_COLUMNS)
    assert_same_rows(audit_df, [(2, 1, 6, 2, 1, 1, 2, 0, 0, 1)] * 2)


def test_audit_counts_irregular_and_duplicate_documents_per_month(lake):
    incomplete_items = [
        make_item(dealAmount="?"),
        make_item(excluUseAr=None),
        make_item(floor=""),
        make_item(aptNm=None),
    ]
    duplicate_upload = make_upload(
        document([make_item(), *incomplete_items, make_item(dealMonth="4"), {}])
    )
    documents_df = _create_raw_documents_df(
        lake,
        *[duplicate_upload] * 2,
        make_upload(
            document([{**item, "dealMonth": "6"} for item in incomplete_items]),
            deal_ymd="202506",
        ),
        make_upload(
            document(make_item(dealMonth="7")), deal_ymd="202507", lawd_cd=None
        ),
        make_upload(document(None), deal_ymd="202508"),
        make_upload(None, deal_ymd="202509"),
        make_upload(
            document([make_item(dealMonth="1"), make_item(dealDay=None)]), deal_ymd=None
        ),
    )
    reload.rebuild(lake, documents_df)
    assert_same_rows(
        lake.recorded("audit").select("deal_ymd", *load.AUDIT_COUNT_COLUMNS),
        [
            (MONTH, 1, 0, 14, 2, 2, 5, 5, 1, 1, 1),
            ("202506", 1, 0, 4, 0, 0, 0, 4, 1, 1, 1),
            ("202507", 1, 0, 1, 0, 0, 0, 1, 0, 0, 0),
            ("202508", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            ("202509", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
            (None, 1, 0, 2, 1, 0, 0, 1, 0, 0, 0),
        ],
    )
    assert lake.trades.read().count() == 11
    assert "kind" not in lake.recorded("quarantine").columns


def test_empty_reload_raises_unless_allowed(filled):
    other_month_df = _create_raw_documents_df(
        filled, make_upload(document([make_item(dealMonth="4")]))
    )
    with pytest.raises(load.EmptyReloadError):
        reload.restate(filled, MONTH, other_month_df)
    assert_trades(filled.trades, EXISTING_TRADES)

    for _ in range(2):
        reload.restate(filled, MONTH, other_month_df, allow_empty=True)
    assert_trades(filled.trades, [APRIL_TRADE, APRIL_TRADE, make_trade(None)])


def test_replace_month_rejects_rows_from_other_months(filled):
    batch_df = feed.make_df(filled.spark, "curated_trades", [make_trade(), APRIL_TRADE])
    with pytest.raises(ValueError, match="other months"):
        reload.replace_month(filled.trades, MONTH, batch_df)
    assert_trades(filled.trades, EXISTING_TRADES)


def test_rebuild_overwrites_entire_table(filled):
    reload.rebuild(
        filled, _create_raw_documents_df(filled, make_upload(document(make_item())))
    )
    assert_trades(filled.trades, [make_trade()])


def test_rebuild_from_missing_raw_zone_raises_unless_allowed(filled):
    with pytest.raises(load.EmptyReloadError):
        reload.rebuild(filled, filled.zone.read())
    assert_trades(filled.trades, EXISTING_TRADES)
    reload.rebuild(filled, filled.zone.read(), allow_empty=True)
    assert_trades(filled.trades, [])


def test_rebuild_preserves_existing_rows_when_write_fails(filled, monkeypatch):
    failing_columns = {"apt_name": raise_error("broken").cast("string")}
    monkeypatch.setattr(
        partitioned, "_arranged", lambda df, _: df.withColumns(failing_columns)
    )
    with pytest.raises(Exception, match="broken"):
        reload.rebuild(
            filled, _create_raw_documents_df(filled, make_upload(document(make_item())))
        )
    assert_trades(filled.trades, EXISTING_TRADES)


def test_schema_evolution_skips_other_partitions_and_later_jobs_keep_new_columns(
    filled,
):
    table_name = f"trades_{uuid.uuid4().hex}"
    april_files = _list_april_files(filled)
    items_df = _create_raw_items_df(
        filled, listing(aptSeq="7"), listing(aptSeq="7", cdealType="O")
    )
    unchanged_rows = [(4, None, None), (4, None, None), (None, None, None)]
    columns = ("month", "complex_code", "cancel_mark")
    for _ in range(2):
        evolve_schema(filled, items_df, table_name)
    evolved_df = filled.spark.table(table_name).select(*columns)
    assert_same_rows(evolved_df, [*unchanged_rows, (5, "7", None), (5, "7", "O")])
    assert _list_april_files(filled) == april_files

    sales = [make_item(aptSeq="8"), make_item(aptSeq="8", cdealType="O")]
    reload.restate(
        filled, MONTH, _create_raw_documents_df(filled, make_upload(document(sales)))
    )
    filled.trades.append(
        feed.make_df(filled.spark, "curated_trades", [STALE_TRADE, STALE_TRADE])
    )
    maintenance.repair_table(filled.trades)
    repaired_rows = [
        *unchanged_rows[1:],
        (5, "8", None),
        (5, "8", "O"),
        (5, None, None),
    ]
    assert_same_rows(filled.trades.read().select(*columns), repaired_rows)


def test_restate_regions_preserves_other_regions_and_skips_incomplete_documents(filled):
    april_files = _list_april_files(filled)
    documents_df = _create_raw_documents_df(
        filled,
        make_upload(document([make_item(), make_item(sggCd="01120")])),
        make_upload(
            document([make_item(sggCd="01120", floor="9")], total=2), lawd_cd="01120"
        ),
    )
    reload.restate_regions(filled, documents_df)
    assert_trades(
        filled.trades,
        [APRIL_TRADE, APRIL_TRADE, make_trade(), OTHER_REGION_TRADE, make_trade(None)],
    )
    assert _list_april_files(filled) == april_files
    assert_same_rows(
        filled.recorded("skipped").select("lawd_cd", "is_short"), [("01120", True)]
    )
    assert_same_rows(
        filled.recorded("quarantine").select("reason"), [("other_region",)]
    )


def test_valid_empty_document_clears_its_region(filled):
    reload.restate_regions(
        filled,
        _create_raw_documents_df(
            filled, make_upload(document(None), deal_ymd="202504")
        ),
    )
    assert_trades(filled.trades, [STALE_TRADE, OTHER_REGION_TRADE, make_trade(None)])


def test_every_item_is_either_accepted_or_quarantined(lake):
    target_table = lake.table("accepted", CURATED_SCHEMA, MONTH_COLUMNS)
    items_df = _create_raw_items_df(
        lake, listing(), listing(dealAmount="?"), listing(dealYear="25", aptSeq="7")
    )
    load.write_or_quarantine_items(lake, "items", items_df, target_table)
    assert_trades(target_table, [make_trade(), make_trade(deal_amount=None)])
    quarantined_df = lake.recorded("quarantine").select("lawd_cd", "aptseq", "reason")
    assert_same_rows(quarantined_df, [(REGION, "7", "invalid_date")])


def test_append_adds_only_new_rows_without_rewriting_files(filled):
    batch_df = accepted(
        _create_raw_items_df(
            filled, listing(dealAmount="1"), *[listing(aptNm=None)] * 2
        )
    )
    hashes_before = feed.hash_data_files(filled.curated)
    merge.append_new_rows(filled.trades, batch_df)
    hashes_after = feed.hash_data_files(filled.curated)
    merge.append_new_rows(filled.trades, batch_df)
    assert_trades(filled.trades, [*EXISTING_TRADES, make_trade(apt_name=None)])
    assert (
        hashes_before.items()
        < hashes_after.items()
        == feed.hash_data_files(filled.curated).items()
    )


def test_upsert_keeps_latest_amount_without_deleting_sales(filled):
    filled.trades.append(
        feed.make_df(
            filled.spark, "curated_trades", [STALE_TRADE, STALE_TRADE | {"month": 9}]
        )
    )
    april_files = _list_april_files(filled)
    items_df = _create_raw_items_df(
        filled, listing(1, dealAmount="?"), listing(0), listing(0, floor="9")
    )
    for _ in range(2):
        merge.upsert(filled.trades, items_df)
    upserted_trades = [make_trade(deal_amount=None), make_trade(floor_no=9)]
    assert_trades(
        filled.trades,
        [
            APRIL_TRADE,
            APRIL_TRADE,
            *upserted_trades,
            OTHER_REGION_TRADE,
            make_trade(None),
        ],
    )
    assert _list_april_files(filled) == april_files


def test_interrupted_reload_resumes_without_reprocessing_completed_months(
    lake, monkeypatch
):
    monthly_items = [
        listing(deal_ymd=f"20250{month}", dealMonth=str(month)) for month in (4, 5, 6)
    ]
    items_df = _create_raw_items_df(
        lake, *monthly_items, listing(floor="9"), listing(deal_ymd="none")
    )
    original_write = ResumableReload.write

    def fail_during_may_write(self, batch_df, step):
        if MONTH in step:
            original_write(self, batch_df.filter("floor = '9'"), step)
            raise OSError("stopped")
        original_write(self, batch_df, step)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ResumableReload, "write", fail_during_may_write)
        ResumableReload(lake).run(items_df, months_per_step=1)
    april_files = _list_april_files(lake)
    ResumableReload(lake).run(items_df)
    hashes_after_resume = feed.hash_data_files(lake.curated)
    ResumableReload(lake).run(items_df)

    assert (
        _list_april_files(lake) == april_files
        and feed.hash_data_files(lake.curated) == hashes_after_resume
    )
    assert_same_rows(
        ResumableReload(lake).status().select("deal_ymd", "finished_in", "n_rows"),
        [("202504", 1, 1), (MONTH, 2, 2), ("202506", 2, 1), ("none", 2, 0)],
    )


def test_refresh_summary_overwrites_whole_months(filled):
    summary.build_summary(filled, filled.trades.read())
    reloaded_df = feed.make_df(filled.spark, "curated_trades", [make_trade()])
    summary.refresh_summary(filled, reloaded_df, emptied=[(None, None)])
    assert_same_rows(
        summary.get_summary_table(filled)
        .read()
        .select("month", "sgg_code", "n_deals", "refreshed"),
        [(4, REGION, 2, False), (5, REGION, 1, True)],
    )


def test_inspect_lake_reports_document_sync_and_partition_issues(filled):
    filled.zone.put(
        _create_raw_documents_df(filled, make_upload(document([make_item()], total=2)))
    )
    regions_df = feed.make_df(filled.spark, "regions", [{"lawd_cd": REGION}])
    assert inspect_lake(filled, regions_df, ["202504", MONTH]) == {
        "missing_documents": 1,
        "unsound_documents": 1,
        "out_of_sync": 2,
        "damaged_partitions": 1,
    }
    assert_same_rows(
        filled.recorded("damaged_partitions").select("month", "n_repeats"), [(4, 1)]
    )


def test_inspect_lake_reports_no_issues_after_reload(filled):
    items = [
        make_item(),
        make_item(sggCd="09999"),
        make_item(dealMonth="4"),
        make_item(dealDay=""),
    ]
    filled.zone.put(_create_raw_documents_df(filled, make_upload(document(items))))
    reload.restate(filled, MONTH, filled.zone.read([MONTH]))
    regions_df = feed.make_df(filled.spark, "regions", [{"lawd_cd": REGION}])
    assert not any(inspect_lake(filled, regions_df, [MONTH]).values())
