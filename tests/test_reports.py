"""Test reports on edge cases that random data rarely covers. All sales are synthetic."""

from deedmill.functions.deals import BROKERED_DEAL, DIRECT_DEAL
from deedmill.reports import quality, revisions, terms
from tests import feed
from tests.compare import assert_same_rows
from tests.feed import MONTH, REGION, days_after_month_end, listing, make_trade


def _create_raw_items_df(spark, *rows):
    return feed.make_df(spark, "raw_items", rows)


def test_false_duplicates_include_different_blocks_but_not_true_duplicates(spark):
    block_variants = [listing(aptDong=block) for block in ("101", "102", " 102")]
    true_duplicates = [listing(floor="9", aptDong=block) for block in (None, " ")]
    actual = quality.find_false_duplicates(
        _create_raw_items_df(spark, *block_variants, *true_duplicates)
    )
    assert_same_rows(actual.select("floor_no", "n_items", "n_variants"), [(3, 3, 2)])


def test_misdated_trade_is_lost_only_if_missing_from_its_deal_month(spark):
    misdated = [
        listing(dealMonth="4"),
        listing(dealMonth="4", floor="9"),
        listing(dealDay=""),
    ]
    actual = quality.find_lost_misdated_trades(
        _create_raw_items_df(
            spark, *misdated, listing(deal_ymd="202504", dealMonth="4")
        )
    )
    assert_same_rows(actual.select("floor_no", "listed_for"), [(9, MONTH)])


def test_missing_month_is_flagged_thin_only_in_high_volume_region(spark):
    counts_by_region = {
        "steady": (60, 60, 60),
        "lost": (40, 0, 40),
        "quiet": (1, 0, 1),
        "new": (0, 0, 50),
    }
    trades = [
        make_trade(f"2025-0{month}-01", sgg_code=region)
        for region, monthly_counts in counts_by_region.items()
        for month, count in enumerate(monthly_counts, start=1)
        for _ in range(count)
    ]
    health = quality.check_region_month_health(
        feed.make_df(spark, "curated_trades", trades)
    )
    assert_same_rows(
        health.filter("is_thin").select("sgg_code", "month"), [("lost", 2)]
    )


def test_removed_and_relisted_trade_has_two_validity_periods(spark):
    items = _create_raw_items_df(
        spark, *map(listing, (0, 1, 1, 3)), listing(2, floor="9")
    )
    assert_same_rows(
        revisions.build_version_history(items).select(
            "floor_no", "valid_from", "valid_to"
        ),
        [
            (3, days_after_month_end(0), days_after_month_end(2)),
            (9, days_after_month_end(2), days_after_month_end(3)),
            (3, days_after_month_end(3), None),
        ],
    )


def test_correction_requires_one_distinct_amount_in_each_consecutive_snapshot(spark):
    # Each sale's amounts across three snapshots, one character per listed amount.
    histories = {
        "back again": ["1", "2", "1"],
        "repeated": ["11", "22", "2"],
        "unreadable twin": ["1?", "2", ""],
        "absent between": ["1", "", "2"],
        "unreadable between": ["1", "?", "2"],
        "two between": ["1", "12", "2"],
    }
    rows = [
        listing(day, aptNm=name, dealAmount=amount)
        for name, history in histories.items()
        for day, amounts in enumerate(history)
        for amount in amounts
    ]
    rows += [listing(day, lawd_cd="2", dealAmount=str(day)) for day in (1, 3)]
    rows.append(listing(2, lawd_cd="2", dealDay=None))
    actual = revisions.find_amount_corrections(_create_raw_items_df(spark, *rows))
    assert_same_rows(
        actual.select("apt_name", "fetched_at", "old_amount", "new_amount"),
        [
            ("back again", days_after_month_end(1), 1, 2),
            ("back again", days_after_month_end(2), 2, 1),
            ("repeated", days_after_month_end(1), 1, 2),
            ("unreadable twin", days_after_month_end(1), 1, 2),
        ],
    )


def test_corrections_use_null_safe_keys_and_handle_hash_collisions(spark):
    null_fields = dict.fromkeys(
        ["deal_ymd", "lawd_cd", "sggCd", "umdNm", "aptNm", "excluUseAr", "floor"]
    )
    rows = [
        {**listing(dealAmount="1", **null_fields), "fetched_at": None},
        listing(1, dealAmount="2", **null_fields),
        listing(0, dealAmount="3", excluUseAr="0"),
        listing(1, dealAmount="4", excluUseAr="-0.0"),
        listing(0, dealAmount="5", excluUseAr="NaN"),
        listing(1, dealAmount="6", excluUseAr="nan"),
        # Spark's hash functions skip nulls, so the keys of these two sales collide.
        listing(0, dealAmount="7", umdNm="a", aptNm=None),
        listing(1, dealAmount="8", umdNm=None, aptNm="a"),
    ]
    actual = revisions.find_amount_corrections(_create_raw_items_df(spark, *rows * 2))
    assert_same_rows(
        actual.select("old_amount", "new_amount"), [(1, 2), (3, 4), (5, 6)]
    )


def test_direct_sale_discount_compares_only_uncancelled_sales_of_same_size(spark):
    items = _create_raw_items_df(
        spark,
        listing(dealingGbn=BROKERED_DEAL, dealAmount="100"),
        listing(dealingGbn=DIRECT_DEAL, dealAmount="80"),
        listing(dealingGbn=BROKERED_DEAL, dealAmount="900", cdealType="O"),
        listing(dealingGbn=DIRECT_DEAL, dealAmount="5", excluUseAr="30"),
    )
    assert_same_rows(
        terms.compute_direct_sale_discount(items), [(REGION, 2025, 1, 1, 1, 0.8)]
    )


def test_cancelled_record_high_is_reported_unless_refiled(spark):
    items = _create_raw_items_df(
        spark,
        listing(dealDay="1", dealAmount="100"),
        listing(dealDay="2", dealAmount="150", cdealType="O", cdealDay="25.05.12"),
        listing(dealDay="3", dealAmount="120", cdealType="O"),
        listing(dealDay="3", dealAmount="120"),
    )
    columns = ("cancelled_amount", "days_listed", "record_amount", "later_amount")
    assert_same_rows(
        terms.find_cancelled_record_highs(items).select(*columns), [(150, 10, 100, 120)]
    )
