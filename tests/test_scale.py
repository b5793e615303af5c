"""Test scalability safeguards: skew handling, broadcast size limits and scan pruning."""

import random
import re
import statistics
import weakref
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from deedmill.functions import xml_json
from deedmill.operators import medians, pages
from deedmill.operators import queries as operators
from deedmill.operators.joins import BROADCAST_BYTES_CONF, join_lookup
from deedmill.operators.versions import get_latest_snapshots
from deedmill.plans.reload import restate
from deedmill.reports import queries as reports
from deedmill.reports.revisions import find_amount_corrections
from deedmill.session import TUNING_CONF, session_options, apply_tuning_conf
from deedmill.sources.inputs import read_input, read_pages
from deedmill.workspace import checkpoint, get_shared_dir
from tests import feed
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    assert_trades,
    fail_first_attempt,
    get_physical_plan,
    collect_stage_metrics,
)


def _get_max_partition_share(df, partition_col) -> float:
    counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


def test_skewed_snapshot_is_distributed_across_tasks(spark):
    items = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "id AS item_id",
        "'202505' AS deal_ymd",
        "if(id % 2 = 0, 'hot', string(id % 1000)) AS lawd_cd",
        "timestamp_seconds(id % 2) AS fetched_at",
    )
    with session_options(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        latest_df = checkpoint(
            get_latest_snapshots(items).withColumn("task", spark_partition_id())
        )
    assert latest_df.count() == 200_000
    assert _get_max_partition_share(latest_df, "task") < 0.15


def test_large_month_partition_is_written_by_multiple_tasks(spark, lake):
    columns = {name: lit(value) for name, value in feed.make_trade().items()}
    trades = spark.range(0, 50_000, numPartitions=8).withColumns(columns)
    with session_options(spark, LARGE_DATA_CONF):
        lake.trades.overwrite(trades.withColumn("deal_amount", F.hash("id")))
    assert _get_max_partition_share(lake.trades.read(), "_metadata.file_path") < 0.3


def test_duplicate_requests_are_distributed_across_tasks(spark, tmp_path):
    input_dir = feed.write_tables(tmp_path, api_pages=[feed.make_request("")] * 400)
    assert (
        _get_max_partition_share(read_pages(spark, input_dir), spark_partition_id())
        < 0.4
    )


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("note", lit("x" * 1_000))
    for threshold, expected_join in (
        (11_000, "BroadcastHashJoin"),
        (9_000, "SortMergeJoin"),
    ):
        with session_options(spark, {BROADCAST_BYTES_CONF: str(threshold)}):
            assert expected_join in get_physical_plan(
                join_lookup(df, lookup_df, ["id"])
            )


def test_medians_of_skewed_groups_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(20_000)],
        "odd": [rng.random() for _ in range(3_001)],
        "two values": [1.0, 9.0] * 500,
        "small": [3.0, 1.0],
        None: [7.0] * 300 + [rng.uniform(0, 14) for _ in range(200)],
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(pairs, "key string, value double")
    expected = [
        (key, len(values) + 1, statistics.median(values))
        for key, values in groups.items()
    ]
    median_cols = {"middle": col("value")}
    with session_options(spark, {medians.MAX_GROUP_ROWS_CONF: "100"}):
        aggregated_df = medians.aggregate_with_medians(
            df, ["key"], median_cols, count("*")
        )
        enriched_df = medians.with_group_medians(df, ["key"], median_cols)
    assert_same_rows(aggregated_df, expected)
    assert_same_rows(
        enriched_df.select("key", "group_size", "middle").distinct(), expected
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operators.clean_items, 0),
        (operators.dedup_trades, 1),
        (reports.complex_latest_price, 1),
        (reports.trade_version_history, 1),
        (reports.top_deals, 1),
    ],
)
def test_core_queries_have_expected_shuffle_count_and_no_python_udfs(
    spark, odd_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Python" not in plan


def test_only_duplicate_request_bodies_are_sorted_and_shuffled(spark, odd_dir):
    plan = get_physical_plan(
        pages.parse_pages(
            pages.get_successful_requests(read_input(spark, odd_dir, "api_pages"))
        )
    )
    unique_plan, duplicate_plan = plan.split("LeftAnti")
    assert (
        not re.search(r"\bExchange |Sort|Python", unique_plan)
        and "Python" not in duplicate_plan
    )
    assert re.findall(r"\bExchange |LeftSemi", duplicate_plan) == [
        "Exchange ",
        "LeftSemi",
    ]


def test_json_conversion_bounds_output_memory_per_task(spark, monkeypatch):
    original_convert = xml_json._convert
    document_refs = []

    class Document(str):
        """A str subclass that supports weak references."""

    def convert_with_memory_check(xml):
        if sum(len(ref() or "") for ref in document_refs) > 4_000_000:
            raise MemoryError("converted pages pile up")
        if document := original_convert(xml):
            document_refs.append(weakref.ref(document := Document(document)))
        return document

    monkeypatch.setattr(xml_json, "_convert", convert_with_memory_check)
    # Synthetic pages; every seventh one is deliberately truncated.
    texts = {n: f"가{n}" + "x" * 100_000 for n in range(120) if n % 7}
    bodies = [f"<r>{texts[n]}</r>" if n in texts else "<r>" for n in range(120)]
    request_rows = [
        feed.make_request(body, request_id=n) for n, body in enumerate(bodies)
    ]
    requests = feed.make_df(spark, "api_pages", request_rows).repartition(1)
    expected = [(n, f'{{\n    "r": "{text}"\n}}') for n, text in texts.items()]
    assert_same_rows(pages.convert_pages_to_json(requests), expected)


def test_json_conversion_bounds_input_batch_size(spark, monkeypatch):
    original_convert_batch = xml_json._converted

    def convert_with_batch_size_check(bodies):
        if bodies.nbytes > 5_000_000:
            raise MemoryError("too many pages in one batch")
        return original_convert_batch(bodies)

    monkeypatch.setattr(xml_json, "_converted", convert_with_batch_size_check)
    session = spark.newSession()
    for key in TUNING_CONF:
        session.conf.unset(key)
    # The pages are synthetic test data.
    texts = {n: f"가{n}" + "x" * 200_000 for n in range(80)}
    request_rows = [
        feed.make_request(f"<r>{text}</r>", request_id=n) for n, text in texts.items()
    ]
    requests = feed.make_df(session, "api_pages", request_rows).repartition(1)
    expected = [(n, f'{{\n    "r": "{text}"\n}}') for n, text in texts.items()]
    assert_same_rows(pages.convert_pages_to_json(requests), expected)


def test_latest_price_plan_has_no_sort(spark, odd_dir):
    assert "Sort" not in get_physical_plan(reports.complex_latest_price(spark, odd_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "body" not in get_physical_plan(
            reports.fetch_retry_report(spark, odd_dir)
        )
        plan = get_physical_plan(reports.price_histogram(spark, odd_dir))
    assert "GreaterThan(deal_amount,0)" in plan
    assert "ReadSchema: struct<deal_amount:int,deal_date:date>" in plan


def test_load_scans_written_trades_only_once(spark, lake):
    valid_items = [feed.make_item(floor=str(floor)) for floor in range(1_000)]
    misdated_items = [feed.make_item(dealMonth="4")] * 20
    # The second document is deliberately truncated.
    uploads = [
        feed.make_upload(feed.document(valid_items + misdated_items)),
        feed.make_upload("{", lawd_cd="2"),
    ]
    documents = feed.make_df(spark, "raw_documents", uploads)
    stages = collect_stage_metrics(spark, lambda: restate(lake, feed.MONTH, documents))
    assert 1_000 <= sum(stage.inputRecords() for stage in stages) < 1_100
    assert_same_rows(
        lake.recorded("audit").select("n_items", "n_written"), [(1_020, 1_000)]
    )


@pytest.mark.parametrize(("options", "share"), [({}, 0.25), (LARGE_DATA_CONF, 1.25)])
def test_corrections_limit_shuffle_records_per_item(spark, options, share):
    listings = [
        feed.listing(day, floor=str(floor)) for day in range(10) for floor in range(500)
    ]
    listings += [feed.listing(day, aptNm="x", dealAmount=str(day)) for day in (1, 2)]
    items = feed.make_df(spark, "raw_items", listings).coalesce(2)
    with session_options(spark, options):
        stages = collect_stage_metrics(
            spark, lambda: find_amount_corrections(items).collect()
        )
        assert_same_rows(
            find_amount_corrections(items).select("old_amount", "new_amount"), [(1, 2)]
        )
    assert (
        0 < sum(stage.shuffleWriteRecords() for stage in stages) < share * len(listings)
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, lake):
    region_codes = [str(code) for code in range(12)]
    misdated_item = feed.make_item(dealMonth="4")
    uploads = [
        feed.make_upload(
            feed.document([feed.make_item(sggCd=c), misdated_item]), lawd_cd=c
        )
        for c in region_codes
    ]
    lake.zone.put(fail_first_attempt(feed.make_df(spark, "raw_documents", uploads)))
    restate(lake, feed.MONTH, fail_first_attempt(lake.zone.read()))

    assert (
        len(feed.hash_data_files(lake.raw)) == lake.recorded("quarantine").count() == 12
    )
    assert_trades(
        lake.trades, [feed.make_trade(sgg_code=code) for code in region_codes]
    )
    assert_same_rows(lake.recorded("audit").select("n_items", "n_written"), [(24, 12)])


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint(spark.range(1))
    assert get_shared_dir(spark) == checkpoint_dir
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_tuning_conf_preserves_caller_overrides(spark):
    session, (overridden_key, *other_keys) = spark.newSession(), TUNING_CONF
    session.conf.set(overridden_key, "false")
    for key in other_keys:
        session.conf.unset(key)
    apply_tuning_conf(session)
    assert {key: session.conf.get(key) for key in TUNING_CONF} == TUNING_CONF | {
        overridden_key: "false"
    }


def test_lazy_query_applies_tuning_conf_to_caller_session(spark, odd_dir):
    session = spark.newSession()
    for key in TUNING_CONF:
        session.conf.unset(key)
    operators.explode_documents(session, odd_dir)
    assert {key: session.conf.get(key) for key in TUNING_CONF} == TUNING_CONF
