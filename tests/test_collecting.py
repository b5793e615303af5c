"""Tests for collecting paginated API responses into raw zone documents. All data is synthetic."""

import hashlib
import json
from collections import defaultdict
from itertools import batched
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import DataFrameReader

from deedmill.operators import fetches, pages
from deedmill.operators import sql as operators_sql
from deedmill.operators.documents import (
    explode_document_items,
    get_document_status,
    parse_documents,
)
from deedmill.plans import queries
from deedmill.plans.collect import collect, restore_raw_zone
from deedmill.plans.refresh import replay_runs
from deedmill.plans.reload import restate
from deedmill.session import session_options
from deedmill.sources import raw_zone
from deedmill.sources.inputs import read_input, read_pages
from deedmill.sources.text_files import Target
from tests import feed
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_stage_metrics,
)
from tests.feed import (
    MONTH,
    REGION,
    days_after_month_end,
    make_item,
    make_page,
    make_request,
)

DOCUMENT_PATH = (
    f"apartment_trade/deal_ymd={MONTH}/lawd_cd={REGION}/apt_trade_{MONTH}_{REGION}.json"
)


def _build_api_pages(names: str, **columns) -> list[dict]:
    """Build the rows of a complete fetch: one item per character of `names`, two items per page."""
    chunks = [names[start : start + 2] for start in range(0, max(len(names), 1), 2)]
    return [
        make_request(
            make_page([make_item(aptNm=name) for name in chunk], len(names), 2),
            page_no=page_no,
            **columns,
        )
        for page_no, chunk in enumerate(chunks, start=1)
    ]


def _get_assembled_names(spark, rows) -> str:
    items = (
        fetches.assemble_items(feed.make_df(spark, "api_pages", rows))
        .orderBy("item_no")
        .collect()
    )
    assert [row.item_no for row in items] == list(range(1, len(items) + 1))
    return "".join(row.aptnm for row in items)


def _run_collect(lake, rows, regions=(REGION,)):
    regions_df = feed.make_df(
        lake.spark, "regions", [{"lawd_cd": code} for code in regions]
    )
    return collect(
        lake, feed.make_df(lake.spark, "api_pages", rows), regions_df, [MONTH]
    )


def _read_landed_response(lake) -> dict:
    return json.loads(Path(lake.raw, DOCUMENT_PATH).read_text("utf-8"))["response"]


def _read_landed_names(lake) -> str:
    items_df = explode_document_items(parse_documents(lake.zone.read([MONTH])))
    return "".join(sorted(row.aptnm for row in items_df.collect()))


def test_pages_are_deduplicated_and_assembled_in_order(spark):
    assert _get_assembled_names(spark, _build_api_pages("abcde")[::-1] * 2) == "abcde"


def test_refetched_page_replaces_earlier_response_only_if_valid(spark):
    refetched = make_request(
        make_page([make_item(aptNm="x"), make_item(aptNm="y")], 3, 2),
        fetched_at=days_after_month_end(1),
    )
    truncated = make_request(
        make_page([make_item(aptNm="z")], 3, 2)[:-5],
        page_no=2,
        fetched_at=days_after_month_end(1),
    )
    assert (
        _get_assembled_names(spark, [*_build_api_pages("abc"), refetched, truncated])
        == "xyc"
    )


def test_incomplete_fetch_does_not_replace_older_complete_fetch(spark):
    newer_pages = _build_api_pages(
        "vwxyz", fetch_id=2, fetched_at=days_after_month_end(1)
    )
    assert (
        _get_assembled_names(
            spark, [*_build_api_pages("abc"), newer_pages[0], newer_pages[2]]
        )
        == "abc"
    )


def test_older_fetches_are_parsed_only_when_latest_is_incomplete(spark):
    newer_fetch = {"fetch_id": 2, "fetched_at": days_after_month_end(1)}
    rows = [
        *_build_api_pages("a"),
        *_build_api_pages("b", **newer_fetch),
        *_build_api_pages("c", lawd_cd="2"),
    ]
    rows.append(_build_api_pages("xyz", lawd_cd="2", **newer_fetch)[0])
    page_log_df = fetches.build_pruned_page_log(feed.make_df(spark, "api_pages", rows))
    assert_same_rows(
        page_log_df.select("lawd_cd", "fetch_id"), [(REGION, 2), ("2", 2), ("2", 1)]
    )


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_older_fetch_lookup_handles_null_keys_and_duplicate_requests(spark, options):
    # Maps (month, region) to the IDs of a complete fetch and a newer, incomplete one.
    fetch_ids = {
        (None, "1"): (1, 2),
        (MONTH, None): (1, 2),
        (MONTH, "1"): (None, 2),
        ("", ""): (1, None),
    }
    rows = []
    for (month, region), (older_id, newer_id) in fetch_ids.items():
        key = {"deal_ymd": month, "lawd_cd": region}
        rows += _build_api_pages("a", fetch_id=older_id, **key)
        rows += _build_api_pages(
            "xyz", fetch_id=newer_id, fetched_at=days_after_month_end(1), **key
        )[:1]
    expected = [
        (*key, fetch_id) for key, id_pair in fetch_ids.items() for fetch_id in id_pair
    ]
    with session_options(spark, options):
        page_log_df = fetches.build_pruned_page_log(
            feed.make_df(spark, "api_pages", rows * 2)
        )
        assert_same_rows(
            page_log_df.select("deal_ymd", "lawd_cd", "fetch_id"), expected
        )


def test_older_fetches_are_selected_by_single_join_before_shuffling_bodies(
    spark, tmp_path
):
    fallback_rows = [
        *_build_api_pages("a"),
        _build_api_pages("xyz", fetch_id=2, fetched_at=days_after_month_end(1))[0],
    ]
    tables_dir = feed.write_tables(
        tmp_path, api_pages=[*fallback_rows, *_build_api_pages("b" * 20, lawd_cd="2")]
    )
    page_log_df = fetches.build_pruned_page_log(read_pages(spark, tables_dir))
    assert get_physical_plan(page_log_df).count("Join ") == 1
    [scan_stage] = [
        stage
        for stage in collect_stage_metrics(spark, page_log_df.collect)
        if stage.inputRecords()
    ]
    assert scan_stage.shuffleWriteRecords() == 1


def test_replay_scans_regions_once_to_collect_and_once_to_report(spark, lake, tmp_path):
    codes = [REGION, REGION, None, *map(str, range(1_000))]
    tables_dir = feed.write_tables(
        tmp_path / "tables", regions=[{"lawd_cd": code} for code in codes]
    )
    regions_df = read_input(spark, tables_dir, "regions")
    run = {
        "run_id": 1,
        "run_state": "success",
        "interval_start": days_after_month_end(),
    }
    runs_df = feed.make_df(
        spark, "job_runs", [run, run, {**run, "run_id": 2, "interval_start": None}]
    )
    rows = [
        *_build_api_pages("ab"),
        *_build_api_pages("u", lawd_cd="unlisted"),
        *_build_api_pages("v", fetch_id=2, run_id=2),
    ]
    for code in (REGION, "unlisted"):
        rows += _build_api_pages(
            "xyz", lawd_cd=code, fetch_id=3, fetched_at=days_after_month_end(1)
        )[:1]
    requests_df = feed.make_df(spark, "api_pages", rows)
    stages = collect_stage_metrics(
        spark, lambda: replay_runs(lake, runs_df, requests_df, regions_df)
    )
    assert [stage.inputRecords() for stage in stages].count(len(codes)) == 2
    assert_same_rows(lake.trades.read().select("apt_name"), [("a",), ("b",)])


def test_empty_page_ends_fetch_with_overstated_total(spark):
    first_page, _, third_page = _build_api_pages("abcdef")
    assert (
        _get_assembled_names(
            spark,
            [first_page, make_request(make_page([], 6, 2), page_no=2), third_page],
        )
        == "ab"
    )


def test_items_are_numbered_across_page_blocks(spark, monkeypatch):
    monkeypatch.setattr(fetches, "_BLOCK_PAGES", 2)
    assert _get_assembled_names(spark, _build_api_pages("abcdefghijk")) == "abcdefghijk"


def test_each_missing_page_has_a_reason(spark, monkeypatch):
    monkeypatch.setattr(fetches, "_BLOCK_PAGES", 2)
    rows = [
        _build_api_pages("abcdefghij")[0],
        make_request("<response>", page_no=2),
        *[
            make_request(None, page_no=3, attempt=attempt, status_code=None)
            for attempt in range(1, 6)
        ],
        *[make_request("busy", page_no=4, status_code=503)] * 5,
    ]
    missing_df = fetches.find_missing_pages(feed.make_df(spark, "api_pages", rows))
    assert_same_rows(
        missing_df.select("page_no", "n_requests", "reason"),
        [
            (2, 1, "unreadable"),
            (3, 5, "gave_up"),
            (4, 1, "failed"),
            (5, 0, "not_requested"),
        ],
    )


def test_document_contains_all_fields_of_all_pages_as_strings(lake):
    items = [
        make_item(aptNm='[Q&Z] "솔"', remark="]"),
        make_item(floor="007"),
        make_item(buyerGbn="법인"),
    ]
    _run_collect(
        lake,
        [
            make_request(make_page(items[2:], 3, 2), page_no=2),
            make_request(make_page(items[:2], 3, 2)),
        ]
        * 2,
    )
    assert list(feed.hash_data_files(lake.raw)) == [DOCUMENT_PATH]
    body = {"items": {"item": items}, "numOfRows": "2", "totalCount": "3"}
    assert _read_landed_response(lake) == {
        "header": {"resultCode": "000"},
        "body": body,
    }


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_irregular_items_and_adjacent_items_keep_their_fields(lake, case_sensitive):
    irregular_xml = "<item>bare<aptSeq>1</aptSeq></item><item><remark>a</remark><remark/></item><ITEM/>"
    xml = make_page([make_item(aptSeq="2")], total=3).replace(
        "<items>", f"<items>{irregular_xml}"
    )
    with session_options(lake.spark, {"spark.sql.caseSensitive": case_sensitive}):
        _run_collect(lake, [make_request(xml)])
    items = [
        {"aptSeq": "1", "#text": "bare"},
        {"remark": ["a", None]},
        make_item(aptSeq="2"),
    ]
    assert _read_landed_response(lake)["body"]["items"] == {"item": items, "ITEM": None}


def test_collect_overwrites_only_listed_regions_with_complete_fetches(lake):
    regions = [REGION, "2", "3"]
    _run_collect(
        lake,
        [
            *_build_api_pages("ab"),
            *_build_api_pages("c", lawd_cd="2"),
            *_build_api_pages("d", lawd_cd="3"),
        ],
        regions,
    )
    incomplete = _build_api_pages("xyz", lawd_cd="2")[:1]
    unlisted = _build_api_pages("u", lawd_cd="9")
    _run_collect(
        lake,
        [
            *_build_api_pages("e"),
            *incomplete,
            *_build_api_pages("", lawd_cd="3"),
            *unlisted,
        ],
        regions * 2,
    )
    assert _read_landed_names(lake) == "ce"
    assert_same_rows(
        lake.recorded("uncollected").select("deal_ymd", "lawd_cd"), [(MONTH, "2")]
    )


def test_large_region_is_written_as_single_document_after_each_fetch(lake, monkeypatch):
    for fetch_id in (1, 2):
        floors = [str(fetch_id + offset) for offset in range(101_000)]
        sales = [make_item(floor=floor) for floor in floors]
        bodies = [make_page(batch, len(sales), 1000) for batch in batched(sales, 1000)]
        _run_collect(
            lake,
            [
                make_request(b, page_no=n, fetch_id=fetch_id)
                for n, b in enumerate(bodies, 1)
            ],
        )
    assert list(feed.hash_data_files(lake.raw)) == [DOCUMENT_PATH]
    assert [
        sale["floor"] for sale in _read_landed_response(lake)["body"]["items"]["item"]
    ] == floors
    monkeypatch.setattr(raw_zone, "LARGE_FILE_BYTES", 2**20)
    restate(lake, MONTH, lake.zone.read([MONTH]))
    assert lake.trades.read().count() == 101_000
    assert_same_rows(
        lake.recorded("audit").select("n_documents", "n_items"), [(1, 101_000)]
    )


def test_chunked_read_of_large_files_matches_whole_file_read(lake, monkeypatch):
    sales = [make_item(aptNm=str(i % 50)) for i in range(60)]
    valid_body = feed.document(sales, total=61)
    bodies = {
        "sound": valid_body,
        "a/b [1]*": feed.document(sales[:2]),
        "cut off": valid_body[:-2],
        "broken item": valid_body.replace('"7"', "'7'", 30).replace("'7'", '"7"', 29),
        "no item list": valid_body.replace('"items"', '"other"'),
        "mixed": feed.document([*sales[:9], "text", *sales[:9]]),
        "one line": json.dumps(json.loads(valid_body)),
        "small": feed.document(None),
    }
    uploads = [feed.make_upload(body, lawd_cd=key) for key, body in bodies.items()]
    lake.zone.put(feed.make_df(lake.spark, "raw_documents", uploads))
    whole_file_df = parse_documents(lake.zone.read())
    monkeypatch.setattr(raw_zone, "LARGE_FILE_BYTES", 500)
    with session_options(lake.spark, {"spark.sql.files.maxPartitionBytes": "9k"}):
        chunked_df = lake.zone.read([MONTH])
    assert chunked_df.filter(
        "lawd_cd IN ('sound', 'cut off') AND length(body) > 2000"
    ).isEmpty()
    parsed_df = parse_documents(chunked_df)
    assert_same_rows(get_document_status(parsed_df), get_document_status(whole_file_df))
    assert_same_rows(
        *[
            explode_document_items(df).drop("item_no")
            for df in (parsed_df, whole_file_df)
        ]
    )


def _merge_pages(first_page: str, *later_pages: str) -> str:
    root = ElementTree.fromstring(first_page)
    for element in (
        e for xml in later_pages for e in ElementTree.fromstring(xml).iter("item")
    ):
        root.findall("body/items[item]")[-1].append(element)
    return ElementTree.tostring(root, "unicode")


def _get_sizes_and_checksums(spark, bodies: list[str]) -> list[tuple[int, str]]:
    rows = [make_request(body, request_id=i) for i, body in enumerate(bodies)]
    converted = sorted(
        pages.convert_pages_to_json(feed.make_df(spark, "api_pages", rows)).collect()
    )
    encoded = [document.encode() for _, document in converted]
    return [(len(data), hashlib.sha256(data).hexdigest()) for data in encoded]


def test_restored_file_matches_json_of_merged_pages(spark, data_dir):
    bodies_by_fetch = defaultdict(list)
    for *fetch_key, body in collect_rows(run_sql(operators_sql.READY_PAGES, data_dir)):
        bodies_by_fetch[tuple(fetch_key)].append(body)
    file_stats = _get_sizes_and_checksums(
        spark, [_merge_pages(*bodies) for bodies in bodies_by_fetch.values()]
    )
    expected = [
        (*fetch_key, *stats)
        for fetch_key, stats in zip(bodies_by_fetch, file_stats, strict=True)
    ]
    assert_same_rows(
        queries.rebuild_raw_zone(spark, data_dir).drop("object_key"), expected
    )


def test_later_items_are_appended_to_last_item_list_of_first_page(spark, lake):
    first_page, second_page = _build_api_pages("abc")
    first_page["body"] = first_page["body"].replace(
        "</item><item>", "</item></items><items><item>"
    )
    lake.zone.put(feed.make_df(spark, "raw_documents", [feed.make_upload("x" * 9_000)]))
    restored_df = restore_raw_zone(
        lake, feed.make_df(spark, "api_pages", [second_page, first_page])
    )
    [file_stats] = _get_sizes_and_checksums(
        spark, [_merge_pages(first_page["body"], second_page["body"])]
    )
    assert_same_rows(restored_df, [(MONTH, REGION, 1, DOCUMENT_PATH, 3, *file_stats)])


def test_writer_uses_session_s3a_settings(spark):
    # The credentials and endpoint are dummy values.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "store.invalid:9000",
        "fs.s3a.endpoint.region": "here",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    with session_options(spark, settings):
        target = Target.of(spark, "s3a://lake/raw")
    filesystem, path = target.open()
    options = filesystem.__reduce__()[1][0]
    actual = [
        options[name]
        for name in ("access_key", "secret_key", "endpoint_override", "scheme")
    ]
    assert actual == ["own", "secret", "store.invalid:9000", "http"]
    assert (filesystem.region, path) == ("here", "lake/raw") and "secret" not in repr(
        target
    )


def test_raw_zone_write_failure_fails_the_job(lake):
    Path(lake.raw).mkdir(parents=True)
    Path(lake.raw, "apartment_trade").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="apartment_trade"):
        _run_collect(lake, _build_api_pages("a"))


def test_landing_handles_late_and_duplicate_uploads(lake):
    old, tied, new = (
        feed.make_upload(body, landed_at=days_after_month_end(day))
        for body, day in zip("abc", (0, 1, 1))
    )
    other = feed.make_upload("", lawd_cd="a/b=%41")
    for batch in ([new, other], [old], [tied, new]):
        lake.zone.land(feed.make_df(lake.spark, "raw_documents", batch))
    stored_df = lake.zone.read().select("lawd_cd", "body")
    assert_same_rows(stored_df, [(REGION, "c"), ("a/b=%41", "")])
    inventory_df = lake.zone.inventory().select("upload_id", "n_uploads", "body_bytes")
    assert_same_rows(
        inventory_df, [(new["upload_id"], 3, 1), (other["upload_id"], 1, 0)]
    )


def test_reading_a_month_scans_only_its_partition(lake):
    uploads = [feed.make_upload("{}", deal_ymd=month) for month in ("202504", MONTH)]
    lake.zone.put(feed.make_df(lake.spark, "raw_documents", uploads))
    files = lake.zone.read([MONTH, "203001"]).inputFiles()
    assert [name.split("/raw/")[1] for name in files] == [DOCUMENT_PATH]


EDGE_CASE_KEYS = [
    "007",
    "",
    " a b+c ",
    "%",
    "%2F%25",
    "a/b\\c:d=e",
    "{a,b}[1]*?#",
    "가\u3000😀",
    "a\nb",
]


def test_keys_are_parsed_from_paths_without_partition_discovery(lake):
    keys = [
        *((MONTH, key) for key in EDGE_CASE_KEYS),
        *((key, REGION) for key in EDGE_CASE_KEYS),
    ]
    uploads = [
        feed.make_upload("{}", deal_ymd=month, lawd_cd=region) for month, region in keys
    ]
    lake.zone.put(feed.make_df(lake.spark, "raw_documents", uploads))
    for name in ("notes.txt", f"deal_ymd={MONTH}/lawd_cd=5%+%3F/by_hand.json"):
        path = Path(lake.raw, "apartment_trade", name)
        path.parent.mkdir(exist_ok=True)
        path.write_text("{}")
    stored_df = lake.zone.read()
    assert_same_rows(stored_df, [(*key, "{}") for key in [*keys, (MONTH, "5%+?")]])
    filtered_df = stored_df.filter("lawd_cd = '007'")
    assert_same_rows(filtered_df, [(MONTH, "007", "{}")])
    assert "PartitionFilters: []" in get_physical_plan(filtered_df)


def test_raw_zone_with_large_files_is_listed_once(lake, monkeypatch):
    valid_body = feed.document([make_item(), make_item(), make_item()])
    # The middle item is corrupted on purpose.
    corrupt_body = feed.document(
        [make_item(), make_item(aptNm="@"), make_item()]
    ).replace('"@"', "@")
    expected = [(key, "array", 3) for key in EDGE_CASE_KEYS] + [
        ("[x]", "unreadable", 0)
    ]
    uploads = [
        feed.make_upload(valid_body if n_items else corrupt_body, lawd_cd=key)
        for key, _, n_items in expected
    ]
    small_upload = feed.make_upload('{"response": {"body": {}}}', lawd_cd="small")
    lake.zone.put(feed.make_df(lake.spark, "raw_documents", [*uploads, small_upload]))
    original_load = DataFrameReader.load
    listed_files = []

    def spy_load(*args, **options):
        df = original_load(*args, **options)
        listed_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    monkeypatch.setattr(raw_zone, "LARGE_FILE_BYTES", 500)
    status_df = get_document_status(parse_documents(lake.zone.read()))
    actual_df = status_df.select("lawd_cd", "shape", "n_items")
    assert_same_rows(actual_df, [*expected, ("small", "empty", 0)])
    assert sum("lawd_cd=small" in name for name in listed_files) == 1
