"""Tests that rows with duplicate or null IDs are each evaluated on their own text. All texts are synthetic."""

import pytest

from deedmill.llm import packing, quality
from deedmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from deedmill.llm.exact_dedup import drop_exact_duplicates
from deedmill.llm.license_scan import find_licenses
from deedmill.llm.license_templates import LicenseTemplate
from deedmill.llm.line_dedup import drop_common_lines
from deedmill.llm.secret_scan import find_secrets
from deedmill.llm.simhash import drop_near_duplicates
from deedmill.llm.suffix_dedup import remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_low_quality_text, make_prose

DUPLICATE_IDS = (7, None)


def _cross_with_duplicate_ids(*values) -> list[tuple]:
    return [(doc_id, value) for doc_id in DUPLICATE_IDS for value in values]


def test_common_lines_are_removed_per_row(spark):
    other_rows = [(8, "foot"), (9, "foot")]
    docs = create_documents_df(
        spark, _cross_with_duplicate_ids("foot\na", "b\nc") + other_rows
    )
    cleaned_df = drop_common_lines(docs, min_documents=2, min_length=3).select(
        "doc_id", "text"
    )
    assert_same_rows(
        cleaned_df, [*_cross_with_duplicate_ids("a", "b\nc"), (8, ""), (9, "foot")]
    )


def test_repeated_spans_are_removed_per_row(spark):
    docs = create_documents_df(
        spark, [(7, "twice!"), (7, "only once"), (None, "<twice"), (None, "single")]
    )
    expected = [(7, b"!"), (7, b"only once"), (None, b"<"), (None, b"single")]
    assert_same_rows(
        remove_repeated_spans(docs, min_length=5).select("doc_id", "kept"), expected
    )


def test_secrets_are_reported_per_row(spark):
    findings_df = find_secrets(
        create_documents_df(
            spark, _cross_with_duplicate_ids("token=made.up", "nothing to find")
        )
    )
    assert_same_rows(
        findings_df.selectExpr("doc_id", "size(secrets)"),
        _cross_with_duplicate_ids(1, 0),
    )


def test_license_notices_are_matched_per_row(spark):
    notice = make_prose("notice", 12)
    docs = create_documents_df(
        spark, _cross_with_duplicate_ids(notice, f"two words {notice}")
    )
    findings_df = find_licenses(docs, [LicenseTemplate("made-up", notice, exact=False)])
    assert_same_rows(
        findings_df.select("doc_id", "licenses.start"),
        _cross_with_duplicate_ids([0], [2]),
    )


def test_quality_filter_keeps_clean_rows_with_same_id(spark):
    training_rows = [
        (n, make_prose(n) if n % 2 else make_low_quality_text(n)) for n in range(10, 40)
    ]
    labels_df = spark.createDataFrame(
        corpora.build_labels_table((n, n % 2) for n, _ in training_rows)
    )
    model = quality.fit_quality(create_documents_df(spark, training_rows), labels_df)
    filtered_df = quality.drop_low_quality(
        create_documents_df(
            spark, _cross_with_duplicate_ids(make_prose(1), make_low_quality_text(1))
        ),
        model,
    )
    assert_same_rows(
        filtered_df,
        create_documents_df(spark, _cross_with_duplicate_ids(make_prose(1))),
    )


@pytest.mark.parametrize("block_bytes", [2**24, 10], ids=["one block", "two blocks"])
def test_decontamination_keeps_clean_rows_with_same_id(spark, block_bytes):
    docs = create_documents_df(
        spark, _cross_with_duplicate_ids("blue moon!", "a clean text")
    )
    benchmark_df = spark.createDataFrame(
        corpora.build_benchmark_table([(1, "blue moon"), (2, "red sun")])
    )
    findings_df = find_contamination(docs, benchmark_df, block_bytes=block_bytes)
    clean_df = create_documents_df(spark, _cross_with_duplicate_ids("a clean text"))
    assert_same_rows(drop_contaminated(docs, findings_df), clean_df)
    assert_same_rows(
        remove_contaminated_spans(docs, findings_df),
        _cross_with_duplicate_ids("!", "a clean text"),
    )


@pytest.mark.parametrize("drop_copies", [drop_exact_duplicates, drop_near_duplicates])
def test_dedup_keeps_one_row_per_group_regardless_of_ids(spark, drop_copies):
    unique_rows = [
        (1, make_prose(1)),
        (7, make_prose(2)),
        (7, make_prose(3)),
        (None, make_prose(4)),
        (None, make_prose(5)),
    ]
    duplicate_rows = [(doc_id, text.replace(" ", "\t")) for doc_id, text in unique_rows]
    docs = create_documents_df(
        spark, unique_rows + duplicate_rows + _cross_with_duplicate_ids(make_prose(1))
    )
    assert_same_rows(
        drop_copies(docs).selectExpr("doc_id", r"replace(text, '\t', ' ')"), unique_rows
    )


def test_packing_keeps_distinct_documents_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        packing.F, "xxhash64", lambda *_: packing.F.length("text").cast("bigint")
    )
    rows = [(None, "a"), (1, "a"), (2, "a"), (2, "b")]
    pooled_rows = (
        packing._assign_pools(create_documents_df(spark, rows * 2), 2**10)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in pooled_rows] == rows
    assert {row.draw for row in pooled_rows} == {1}
