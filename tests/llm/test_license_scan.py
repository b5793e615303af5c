"""Tests for detecting license names and edited license notices."""

import re

import pytest

from deedmill.llm import queries
from deedmill.llm.license_scan import find_licenses
from deedmill.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_prose


def _explode_license_matches(df):
    return df.selectExpr("doc_id", "inline(licenses)").drop("template")


def test_license_names_match_brute_force(spark, corpus, corpus_texts):
    result = queries.license_scan(spark, corpus)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    rows = result.collect()
    assert_same_rows(
        [row[:6] for row in rows], brute_force.label_license_names(corpus_texts)
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_each_notice_matches_only_its_own_template(spark):
    rows = [
        (i, f"{make_prose(i, 9)} {notice.text} {make_prose(-i, 9)}")
        for i, notice in enumerate(NOTICE_TEMPLATES)
    ]
    expected = [
        (i, 9, 9 + len(brute_force.tokenize_words(notice.text)), notice.label, 1.0)
        for i, notice in enumerate(NOTICE_TEMPLATES)
    ]
    assert_same_rows(
        _explode_license_matches(
            find_licenses(create_documents_df(spark, rows), NOTICE_TEMPLATES)
        ),
        expected,
    )


def test_edited_notice_matches_only_when_drift_is_allowed(spark):
    words = [f"w{position}" for position in range(43)]
    templates = [LicenseTemplate("made-up", " ".join(words))]
    edited_text = " ".join([*words[:15], "an", "insertion", *words[15:28], *words[31:]])
    docs = create_documents_df(spark, [(1, edited_text), (2, " ".join(words[:15]))])
    assert_same_rows(
        _explode_license_matches(find_licenses(docs, templates)),
        [(1, 0, 42, "made-up", 31 / 40)],
    )
    assert _explode_license_matches(
        find_licenses(docs, templates, max_drift=0)
    ).isEmpty()


def test_duplicate_rows_do_not_cause_false_matches_and_null_ids_are_scanned(spark):
    templates = [LicenseTemplate("made-up", "a b c", exact=True)]
    docs = create_documents_df(spark, [(1, "a b x"), (1, "a b x"), (None, "x A, b-c")])
    assert_same_rows(
        _explode_license_matches(find_licenses(docs, templates, k=2)),
        [(None, 1, 4, "made-up", 1.0)],
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word each"):
        find_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "?!")])
