"""Tests for line-level deduplication across documents."""

import re

from deedmill.llm import queries
from deedmill.llm.line_dedup import drop_common_lines
from deedmill.session import session_options
from tests.compare import LARGE_DATA_CONF, assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


def test_line_dedup_matches_brute_force(spark, corpus, corpus_texts):
    result = queries.line_dedup(spark, corpus)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_same_rows(result, brute_force.remove_common_lines(corpus_texts))


def test_counts_distinct_doc_ids_and_keeps_common_lines_in_max_doc_id(spark):
    rows = [
        (1, "own\nown"),
        (1, "own\nown"),
        (2, "a\n FOOT\r\nb\nfoot"),
        (3, "a\nfoot\nfoot"),
    ]
    docs = create_documents_df(spark, [*rows, (0, "foot"), (None, "own\nfoot\n")])
    with session_options(spark, LARGE_DATA_CONF):
        assert_same_rows(
            drop_common_lines(docs, min_documents=2, min_length=3),
            [
                *[(1, "own\nown", 2, 0)] * 2,
                (2, "a\nb", 4, 2),
                (3, "a\nfoot\nfoot", 3, 0),
                (0, "", 1, 1),
                (None, "own\n", 3, 1),
            ],
        )
