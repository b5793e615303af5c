"""Tests for the FM-index and benchmark decontamination. All benchmark items are synthetic."""

import numpy as np
import pytest

from deedmill.llm import queries
from deedmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from deedmill.llm.fm_index import FMIndex
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute_force, corpora
from tests.llm.corpora import create_documents_df, make_prose


def _create_benchmark_df(spark, *items):
    return spark.createDataFrame(corpora.build_benchmark_table(items))


def test_decontamination_matches_brute_force(spark, corpus, corpus_texts):
    result = queries.benchmark_decontamination(spark, corpus)
    assert "Exchange" not in get_physical_plan(result)
    items = corpora.read_pairs(corpus, "benchmark")
    assert_same_rows(result, brute_force.detect_contamination(corpus_texts, items))


@pytest.mark.parametrize("n_symbols", [0, 1, 63, 64, 500])
def test_fm_index_locates_all_occurrences(n_symbols):
    rng = np.random.default_rng(n_symbols)
    text = rng.integers(1, 4, n_symbols)
    phrases = rng.integers(0, 6, 300)
    ends = np.arange(4, 300)
    lengths = rng.integers(1, 5, 296)
    index = FMIndex(text, sample_every=7)
    match_ranges = index.search(phrases, ends, lengths)
    for end, length, first_row, n_matches in zip(
        ends, lengths, *match_ranges, strict=True
    ):
        phrase = phrases[end - length : end].tolist()
        expected = [
            i for i in range(n_symbols) if text[i : i + length].tolist() == phrase
        ]
        assert (
            sorted(index.locate(np.arange(first_row, first_row + n_matches)))
            == expected
        )


def test_results_are_independent_of_shard_and_block_size(spark):
    words = make_prose(1, 40).split()
    items = [
        (n, " ".join(words[start : start + 15])) for n, start in enumerate([0, 10, 25])
    ]
    docs = create_documents_df(
        spark,
        [(1, make_prose(1, 60)), (2, items[1][1]), (2, items[1][1]), (None, None)],
    )
    unsharded = find_contamination(docs, _create_benchmark_df(spark, *items))
    sharded = find_contamination(
        docs, _create_benchmark_df(spark, *items), shard_bytes=50, block_bytes=60
    )
    assert_same_rows(sharded, unsharded)
    assert_same_rows(
        sharded.select("doc_id", "n_hit"), [(1, 40), (2, 15), (2, 15), (None, 0)]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_documents_df(spark, [(1, "blue"), (2, "moon")]).coalesce(1)
    result = find_contamination(docs, _create_benchmark_df(spark, (1, "blue moon")))
    assert result.filter("n_hit > 0").isEmpty()


def test_drops_documents_at_five_percent_overlap_and_removes_spans_at_any_overlap(
    spark,
):
    rows = [(1, "é " * 38 + "Blue, moon!"), (2, "é " * 39 + "Blue, moon!"), (None, "")]
    docs = create_documents_df(spark, rows + rows[:1])
    findings = find_contamination(
        docs, _create_benchmark_df(spark, (None, "blue moon"))
    )
    assert_same_rows(
        drop_contaminated(docs, findings), create_documents_df(spark, rows[1:])
    )
    expected_cleaned = [(1, "é " * 38 + "!")] * 2 + [(2, "é " * 39 + "!"), (None, "")]
    assert_same_rows(remove_contaminated_spans(docs, findings), expected_cleaned)


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "two words")]), _create_benchmark_df(spark)
    )
    assert_same_rows(result.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
