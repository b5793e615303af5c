"""Tests for suffix arrays and substring deduplication, against a brute-force count of all windows."""

import random

import numpy as np
import pytest

from deedmill.llm import queries
from deedmill.llm.suffix_array import build_suffix_array
from deedmill.llm.suffix_dedup import remove_repeated_spans
from deedmill.session import session_options
from tests.compare import LARGE_DATA_CONF, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_prose


def test_removed_bytes_match_brute_force(spark, corpus, corpus_texts):
    assert_same_rows(
        queries.suffix_array_dedup(spark, corpus), brute_force.repeats(corpus_texts)
    )


@pytest.mark.parametrize("depth", [None, 1, 4, 10])
@pytest.mark.parametrize("alphabet", [[1], [1, 2], [3, 2**21, 2**30]])
def test_suffixes_are_sorted_to_requested_depth(alphabet, depth):
    rng = random.Random(1)
    for length in [*range(40), 200, 201, 202]:
        text = rng.choices(alphabet, k=length)
        suffix_array = build_suffix_array(np.array(text, np.int64), depth).tolist()
        prefixes = [text[start:][:depth] for start in suffix_array]
        assert sorted(suffix_array) == list(range(length)) and prefixes == sorted(
            prefixes
        )


@pytest.mark.parametrize(
    "bucket_bytes", [2**18, 100], ids=["whole buckets", "dealt again"]
)
def test_spans_repeated_in_many_contexts_are_removed_at_exact_byte_offsets(
    spark, bucket_bytes
):
    rng = random.Random(1)
    fragments = ["".join(rng.choices("abé", k=rng.randrange(40))) for _ in range(9)] + [
        "a" * 30,
        "ab",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(6)))
        for doc_id in range(120)
    }
    texts |= {
        -n: chr(200 + n) + "xyz"[: n % 3] * n + make_prose(n, 2) * 3
        for n in range(1, 40)
    }
    with session_options(spark, LARGE_DATA_CONF):
        cleaned_df = remove_repeated_spans(
            create_documents_df(spark, texts.items()), 50, bucket_bytes
        ).selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept)",
            "size(spans)",
            "sha2(kept, 256)",
        )
        assert_same_rows(cleaned_df, brute_force.repeats(texts, 50))


def test_duplicate_rows_count_as_repeats_and_spans_do_not_cross_documents(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (2, "abc"),
        (3, "de"),
        (4, "abcde"),
        (None, "<twice>"),
    ]
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, rows).coalesce(1), min_length=5
    )
    expected = [
        (1, b""),
        (1, b""),
        (2, b"abc"),
        (3, b"de"),
        (4, b"abcde"),
        (None, b"<>"),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "kept"), expected)
