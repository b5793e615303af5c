"""Round-trip tests for sequence packing, checked against the reference tokenizer's ids."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deedmill.llm import queries
from deedmill.llm.packing import (
    LENGTH_TIERS,
    _assign_pools,
    pack_documents,
    plan_windows,
)
from deedmill.llm.tokenizing import TokenEncoder
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, make_prose


def _tokenize(path: str, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    ]


def _assert_contiguous_and_sum_lengths(spans: list[tuple[int, int]]) -> int:
    """Assert that ``(start, length)`` spans are contiguous from 0 and return their total length."""
    starts, lengths = zip(*sorted(spans), strict=True)
    *expected_starts, total = accumulate(lengths, initial=0)
    assert list(starts) == expected_starts and min(lengths) > 0
    return total


def test_packs_each_token_exactly_once_into_full_sequences(
    spark, corpus, corpus_texts, tokenizer_path
):
    encoded = zip(
        corpus_texts, _tokenize(tokenizer_path, corpus_texts.values()), strict=True
    )
    token_ids = {doc_id: np.array([*ids, 1], "<u4") for doc_id, ids in encoded}
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for segment in queries.sequence_packing(spark, corpus).collect():
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
        spans_by_doc[segment.doc_id].append((segment.start, segment.length))
        spans_by_sequence[segment.sequence_id].append((segment.offset, segment.length))
    assert {
        i: _assert_contiguous_and_sum_lengths(spans)
        for i, spans in spans_by_doc.items()
    } == {i: len(token_ids[i]) for i in token_ids}
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    lengths = list(map(_assert_contiguous_and_sum_lengths, spans_by_sequence.values()))
    assert (
        max(lengths, default=0) <= 2048
        and sum(length not in LENGTH_TIERS for length in lengths) <= 1
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_path, name):
    rng = random.Random(1)
    path = str(Path(tokenizer_path).with_name(name))
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0 　aé😀1.,'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    encoder = TokenEncoder(path)
    for batch in ([""], texts[:2_000], texts):
        token_ids, offsets = encoder.encode(pa.array(batch))
        assert [
            ids.tolist() for ids in np.split(token_ids, offsets[1:-1])
        ] == _tokenize(path, batch)


def test_plan_windows_leaves_at_most_one_partial_window():
    rng = random.Random(1)
    for _ in range(500):
        lengths = [
            rng.randint(1, rng.choice([3, 16, 70])) for _ in range(rng.randrange(30))
        ]
        windows, spans_by_doc = plan_windows(lengths, [4, 8, 16]), defaultdict(list)
        sizes = [sum(segment.length for segment in window) for window in windows]
        assert set(sizes[:-1]) <= {4, 8, 16} and max(sizes, default=0) <= 16
        for length, doc_index, start in (
            segment for window in windows for segment in window
        ):
            spans_by_doc[doc_index].append((start, length))
        assert [
            _assert_contiguous_and_sum_lengths(spans_by_doc[doc_index])
            for doc_index in range(len(lengths))
        ] == lengths


def test_plan_windows_fills_gaps_from_shorter_tiers():
    windows = plan_windows([12, 10, 6, 5, 4, 3, 2, 2], [4, 8, 16])
    lengths = [[segment.length for segment in window] for window in windows]
    assert lengths == [[12, 4], [10, 6], [5, 3], [2, 2]]


def test_steps_are_balanced_and_independent_of_input_order(spark, tokenizer_path):
    rows = [
        (doc_id, make_prose(doc_id, 1 + doc_id % 7 * (doc_id % 5)))
        for doc_id in range(600)
    ]
    packed, packed_reordered = (
        pack_documents(
            docs, tokenizer_path, 1, tiers=[16, 32, 64], n_ranks=2, pool_bytes=2**14
        )
        for docs in (
            create_documents_df(spark, rows),
            create_documents_df(spark, rows[::-1]).repartition(3),
        )
    )
    assert_same_rows(packed, packed_reordered)
    token_counts, costs = Counter(), Counter()
    for row in packed.collect():
        token_counts[row.tier, row.step, row.rank] += row.tier
        costs[row.tier, row.step, row.rank] += row.cost
    steps = {key[:2] for key in token_counts}
    full_steps = [
        step for step in steps if token_counts[*step, 0] == token_counts[*step, 1] == 64
    ]
    assert (
        len({tier for tier, _ in full_steps}) > 1 and len(steps) - len(full_steps) <= 3
    )
    assert (
        sum(abs(costs[*step, 0] - costs[*step, 1]) for step in full_steps)
        < 0.01 * costs.total()
    )


def test_duplicate_rows_with_null_id_and_invalid_utf8_are_packed_once(
    spark, tokenizer_path
):
    docs = spark.sql(
        "SELECT bigint(NULL) AS doc_id, string(X'61FF') AS text FROM range(3)"
    )
    [sequence] = pack_documents(docs, tokenizer_path, end_id=7).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *_tokenize(tokenizer_path, ["a�"])[0],
        7,
    ]


def test_assign_pools_deduplicates_heavily_repeated_row(spark):
    rows = [(doc_id, make_prose(doc_id % 30, 20)) for doc_id in range(60)]
    skewed_docs = create_documents_df(spark, rows + rows[:1] * 1_000).repartition(4)
    assert_same_rows(
        _assign_pools(skewed_docs, 2**10),
        _assign_pools(create_documents_df(spark, rows), 2**10),
    )
