"""Deduplicate documents whose texts are identical after whitespace normalization."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, sha2, unhex, xxhash64

from deedmill.llm.arrays import flatten_bytes
from deedmill.llm.bloom import (
    MAX_WORDS,
    BloomFilter,
    deduplicate_groups,
    compute_probes,
)
from deedmill.llm.text import DOCUMENT_KEY, select_keyed_texts
from deedmill.operators.joins import join_lookup
from deedmill.workspace import materialize_as_parquet

# Matches any run of ASCII whitespace that is not already a single space.
_WHITESPACE_TO_NORMALIZE = r"\s(?:\s+|(?<! ))"
_WORDS_PER_SEGMENT = 2**19
_BATCHES_PER_PARTIAL = 100


def _normalized_text_digest(text: Column) -> Column:
    return unhex(sha2(regexp_replace(text, _WHITESPACE_TO_NORMALIZE, " "), 256))


def _merge_filter_words(cells: np.ndarray) -> np.ndarray:
    """Merge ``(word index, bits seen, bits seen twice)`` rows pairwise into one row per word."""
    cells = cells[np.argsort(cells[:, 0])]
    while True:
        word_indices = np.ascontiguousarray(cells[:, 0])
        right_rows = np.flatnonzero(
            (np.arange(len(word_indices)) - np.searchsorted(word_indices, word_indices))
            % 2
        )
        if not len(right_rows):
            return cells
        cells[right_rows - 1, 2] |= cells[right_rows, 2] | (
            cells[right_rows - 1, 1] & cells[right_rows, 1]
        )
        cells[right_rows - 1, 1] |= cells[right_rows, 1]
        cells = np.delete(cells, right_rows, axis=0)


def _merge_segment(partials: pa.Table) -> pa.Table:
    """Merge a segment's partial filters, keeping only words that could contain a duplicate key."""
    cells = _merge_filter_words(
        flatten_bytes(partials["cells"])[0].view(np.int64).reshape(-1, 3)
    )
    duplicate_bits = np.ascontiguousarray(cells[:, 2])
    all_bytes_nonzero = duplicate_bits.view(np.uint8).reshape(-1, 8).all(axis=1)
    return pa.table(
        {"word": cells[all_bytes_nonzero, 0], "bits": duplicate_bits[all_bytes_nonzero]}
    )


def build_duplicate_filter(
    df: DataFrame, key: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter that contains every duplicate key, with few false positives.

    Each task builds one partial filter of the bits it has seen and another of those seen twice.
    The partials are merged per segment, and a bit set by two tasks counts as seen twice.
    """
    probes_df, n_words = compute_probes(df, key, df.count())
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_segments = max(4 * n_partitions, n_words // _WORDS_PER_SEGMENT)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_PARTIAL):
            word_indices, bits = (
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            )
            cells = _merge_filter_words(
                np.column_stack([word_indices, bits, np.zeros_like(bits)])
            )
            segments, starts = np.unique(
                cells[:, 0] * n_segments // n_words, return_index=True
            )
            segment_bytes = [part.tobytes() for part in np.split(cells, starts)[1:]]
            yield pa.record_batch(
                {"segment": segments, "cells": pa.array(segment_bytes, pa.binary())}
            )

    partials_df = probes_df.mapInArrow(
        build_partial_filters, "segment bigint, cells binary"
    )
    words_df = partials_df.groupBy("segment").applyInArrow(
        _merge_segment, "word bigint, bits bigint"
    )
    return BloomFilter.folded(words_df, n_words, max_words)


def find_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``digest``, ``group_size`` and ``keep_id``.

    Texts are duplicates if they are identical after collapsing each run of whitespace to a single
    space. The digest is the SHA-256 of the normalized text, with null treated as empty. ``keep_id``
    is the smallest ID in the group, and duplicate rows all count towards ``group_size``.

    The first pass builds a Bloom filter of potentially duplicated digests. The second pass groups
    only the rows that match the filter; all other rows skip the aggregation.
    """
    digests_df = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _normalized_text_digest(col("text")).alias("digest")
    )
    hashed_df = materialize_as_parquet(digests_df.withColumn("key", xxhash64("digest")))
    key = col("key")
    candidates_df, unique_df = build_duplicate_filter(
        hashed_df, key, max_filter_words
    ).split(hashed_df, key)

    groups_df = candidates_df.groupBy("digest").agg(
        count("*").alias("group_size"), F.min("doc_id").alias("keep_id")
    )
    singletons_df = unique_df.withColumns(
        {"group_size": lit(1).cast("bigint"), "keep_id": col("doc_id")}
    )
    return singletons_df.unionByName(
        join_lookup(candidates_df, groups_df, ["digest"])
    ).drop("key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping one row with the smallest ``doc_id`` per group.

    Null IDs sort last, and ties between texts with the same ID are broken by text hash.
    """
    duplicates_df = find_duplicate_groups(docs).filter("group_size > 1")
    return deduplicate_groups(docs, duplicates_df, "digest", "keep_id")
