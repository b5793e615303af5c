"""Detect benchmark contamination in training documents using one FM-index per shard.

The search does not shuffle documents: each task indexes its partition one shard at a time and
queries the index for the benchmark's n-grams. The benchmark is broadcast in size-limited blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    sort_array,
)

from deedmill.llm import arrays
from deedmill.llm.bloom import drop_documents
from deedmill.llm.fm_index import FMIndex
from deedmill.llm.ordering import with_global_positions
from deedmill.llm.spans import merge_spans, remove_spans
from deedmill.llm.tables import broadcast_object
from deedmill.llm.text import DOCUMENT_KEY, select_keyed_texts
from deedmill.operators.joins import join_lookup, skew_safe_join
from deedmill.workspace import checkpoint_with_metric, materialize_as_parquet

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_DOCUMENT_END_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_FINDINGS_SCHEMA = """
    doc_id bigint, text_hash bigint, n_words bigint, item_ids array<string>,
    spans array<struct<start_word: bigint, end_word: bigint, start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class _Words:
    """The concatenated words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    word_bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "_Words":
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, byte_bounds = arrays.flatten_bytes(delimited)
        normalized = data.tobytes().translate(_CASE_FOLD_TABLE)
        starts, ends = arrays.find_true_runs(np.frombuffer(normalized, np.uint8) != 0)
        word_bytes = np.frombuffer(normalized.translate(None, b"\0"), np.uint8)
        encoded = arrays.to_binary_array(
            word_bytes, arrays.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        word_bounds = np.searchsorted(starts, byte_bounds)
        codes = encoded.indices.to_numpy()
        return cls(encoded.dictionary, codes, word_bounds, starts, ends, byte_bounds)


class _BenchmarkNgrams:
    """The word n-grams of one benchmark block, each with its end offset, length and source item."""

    def __init__(self, items: pa.Table, window: int):
        words = _Words.of(items["text"])
        n_words = np.diff(words.word_bounds)
        lengths = np.minimum(n_words, window)
        n_ngrams = np.where(n_words > 0, n_words - lengths + 1, 0)
        ids = np.array(items["item_id"].to_pylist(), object)
        self.item_ids, item_codes = np.unique(ids, return_inverse=True)
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.ends = arrays.concat_ranges(words.word_bounds[:-1] + lengths, n_ngrams)
        self.lengths = np.repeat(lengths, n_ngrams)
        self.items = np.repeat(item_codes, n_ngrams)


def _group_by_document(
    values: pa.Array, doc_indices: np.ndarray, n_documents: int
) -> pa.Array:
    bounds = np.searchsorted(doc_indices, np.arange(n_documents + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _search_shard(shard: pa.RecordBatch, ngrams: _BenchmarkNgrams) -> pa.RecordBatch:
    words = _Words.of(shard["text"])
    symbols = np.insert(
        words.codes + _FIRST_WORD_SYMBOL, words.word_bounds[1:], _DOCUMENT_END_SYMBOL
    )
    bounds = words.word_bounds + np.arange(len(words.word_bounds))
    index = FMIndex(symbols)

    code_to_symbol = pc.add(
        pc.index_in(ngrams.vocabulary, words.vocabulary), _FIRST_WORD_SYMBOL
    )
    query_symbols = code_to_symbol.fill_null(0).to_numpy()[ngrams.codes]
    first_row, count = index.search(query_symbols, ngrams.ends, ngrams.lengths)
    columns = {
        "first": first_row,
        "count": count,
        "length": ngrams.lengths,
        "item": ngrams.items,
    }
    matches = pd.DataFrame(
        {name: values[count > 0] for name, values in columns.items()}
    )

    # Identical n-grams map to the same index rows, so deduplicate across items to locate each once.
    ngram_key = ["first", "length"]
    first_row, length, count = (
        matches.drop_duplicates(ngram_key)[[*ngram_key, "count"]].to_numpy().T
    )
    starts = index.locate(arrays.concat_ranges(first_row, count))
    lengths = np.repeat(length, count)
    occurrences = {"first": np.repeat(first_row, count), "length": lengths}
    hits = pd.DataFrame(
        {**occurrences, "document": arrays.find_value_indices(bounds, starts)}
    ).drop_duplicates()
    doc_items = hits.merge(matches.drop_duplicates(), on=ngram_key)[
        ["document", "item"]
    ].drop_duplicates()
    item_doc_indices, item_codes = (
        doc_items.sort_values(["document", "item"]).to_numpy().T
    )

    is_hit = np.zeros(len(symbols), bool)
    is_hit[arrays.concat_ranges(starts, lengths)] = True
    starts, ends = arrays.find_true_runs(is_hit)
    doc_indices = arrays.find_value_indices(bounds, starts)
    spans = {
        "start_word": starts - bounds[doc_indices],
        "end_word": ends - bounds[doc_indices],
        "start": words.byte_starts[starts - doc_indices]
        - words.byte_bounds[doc_indices],
        "end": words.byte_ends[ends - doc_indices - 1] - words.byte_bounds[doc_indices],
    }
    item_ids = pa.array(ngrams.item_ids[item_codes], pa.string())
    return pa.record_batch(
        {
            **{name: shard[name] for name in DOCUMENT_KEY},
            "n_words": np.diff(words.word_bounds),
            "item_ids": _group_by_document(item_ids, item_doc_indices, len(shard)),
            "spans": _group_by_document(
                pa.record_batch(spans).to_struct_array(), doc_indices, len(shard)
            ),
        }
    )


def _search_block(
    docs: DataFrame, ngrams: _BenchmarkNgrams, shard_bytes: int
) -> DataFrame:
    broadcast_ngrams = broadcast_object(docs.sparkSession, ngrams)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.slice_batches_by_bytes(batches, "text", shard_bytes):
            yield _search_shard(shard, broadcast_ngrams.value)

    return select_keyed_texts(docs).mapInArrow(search_partition, _FINDINGS_SCHEMA)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, each at most ``block_bytes`` excluding its last item."""
    non_null_cols = [
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("item_id", "text")
    ]
    size = octet_length("item_id") + octet_length("text") + 1
    positions_df = with_global_positions(
        benchmark.select(non_null_cols).withColumn("size", size), ["item_id"], "size"
    )
    blocks_df = positions_df.selectExpr(
        "item_id", "text", f"position div {block_bytes:d} AS block"
    )
    items_df, max_block = checkpoint_with_metric(blocks_df, F.max("block"))
    for block in range((max_block or 0) + 1):
        yield items_df.where(col("block") == block).toArrow()


def _merge_findings(block_dfs: list[DataFrame]) -> DataFrame:
    """Merge per-block findings into the result that a single benchmark block would produce."""
    tagged_dfs = [
        df.withColumn("block", lit(block)) for block, df in enumerate(block_dfs)
    ]
    findings = reduce(lambda a, b: a.union(b), tagged_dfs)
    findings = materialize_as_parquet(findings.where("block = 0 OR size(spans) > 0"))
    hits_df = findings.where("size(spans) > 0")
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    items_df = hits_df.groupBy(*DOCUMENT_KEY).agg(item_ids.alias("item_ids"))
    spans_df = hits_df.select(*DOCUMENT_KEY, inline("spans"))
    spans_df = merge_spans(
        spans_df, DOCUMENT_KEY, ("start_word", "end_word"), ("start", "end")
    )
    base_df = findings.where("block = 0").select(*DOCUMENT_KEY, "n_words")
    joined_df = skew_safe_join(
        base_df, skew_safe_join(items_df, spans_df, DOCUMENT_KEY), DOCUMENT_KEY, "left"
    )
    return joined_df.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 2**20,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Find each row's n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it is part of a matching n-gram. Null and empty texts in either table
    have no words. Items sharing an ID count as one, and a null ID is treated as the empty string.

    The result has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the matched ``item_ids``
    sorted as strings, and the merged ``spans`` of hits as word indices and UTF-8 byte offsets. A
    text is ``contaminated`` if it has any hits, and at least one per ``words_per_hit`` words.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    block_dfs = [
        _search_block(docs, _BenchmarkNgrams(items, window), shard_bytes)
        for items in blocks
    ]
    findings = block_dfs[0] if len(block_dfs) == 1 else _merge_findings(block_dfs)
    n_hit = expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.start_word)"
    )
    is_contaminated = expr(f"n_hit > 0 AND {words_per_hit:d} * n_hit >= n_words")
    return findings.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flagged as contaminated."""
    return drop_documents(docs, findings.where("contaminated"))


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the :func:`find_contamination` spans removed."""
    hits_df = (
        findings.where("n_hit > 0")
        .select(*DOCUMENT_KEY, "spans")
        .dropDuplicates(DOCUMENT_KEY)
    )
    cleaned_text = remove_spans(col("text"), coalesce("spans", array())).cast("string")
    joined_df = join_lookup(select_keyed_texts(docs), hits_df, DOCUMENT_KEY, "left")
    return joined_df.select("doc_id", cleaned_text.alias("text"))
