"""Exact substring deduplication of the corpus with a distributed suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Only equal windows need to be co-located,
so the suffix array is built in buckets. A window's bucket key is its *anchor* (a minimizer): the
minimum hash of its shorter substrings. Consecutive windows usually share an anchor and are shuffled
as one text *fragment*. Each bucket is sorted with the difference-cover algorithm, and adjacent
suffixes are compared.

Three lossless optimizations keep shuffle volume close to the corpus size and the buckets small:

- A fragment that is alone in its bucket and cannot overlap itself is never shuffled.
- Identical fragments are deduplicated and shuffled once, with their copy count.
- An oversized bucket is repartitioned by longer anchors, and ultimately by whole windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    first,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    struct,
)

from deedmill.llm.arrays import (
    flatten_bytes,
    find_value_indices,
    concat_ranges,
    find_true_runs,
    slice_batches_by_bytes,
    rebatch_by_key,
)
from deedmill.llm.spans import merge_spans, remove_spans
from deedmill.llm.suffix_array import build_suffix_array
from deedmill.llm.text import DOCUMENT_KEY, select_keyed_texts
from deedmill.operators.joins import (
    join_lookup,
    skew_safe_join,
    prepare_lookup_with_metric,
)
from deedmill.workspace import materialize_as_parquet

_WINDOWS_PER_FRAGMENT = 1024
# Hash and compare texts in blocks that fit in the CPU cache.
_HASH_BLOCK_BYTES = 2**16
_WINDOWS_PER_CHUNK = 2**18
_FRAGMENTS_PER_SORT = 256
_WINDOWS_PER_COMPARISON = 2048

_FRAGMENT_SCHEMA = """
    origin bigint, copies bigint, start bigint, length bigint,
    anchor bigint, digest bigint, periodic boolean
"""
_SPAN_SCHEMA = "owner struct<anchor: bigint, digest: bigint>, start bigint, end bigint"
# A chunk is a slice of an ``owner``'s text starting at byte offset ``origin``. Owners are documents
# in the first pass, and fragments of oversized buckets when those are repartitioned.
_CHUNK_KEY = ["owner", "origin"]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to ``width``, each at most doubling it."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _compute_anchors(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window starts with the anchor's substring."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(anchor_length):
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    min_hashes = hashes
    for step in _doubling_steps(window - anchor_length + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes, hashes[: len(min_hashes)] == min_hashes


def _split_into_fragments(
    chunk_batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield metadata, without the text, for each run of windows that share an anchor."""
    for batch in slice_batches_by_bytes(chunk_batches, "data", _HASH_BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        anchors, starts_with_anchor = _compute_anchors(data, window, anchor_length)
        same_as_next = anchors[1:] == anchors[:-1]
        window_ends = offsets[1:] - window + 1
        split_points = np.union1d(
            np.flatnonzero(~same_as_next) + 1, np.concatenate([offsets, window_ends])
        )
        n_parts = -(-np.diff(split_points) // _WINDOWS_PER_FRAGMENT)
        starts = (
            np.repeat(split_points[:-1], n_parts)
            + concat_ranges(0, n_parts) * _WINDOWS_PER_FRAGMENT
        )
        ends = np.append(starts[1:], split_points[-1])
        rows = find_value_indices(offsets, starts)
        in_bounds = starts < window_ends[rows]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]

        # Two windows in a run can be equal only if it continues past an occurrence of its anchor.
        anchor_repeats = np.flatnonzero(same_as_next & starts_with_anchor[:-1])
        periodic = np.searchsorted(anchor_repeats, starts) < np.searchsorted(
            anchor_repeats, ends - 1
        )
        buffer, byte_ends = memoryview(data), ends + window - 1
        byte_ranges = zip(starts.tolist(), byte_ends.tolist(), strict=True)
        digests = np.array(
            [xxhash.xxh3_64_intdigest(buffer[a:b]) for a, b in byte_ranges], np.uint64
        )
        origins = batch["origin"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(rows),
                "origin": origins,
                "copies": batch["copies"].take(rows),
                "start": origins + starts - offsets[rows],
                "length": byte_ends - starts,
                "anchor": anchors[starts].view(np.int64),
                "digest": digests.view(np.int64),
                "periodic": periodic,
            }
        )


def _differs_from_previous(
    data: np.ndarray, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the sorted suffixes whose window differs from the previous suffix's."""
    windows = np.lib.stride_tricks.sliding_window_view(data, window)
    masks = [[True]]
    for start in range(0, len(suffixes), _WINDOWS_PER_COMPARISON):
        prefixes = windows[suffixes[start : start + _WINDOWS_PER_COMPARISON + 1]]
        masks.append((prefixes[1:] != prefixes[:-1]).any(axis=1))
    return np.concatenate(masks)


def _search_buckets(
    fragment_batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole buckets, and give each fragment's spans of repeated windows."""
    for table in rebatch_by_key(fragment_batches, "anchor", _FRAGMENTS_PER_SORT):
        data, offsets = flatten_bytes(table["data"])
        n_windows = np.diff(offsets) - window + 1
        copies = np.zeros(len(data), np.int64)
        copies[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
            table["copies"].to_numpy(), n_windows
        )
        suffixes = build_suffix_array(data + np.int16(1), window)
        suffixes = suffixes.compress((copies > 0)[suffixes])

        is_group_start = _differs_from_previous(data, suffixes, window)
        occurrences = np.add.reduceat(copies[suffixes], np.flatnonzero(is_group_start))
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = (occurrences > 1)[np.cumsum(is_group_start) - 1]

        starts, ends = find_true_runs(is_repeated)
        rows = find_value_indices(offsets, starts)
        yield pa.record_batch(
            {
                "owner": table["owner"].combine_chunks().take(rows),
                "start": starts - offsets[rows],
                "end": ends - offsets[rows] + window - 1,
            }
        )


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into chunks of bounded size, with each window in exactly one chunk."""
    owner = struct(*DOCUMENT_KEY).alias("owner")
    binary_texts = select_keyed_texts(docs).select(
        owner, col("text").cast("binary").alias("data")
    )
    origins = sequence(lit(0), length("data") - window, lit(_WINDOWS_PER_CHUNK))
    chunk_expr = (
        f"substring(data, origin + 1, {_WINDOWS_PER_CHUNK + window - 1}) AS data"
    )
    return (
        binary_texts.filter(length("data") >= window)
        .withColumn("origin", explode_outer(origins))
        .selectExpr("owner", "bigint(origin) AS origin", "1L AS copies", chunk_expr)
    )


def _find_candidate_fragments(
    chunks: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the fragments whose bucket may contain duplicates, each with a ``content`` key."""
    split_fn = partial(
        _split_into_fragments, window=window, anchor_length=anchor_length
    )
    owner_type = chunks.schema["owner"].dataType.simpleString()
    fragments = materialize_as_parquet(
        chunks.mapInArrow(split_fn, f"owner {owner_type}, {_FRAGMENT_SCHEMA}")
    )
    may_repeat = expr("sum(copies) > 1 OR bool_or(periodic) AS may_repeat")
    buckets = (
        fragments.groupBy("anchor")
        .agg(may_repeat)
        .filter("may_repeat")
        .select("anchor")
    )
    candidates = join_lookup(fragments, buckets, ["anchor"], "left_semi")
    content_key = struct("anchor", "digest").alias("content")
    return materialize_as_parquet(
        candidates.select(*_CHUNK_KEY, "copies", "start", "length", content_key)
    )


def _deduplicate_fragments(
    candidates: DataFrame, chunks: DataFrame, window: int
) -> DataFrame:
    """Return one chunk per distinct fragment, keyed by content and read from an arbitrary copy."""
    # Aggregate field by field, because first() on a struct would make Spark sort all rows.
    owner_fields = candidates.schema["owner"].dataType.names
    owner = struct(
        *[first(f"owner.{name}").alias(name) for name in owner_fields]
    ).alias("owner")
    first_copy_aggs = [
        owner,
        *[first(name).alias(name) for name in ("origin", "start", "length")],
    ]
    slice_expr = "int(start - origin + 1) AS place, int(length) AS length"
    slices_by_chunk = (
        candidates.groupBy("content.anchor", "content.digest")
        .agg(F.sum("copies").alias("copies"), *first_copy_aggs)
        .groupBy(*_CHUNK_KEY)
        .agg(
            expr(
                f"collect_list(struct(anchor, digest, copies, {slice_expr})) AS wanted"
            )
        )
    )
    return (
        join_lookup(chunks.drop("copies"), slices_by_chunk, _CHUNK_KEY)
        .select("data", inline("wanted"))
        .selectExpr(
            "struct(anchor, digest) AS owner",
            "0L AS origin",
            "copies",
            "substring(data, place, length) AS data",
            "anchor",
            "length",
        )
        .filter(length("data") >= window)
    )


def _find_repeated_windows(
    chunks: DataFrame, window: int, anchor_lengths: Sequence[int], max_bucket_bytes: int
) -> DataFrame:
    """Return the merged ``spans`` of repeated windows for each ``owner``."""
    candidates = _find_candidate_fragments(chunks, window, anchor_lengths[0])
    fragments = materialize_as_parquet(
        _deduplicate_fragments(candidates, chunks, window)
    )
    bucket_sizes = fragments.groupBy("anchor").agg(F.sum("length").alias("size"))
    oversized = bucket_sizes.filter(
        (col("size") > max_bucket_bytes) & lit(len(anchor_lengths) > 1)
    )
    oversized, n_oversized = prepare_lookup_with_metric(
        oversized.select("anchor"), count("*")
    )

    fragment_spans = (
        skew_safe_join(fragments, oversized, ["anchor"], "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_search_buckets, window=window), _SPAN_SCHEMA)
    )
    if n_oversized:
        skewed_chunks = skew_safe_join(
            fragments, oversized, ["anchor"], "left_semi"
        ).drop("anchor", "length")
        skewed_spans = _find_repeated_windows(
            skewed_chunks, window, anchor_lengths[1:], max_bucket_bytes
        )
        fragment_spans = fragment_spans.union(
            skewed_spans.select("owner", inline("spans"))
        )
    relative_spans = fragment_spans.selectExpr(
        "owner AS content", "start AS first", "end AS last"
    )
    spans = skew_safe_join(candidates, relative_spans, ["content"])
    spans = spans.selectExpr("owner", "start + first AS start", "start + last AS end")
    return merge_spans(spans, ["owner"], ("start", "end"))


def find_repeated_spans(
    docs: DataFrame, min_length: int = 400, max_bucket_bytes: int = 2**18
) -> DataFrame:
    """Return the byte ``spans`` that :func:`remove_repeated_spans` would remove.

    The result has one row per ``doc_id`` and ``text_hash`` with any such spans. Buckets with more
    than ``max_bucket_bytes`` of distinct text are repartitioned.
    """
    if min_length < 3:
        raise ValueError("min_length must be 3 or more")
    anchor_lengths = sorted(
        {min_length // 2, min_length - min_length // 25, min_length}
    )
    spans = _find_repeated_windows(
        _split_into_chunks(docs, min_length),
        min_length,
        anchor_lengths,
        max_bucket_bytes,
    )
    return spans.select("owner.*", "spans")


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, max_bucket_bytes: int = 2**18
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining ``kept`` bytes.

    Texts are treated as UTF-8 bytes, and null as empty. A byte is removed if it lies in a substring
    of ``min_length`` bytes that also occurs at another position: in another document, in a duplicate
    row, or in the same text, even overlapping itself. All occurrences are removed. Substrings never
    cross document boundaries, so shorter texts are unchanged. A span boundary may split a
    multi-byte character, which is why ``kept`` is binary.
    """
    spans = coalesce("spans", array())
    repeated_spans = find_repeated_spans(docs, min_length, max_bucket_bytes)
    return join_lookup(
        select_keyed_texts(docs), repeated_spans, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(col("text"), spans).alias("kept"),
    )
