"""Cluster near-duplicate documents using SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances
to any *pivot* differ by at most ``d``. A table of distances to many pivots therefore prunes almost
every non-matching pair, and only the remaining candidates are verified.

A single pivot passes more than half of all pairs, so pivots cannot partition the work across tasks.
Banding is used instead: ``d`` differing bits affect at most ``d`` bands, so every matching pair
shares a *bucket* of fingerprints that agree on the other bands. Each bucket gets its own table.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from deedmill.llm.arrays import rebatch_by_key
from deedmill.llm.bloom import deduplicate_groups
from deedmill.llm.text import DOCUMENT_KEY, select_keyed_texts
from deedmill.operators.components import connected_components
from deedmill.operators.joins import join_lookup, skew_safe_join
from deedmill.workspace import materialize_as_parquet

_SEED = 42
_FINGERPRINT_BITS = 64
_BLOCK_BYTES = 2**20
_WORD_BOUNDARY_PATTERN = re.compile(rb"\s|\Z")
_TABLE_ROWS = 20_000


def _iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the lowercased words of ``text`` in blocks of bounded size."""
    start = 0
    while start < len(text):
        end = _WORD_BOUNDARY_PATTERN.search(text, start + _BLOCK_BYTES).end()
        yield text[start:end].lower().split()
        start = end


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(_FINGERPRINT_BITS, np.int64), 0, []
    for block in _iter_word_blocks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = map(
            b" ".join, zip(*[words[i:] for i in range(shingle_words)], strict=False)
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    if words and not n_shingles:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), _SEED), signed=True)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and signed 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it
    is set in more than half of the shingles' XXH64 hashes, counting duplicates. Text shorter than
    one shingle is hashed as a single shingle. Null text and text with no words get fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.select(DOCUMENT_KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    return texts_df.mapInArrow(
        hash_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def _choose_band_masks(
    n_fingerprints: int, max_distance: int, tile_rows: int
) -> list[int]:
    """Return a mask per band combination, using the fewest bands that fit a typical bucket in a tile."""
    target_bits = min(
        math.log2(max(2 * n_fingerprints / tile_rows, 1)), _FINGERPRINT_BITS / 2
    )
    n_matching_bands = next(
        n for n in count(1) if _FINGERPRINT_BITS * n / (n + max_distance) >= target_bits
    )
    n_bands = n_matching_bands + max_distance
    bands = [
        sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, n_bands))
        for band in range(n_bands)
    ]
    masks = [sum(combination) for combination in combinations(bands, n_matching_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_pivot_tables(
    distinct_df: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Return one row for each fingerprint and each pivot table that it belongs to.

    Buckets larger than ``tile_rows`` are split into tiles, with one table per pair of tiles.
    """
    fingerprint = col("fingerprint")
    bucket_keys = array(
        *[xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    )
    bucketed_df = distinct_df.select(fingerprint, explode(bucket_keys).alias("cell"))
    oversized_buckets_df = (
        bucketed_df.groupBy("cell")
        .agg(ceil(F.count("*") / tile_rows).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    other_tiles_expr = (
        "coalesce(array_remove(sequence(0L, n_tiles - 1), tile), array(0L))"
    )
    return (
        join_lookup(bucketed_df, oversized_buckets_df, ["cell"], "left")
        .withColumn("tile", pmod(xxhash64(fingerprint), "n_tiles"))
        .withColumn("partner", explode(expr(other_tiles_expr)))
        .selectExpr(
            "xxhash64(cell, least(tile, partner), greatest(tile, partner)) AS table",
            "fingerprint",
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, so ``roots`` maps every node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _search_pivot_tables(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each table's matching fingerprints: one per node, not one per pair."""
    for batch in rebatch_by_key(batches, "table", _TABLE_ROWS):
        fingerprints, nodes = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(fingerprints))
        distances = np.bitwise_count(bits[:, None] ^ pivots).view(np.int8)

        # Sort by table and first-pivot distance so a row's candidates follow it in one window.
        table_ids = np.unique(batch["table"].to_numpy(), return_inverse=True)[1]
        sort_keys = table_ids * 4 * _FINGERPRINT_BITS + distances[nodes, 0]
        order = np.argsort(sort_keys)
        nodes, sort_keys = nodes[order], sort_keys[order]
        window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

        active, offset = np.arange(len(nodes)), 1
        while len(active := active[active + offset < window_ends[active]]):
            left = nodes[active]
            right = nodes[active + offset]
            is_candidate = (
                np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            _union_sets(roots, left[is_match], right[is_match])
            offset += 1
        has_parent = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
        )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 4, n_pivots: int = 32, tile_rows: int = 512
) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest document ID in the connected component, and ``component`` is
    its smallest fingerprint, which is unique even when IDs are not. The search has no false
    negatives. Fingerprints are deduplicated first, and each pivot table holds at most about
    ``2 * tile_rows`` rows. ``df`` is read several times.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 4}")
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    distinct_df = materialize_as_parquet(df.groupBy("fingerprint").agg(*aggregations))
    masks = _choose_band_masks(distinct_df.count(), max_distance, tile_rows)
    pivots = np.random.default_rng(_SEED).integers(
        2**_FINGERPRINT_BITS, size=n_pivots, dtype=np.uint64
    )
    find_edges = partial(_search_pivot_tables, pivots=pivots, max_distance=max_distance)
    tables_df = _assign_pivot_tables(distinct_df, masks, tile_rows).repartition("table")
    edges_df = tables_df.sortWithinPartitions("table").mapInArrow(
        find_edges, "a bigint, b bigint"
    )

    components_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "component"
    )
    labeled_df = skew_safe_join(distinct_df, components_df, ["fingerprint"], "left")
    labeled_df = materialize_as_parquet(
        labeled_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats_df = labeled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("component_size")
    )
    duplicates_df = join_lookup(
        labeled_df, component_stats_df.filter("component_size > 1"), ["component"]
    )
    singleton_defaults = {
        "component": "fingerprint",
        "component_id": "doc_id",
        "component_size": lit(1),
    }
    duplicates_df = duplicates_df.select("fingerprint", *singleton_defaults)
    joined_df = join_lookup(
        df.drop(*singleton_defaults), duplicates_df, ["fingerprint"], "left"
    )
    return joined_df.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Run :func:`compute_fingerprints` on ``docs`` and group them with :func:`cluster_fingerprints`.

    Null texts and texts with no words share fingerprint 0 and are clustered like any other text.
    """
    return cluster_fingerprints(
        materialize_as_parquet(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the document with the smallest ID.

    Null IDs sort last, and ties between texts with the same ID are broken by text hash.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    return deduplicate_groups(docs, groups_df, "component", "component_id")
