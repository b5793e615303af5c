"""Pack tokenized documents into training sequences of several context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are hash-partitioned into pools
of a few megabytes. Each pool is tokenized and packed independently, then the sequences from all
pools are grouped into training steps.
"""

import bisect
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from deedmill.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from deedmill.llm.ordering import with_global_positions
from deedmill.llm.tables import broadcast_object
from deedmill.llm.text import select_texts
from deedmill.llm.tokenizing import TOKEN_ID_DTYPE, TokenEncoder
from deedmill.operators.joins import (
    join_lookup,
    skew_safe_join,
    prepare_lookup_with_metric,
)
from deedmill.workspace import checkpoint_with_metric, materialize_as_parquet

LENGTH_TIERS = (256, 512, 1024, 2048)

_SEQUENCE_KEY = ["pool", "number"]
_PACKED_SCHEMA = """
    pool bigint, number bigint, tier bigint, cost bigint, ids binary,
    pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a ``document``, beginning at token offset ``start``."""

    length: int
    document: int
    start: int

    def cut(self, size: int) -> Iterator["Piece"]:
        """Split the piece into chunks of ``size`` tokens; the last chunk may be shorter."""
        for offset in range(0, self.length, size):
            yield Piece(
                min(size, self.length - offset), self.document, self.start + offset
            )


def _pack_best_fit(
    pieces: Sequence[Piece], capacity: int
) -> list[tuple[int, list[Piece]]]:
    """Pack pieces, sorted ascending, by best-fit decreasing; return the fullest windows first."""
    windows = []
    for piece in reversed(pieces):
        best_fit_index = bisect.bisect_left(windows, (piece.length,))
        free_space, window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else (capacity, [])
        )
        bisect.insort(windows, (free_space - piece.length, [*window, piece]))
    return windows


def _pop_filler_piece(pending: list[Piece], free_space: int) -> Piece:
    """Pop the longest pending piece that fits, or else split a prefix off the shortest."""
    n_fitting = bisect.bisect_left(pending, (free_space + 1,))
    if n_fitting:
        return pending.pop(n_fitting - 1)
    length, document, start = pending[0]
    pending[0] = Piece(length - free_space, document, start + free_space)
    return Piece(free_space, document, start)


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int] = LENGTH_TIERS
) -> list[list[Piece]]:
    """Assign documents of the given lengths to context windows, filling all but the last window.

    Each document is split into full windows of the longest tier, and the remainder goes to the
    shortest tier that fits it. Tiers are packed by best fit, longest first. Free space is filled
    from the shorter tiers or, once those are exhausted, from the current tier's least-full window.
    """
    pending = [Piece(length, document, 0) for document, length in enumerate(lengths)]
    sizes = sorted(tiers, reverse=True)
    packed_windows = []
    for size, next_size in zip(sizes, [*sizes[1:], 0], strict=True):
        pieces = sorted(chunk for piece in pending for chunk in piece.cut(size))
        n_shorter = bisect.bisect_left(pieces, (next_size + 1,))
        pending, windows = pieces[:n_shorter], _pack_best_fit(pieces[n_shorter:], size)
        while windows:
            free_space, window = windows.pop(0)
            while free_space and (pending or windows):
                pending = pending or sorted(windows.pop()[1])
                window.append(_pop_filler_piece(pending, free_space))
                free_space -= window[-1].length
            packed_windows.append(window)
    return [*packed_windows, pending] if pending else packed_windows


def _assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Deduplicate rows and assign each a ``pool`` based on its row hash, ``draw``.

    Duplicates are detected from the hashes alone and collapsed in the partitions that read them,
    so a pool receives one copy of a row no matter how often it occurs.
    """
    hashed_df = (
        select_texts(docs)
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .withColumn("draw", xxhash64("doc_id", "text"))
    )
    # Add a fixed per-row overhead so that a pool of empty texts is also bounded in size.
    size = F.max(octet_length("text") + lit(64).cast("bigint")).alias("size")
    hash_stats_df = hashed_df.groupBy("draw").agg(size, count("*").alias("n_rows"))
    hash_stats_df, n_bytes = checkpoint_with_metric(hash_stats_df, F.sum("size"))
    duplicates_df, n_duplicates = prepare_lookup_with_metric(
        hash_stats_df.filter("n_rows > 1").select("draw"), count("*")
    )
    if n_duplicates:
        deduplicated_df = skew_safe_join(
            hashed_df, duplicates_df, ["draw"], "left_semi"
        ).distinct()
        hashed_df = skew_safe_join(
            hashed_df, duplicates_df, ["draw"], "left_anti"
        ).union(deduplicated_df)
    return hashed_df.withColumn(
        "pool", pmod("draw", lit((n_bytes or 0) // pool_bytes + 1))
    )


def _pack_pool(
    pool: pa.Table, encoder: TokenEncoder, tiers: list[int], end_id: int
) -> pa.RecordBatch:
    # Sort so that the result does not depend on the input row order.
    pool = pool.sort_by(
        [("draw", "ascending"), ("doc_id", "ascending")]
    ).combine_chunks()
    token_ids, doc_bounds = encoder.encode(pool["text"])
    token_ids = np.insert(token_ids, doc_bounds[1:], end_id)
    doc_bounds = doc_bounds + np.arange(len(doc_bounds))
    doc_tokens = np.diff(doc_bounds)
    windows = plan_windows(doc_tokens.tolist(), tiers)

    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    first_piece_indices = np.array([0, *accumulate(map(len, windows))], np.int32)
    piece_bounds = lengths_to_offsets(lengths)
    window_bounds = piece_bounds[first_piece_indices]
    pieces = {
        "doc_id": pool["doc_id"].chunk(0).take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "offset": piece_bounds[:-1]
        - np.repeat(window_bounds[:-1], np.diff(first_piece_indices)),
    }
    packed_ids = token_ids[concat_ranges(doc_bounds[doc_indices] + starts, lengths)]
    return pa.record_batch(
        {
            "pool": pa.repeat(pool["pool"][0], len(windows)),
            "number": np.arange(len(windows)),
            "tier": np.take(tiers, np.searchsorted(tiers, np.diff(window_bounds))),
            "cost": np.add.reduceat(lengths**2, first_piece_indices[:-1]),
            "ids": to_binary_array(
                packed_ids, window_bounds * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                first_piece_indices, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )


def _assign_steps_and_ranks(
    sequences_df: DataFrame, n_ranks: int, tokens_per_rank: int
) -> DataFrame:
    """Number sequences by tier and cost, batch them into steps and distribute them across ranks."""
    order_by = ["tier", "cost", *_SEQUENCE_KEY]
    positions_df = with_global_positions(sequences_df.select(*order_by), order_by)
    tier_starts_df = positions_df.groupBy("tier").agg(
        F.min("position").alias("tier_start")
    )
    sequences_per_step = f"({n_ranks:d} * ({tokens_per_rank:d} div tier))"
    return (
        positions_df.join(broadcast(tier_starts_df), "tier")
        .withColumn(
            "seat",
            expr(f"(position - tier_start) % {sequences_per_step} % {2 * n_ranks:d}"),
        )
        .selectExpr(
            *_SEQUENCE_KEY,
            "position AS sequence_id",
            f"(position - tier_start) div {sequences_per_step} AS step",
            # Costs ascend within a step, so assign ranks in zigzag order to balance the load.
            f"int(least(seat, {2 * n_ranks - 1:d} - seat)) AS rank",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = LENGTH_TIERS,
    n_ranks: int = 8,
    pool_bytes: int = 2**21,
) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and document ``pieces``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text is one token.
    Duplicate rows are packed once, and invalid UTF-8 is replaced with U+FFFD. Every token belongs to
    exactly one piece, which records the ``doc_id``, the document's total ``doc_tokens``, its
    ``start`` in the document, its ``length`` and its ``offset`` in the sequence. ``ids`` holds
    little-endian uint32 values. At most one sequence per ``pool_bytes`` of text is shorter than its
    ``tier``.

    Sequences with the same ``tier`` and ``step`` form one training batch. In a full step, each
    ``rank`` gets as many tokens as the longest tier, at a nearly equal attention ``cost`` (the sum
    of squared piece lengths). ``sequence_id`` is contiguous from 0. Ties are broken by hash, so the
    result does not depend on how the input is partitioned.
    """
    tiers = sorted(set(tiers))
    broadcast_encoder = broadcast_object(
        docs.sparkSession, TokenEncoder(tokenizer_path)
    )

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_pool(
            pa.Table.from_batches(batches), broadcast_encoder.value, tiers, end_id
        )

    sequences_df = materialize_as_parquet(
        _assign_pools(docs, pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack_group, _PACKED_SCHEMA)
    )
    schedule_df = _assign_steps_and_ranks(sequences_df, n_ranks, tiers[-1])
    return join_lookup(sequences_df, schedule_df, _SEQUENCE_KEY).drop(*_SEQUENCE_KEY)
