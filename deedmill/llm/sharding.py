"""Shard rows along a Hilbert curve to enable file skipping on any of several columns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from deedmill.llm.ordering import with_global_positions

_SHARD_COLUMNS = ["curve_index", "shard", "slot"]


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the ``axes`` columns, each ``bits`` bits wide, with their Hilbert curve index.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the reflections and swaps at
    each level, interleave the bits, and decode the result as a Gray code. Each step is a separate
    projection, which keeps the expressions small enough for code generation.
    """
    if not 0 < len(axes) * bits < 64:
        raise ValueError("the curve's index must have 1 to 63 bits")
    first_axis = axes[0]
    for level, axis in product(reversed(range(1, bits)), axes):
        is_set = f"getbit({axis}, {level}) = 1"
        low_mask = 2**level - 1
        swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
        updates = {axis: expr(f"{axis} ^ if({is_set}, 0, {swap_mask})")}
        updates[first_axis] = expr(
            f"{first_axis} ^ if({is_set}, {low_mask}, {swap_mask})"
        )
        df = df.withColumns(updates)
    bit_positions = enumerate(product(range(bits), reversed(axes)))
    terms = [
        f"shiftleft(bigint(getbit({axis}, {level})), {i})"
        for i, (level, axis) in bit_positions
    ]
    df = df.withColumn("curve_index", expr(" | ".join(terms)))
    index = col("curve_index")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("curve_index", index.bitwiseXOR(shiftright(index, shift)))
    return df.drop(*axes)


def _compute_quantile_bounds(points_df: DataFrame, bits: int) -> DataFrame:
    """Return one row with a sorted array per axis of non-empty buckets and their lower bounds.

    Buckets are exact quantiles. Each value is bucketed by its midrank, so even a low-cardinality
    or heavily skewed column spreads across its whole axis.
    """
    axes = points_df.columns
    counts_df = points_df.groupingSets([[axis] for axis in axes], *axes).agg(
        grouping_id().alias("axis"), count("*").alias("n_rows")
    )
    # Each axis counts every row once and occupies a contiguous range of the global ordering.
    rows_per_axis = f"(total div {len(axes)})"
    bucket = expr(
        f"(position % {rows_per_axis} + n_rows div 2) * {2**bits} div {rows_per_axis}"
    )
    buckets_df = (
        with_global_positions(counts_df, ["axis", *axes], "n_rows")
        .groupBy("axis", bucket.alias("cell"))
        .agg(*[F.min(axis).alias(axis) for axis in axes])
    )

    def collect_bounds(axis: str) -> Column:
        bound = when(isnotnull(axis), struct("cell", col(axis).alias("least")))
        return sort_array(collect_list(bound)).alias(f"{axis}_bounds")

    return buckets_df.agg(*map(collect_bounds, axes))


def _find_quantile_bucket(value: Column, bounds: Column, bits: int) -> Column:
    """Binary search for the last bucket whose lower bound is at most ``value``; null maps to 0."""

    def advance(position: Column, step: Column) -> Column:
        can_advance = get(bounds, position + step - 1)["least"] <= value
        return when(can_advance, position + step).otherwise(position)

    steps = lit([2**level for level in reversed(range(bits + 1))])
    position = aggregate(steps, lit(0), advance)
    return coalesce(get(bounds, position - 1)["cell"], lit(0))


def assign_shards(
    df: DataFrame, dimensions: Sequence[str], n_shards: int = 16, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a zero-based ``slot`` within the shard.

    Each column in ``dimensions`` may have any sortable type and is split into ``2 ** bits``
    quantile buckets, with nulls in the first. Rows are sorted by the Hilbert index of their
    buckets, then by ``doc_id``, and split into contiguous shards whose row counts differ by at
    most one. Duplicate rows get adjacent slots. Input columns are preserved unless one of the
    three new columns overwrites them.
    """
    if n_shards < 1 or not 1 <= bits <= 16:
        raise ValueError(
            "there must be at least one shard, and 1 to 16 bits per dimension"
        )
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    points_df = df.drop(*_SHARD_COLUMNS).select(
        struct("*").alias("row"),
        "doc_id",
        *[value.alias(axis) for axis, value in axes.items()],
    )
    bounds = (
        _compute_quantile_bounds(points_df.select(*axes), bits)
        .select(struct("*"))
        .scalar()
    )
    buckets = {
        axis: _find_quantile_bucket(col(axis), col(f"bounds.{axis}_bounds"), bits)
        for axis in axes
    }
    quantized_df = (
        points_df.withColumn("bounds", bounds).withColumns(buckets).drop("bounds")
    )
    indexed_df = with_hilbert_index(quantized_df, list(axes), bits)
    return (
        with_global_positions(indexed_df, ["curve_index", "doc_id"])
        .withColumn("shard", expr(f"int(position * {n_shards:d} div total)"))
        .withColumn(
            "slot", expr(f"position - (shard * total + {n_shards - 1}) div {n_shards}")
        )
        .select("row.*", *_SHARD_COLUMNS)
    )


def write_shards(
    df: DataFrame, path: str, dimensions: Sequence[str], n_shards: int = 16
) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path`` and return a manifest.

    The manifest lists each file's row count and its min/max statistics for every dimension.
    """
    sharded_df = assign_shards(df, dimensions, n_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    column_stats = [
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    ]
    grouped_by_file = written_df.groupBy("shard", "_metadata.file_path")
    return grouped_by_file.agg(count("*").alias("n_rows"), *column_stats)
