"""Merge text spans and remove them from documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from deedmill.llm.text import bind_once


def merge_spans(
    spans_df: DataFrame, key_cols: Sequence[str], *bounds: tuple[str, str]
) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per key.

    Each pair in ``bounds`` names a start column and an exclusive end column. The first pair
    determines which spans are merged; the others express the same spans in other units.
    """
    start_col, end_col = bounds[0]
    window = Window.partitionBy(*key_cols).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bound_aggs = [
        agg for a, b in bounds for agg in (F.min(a).alias(a), F.max(b).alias(b))
    ]
    span = struct(*[name for pair in bounds for name in pair])
    return (
        spans_df.withColumn(
            "opens_run", when(col(start_col) <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens_run").over(window))
        .groupBy(*key_cols, "run")
        .agg(*bound_aggs)
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside the merged ``[start, end)`` byte ``spans``."""

    def concat_gaps(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            )

        gap_starts = concat(array(lit(0)), spans["end"])
        gap_ends = concat(spans["start"], array(length(text_bytes)))
        # array_join only accepts strings; casting to string and back preserves the bytes.
        return array_join(
            zip_with(
                gap_starts, gap_ends, lambda a, b: slice_bytes(a, b).cast("string")
            ),
            "",
        )

    return bind_once(text.cast("binary"), concat_gaps).cast("binary")
