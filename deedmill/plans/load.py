"""Steps shared by all raw document loads: quarantine, deduplication and auditing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from deedmill.lake import Lake
from deedmill.operators.cleaning import (
    ADDED_COLUMNS_SPEC,
    ColumnRule,
    accepted,
    validate_items,
    build_spec_columns,
)
from deedmill.operators.documents import (
    UNREADABLE,
    explode_document_items,
    parse_documents,
)
from deedmill.schemas import (
    CURATED_COLUMNS,
    DETAIL_FIELDS,
    ITEM_COLUMNS,
    ITEM_FIELDS,
    REGION_MONTH_KEY,
    build_string_struct,
)
from deedmill.session import session_options, run_concurrently
from deedmill.sources.partitioned import PartitionedTable
from deedmill.workspace import checkpoint_with_metric, materialize_as_parquet

# Classifies the rows of :func:`_ledger`. Most are 'plain' trades, needed only for the table write.
_ROW_KIND_EXPR = """CASE
    WHEN reason IS NOT NULL THEN 'set_aside'
    WHEN count > 1 OR deal_amount IS NULL OR exclusive_area IS NULL OR floor_no IS NULL THEN 'noted'
    ELSE 'plain'
END"""
# Spark sorts each task's rows by partition column unless it may open more writers than there are partitions.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Expressions summed over the rows of :func:`_ledger` to produce the audit counts. 'plain' trades must
# contribute zero to each, so n_written is derived as total items minus rejected items and duplicates.
_AUDIT_EXPRS = {
    "n_documents": "int(item_no <=> 0)",
    "n_unreadable": f"int(shape <=> '{UNREADABLE}')",
    "n_items": "if(item_no <=> 0, count, 0)",
    "n_undated": "if(item_no > 0 AND deal_date IS NULL, count, 0)",
    "n_other_month": "if(item_no > 0 AND deal_date IS NOT NULL, count, 0)",
    "n_repeats": "if(reason IS NULL, count - 1, 0)",
    "n_written": "CASE WHEN item_no = 0 THEN count WHEN item_no > 0 THEN -count ELSE 1 - count END",
    "n_null_amount": "int(reason IS NULL AND deal_amount IS NULL)",
    "n_null_area": "int(reason IS NULL AND exclusive_area IS NULL)",
    "n_null_floor": "int(reason IS NULL AND floor_no IS NULL)",
}
AUDIT_COUNT_COLUMNS = list(_AUDIT_EXPRS)


class EmptyReloadError(ValueError):
    """Raised when a reload has no rows, which usually means an outage or a wrong path rather than no sales."""


def quarantine_rejected_items(
    lake: Lake, load_name: str, validated_items: DataFrame
) -> None:
    """Quarantine the items that failed validation, with their raw fields and rejection reason."""
    typed_columns = [column for column in CURATED_COLUMNS if column != "deal_date"]
    lake.record(
        "quarantine",
        load_name,
        validated_items.filter("reason IS NOT NULL").drop("shape", *typed_columns),
    )


def write_or_quarantine_items(
    lake: Lake, load_name: str, items: DataFrame, target: PartitionedTable
) -> None:
    """Quarantine invalid raw items and overwrite ``target`` with the cleaned valid items."""
    run_concurrently(
        lake.spark,
        lambda: quarantine_rejected_items(lake, load_name, validate_items(items)),
        lambda: target.overwrite(accepted(items)),
    )


def _ledger(documents: DataFrame, added_rules: Sequence[ColumnRule]) -> DataFrame:
    """Compute a load's distinct trades, rejected items and document header rows in a single pass.

    Source metadata and raw fields are nulled for accepted items, so that duplicates are grouped and
    counted. The other rows keep them. Each document has a header row with ``item_no`` 0, whose
    ``count`` is the number of items in the document.
    """
    source_columns = [rule.source for rule in added_rules]
    fields = [
        *ITEM_FIELDS,
        *[field for field in DETAIL_FIELDS if field.lower() in source_columns],
    ]
    parsed = parse_documents(
        documents.select(*REGION_MONTH_KEY, "body"), build_string_struct(fields)
    )
    details = struct("lawd_cd", "shape", "item_no", *ITEM_COLUMNS, "reason")
    non_trade_details = when(isnotnull("reason"), details).alias("set_aside")
    return (
        validate_items(
            explode_document_items(
                parsed.withColumn("n_listed", size("items")), with_heads=True
            )
        )
        .groupBy(
            "deal_ymd",
            non_trade_details,
            *CURATED_COLUMNS,
            *build_spec_columns(added_rules),
        )
        .agg(F.expr("sum(if(item_no = 0, n_listed, 1)) AS count"))
        .select(
            "deal_ymd",
            "set_aside.*",
            *CURATED_COLUMNS,
            *[rule.target for rule in added_rules],
            "count",
        )
    )


def _materialize_by_kind(staged: DataFrame) -> DataFrame:
    """Materialize the rows partitioned by ``kind``, so that each output reads only the partitions it needs."""
    with session_options(staged.sparkSession, _CONCURRENT_WRITER_CONF):
        return materialize_as_parquet(
            staged.withColumn("kind", F.expr(_ROW_KIND_EXPR)), "kind"
        )


def load_documents(
    lake: Lake,
    load_name: str,
    documents: DataFrame,
    write: Callable[[DataFrame], None],
    allow_empty: bool = True,
) -> None:
    """Pass the deduplicated trades with valid dates to ``write``, given one document per region-month.

    Rejected items are recorded in ``quarantine`` and malformed documents in ``unreadable``, both
    under ``load_name``. After the write, one row per month is appended to the ``audit`` table.
    Unless ``allow_empty`` is set, a load without trades raises :class:`EmptyReloadError` instead.
    """
    columns = lake.trades.schema.names
    added_rules = [rule for rule in ADDED_COLUMNS_SPEC if rule.target in columns]
    trade_count = count_if(isnull("reason"))
    staged, n_trades = checkpoint_with_metric(
        _ledger(documents, added_rules), trade_count, _materialize_by_kind
    )

    def write_trades() -> None:
        if not n_trades and not allow_empty:
            raise EmptyReloadError(
                f"the load {load_name} has no rows and may not clear stored ones"
            )
        write(staged.filter("kind != 'set_aside'").select(*columns))

    non_trade_rows = staged.filter("kind = 'set_aside'").drop("kind")
    unreadable = non_trade_rows.filter(col("shape") == UNREADABLE).select(
        *REGION_MONTH_KEY
    )
    rejected = non_trade_rows.filter("item_no > 0").drop(
        *[rule.target for rule in added_rules]
    )
    run_concurrently(
        lake.spark,
        write_trades,
        lambda: quarantine_rejected_items(lake, load_name, rejected),
        lambda: lake.record("unreadable", load_name, unreadable),
    )
    audit_counts = [
        F.expr(f"sum({expr}) AS {name}") for name, expr in _AUDIT_EXPRS.items()
    ]
    audit = staged.filter("kind != 'plain'").groupBy("deal_ymd").agg(*audit_counts)
    audit_records = audit.withColumns(
        {"load": lit(load_name), "loaded_at": current_timestamp()}
    )
    audit_records.write.parquet(f"{lake.records}/audit", mode="append")
