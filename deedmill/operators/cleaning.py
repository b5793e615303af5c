"""Parse raw string items into typed trades and validate their dates against the partition month."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, when

from deedmill.functions import parsing
from deedmill.functions.deals import contract_year_month
from deedmill.functions.months import month_key
from deedmill.schemas import ADDED_COLUMNS, CURATED_COLUMNS

CLEANING_RULES = {
    "text": parsing.text,
    "whole_number": parsing.whole_number,
    "amount": parsing.amount,
    "decimal": parsing.decimal,
    "short_date": parsing.short_date,
}


class ColumnRule(NamedTuple):
    """Maps the string column ``source`` to ``target`` using one of :data:`CLEANING_RULES`."""

    source: str
    target: str
    rule: str

    def column(self) -> Column:
        """Return the cleaned column, aliased to its target name."""
        if self.rule not in CLEANING_RULES:
            raise ValueError(
                f"unknown rule {self.rule!r}; choose from {', '.join(CLEANING_RULES)}"
            )
        return CLEANING_RULES[self.rule](col(self.source)).alias(self.target)


CURATED_SPEC = (
    ColumnRule("aptnm", "apt_name", "text"),
    ColumnRule("dealamount", "deal_amount", "amount"),
    ColumnRule("excluusear", "exclusive_area", "decimal"),
    ColumnRule("floor", "floor_no", "whole_number"),
    ColumnRule("sggcd", "sgg_code", "text"),
    ColumnRule("umdnm", "umd_name", "text"),
)
# Contract date parts as reported; they may not form a valid date.
DATE_PARTS_SPEC = (
    ColumnRule("dealyear", "deal_year", "whole_number"),
    ColumnRule("dealmonth", "deal_month", "whole_number"),
    ColumnRule("dealday", "deal_day", "whole_number"),
)
# Sale details omitted from the curated table, plus the deal amount.
DETAIL_SPEC = (
    ColumnRule("aptseq", "complex_code", "text"),
    ColumnRule("aptdong", "block_name", "text"),
    ColumnRule("jibun", "lot_no", "text"),
    ColumnRule("dealinggbn", "deal_kind", "text"),
    ColumnRule("cdealtype", "cancel_mark", "text"),
    ColumnRule("buildyear", "build_year", "whole_number"),
    ColumnRule("dealamount", "deal_amount", "amount"),
    ColumnRule("cdealday", "cancel_date", "short_date"),
)
ADDED_COLUMNS_SPEC = tuple(rule for rule in DETAIL_SPEC if rule.target in ADDED_COLUMNS)
DATE_PART_COLUMNS = [rule.source for rule in DATE_PARTS_SPEC]


def build_spec_columns(spec: Iterable[Sequence[str]]) -> list[Column]:
    """Build a cleaned column expression for each ``(source, target, rule)`` entry."""
    return [ColumnRule(*entry).column() for entry in spec]


def clean(items: DataFrame) -> DataFrame:
    """Add the nine curated columns to raw items without dropping any rows."""
    deal_date = parsing.date_from_parts(*map(col, DATE_PART_COLUMNS))
    dated_items = items.withColumn("deal_date", parsing.evaluate_once(deal_date))
    return dated_items.select(
        "*", *build_spec_columns(CURATED_SPEC), *contract_year_month()
    )


def is_in_listed_month() -> Column:
    """Check whether a cleaned item's contract date falls in its listed month, ``deal_ymd``."""
    return month_key("deal_date") == col("deal_ymd")


def accepted(items: DataFrame) -> DataFrame:
    """Clean items and keep those whose contract date falls in their listed month."""
    return clean(items).filter(is_in_listed_month())


def validate_items(items: DataFrame) -> DataFrame:
    """Clean items and add a quarantine ``reason`` column, which is null for accepted items.

    Only the date is validated, because no other field can put a row in the wrong partition.
    """
    has_missing_part = greatest(
        *[parsing.text(col(part)).isNull() for part in DATE_PART_COLUMNS]
    )
    null_date_reason = when(has_missing_part, "missing_date_part").otherwise(
        "invalid_date"
    )
    reason = when(isnull("deal_date"), null_date_reason).when(
        ~is_in_listed_month(), "other_month"
    )
    return clean(items).withColumn("reason", reason)


def deduplicate_trades(cleaned_items: DataFrame) -> DataFrame:
    """Select the curated columns and drop duplicate rows."""
    return cleaned_items.select(*CURATED_COLUMNS).distinct()


def count_duplicates(
    cleaned_items: DataFrame, keys: Sequence[str] = tuple(CURATED_COLUMNS)
) -> DataFrame:
    """Return the row count and lowest item ID for each distinct combination of ``keys``."""
    return (
        cleaned_items.groupBy(*keys)
        .agg(F.min("item_id").alias("first_item_id"), count("*").alias("n_copies"))
        .select("first_item_id", *keys, "n_copies")
    )
