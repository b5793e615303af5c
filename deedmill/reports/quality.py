"""Data quality reports: source profiling, type conversion losses and layer reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    inline_outer,
    is_variant_null,
    lead,
    length,
    lit,
    median,
    posexplode_outer,
    schema_of_variant,
    sqrt,
    when,
)

from deedmill.functions.deals import has_valid_amount, has_valid_area, all_not_null
from deedmill.functions.months import month_key, month_index, month_index_to_year_month
from deedmill.functions.parsing import text
from deedmill.operators.cleaning import (
    CURATED_SPEC,
    DATE_PARTS_SPEC,
    clean,
    is_in_listed_month,
)
from deedmill.operators.documents import explode_document_items, parse_documents
from deedmill.operators.joins import join_lookup, skew_safe_join
from deedmill.operators.sets import membership
from deedmill.schemas import ITEM_FIELDS, MONTH_COLUMNS, REGION_MONTH_KEY, TRADE_COLUMNS
from deedmill.workspace import checkpoint

# A partition is low-volume if the median partition has more than this many times its row count.
LOW_VOLUME_FACTOR = 10
# A shortfall of up to this many standard deviations from the expected count is treated as noise.
_SIGNIFICANCE_THRESHOLD = 4
# Non-curated item fields that distinguish two sales, or a cancelled sale from its refiling.
_DISTINGUISHING_FIELDS = ["aptseq", "jibun", "aptdong", "cdealtype"]


def list_item_fields(documents: DataFrame) -> DataFrame:
    """List the item fields present in each month, to detect schema drift in the source."""
    items = parse_documents(
        documents.select("deal_ymd", "body"), "map<string, variant>"
    )
    field_values = (
        items.select("deal_ymd", explode_outer("items").alias("item"))
        .filter("item IS NOT NULL")
        .select(
            "deal_ymd",
            posexplode_outer("item").alias("position", "field_name", "value"),
        )
    )
    string_value = when(
        schema_of_variant("value") == "STRING", col("value").cast("string")
    )
    # Count each item once: at its first field, or at the null row emitted for an empty item.
    field_stats = field_values.groupBy("deal_ymd", "field_name").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
        count("*").alias("n_present"),
        count_if(is_variant_null("value")).alias("n_null"),
        F.max(length(string_value)).alias("max_length"),
    )
    field_stats = checkpoint(field_stats)
    item_counts = field_stats.groupBy("deal_ymd").agg(F.sum("n_first").alias("n_items"))
    return skew_safe_join(
        field_stats.filter("field_name IS NOT NULL"), item_counts, ["deal_ymd"]
    ).select(
        "deal_ymd",
        "field_name",
        "n_items",
        "n_present",
        "n_null",
        "max_length",
        F.min("deal_ymd").over(Window.partitionBy("field_name")).alias("first_month"),
        col("field_name").isin(ITEM_FIELDS).alias("is_curated"),
    )


def profile_fields(items: DataFrame) -> DataFrame:
    """Count null, blank, malformed, valid and padded values per month and curated field."""
    rules = (*DATE_PARTS_SPEC, *CURATED_SPEC)
    typed_items = items.select("*", *[rule.column() for rule in rules])
    count_exprs = [
        expr(
            f"""struct(
                '{source}' AS field_name,
                count_if(`{source}` IS NULL) AS n_null,
                count_if(trim(`{source}`) = '') AS n_blank,
                count({target}) AS n_valid,
                count_if({target} IS NOT NULL AND trim(`{source}`) != `{source}`) AS n_padded)"""
        )
        for source, target, _ in rules
    ]
    return (
        typed_items.groupBy("deal_ymd")
        .agg(count("*").alias("n_items"), array(*count_exprs).alias("fields"))
        .select("deal_ymd", "n_items", inline_outer("fields"))
        .selectExpr(
            "deal_ymd",
            "field_name",
            "n_null",
            "n_blank",
            "n_items - n_null - n_blank - n_valid AS n_malformed",
            "n_valid",
            "n_padded",
        )
    )


def find_false_duplicates(items: DataFrame) -> DataFrame:
    """Find curated rows where deduplication incorrectly merges distinct sales."""
    distinguishing_columns = [
        text(col(field)).alias(field) for field in _DISTINGUISHING_FIELDS
    ]
    return (
        clean(items)
        .filter(all_not_null("deal_date"))
        .groupBy(*TRADE_COLUMNS, *distinguishing_columns)
        .agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
        .groupBy(*TRADE_COLUMNS)
        .agg(
            F.min("item_id").alias("first_item_id"),
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_variants"),
        )
        .filter("n_variants > 1")
        .select("first_item_id", *TRADE_COLUMNS, "n_items", "n_variants")
    )


def find_lost_misdated_trades(items: DataFrame) -> DataFrame:
    """Find trades that are listed only under the wrong month and are therefore never loaded.

    A misdated trade that is also listed under its correct month is just a duplicate, so
    quarantining it loses no data.
    """
    return (
        clean(items)
        .filter(all_not_null("deal_date"))
        .groupBy(*TRADE_COLUMNS)
        .agg(
            F.min("deal_ymd").alias("listed_for"),
            count("*").alias("n_items"),
            bool_or(is_in_listed_month()).alias("accepted"),
        )
        .filter("NOT accepted")
        .drop("accepted")
    )


def check_region_month_health(trades: DataFrame) -> DataFrame:
    """Compare each region's monthly deal count with that expected from its usual national share.

    This catches a single missing or truncated document, which barely affects partition size. Each
    region is checked from its first to its last month, for every month in which any region has
    deals. ``is_thin`` flags a statistically significant drop below half the expected count.
    """
    month_idx = month_index("deal_date").alias("number")
    dated_trades = trades.filter(all_not_null("sgg_code", "deal_date"))
    region_counts = checkpoint(dated_trades.groupBy("sgg_code", month_idx).count())
    national_counts = region_counts.groupBy("number").agg(
        F.sum("count").alias("national")
    )
    region_window = Window.partitionBy("sgg_code")
    gap_end_idx = coalesce(
        lead("number").over(region_window.orderBy("number")) - 1, "number"
    )
    gap_filled_counts = (
        region_counts.withColumn("until", gap_end_idx)
        .selectExpr("*", "explode(sequence(0, until - number)) AS idle")
        .selectExpr(
            "sgg_code", "number + idle AS number", "if(idle = 0, count, 0) AS n_deals"
        )
    )
    region_share = F.sum("n_deals").over(region_window) / F.sum("national").over(
        region_window
    )
    # The square root of a Poisson count has a standard deviation of about one half.
    shortfall = 2 * (sqrt("expected_deals") - sqrt("n_deals"))
    return (
        join_lookup(gap_filled_counts, national_counts, ["number"])
        .withColumn("expected_deals", region_share * col("national"))
        .select(
            "sgg_code",
            *month_index_to_year_month(col("number")),
            "n_deals",
            "expected_deals",
        )
        .withColumn(
            "is_thin",
            expr("2 * n_deals < expected_deals")
            & (shortfall > _SIGNIFICANCE_THRESHOLD),
        )
    )


def check_partition_health(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Count duplicates, misplaced rows and invalid values per partition, and flag low volume."""
    known_regions = regions.selectExpr(
        "lawd_cd AS sgg_code", "true AS listed"
    ).distinct()
    row_counts = join_lookup(
        trades.groupBy(*trades.columns).count(), known_regions, ["sgg_code"], "left"
    )
    checks = {
        "n_misplaced": expr("year = year(deal_date) AND month = month(deal_date)"),
        "n_bad_amount": has_valid_amount(),
        "n_bad_area": has_valid_area(),
        "n_unlisted": col("listed"),
    }
    partition_stats = checkpoint(
        row_counts.groupBy(*MONTH_COLUMNS).agg(
            F.sum("count").alias("n_rows"),
            F.sum(col("count") - 1).alias("n_repeats"),
            *[
                F.sum(when(is_valid, 0).otherwise(col("count"))).alias(name)
                for name, is_valid in checks.items()
            ],
        )
    )
    median_row_count = partition_stats.select(median("n_rows")).scalar()
    return partition_stats.withColumn(
        "is_thin", col("n_rows") * LOW_VOLUME_FACTOR < median_row_count
    )


def reconcile(documents: DataFrame, trades: DataFrame) -> DataFrame:
    """Count distinct trades per region-month that are raw-only, curated-only or in both layers."""
    items = clean(explode_document_items(parse_documents(documents), with_heads=True))
    in_scope = is_in_listed_month() & (col("sgg_code") == col("lawd_cd"))
    # Null out other rows instead of dropping them, so a document without trades is still reported.
    raw_trades = items.select(
        *REGION_MONTH_KEY, *[when(in_scope, col(c)).alias(c) for c in TRADE_COLUMNS]
    )
    keyed_trades = trades.filter(all_not_null("sgg_code", "deal_date")).withColumns(
        {"deal_ymd": month_key("deal_date"), "lawd_cd": col("sgg_code")}
    )
    stored_trades = join_lookup(
        keyed_trades, documents.select("deal_ymd").distinct(), ["deal_ymd"], "left_semi"
    )
    return (
        membership(raw_trades, stored_trades, raw_trades.columns)
        .groupBy(*REGION_MONTH_KEY)
        .agg(
            expr("count_if(in_new AND in_old) AS n_both"),
            expr("count_if(NOT in_old AND deal_date IS NOT NULL) AS n_only_raw"),
            expr("count_if(NOT in_new) AS n_only_stored"),
        )
        .withColumn("in_sync", expr("n_only_raw = 0 AND n_only_stored = 0"))
    )
