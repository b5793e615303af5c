"""Reports on the source's revision history, which is lost when the curated table is overwritten.

A snapshot is the API's listing for a region-month at one point in time. Windows and collected sets
here hold the distinct snapshots of a region-month or of one trade, so their size is bounded by the
number of loads rather than the number of sales.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedmill.functions.deals import is_cancelled, all_not_null
from deedmill.functions.months import in_months, month_start, utc_date
from deedmill.functions.parsing import amount
from deedmill.operators.cleaning import accepted, clean, deduplicate_trades
from deedmill.operators.joins import prepare_lookup, join_lookup, skew_safe_join
from deedmill.operators.sets import membership
from deedmill.operators.versions import (
    SNAPSHOT_KEY,
    get_latest_snapshots,
    build_snapshot_timeline,
)
from deedmill.schemas import (
    CURATED_COLUMNS,
    MONTH_COLUMNS,
    REGION_MONTH_KEY,
    SALE_KEY,
    TRADE_COLUMNS,
)
from deedmill.workspace import checkpoint


def compute_pending_changes(reloaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows that overwriting the months in ``reloaded`` would add or remove."""
    new_rows = checkpoint(reloaded.select(*CURATED_COLUMNS))
    # Collect the months as literals to enable partition pruning. The calendar bounds the list size.
    months = new_rows.select(*MONTH_COLUMNS).distinct().collect()
    return (
        membership(new_rows, stored.filter(in_months(months)), CURATED_COLUMNS)
        .filter("in_new != in_old")
        .selectExpr(*CURATED_COLUMNS, "if(in_new, 'added', 'removed') AS change_type")
    )


def get_trades_as_of(items: DataFrame, as_of_time: datetime.datetime) -> DataFrame:
    """Return a point-in-time view of the curated rows as of ``as_of_time``."""
    return deduplicate_trades(
        accepted(get_latest_snapshots(items.filter(col("fetched_at") <= as_of_time)))
    )


def build_version_history(items: DataFrame) -> DataFrame:
    """Return one validity period per trade and run of consecutive snapshots that contain it."""
    return _compute_validity_periods(
        items, prepare_lookup(build_snapshot_timeline(items))
    )


def _compute_validity_periods(items: DataFrame, timeline: DataFrame) -> DataFrame:
    """Merge each trade's adjacent snapshot-to-snapshot intervals by removing shared boundaries."""
    start_times = collect_set("fetched_at")
    end_times = collect_set("next_fetched_at")
    return (
        clean(skew_safe_join(items, timeline, SNAPSHOT_KEY))
        .groupBy(*TRADE_COLUMNS, *REGION_MONTH_KEY)
        .agg(
            sort_array(array_except(start_times, end_times)).alias("valid_from"),
            sort_array(array_except(end_times, start_times)).alias("valid_to"),
        )
        .selectExpr(
            *REGION_MONTH_KEY,
            *TRADE_COLUMNS,
            "inline(arrays_zip(valid_from, valid_to))",
        )
    )


def count_changes_by_snapshot(items: DataFrame) -> DataFrame:
    """Count each snapshot's distinct rows and the rows added and removed since the previous one.

    Snapshots with no changes are redundant reloads that a less frequent schedule could avoid.
    """
    timeline = prepare_lookup(build_snapshot_timeline(items))
    unpivot_expr = (
        "stack(2, valid_from, 1, 0, valid_to, 0, 1) AS (fetched_at, n_added, n_removed)"
    )
    changes = _compute_validity_periods(items, timeline).selectExpr(
        *REGION_MONTH_KEY, unpivot_expr
    )
    cumulative_window = Window.partitionBy(*REGION_MONTH_KEY).orderBy("fetched_at")
    return (
        timeline.select(*SNAPSHOT_KEY)
        .unionByName(
            changes.filter(all_not_null("fetched_at")), allowMissingColumns=True
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(*[expr(f"coalesce(sum({c}), 0) AS {c}") for c in ("n_added", "n_removed")])
        .withColumn(
            "n_rows", F.sum(col("n_added") - col("n_removed")).over(cumulative_window)
        )
    )


def find_withdrawn_sales(items: DataFrame) -> DataFrame:
    """Find previously listed sales that are missing from their region-month's latest snapshot.

    An amount correction counts as the same sale. An append or upsert load would leave these
    withdrawn sales behind as stale rows.
    """
    sales = (
        accepted(items)
        .groupBy(*REGION_MONTH_KEY, *SALE_KEY)
        .agg(
            F.min("fetched_at").alias("first_listed"),
            F.max("fetched_at").alias("last_listed"),
        )
    )
    next_snapshots = (
        build_snapshot_timeline(items)
        .filter(all_not_null("next_fetched_at"))
        .selectExpr(
            *REGION_MONTH_KEY,
            "fetched_at AS last_listed",
            "next_fetched_at AS withdrawn_at",
        )
    )
    withdrawn = join_lookup(sales, next_snapshots, [*REGION_MONTH_KEY, "last_listed"])
    return withdrawn.select(*sales.columns, "withdrawn_at")


def _filter_correction_candidates(cleaned_items: DataFrame) -> DataFrame:
    """Filter out the many items whose sale has only one distinct amount.

    Sales are grouped by a hash of their key to avoid shuffling name strings. Hash collisions can
    cause false positives, but never drop a sale with multiple amounts.
    """
    hashed_items = cleaned_items.withColumn(
        "sale_hash", xxhash64(*REGION_MONTH_KEY, *SALE_KEY)
    )
    candidates = (
        hashed_items.groupBy("sale_hash")
        .agg(
            F.min("deal_amount").alias("lowest"), F.max("deal_amount").alias("highest")
        )
        .filter("lowest < highest")
    )
    return join_lookup(
        hashed_items, candidates.select("sale_hash"), ["sale_hash"], "left_semi"
    )


def find_amount_corrections(items: DataFrame) -> DataFrame:
    """Find sales whose amount changed between consecutive snapshots and is unambiguous in both."""
    snapshot_amounts = (
        _filter_correction_candidates(clean(items).filter(all_not_null("deal_date")))
        .groupBy(*SNAPSHOT_KEY, *SALE_KEY)
        .agg(
            F.min("deal_amount").alias("new_amount"),
            F.max("deal_amount").alias("highest"),
        )
        .filter("new_amount = highest")
    )
    sale_window = Window.partitionBy(*REGION_MONTH_KEY, *SALE_KEY).orderBy("fetched_at")
    changes = (
        snapshot_amounts.withColumn("old_amount", lag("new_amount").over(sale_window))
        .withColumn("earlier_at", lag("fetched_at").over(sale_window))
        .filter("old_amount != new_amount")
    )
    consecutive_snapshots = (
        build_snapshot_timeline(items)
        .filter(all_not_null("next_fetched_at"))
        .selectExpr(
            *REGION_MONTH_KEY,
            "fetched_at AS earlier_at",
            "next_fetched_at AS fetched_at",
        )
    )
    corrections = skew_safe_join(
        changes, consecutive_snapshots, consecutive_snapshots.columns, "left_semi"
    )
    return corrections.select(*SNAPSHOT_KEY, *SALE_KEY, "old_amount", "new_amount")


def compute_reporting_lag(items: DataFrame) -> DataFrame:
    """Summarize the days between a sale's contract date and its first listing, per region.

    Percentiles are exact. They keep one counter per distinct lag, so the date range bounds memory.
    """
    sale_keys = ["lawd_cd", *[column for column in SALE_KEY if column != "sgg_code"]]
    lag_days = datediff(utc_date(F.min("fetched_at")), "deal_date").alias("lag")
    return (
        accepted(items)
        .groupBy(*sale_keys)
        .agg(lag_days)
        .groupBy("lawd_cd")
        .agg(
            count("*").alias("n_sales"),
            avg("lag").alias("lag_avg"),
            expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)) AS lag_p50"),
            expr("int(percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)) AS lag_p90"),
            F.max("lag").alias("lag_max"),
            count_if(col("lag") > 60).alias("n_over_60"),
        )
    )


def compute_completeness_curve(items: DataFrame, n_days: int = 120) -> DataFrame:
    """Compute each month's item count, and its share of the latest count, by day after month end.

    Counts are running sums of snapshot deltas, which avoids joining days to snapshots.
    """
    month_end = last_day(month_start(col("deal_ymd")))
    previous_count = lag("count").over(
        Window.partitionBy(*REGION_MONTH_KEY).orderBy("fetched_at")
    )
    # Clamp snapshots before the curve to day 1, and those after it to one overflow day.
    day_no = greatest(datediff(utc_date("fetched_at"), month_end), lit(1))
    daily_deltas = (
        items.groupBy(*SNAPSHOT_KEY)
        .count()
        .select(
            "deal_ymd",
            when(month_end.isNotNull(), least(day_no, lit(n_days + 1))).alias("day_no"),
            previous_count.isNull().alias("is_first"),
            (col("count") - coalesce(previous_count, lit(0))).alias("growth"),
        )
        .filter("day_no IS NOT NULL")
        .groupBy("deal_ymd", "day_no")
        .agg(count_if("is_first").alias("regions"), F.sum("growth").alias("growth"))
    )
    day_series = explode(sequence(lit(1), lit(n_days))).alias("day_no")
    cumulative_window = Window.partitionBy("deal_ymd").orderBy("day_no")

    def running_sum(field: str) -> Column:
        return F.sum(expr(f"coalesce(changes[day_no].{field}, 0)")).over(
            cumulative_window
        )

    deltas_by_day = map_from_entries(
        collect_list(struct("day_no", struct("regions", "growth")))
    )
    return (
        daily_deltas.groupBy("deal_ymd")
        .agg(deltas_by_day.alias("changes"), F.sum("growth").alias("last_count"))
        .select("*", day_series)
        .select(
            "deal_ymd",
            "day_no",
            running_sum("regions").alias("n_regions"),
            running_sum("growth").alias("n_items"),
            (running_sum("growth") / col("last_count")).alias("share"),
        )
    )


def compute_late_changes(items: DataFrame) -> DataFrame:
    """Count changes per region-month since the daily job's final reload in the following month."""
    cutoff_date = add_months(month_start(col("deal_ymd")), 2)
    fetched_before_cutoff = when(
        utc_date("fetched_at") < cutoff_date, col("fetched_at")
    )
    snapshot_pairs = (
        items.select(*SNAPSHOT_KEY)
        .distinct()
        .groupBy(*REGION_MONTH_KEY)
        .agg(
            F.max(fetched_before_cutoff).alias("closing_snapshot"),
            F.max("fetched_at").alias("newest_snapshot"),
        )
        .filter("closing_snapshot < newest_snapshot")
    )
    joined_items = join_lookup(items, snapshot_pairs, REGION_MONTH_KEY)
    return (
        clean(joined_items.filter("fetched_at IN (closing_snapshot, newest_snapshot)"))
        .groupBy(*snapshot_pairs.columns, *TRADE_COLUMNS)
        .agg(
            expr("bool_or(fetched_at = closing_snapshot) AS in_closing"),
            expr("bool_or(fetched_at = newest_snapshot) AS in_newest"),
        )
        .groupBy(*snapshot_pairs.columns)
        .agg(
            expr("count_if(in_closing AND in_newest) AS n_kept"),
            expr("count_if(NOT in_closing) AS n_added"),
            expr("count_if(NOT in_newest) AS n_removed"),
        )
    )


def summarize_cancellations(items: DataFrame) -> DataFrame:
    """Compute the cancellation rate and the cancelled and active amounts per region-month."""
    flagged_items = items.withColumns(
        {"cancelled": is_cancelled(), "amount": amount(col("dealamount"))}
    )
    return flagged_items.groupBy(*REGION_MONTH_KEY).agg(
        count("*").alias("n_items"),
        count_if("cancelled").alias("n_cancelled"),
        expr("count_if(cancelled) / count(*) AS cancel_rate"),
        expr("coalesce(sum(amount) FILTER (WHERE cancelled), 0) AS cancelled_amount"),
        expr(
            "coalesce(sum(amount) FILTER (WHERE NOT cancelled), 0) AS standing_amount"
        ),
    )
