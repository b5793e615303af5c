"""Entity resolution for apartment complex names.

Names are always matched on a shared blocking key, never by comparing all pairs in a district.
The matches are then clustered transitively with connected components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    length,
    lit,
    log,
    nullif,
    overlay,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from deedmill.functions.deals import (
    has_valid_amount,
    has_valid_area,
    all_not_null,
    unit_price,
)
from deedmill.functions.names import name_stem, spelling_key
from deedmill.functions.parsing import text
from deedmill.operators.components import connected_components, build_star_edges
from deedmill.operators.joins import skew_safe_join
from deedmill.schemas import COMPLEX_KEY, DISTRICT_KEY
from deedmill.workspace import checkpoint

_SPELLING_KEY = ["lawd_cd", "umd_name", "apt_name"]

# In shorter names, a one-character difference indicates a different name rather than a typo.
_MIN_TYPO_LENGTH = 5
# Minimum count and fraction of exact floor areas that an old and a new name must share.
_MIN_SHARED_AREAS = 2
_MIN_AREA_OVERLAP = 0.5
# Maximum change in mean log price per square metre across a rename.
_MAX_PRICE_SHIFT = 0.3


def group_spellings(items: DataFrame) -> DataFrame:
    """Group a region's spellings that share a complex code, or a district and normalized name.

    A spelling is identified by its lowest item id, and a group by its lowest spelling id.
    """
    spelling_codes = checkpoint(
        items.groupBy(
            "lawd_cd",
            text(col("umdnm")).alias("umd_name"),
            text(col("aptnm")).alias("apt_name"),
            text(col("aptseq")).alias("complex_code"),
        )
        .agg(F.min("item_id").alias("item_id"))
        .filter(all_not_null("umd_name", "apt_name"))
    )
    spellings = checkpoint(
        spelling_codes.groupBy(*_SPELLING_KEY)
        .agg(F.min("item_id").alias("node"))
        .withColumn("key", spelling_key(col("apt_name")))
    )
    node_codes = skew_safe_join(
        spelling_codes.filter(all_not_null("complex_code")), spellings, _SPELLING_KEY
    )
    edges = build_star_edges(
        node_codes, ["lawd_cd", "complex_code"], "node"
    ).unionByName(build_star_edges(spellings, ["lawd_cd", "umd_name", "key"], "node"))
    grouped = skew_safe_join(
        spellings, connected_components(edges), ["node"], "left"
    ).select(*_SPELLING_KEY, coalesce("component", "node").alias("group_id"))
    group_sizes = grouped.groupBy("group_id").agg(count("*").alias("n_spellings"))
    return skew_safe_join(grouped, group_sizes, ["group_id"])


def _find_typo_edges(unit_types: DataFrame) -> DataFrame:
    """Link names that share a floor area and match after deleting at most one character from each.

    Digits are never deleted, because they distinguish the phases of a development.
    """
    stem = col("node.stem")

    def hash_deletion_variant(position: Column) -> Column:
        is_digit = stem.substr(position, lit(1)).between("0", "9")
        return xxhash64(
            when(is_digit, stem).otherwise(overlay(stem, lit(""), position, 1))
        )

    # The position past the last character produces the key of the unmodified name.
    keys = array_distinct(
        transform(sequence(lit(1), length(stem) + 1), hash_deletion_variant)
    )
    keyed = unit_types.filter(length(stem) >= _MIN_TYPO_LENGTH).withColumn(
        "key", explode(keys)
    )
    return build_star_edges(keyed, [*DISTRICT_KEY, "area", "key"], "node")


def _find_rename_edges(unit_types: DataFrame) -> DataFrame:
    """Link each name to the predecessor that last sold the same unit types before it appeared.

    Each exact floor area in a district has a timeline of name start and end events, with one row
    per day. Each start event votes for the latest end event before it. An edge requires enough
    votes, similar prices, and no better successor for the same former name.
    """
    name_stats = unit_types.groupBy("node").agg(
        F.min("first_date").alias("began"),
        F.max("last_date").alias("ended"),
        count("*").alias("n_areas"),
    )
    dated_units = skew_safe_join(unit_types, name_stats, ["node"]).filter(
        all_not_null("began")
    )
    day_key = [*DISTRICT_KEY, "area", "day"]
    end_event = struct("n_deals", "node", "n_areas", "log_price")
    events = stack(lit(2), col("ended"), end_event, col("began")).alias("day", "ending")
    area_window = Window.partitionBy(*DISTRICT_KEY, "area").orderBy("day")
    preceding_days = area_window.rowsBetween(Window.unboundedPreceding, -1)
    timeline = (
        dated_units.select(*DISTRICT_KEY, "area", events)
        .groupBy(*day_key)
        .agg(F.max("ending").alias("ending"))
        .select(
            *day_key,
            last("ending", ignorenulls=True).over(preceding_days).alias("former"),
        )
        .filter(all_not_null("former"))
    )
    return (
        skew_safe_join(dated_units.withColumnRenamed("began", "day"), timeline, day_key)
        .groupBy("node", col("former.node").alias("b"))
        .agg(
            count("*").alias("votes"),
            expr("count(*) / min(least(n_areas, former.n_areas)) AS overlap"),
            expr("abs(avg(log_price - former.log_price)) AS shift"),
        )
        .filter(f"votes >= {_MIN_SHARED_AREAS} AND overlap >= {_MIN_AREA_OVERLAP}")
        .filter(f"shift <= {_MAX_PRICE_SHIFT}")
        .groupBy("b")
        .agg(expr("max(struct(votes, -shift, node)).node AS a"))
    )


def resolve_current_names(trades: DataFrame) -> DataFrame:
    """Map every name in the curated history to the ``current_name`` of its complex.

    With no complex code available, names in a district are linked by a shared stem, a one-character
    typo, or a rename inferred from unit types and prices. ``relation`` is ``current``,
    ``spelling`` (same stem), ``former`` (ended before the current name began) or ``variant``.
    """
    log_price = when(has_valid_amount() & has_valid_area(), log(unit_price()))
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    stem = coalesce(nullif(name_stem(col("apt_name")), lit("")), "apt_name").alias(
        "stem"
    )
    sales_by_area = checkpoint(
        trades.filter(all_not_null(*COMPLEX_KEY))
        .groupBy(
            *COMPLEX_KEY, when(has_valid_area(), col("exclusive_area")).alias("area")
        )
        .agg(
            count("*").alias("n_deals"),
            F.min("deal_date").alias("first_date"),
            F.max("deal_date").alias("last_date"),
            avg(log_price).alias("log_price"),
        )
        .withColumn("node", struct(*DISTRICT_KEY, stem))
    )
    weighted_mean_expr = (
        "sum(log_price * n_deals) / sum(n_deals) FILTER (WHERE log_price IS NOT NULL)"
    )
    unit_types = checkpoint(
        sales_by_area.filter(all_not_null("area"))
        .groupBy("node", *DISTRICT_KEY, "area")
        .agg(
            F.sum("n_deals").alias("n_deals"),
            *date_aggs,
            expr(weighted_mean_expr).alias("log_price"),
        )
    )
    components = connected_components(
        _find_typo_edges(unit_types).unionByName(_find_rename_edges(unit_types))
    )
    spellings = sales_by_area.groupBy("node", *COMPLEX_KEY).agg(
        F.sum("n_deals").alias("n_deals"), *date_aggs
    )
    members = checkpoint(
        skew_safe_join(spellings, components, ["node"], "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    current_names = (
        members.groupBy("component", "node")
        .agg(
            *date_aggs,
            F.sum("n_deals").alias("n_deals"),
            expr("max(struct(n_deals, apt_name)).apt_name AS name"),
        )
        .groupBy("component")
        .agg(expr("max(struct(last_date, n_deals, node, first_date, name)) AS current"))
    )
    relation = (
        when(col("apt_name") == col("current.name"), "current")
        .when(col("node") == col("current.node"), "spelling")
        .when(col("last_date") < col("current.first_date"), "former")
        .otherwise("variant")
    )
    return skew_safe_join(members, current_names, ["component"]).select(
        *COMPLEX_KEY,
        col("current.name").alias("current_name"),
        relation.alias("relation"),
        "n_deals",
        "first_date",
        "last_date",
    )
