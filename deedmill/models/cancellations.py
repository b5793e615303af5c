"""Logistic regression model of the risk that a listed sale is cancelled."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    trim,
)

from deedmill.functions.deals import DIRECT_DEAL, is_cancelled
from deedmill.functions.parsing import text, whole_number
from deedmill.operators.cleaning import clean
from deedmill.operators.joins import join_lookup
from deedmill.schemas import REGION_MONTH_KEY, SALE_KEY
from deedmill.workspace import checkpoint


def _bucketize_deviation(value: Column, usual: int, width: int, reach: int) -> Column:
    """Return ``floor((value - usual) / width)`` clipped to ``[-reach, reach]``, or 0 if null."""
    bucket = floor((coalesce(value.cast("double"), lit(usual)) - usual) / width)
    return least(greatest(bucket, lit(-reach)), lit(reach))


def _build_examples(items: DataFrame) -> DataFrame:
    """Build each item's label and features (``traits``), which never use a cancellation field."""
    listing_key = [*REGION_MONTH_KEY, *SALE_KEY, "block_name"]
    listings = clean(items).withColumn("block_name", text(col("aptdong")))
    # A cancelled sale is often refiled, so a duplicate listing of the same unit is predictive.
    duplicates = listings.groupBy(*listing_key).count().filter("count > 1")
    features = [
        trim("dealinggbn").eqNullSafe(DIRECT_DEAL),
        isnotnull("count"),
        _bucketize_deviation(
            whole_number(col("buildyear")), usual=2000, width=5, reach=10
        ),
        _bucketize_deviation(col("floor_no"), usual=10, width=5, reach=10),
        _bucketize_deviation(col("exclusive_area"), usual=85, width=30, reach=4),
    ]
    return join_lookup(listings, duplicates, listing_key, "left").select(
        "item_id",
        "deal_ymd",
        is_cancelled().alias("cancelled"),
        array(*[feature.cast("int") for feature in features]).alias("traits"),
    )


def score_items(items: DataFrame, first_month: str) -> DataFrame:
    """Train on the items listed for months before ``first_month`` and score the rest.

    The features are coarsely bucketed, so any number of items aggregates to a bounded table of
    weighted examples, and the training iterations never rescan the items.
    """
    examples = _build_examples(items)
    is_training = col("deal_ymd") < first_month
    weighted_examples = checkpoint(
        examples.filter(is_training).groupBy("traits", "cancelled").count()
    )
    class_counts = dict(weighted_examples.groupBy("cancelled").sum("count").collect())
    if len(class_counts) < 2:
        risk = lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    else:
        features = array_to_vector(col("traits"))
        label = col("cancelled").cast("double")
        training_df = weighted_examples.withColumns(
            {"features": features, "label": label}
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            training_df
        )
        terms = [
            float(weight) * col("traits")[i]
            for i, weight in enumerate(model.coefficients)
        ]
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return examples.filter(~is_training).select(
        "item_id", "cancelled", risk.alias("risk")
    )
