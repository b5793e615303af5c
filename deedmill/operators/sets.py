"""Compare two sets of rows in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit


def membership(new: DataFrame, old: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows of both inputs with null-safe ``in_new`` and ``in_old`` flags.

    Uses an aggregation instead of a join so that duplicates are combined before the shuffle.
    """
    combined = new.select(*columns, lit(True).alias("is_new")).unionByName(
        old.select(*columns, lit(False).alias("is_new"))
    )
    return combined.groupBy(*columns).agg(
        bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old")
    )
