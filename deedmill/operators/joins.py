"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, struct
from pyspark.sql.types import AtomicType, BinaryType, StringType

from deedmill.workspace import checkpoint_with_metric

# Session config key and default value for the maximum size of a broadcast lookup.
BROADCAST_BYTES_CONF = "spark.deedmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys``. ``left`` may have hot keys; ``right`` must not.

    Adaptive query execution splits a skewed partition only if both sides are shuffled solely for
    the join and no downstream operator reuses that partitioning. A null-safe join shuffles on
    derived expressions that no adjacent aggregate or window shares, so the split always applies.
    """
    key_aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def prepare_lookup_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`prepare_lookup`, but also return an aggregate ``metric`` from the same pass."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
        or not isinstance(field.dataType, AtomicType)
    ]
    metrics = struct(F.sum(expr(" + ".join(size_exprs))), metric)
    checkpointed_df, (n_bytes, metric_value) = checkpoint_with_metric(df, metrics)
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        broadcast(checkpointed_df)
        if (n_bytes or 0) <= threshold
        else checkpointed_df.hint("merge")
    ), metric_value


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, estimate its size in the same pass, and add a broadcast hint if it fits.

    Without the hint, Spark only detects that an aggregate is small after it has also shuffled the
    large side of the join.
    """
    return prepare_lookup_with_metric(df, count("*"))[0]


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join: broadcast ``lookup`` if it fits, else use a skew-safe merge join."""
    return skew_safe_join(df, prepare_lookup(lookup), keys, how)
