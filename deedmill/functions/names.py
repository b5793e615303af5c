"""Normalized keys for matching spelling variants of apartment complex names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, translate

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The Korean word for "apartment", an optional suffix on complex names.
_GENERIC_SUFFIX_PATTERN = r"(?<=.)아파트\z"


def _normalize_nfkc(name: Column) -> Column:
    """Apply Unicode NFKC normalization with a pandas UDF, since Spark has no built-in for it."""

    @pandas_udf("string")
    def nfkc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    return nfkc(name)


def spelling_key(name: Column) -> Column:
    """Normalize a name's Unicode form, width and ASCII case, and remove ASCII whitespace."""
    lowercased = translate(_normalize_nfkc(name), _ASCII_UPPER, _ASCII_UPPER.lower())
    return regexp_replace(lowercased, r"\s+", "")


def name_stem(name: Column) -> Column:
    """Return a looser :func:`spelling_key` that also strips punctuation and the generic suffix."""
    alphanumeric = regexp_replace(lower(_normalize_nfkc(name)), r"[^\p{L}\p{N}]+", "")
    return regexp_replace(alphanumeric, _GENERIC_SUFFIX_PATTERN, "")
