"""Month keys (``YYYYMM``) and UTC dates, independent of the session time zone."""

import datetime
import itertools
import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    unix_seconds,
    when,
)

from deedmill.functions.parsing import whole_number

_MONTH_KEY_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_key(date: Column | str) -> Column:
    """Format a date as ``YYYYMM`` using arithmetic, which is faster than ``date_format``."""
    return lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def batch_month() -> Column:
    """Cast ``deal_ymd`` to an integer log partition key. Non-integers go to the null partition."""
    return whole_number(col("deal_ymd")).alias("batch_month")


def in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Build a filter on ``(year, month)`` pairs that allows partition and row group pruning."""
    months_by_year = itertools.groupby(sorted(months), key=lambda pair: pair[0])
    predicates = [
        f"year = {year:d} AND month IN ({', '.join(f'{month:d}' for _, month in pairs)})"
        for year, pairs in months_by_year
    ]
    return expr(" OR ".join(predicates) or "false")


def previous_month_key(timestamp: Column | str) -> Column:
    """Return the key of the month before ``timestamp``, which a run at that time loads."""
    return month_key(add_months(utc_date(timestamp), -1))


def month_start(key: Column) -> Column:
    """Return the first day of a ``YYYYMM`` month, or null if the key is invalid."""
    year = key.substr(1, 4).try_cast("int")
    month = key.substr(5, 2).try_cast("int")
    return when(key.rlike(rf"\A{_MONTH_KEY_PATTERN}\z"), make_date(year, month, lit(1)))


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_year_month(index: Column) -> list[Column]:
    """Convert a :func:`month_index` to ``year`` and ``month`` columns."""
    return [
        floor(index / 12).cast("int").alias("year"),
        (pmod(index, 12) + 1).alias("month"),
    ]


def parse_month(key: str) -> tuple[int, int]:
    """Parse a ``YYYYMM`` job parameter into ``(year, month)``."""
    if not re.fullmatch(_MONTH_KEY_PATTERN, key):
        raise ValueError(f"{key!r} is not a month written as YYYYMM")
    return int(key[:4]), int(key[4:])


def month_range(first: str, last: str) -> list[str]:
    """Return all month keys from ``first`` to ``last``, inclusive."""
    start, end = (
        year * 12 + month - 1 for year, month in map(parse_month, (first, last))
    )
    if start > end:
        raise ValueError(f"the first month {first} lies after the last month {last}")
    return [f"{index // 12:04d}{index % 12 + 1:02d}" for index in range(start, end + 1)]


def format_month_range(months: Collection[str]) -> str:
    """Format the months as a load ID, such as ``202505`` or ``202501-202604``."""
    first = min(months, key=parse_month)
    last = max(months, key=parse_month)
    return first if first == last else f"{first}-{last}"


def get_previous_month(run_date: datetime.date) -> str:
    """Return the key of the month before ``run_date``, which a run on that date loads."""
    return f"{run_date.replace(day=1) - datetime.timedelta(days=1):%Y%m}"
