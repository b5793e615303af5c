"""Tests for string parsing, month keys and name normalization. Malformed values are synthetic."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, to_timestamp

from deedmill.functions import months, names, parsing
from deedmill.operators.cleaning import build_spec_columns
from tests.compare import assert_same_rows

CASES = {
    parsing.text: {
        " A ": "A",
        "  ": None,
        "": None,
        "\tA": "\tA",
        "A\u3000 ": "A\u3000",
    },
    parsing.whole_number: {
        " 05\t": 5,
        "+3": 3,
        "-1": -1,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "3.7", "3.0", "B1", "1 2", "", "１２", "\u00a05", "\x015"]
        ),
        **dict.fromkeys(["5\x01", "5\x7f", "5\x015", "1e2", "1_0", "1２3", "5.", "-"]),
    },
    parsing.amount: {
        "  82,500": 82_500,
        "1,234,567": 1_234_567,
        ",-1,,2, ": -12,
        "0": 0,
        **dict.fromkeys(["9,999,999,999", "1,250.5", "1, 250", ",", " ", "abc"]),
    },
    parsing.decimal: {
        " 84.97 ": 84.97,
        "1e2": 100.0,
        ".5": 0.5,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        **dict.fromkeys(
            ["84,97", "84.97㎡", "84f", "0x10p1", ".", "", "8d4", "84\x01", "1e"]
        ),
    },
    parsing.short_date: {
        " 24.02.29 ": datetime.date(2024, 2, 29),
        "99.12.31": datetime.date(2099, 12, 31),
        **dict.fromkeys(
            ["25.02.29", "25.13.01", "25.6.3", "2025.06.03", "25-06-03", "\t25.06.03"]
        ),
    },
    months.month_start: {
        "202505": datetime.date(2025, 5, 1),
        **dict.fromkeys(["202513", "202500", "20255", "2025-5", "202505 ", ""]),
    },
    names.spelling_key: {"Ｑuo Vrel\u3000２차": "quovrel2차", "\u1100\u1161 É": "가É"},
    names.name_stem: {"솔빛(2단지) 아파트": "솔빛2단지", "아파트": "아파트"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = {**CASES[function], None: None}
    values_df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert_same_rows(values_df.select("value", function(col("value"))), cases.items())


def test_date_from_parts_requires_integers_forming_a_valid_date(spark):
    cases = {
        ("2024", "02", " 29"): datetime.date(2024, 2, 29),
        ("+01000", "1", "1"): datetime.date(1000, 1, 1),
        ("1582", "10", "10"): datetime.date(1582, 10, 10),
        ("9999", "12", "31"): datetime.date(9999, 12, 31),
        ("2025", "2", "29"): None,
        ("2025", "4", "31"): None,
        ("2025", "13", "1"): None,
        ("25", "5", "1"): None,
        ("10000", "5", "1"): None,
        ("2025", "5", "1.0"): None,
        ("2025", None, "1"): None,
    }
    parts_df = spark.createDataFrame(list(cases), "y string, m string, d string")
    dates_df = parts_df.select(
        "*", parsing.date_from_parts(*map(col, parts_df.columns))
    )
    assert_same_rows(dates_df, [(*parts, date) for parts, date in cases.items()])


def test_previous_month_is_based_on_utc_date(spark):
    cases = {
        "2025-03-31T23:59:59+00:00": "202502",
        "2025-01-01T00:00:00+00:00": "202412",
        "2025-06-01T08:00:00+09:00": "202504",
    }
    timestamps_df = spark.createDataFrame(
        [(timestamp,) for timestamp in cases], "moment string"
    )
    month_keys_df = timestamps_df.select(
        "moment", months.previous_month_key(to_timestamp("moment"))
    )
    assert_same_rows(month_keys_df, cases.items())
    assert months.get_previous_month(datetime.date(2025, 3, 31)) == "202502"
    assert months.get_previous_month(datetime.date(2025, 1, 1)) == "202412"


def test_month_range_crosses_year_boundary():
    assert months.month_range("202411", "202502") == [
        "202411",
        "202412",
        "202501",
        "202502",
    ]
    assert months.format_month_range(["202502", "202411"]) == "202411-202502"


@pytest.mark.parametrize(
    "bounds", [("202502", "202501"), ("202513", "202601"), ("2025", "202601")]
)
def test_month_range_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        months.month_range(*bounds)


def test_build_spec_columns_applies_rules_and_rejects_unknown_ones(spark):
    items_df = spark.createDataFrame([(" 1,200 ", " x ")], "price string, note string")
    cleaned_df = items_df.select(
        build_spec_columns([["price", "won", "amount"], ["note", "remark", "text"]])
    )
    assert cleaned_df.first().asDict() == {"won": 1200, "remark": "x"}
    with pytest.raises(ValueError, match="unknown rule"):
        build_spec_columns([("price", "won", "money")])
