"""Column rules: price, date, quantity, IDs and calendar parts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions import (calendar_columns, cast_quantity, clean_price, is_plain_digits,
                                parse_sale_date, price_marker)


def _apply(spark, fn, values, out_type="string"):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


PRICES = [
    ("$1,234.56", Decimal("1234.56")), ("5.", Decimal("5")), ("-10.00", Decimal("10")),
    ("12,50", Decimal("1250")), ("1.234,56", Decimal("1.23456")), ("1e3", Decimal("13")),
    ("Rs. 100", Decimal("0.1")), ("150USD", Decimal("150")), ("150EUR", Decimal("150")),
    ("N/A", Decimal("0")), ("", Decimal("0")), (None, Decimal("0")),
    ("1.2.3", None), (".", None), ("9999999999999", None), ("1.2345675", Decimal("1.234568")),
    ("٣٤", Decimal("0")),  # Arabic-Indic digits are not ASCII digits: stripped like any text
]


@pytest.mark.parametrize("raw,expected", PRICES)
def test_clean_price(spark, raw, expected):
    got = _apply(spark, clean_price, [raw])[0]
    assert got == expected


DATES = [
    ("15-03-23", dt.date(2023, 3, 15)), ("5-3-23", dt.date(2023, 3, 5)),
    (" 5-3-23", dt.date(2023, 3, 5)), ("23-01-01", dt.date(2001, 1, 23)),
    ("2023-01-01", dt.date(2023, 1, 1)), ("01-01-68", dt.date(2068, 1, 1)),
    ("01-01-69", dt.date(1969, 1, 1)), ("29-02-96", dt.date(1996, 2, 29)),
    ("29-02-00", dt.date(2000, 2, 29)), ("29-02-23", None), ("15-03-2023", None),
    ("15/03/23", None), ("015-03-23", None), ("2023-1-1", None), ("2023-02-30", None),
    ("not-a-date", None), ("", None), (None, None), ("31-02-99", None), ("15-03-23 ", None),
    ("15-03-23\n", None), ("  5-3-23", None), ("00-01-23", None),
]


@pytest.mark.parametrize("raw,expected", DATES)
def test_parse_sale_date(spark, raw, expected):
    assert _apply(spark, parse_sale_date, [raw])[0] == expected


QUANTITIES = [("5", 5), ("+5", 5), ("-3", -3), ("007", 7), (" 4 ", 4), ("2.0", None),
              ("2.5", None), ("two", None), ("3000000000", None), ("", None), (None, None),
              ("2147483647", 2147483647), ("-2147483648", -2147483648)]


@pytest.mark.parametrize("raw,expected", QUANTITIES)
def test_cast_quantity(spark, raw, expected):
    assert _apply(spark, cast_quantity, [raw])[0] == expected


def test_plain_digit_ids(spark):
    values = ["1", "0", "007", "-1", "1.0", "", None, " 1", "1\n", "R12", "S-5", "١٢"]
    assert _apply(spark, is_plain_digits, values) == [True, True, True] + [False] * 9


def test_price_marker(spark):
    values = ["150USD", "USD 150", "$1,234.56", "N/A", "-10.00", "£5"]
    assert _apply(spark, price_marker, values) == ["USD", "USD", "$", "N/A", "", "£"]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2020, 12, 31),),
                                (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]).collect()
    assert [(r.day_of_week, r.week_of_year, r.quarter, r.year) for r in rows] == [
        ("Sunday", 52, 1, 2023), ("Thursday", 53, 4, 2020), ("Monday", 1, 4, 2024)]
