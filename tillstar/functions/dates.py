"""Sale date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-two-digit-year: the day is one or two digits, or a space and a
# digit 1-9 (a space-padded day); the month is one or two digits.
DMY_PATTERN = r"\A([0-9]{1,2}| [1-9])-([0-9]{1,2})-([0-9]{2})\z"
# ISO year-month-day with exactly four, two and two digits.
ISO_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Two-digit years below this pivot are 20xx, the rest 19xx.
CENTURY_PIVOT = 69


def parse_sale_date(raw: Column) -> Column:
    """Calendar date from 'd-m-yy' or 'yyyy-mm-dd' text, null when unreadable.

    The whole text must match one of the two shapes and name a real Gregorian
    day; years 69-99 are 1969-1999 and 00-68 are 2000-2068. A regular
    expression checks the shape; Spark's date parser then checks the day
    (its 'yy' reads every two-digit year as 20xx, so late years move back a
    century; February 29th exists in both centuries of each such year).
    """
    dmy = F.try_to_date(F.ltrim(raw), "d-M-yy")
    dmy = F.when(F.year(dmy) >= 2000 + CENTURY_PIVOT, F.add_months(dmy, -1200)).otherwise(dmy)
    return (
        F.when(raw.rlike(DMY_PATTERN), dmy)
        .when(raw.rlike(ISO_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar parts of a date, as published in the date dimension.

    Weekday names are English whatever the locale; week_of_year is the ISO
    8601 week while year stays the calendar year.
    """
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "day_of_week": F.date_format(date, "EEEE"),
        "week_of_year": F.weekofyear(date),
    }
