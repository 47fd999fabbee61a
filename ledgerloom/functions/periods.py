"""Calendar expressions that are independent of the session time zone and system locale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    substring_index,
)

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MONTH_COLUMNS = tuple(name.lower() for name in MONTH_NAMES)
QUARTER_NAMES = ("Q1", "Q2", "Q3", "Q4")


def month_numbers() -> Column:
    """Return an array of the month numbers 1 to 12."""
    return sequence(lit(1), lit(12))


def month_end(year: Column, month_number: Column) -> Column:
    """Return the last day of the month."""
    return last_day(make_date(year, month_number, lit(1)))


def is_month_end(day: Column) -> Column:
    """Check whether the date is the last day of its month."""
    return day == last_day(day)


def month_name(month_number: Column) -> Column:
    """Return the abbreviated month name, ``Jan`` to ``Dec``."""
    return get(lit(list(MONTH_NAMES)), month_number - 1)


def quarter_name(day: Column) -> Column:
    """Return the quarter name, ``Q1`` to ``Q4``, or null if the date is null."""
    return get(lit(list(QUARTER_NAMES)), quarter(day) - 1)


def year_month(day: Column) -> Column:
    """Format the date as ``yyyy-MM``."""
    return substring_index(day.cast("string"), "-", 2)


def period_columns(day: Column) -> dict[str, Column]:
    """Derive ``year``, ``quarter`` and ``month_number`` from a date, for use in ``withColumns``."""
    return {
        "year": F.year(day),
        "quarter": quarter_name(day),
        "month_number": month(day),
    }


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``datetime`` literal would be converted using the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
