"""Helpers for ``yyyy-MM`` month keys and run timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from tallyback.functions.text import quoted


def month_key(name: str) -> Column:
    """Format a date or ``timestamp_ntz`` column as ``yyyy-MM``."""
    return expr(f"substr(string(date({quoted(name)})), 1, 7)")


def month_number(name: str) -> Column:
    """Convert a month key to a sequential month index, or null if the key is malformed."""
    key = quoted(name)
    return expr(rf"""CASE WHEN {key} RLIKE r'^\d{{4}}-(?:0[1-9]|1[0-2])\z'
                  THEN int(substr({key}, 1, 4)) * 12 + int(substr({key}, 6)) - 1 END""")


def month_of_number(name: str) -> Column:
    """Convert a month index to a month key. Inverse of ``month_number``."""
    month_index = quoted(name)
    return expr(
        f"substr(string(make_date(int({month_index} div 12), {month_index} % 12 + 1, 1)), 1, 7)"
    )


def month_distance(end_month: str, start_month: str) -> Column:
    """Return the number of months between two month keys, or null if either is null or malformed."""
    return (month_number(end_month) - month_number(start_month)).cast("double")


def month_literal(month: str | None) -> Column:
    """Return a month key as a literal column. ``None`` becomes a typed null, which matches no month."""
    return lit(month).cast("string")


def month_start(month: str) -> Column:
    """Return the start of a month as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{month}-01'")


def to_month_number(month: str) -> int:
    """Convert a month key to a month index. Python equivalent of ``month_number``."""
    year, calendar_month = map(int, month.split("-"))
    return year * 12 + calendar_month - 1


def to_month_key(month_index: int) -> str:
    """Convert a month index to a month key. Python equivalent of ``month_of_number``."""
    year, month_offset = divmod(month_index, 12)
    return f"{year:04}-{month_offset + 1:02}"


def audit_timestamp(run_time: datetime) -> Column:
    """Return the run's wall-clock time as a literal, independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{run_time.replace(tzinfo=None).isoformat()}'")
