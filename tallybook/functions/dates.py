"""Parse manually entered dates and timestamps. Invalid dates return null instead of raising an error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, month, replace, trunc, when, year

# Year, month and day, separated by either hyphens or slashes; leading zeros are optional for month and day.
_DATE_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
# The only accepted ship date format.
_SHIP_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return when(
        text.rlike(rf"\A{pattern}\z"),
        replace(text, lit("/"), lit("-")).try_cast(data_type),
    )


def pack_date(text: Column) -> Column:
    """Parse a pack date in ``yyyy-M-d`` or ``yyyy/M/d`` format."""
    return _parse(text, _DATE_PATTERN, "date")


def parse_sheet_timestamp(text: Column) -> Column:
    """Parse a timestamp given as a ``pack_date`` date, optionally followed by ``H:mm`` or ``H:mm:ss``."""
    return _parse(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?", "timestamp_ntz")


def stored_time(text: Column) -> Column:
    """Parse like ``parse_sheet_timestamp``, also accepting other systems' fractional seconds and ``T`` separator."""
    return _parse(
        text, rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]+)?)?", "timestamp_ntz"
    )


def matches_ship_date_format(text: Column) -> Column:
    """Check whether the text matches the ``yyyy-MM-dd`` format, without validating the date."""
    return text.rlike(rf"\A{_SHIP_DATE_PATTERN}\z")


def parse_ship_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _parse(text, f"(?!0000){_SHIP_DATE_PATTERN}", "date")


def day_of(time: str) -> Column:
    """Return the date of a timestamp column, independent of the session time zone."""
    return col(time).cast("date")


def month_of(time: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return trunc(day_of(time), "month")


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def days_until(end_date: date, start_date: Column) -> Column:
    """Count calendar days from ``start_date`` to ``end_date``; negative if ``start_date`` is later."""
    return datediff(lit(end_date), start_date)


def months_until(end_date: date, start_date: Column | str) -> Column:
    """Count calendar months from ``start_date`` to ``end_date``; negative if ``start_date`` is in a later month."""
    return (end_date.year - year(start_date)) * 12 + end_date.month - month(start_date)
