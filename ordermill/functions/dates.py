"""Column expressions for dates stored as free text in the source. None depends on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import as_column, strip

# Date range of the full extract; reports default to this period.
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"


def real_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def intended_date(text: Column | str) -> Column:
    """Parse a date leniently, returning null if it cannot be parsed.

    Accepts surrounding whitespace, a time component, missing leading zeros and ``d/M/yyyy``.
    """
    year_first = F.regexp_replace(
        strip(text), r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])", "$3-$2-$1"
    )
    date_pattern = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return F.regexp_extract(
        year_first, rf"\A({date_pattern})({_TIME_PATTERN})?\z", 1
    ).try_cast("date")


def parse_year_month(text: Column | str) -> Column:
    """Return the ``yyyy-MM`` of a valid ``yyyy-MM-dd`` date, otherwise null."""
    return F.when(real_date(text).isNotNull(), F.substring(text, 1, 7))


def signup_cohort(text: Column | str = "signup_date") -> Column:
    """Return the ``yyyy-MM`` of a valid ``yyyy-MM-dd`` date with an optional time component, otherwise null."""
    text = as_column(text)
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}({_TIME_PATTERN})?\z") & is_valid_date,
        F.substring(text, 1, 7),
    )


def to_month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def date_to_month_index(day: date) -> int:
    """Return the month index of a Python date, matching :func:`to_month_index`."""
    return day.year * 12 + day.month - 1


def month_label(number: Column | str) -> Column:
    """Format a month index from :func:`to_month_index` as ``yyyy-MM``."""
    number = as_column(number)
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def _epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_epoch_period(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        _epoch_period(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
