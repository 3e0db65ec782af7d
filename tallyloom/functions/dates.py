"""Strict date parsing and calendar labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    concat,
    date_format,
    lit,
    monthname,
    regexp_replace,
    struct,
    trunc,
    try_to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from tallyloom.functions import ColumnOrName, as_column

DATE_FORMATS = ("yyyyMMdd", "yyyy/MM/dd", "yyyy-MM-dd")
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date that exactly matches one of the numeric formats; return null otherwise."""
    text = as_column(text)
    regex_by_format = {
        fmt: "^" + re.sub("[yMd]", "[0-9]", re.escape(fmt)) + r"\z" for fmt in formats
    }
    return coalesce(
        *[
            when(text.rlike(regex), try_to_date(text, fmt))
            for fmt, regex in regex_by_format.items()
        ]
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp; return null if invalid.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    text = as_column(text)
    with_zone = (
        when(
            text.rlike(
                _ISO_DATE_PATTERN + _ISO_TIME_PATTERN + _ISO_ZONE_PATTERN + r"\z"
            ),
            text,
        )
        .when(
            text.rlike(_ISO_DATE_PATTERN + _ISO_TIME_PATTERN + r"\z"),
            concat(text, lit("Z")),
        )
        .when(text.rlike(_ISO_DATE_PATTERN + r"\z"), concat(text, lit("T00:00Z")))
    )
    with_seconds = regexp_replace(with_zone, r"^(.{16})(?=[Z+-])", "$1:00")
    return with_seconds.try_cast("timestamp")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: ColumnOrName, shift_years: int = 0) -> Column:
    """Truncate a date to the first day of its month, optionally shifted by `shift_years`."""
    first_day = trunc(day, "month")
    return add_months(first_day, 12 * shift_years) if shift_years else first_day


def period_label(
    day: ColumnOrName, fmt: str = "yyyy_MM", shift_years: int = 0
) -> Column:
    """Format a date's month as a label such as `2021_03`, optionally shifted by `shift_years`."""
    return date_format(month_start(day, shift_years), fmt)


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def calendar_parts(day: ColumnOrName) -> Column:
    """Return a struct of year, month, abbreviated month name, ISO week and weekday (Monday is 0)."""
    return struct(
        year(day).alias("year"),
        F.month(day).alias("month"),
        monthname(day).alias("month_name"),
        weekofyear(day).alias("iso_week"),
        weekday(day).alias("weekday"),
    )


def one_hot_month(day: ColumnOrName) -> Column:
    """One-hot encode a date's month as a 12-element array, starting with January."""
    month = F.month(day)
    return array(
        *[(month == month_number).cast("int") for month_number in range(1, 13)]
    )
