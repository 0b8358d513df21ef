"""Strict date parsing. Malformed strings and invalid calendar dates parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.text import ColumnOrName, as_column, matches

_YEAR = "(?!0000)([0-9]{4})"
_TWO_DIGITS = "([0-9]{2})"

# Two-digit years at or above the pivot are parsed as 19xx.
_CENTURY_PIVOT = "69"


def _parse_date(text: ColumnOrName, pattern: str, iso_template: ColumnOrName) -> Column:
    return F.when(
        matches(text, pattern),
        F.regexp_replace(text, F.lit(pattern), F.lit(iso_template)).try_cast("date"),
    )


def compact_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd date."""
    return _parse_date(text, f"{_YEAR}{_TWO_DIGITS}{_TWO_DIGITS}", "$1-$2-$3")


def day_first_date(text: ColumnOrName) -> Column:
    """Parse a dd/MM/yyyy date."""
    return _parse_date(text, f"{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR}", "$3-$2-$1")


def short_date(text: ColumnOrName) -> Column:
    """Parse a ddMMyy date, treating years 69 to 99 as 19xx."""
    iso_template = F.when(
        F.substring(text, 5, 2) >= _CENTURY_PIVOT, "19$3-$2-$1"
    ).otherwise("20$3-$2-$1")
    return _parse_date(text, _TWO_DIGITS * 3, iso_template)


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(timestamp, "yyyy-MM")


def next_business_day(day: Column) -> Column:
    """Return the first weekday (Monday to Friday) after `day`."""
    friday = 4
    return F.when(F.weekday(day) >= friday, F.next_day(day, "Mon")).otherwise(
        F.date_add(day, 1)
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key whose ascending order puts the latest timestamp first."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - as_column(timestamp)
