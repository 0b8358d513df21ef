"""Parse the duration formats found in timesheets into integer nanoseconds.

Sums of zero-scale decimals are exact and order-independent, so totals, ranks and rounding don't
depend on partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.numbers import rounded_ratio
from glasshouse.functions.text import (
    ColumnOrName,
    as_column,
    map_lookup,
    matches,
    strip,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
_NANOS_PER_SECOND = 1_000_000_000
_NANOS_PER_HOUR = HOUR * _NANOS_PER_SECOND
_SECONDS_TYPE = "decimal(27,12)"
_NANOS_TYPE = "decimal(24,0)"

_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_NUMBER_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_CLOCK_PATTERN = (
    r"\A(?:([0-9]+) days? )?([0-9]+):([0-5][0-9]):([0-5][0-9](?:\.[0-9]+)?)\z"
)
_ISO_DURATION_PATTERN = rf"\APT(?=.)(?:({_NUMBER_PATTERN})H)?(?:({_NUMBER_PATTERN})M)?(?:({_NUMBER_PATTERN})S)?\z"
_UNIT_TERM_PATTERN = rf"({_NUMBER_PATTERN}) *(h|min|m|s) *"
_UNIT_SECONDS = {"h": HOUR, "min": MINUTE, "m": MINUTE, "s": 1}

# Spreadsheet serial dates count from this epoch and incorrectly treat 1900 as a leap year (serial 60 is 29 February).
_SPREADSHEET_EPOCH = date(1899, 12, 30)
_FAKE_LEAP_DAY_SERIAL = 60


def parse_entry_nanos(cell_type: Column, value: Column) -> Column:
    """Parse a loaded timedelta, time, datetime or text cell into nanoseconds. Unitless numbers return null."""
    cell_date = F.substring(value, 1, 10).try_cast("date")
    seconds = (
        F.when(cell_type == "timedelta", value.try_cast(_SECONDS_TYPE))
        .when(
            (cell_type == "time") & matches(value, _TIME_OF_DAY_PATTERN),
            _parse_time_of_day(value),
        )
        .when(
            (cell_type == "datetime")
            & matches(
                value, f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}"
            ),
            _seconds_since_month_start(cell_date, _parse_time_of_day(value)),
        )
        .when(cell_type == "text", _parse_duration_seconds(strip(value)))
    )
    return _to_nanos(seconds)


def parse_workbook_nanos(cell_type: Column, value: Column) -> Column:
    """Parse a workbook duration, date or text cell into nanoseconds. Serial values are first rounded to seconds."""
    serial_seconds = F.rint(value.try_cast("double") * DAY).try_cast("bigint")
    serial = F.floor(serial_seconds / DAY).try_cast("int")
    offset = F.when(
        serial.between(0, _FAKE_LEAP_DAY_SERIAL - 1), F.greatest(serial, F.lit(1)) + 1
    ).otherwise(serial)
    cell_date = F.date_add(F.lit(_SPREADSHEET_EPOCH), offset)
    seconds = (
        F.when(cell_type == "duration", serial_seconds.try_cast(_SECONDS_TYPE))
        .when(
            cell_type == "date",
            _seconds_since_month_start(cell_date, F.pmod(serial_seconds, F.lit(DAY))),
        )
        .when(cell_type == "text", _parse_duration_seconds(strip(value)))
    )
    return _to_nanos(seconds)


def to_hours(nanos: ColumnOrName) -> Column:
    return as_column(nanos).cast("double") / _NANOS_PER_HOUR


def to_rounded_hours(nanos: ColumnOrName) -> Column:
    """Convert nanoseconds to hours, rounded half to even to two decimal places."""
    return rounded_ratio(as_column(nanos), F.lit(_NANOS_PER_HOUR))


def _to_nanos(seconds: Column) -> Column:
    return (seconds * _NANOS_PER_SECOND).try_cast(_NANOS_TYPE)


def _parse_time_of_day(text: Column) -> Column:
    """Parse a trailing HH:mm:ss into seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (-8, -5, -2)
    )
    return hours * HOUR + minutes * MINUTE + seconds


def _seconds_since_month_start(day: Column, time_of_day: Column) -> Column:
    """Recover a duration in seconds from a spreadsheet datetime, where 27:30 appears as 03:30 on day 2 of a month."""
    return ((F.dayofmonth(day) - 1) * DAY + time_of_day).cast("int")


def _parse_duration_seconds(text: Column) -> Column:
    """Parse strings such as '1 day 2:30:00', 'PT1H30M' or '1h 30m' into seconds. Other formats return null."""
    terms = F.zip_with(
        F.regexp_extract_all(text, F.lit(_UNIT_TERM_PATTERN), 1),
        F.regexp_extract_all(text, F.lit(_UNIT_TERM_PATTERN), 2),
        lambda number, unit: number.try_cast(_SECONDS_TYPE)
        * map_lookup(unit, _UNIT_SECONDS),
    )
    sum_of_terms = F.aggregate(
        terms,
        F.lit(0).cast(_SECONDS_TYPE),
        lambda acc, term: (acc + term).try_cast(_SECONDS_TYPE),
    )
    return (
        F.when(
            text.rlike(_CLOCK_PATTERN),
            _sum_weighted_groups(text, _CLOCK_PATTERN, (DAY, HOUR, MINUTE, 1)),
        )
        .when(
            text.rlike(_ISO_DURATION_PATTERN),
            _sum_weighted_groups(text, _ISO_DURATION_PATTERN, (HOUR, MINUTE, 1)),
        )
        .when(matches(text, f"(?:{_UNIT_TERM_PATTERN})++"), sum_of_terms)
    )


def _sum_weighted_groups(
    text: Column, pattern: str, weights: tuple[int, ...]
) -> Column:
    """Return the weighted sum of the pattern's capture groups. Unmatched groups count as 0."""
    terms = (
        F.concat(F.lit("0"), F.regexp_extract(text, pattern, group)).try_cast(
            _SECONDS_TYPE
        )
        * weight
        for group, weight in enumerate(weights, start=1)
    )
    return sum(terms).try_cast(_SECONDS_TYPE)
