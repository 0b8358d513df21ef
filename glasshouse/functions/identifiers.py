"""Validation and repair of Global Location Numbers (GLN) and Chamber of Commerce (KvK) numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.functions.text import (
    ColumnOrName,
    as_column,
    is_digits,
    matches,
    null_if_empty,
    empty_if_null,
    strip,
)

GLN_LENGTH = 13
KVK_LENGTH = 8

# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL_PATTERN = (
    r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
)
_COMMA_EXPONENT_PATTERN = "[0-9]+,[0-9]+[eE][+-]?[0-9]+"
_CANONICAL_INTEGER_PATTERN = "(?:[1-9][0-9]*)?"
_MAX_DIGITS = 19


def is_gln(text: ColumnOrName) -> Column:
    """Check whether the text has the GLN format, without validating the check digit."""
    return is_digits(text, GLN_LENGTH)


def gln_check_digit(gln: ColumnOrName) -> Column:
    """Compute the GLN check digit, which makes the digit sum with weights 1, 3, 1, ... a multiple of 10."""
    weighted_sum = sum(
        F.substring(gln, pos, 1).try_cast("int") * (1 if pos % 2 else 3)
        for pos in range(1, GLN_LENGTH)
    )
    return F.pmod(-weighted_sum, F.lit(10))


def has_valid_check_digit(gln: ColumnOrName) -> Column:
    return is_gln(gln) & (
        F.substring(gln, GLN_LENGTH, 1).try_cast("int") == gln_check_digit(gln)
    )


def strip_float_suffix(text: ColumnOrName) -> Column:
    """Remove a single trailing '.0', which spreadsheets append to numbers stored as floats."""
    return F.when(
        F.endswith(text, F.lit(".0")), F.left(text, F.length(text) - 2)
    ).otherwise(as_column(text))


def padded_kvk(text: ColumnOrName) -> Column:
    """Restore a single leading zero that a spreadsheet dropped from a short KvK number. Null becomes ''."""
    return F.when(
        F.length(text).between(2, KVK_LENGTH - 1), F.concat(F.lit("0"), text)
    ).otherwise(empty_if_null(text))


def repaired_leniently(text: ColumnOrName) -> Column:
    """The whole part of any decimal number: '8,71378E+12' gives '8713780000000' and '12,9' gives '12'.

    Other text, and numbers beyond 64 bits, stay as they are.
    """
    normalized = F.translate(strip(text), ", ", ".")
    return F.coalesce(
        F.when(
            ~matches(text, _CANONICAL_INTEGER_PATTERN),
            _to_integer_string(normalized, half_even=False),
        ),
        text,
    )


def repaired_strictly(text: ColumnOrName) -> Column:
    """Like `repaired_leniently`, but only repair scientific notation with a decimal comma, and round half to even."""
    normalized = F.translate(strip(text), ",", ".")
    return F.coalesce(
        F.when(
            matches(strip(text), _COMMA_EXPONENT_PATTERN),
            _to_integer_string(normalized, half_even=True),
        ),
        text,
    )


def _to_integer_string(decimal_text: Column, half_even: bool) -> Column:
    """Convert a decimal string to an integer string, or null if it is invalid or overflows.

    The decimal point is shifted with string operations, so long inputs lose no precision.
    """

    def parse_decimal(text: Column) -> Column:
        sign, int_part, frac_part, exponent = (
            F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in range(1, 5)
        )
        parsed = F.struct(
            sign.alias("sign"),
            F.ltrim(F.concat(int_part, frac_part), F.lit("0")).alias("digits"),
            (
                zero_if_null(null_if_empty(exponent).cast("double"))
                - F.length(frac_part)
            ).alias("shift"),
        )
        return F.when(text.rlike(_DECIMAL_PATTERN), parsed)

    def format_integer(parsed: Column) -> Column:
        digits = parsed["digits"]
        point_pos = F.greatest(
            F.least(F.length(digits) + parsed["shift"], F.lit(_MAX_DIGITS + 1)),
            F.lit(-1),
        ).cast("int")
        int_part = F.concat(
            F.lit("0"), F.rpad(digits, F.greatest(point_pos, F.lit(0)), "0")
        ).cast("decimal(22,0)")
        if half_even:
            frac_part = F.when(
                point_pos >= 0, F.rtrim(F.substr(digits, point_pos + 1), F.lit("0"))
            ).otherwise("")
            int_part = int_part + (
                (frac_part > "5") | ((frac_part == "5") & (int_part % 2 == 1))
            ).cast("int")
        return (
            F.concat(parsed["sign"], int_part.cast("string"))
            .try_cast("bigint")
            .cast("string")
        )

    # Use a single-element array so each step is evaluated once, however often the next step references its result.
    return F.get(
        F.transform(F.transform(F.array(decimal_text), parse_decimal), format_integer),
        0,
    )
