"""Lenient numeric parsing, monetary amounts and exact rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.text import (
    ColumnOrName,
    as_column,
    first_matching_label,
    null_if_empty,
)

MONEY_TYPE = "decimal(18,2)"


def whole_number(text: ColumnOrName) -> Column:
    """Parse strings such as '12', ' 012 ' or '12.0' as bigint. Fractional and invalid values return null."""
    digits = F.regexp_extract(text, r"(?U)\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z", 1)
    return null_if_empty(digits).try_cast("bigint")


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def to_money(price: ColumnOrName) -> Column:
    """Round a double half up to cents. Non-finite values return null."""
    return as_column(price).try_cast(MONEY_TYPE)


def sum_money(price: ColumnOrName) -> Column:
    """Aggregate function: round each price to cents and return the exact sum, or 0 if there are no prices."""
    return sum_or_zero(to_money(price)).cast(MONEY_TYPE)


def sum_or_zero(number: ColumnOrName) -> Column:
    return zero_if_null(F.sum(number))


def zero_if_null(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two zero-scale decimals, rounding half to even to two places. Return 0 unless the denominator is positive.

    Rounding is based on the remainder, because a floating-point or Spark decimal quotient is
    already rounded and could introduce a double-rounding error near a tie.
    """
    scaled_numerator = F.abs(numerator) * 100
    quotient = F.call_function("div", scaled_numerator, denominator)
    twice_remainder = scaled_numerator % denominator * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    rounded = (quotient + round_up.cast("int")) * F.signum(numerator).cast("int")
    return F.when(denominator > 0, rounded / 100).otherwise(0.0)


def bucketize(
    value: ColumnOrName, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first upper bound greater than `value`, else the last label. Null gets the first."""
    value = as_column(value)
    conditions = {
        label: value.isNull() | (value < bound)
        for bound, label in zip(upper_bounds, labels[:-1], strict=True)
    }
    return first_matching_label(conditions, otherwise=labels[-1])
