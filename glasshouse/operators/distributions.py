"""Exact histograms and box plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.numbers import sum_or_zero
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.ordered import group_sum, with_window_columns, running_sum

_QUARTILES = {"q1": 1, "median": 2, "q3": 3}


def compute_equal_width_edges(
    df: DataFrame, value: Column, num_bins: int
) -> list[float]:
    """Return `num_bins + 1` bin edges from min to max. The range is +-0.5 around a constant value, or 0 to 1 if empty."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        low, high = 0.0, 1.0
    elif low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    return [low + index * width for index in range(num_bins)] + [high]


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the value's 1-based bin number. Every bin except the last excludes its upper edge.

    Uses binary search over the edges, because dividing by the bin width can misplace values exactly on an edge.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(value < edges[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return F.when(value.isNotNull(), binary_search(1, len(edges) - 1))


def compute_box_plot_stats(frequencies: DataFrame, key: str) -> DataFrame:
    """Compute size, q1, median, q3, whisker_low, whisker_high and outliers per key, in exact decimal arithmetic.

    `frequencies` has one row per key and distinct decimal `value`, with its `count`. Quartiles are
    interpolated linearly. Outliers lie more than 1.5 times the interquartile range below q1 or above q3.
    """
    value, count = F.col("value"), F.col("count")
    cumulative_df = with_window_columns(
        frequencies, [key], ["value"], upto=running_sum(count), size=group_sum(count)
    )

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(index.between(F.col("upto") - count, F.col("upto") - 1), value)
        )

    def quartile(quartile_number: int) -> Column:
        scaled_index = (F.col("size") - 1) * quartile_number
        lower = value_at(F.shiftright(scaled_index, 2))
        upper = value_at(F.shiftright(scaled_index + 3, 2))
        return (lower + (upper - lower) * (scaled_index % 4).cast("tinyint") / 4).cast(
            "decimal(24,6)"
        )

    quartiles_df = cumulative_df.groupBy(key, "size").agg(
        *(quartile(number).alias(name) for name, number in _QUARTILES.items())
    )
    fence_offset = F.expr("1.5 * (q3 - q1)")
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        join_lookup(frequencies, quartiles_df, [key], "inner", spread_by=["value"])
        .groupBy(key, "size", *_QUARTILES)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            sum_or_zero(F.when(~is_inlier, count)).alias("outliers"),
        )
    )
