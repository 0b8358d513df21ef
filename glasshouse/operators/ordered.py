"""Window functions over groups that may be too large for one task.

A standard window sorts each entire group in a single task. Here a deterministic sample of rows provides
split points that range-partition large groups into slices. The window runs per slice, and a small table
with one row per slice carries sums and lag/lead values across slice boundaries. The result is identical
to that of the standard window, and the rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.functions.text import ColumnOrName, as_column
from glasshouse.operators.lookup import estimate_size_bytes
from glasshouse.scratch import materialize

ROWS_PER_SLICE = 20_000

# Approximate size of a stored row. Sampling is skipped for inputs estimated to fit in one slice.
_BYTES_PER_ROW = 50

# Caps the size of both broadcasts (split points and carries). With more data, the slices grow instead.
MAX_SPLIT_POINTS = 30_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowColumn:
    """A window function split into a per-slice aggregate, a carry across slices and a final per-row expression."""

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: ColumnOrName) -> WindowColumn:
    """Sum `value` over the current row and all preceding rows."""
    return WindowColumn(
        summary=F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda offset, window: zero_if_null(offset)
        + zero_if_null(F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME))),
    )


def row_position() -> WindowColumn:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowColumn:
    """Sum `value` over the whole group."""
    return WindowColumn(
        summary=F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(*_FULL_FRAME)
        ),
        finish=lambda total, window: F.coalesce(
            total, F.sum(value).over(window.rowsBetween(*_FULL_FRAME))
        ),
    )


def lag_values(*values: ColumnOrName) -> WindowColumn:
    """Return a struct of the previous row's values, or null for the first row."""
    record = F.struct(*values)
    return WindowColumn(
        summary=F.max_by(record, "_order"),
        carry=lambda slice_last, window: F.lag(slice_last).over(window),
        finish=lambda prev_slice_last, window: F.coalesce(
            F.lag(record).over(window), prev_slice_last
        ),
    )


def lead_values(*values: ColumnOrName) -> WindowColumn:
    """Return a struct of the next row's values, or null for the last row."""
    record = F.struct(*values)
    return WindowColumn(
        summary=F.min_by(record, "_order"),
        carry=lambda slice_first, window: F.lead(slice_first).over(window),
        finish=lambda next_slice_first, window: F.coalesce(
            F.lead(record).over(window), next_slice_first
        ),
    )


def forward_fill(value: ColumnOrName) -> WindowColumn:
    """Return the last non-null `value` at or before the current row."""
    return WindowColumn(
        summary=F.max_by(value, F.when(F.isnotnull(value), F.col("_order"))),
        carry=lambda slice_last, window: F.last(slice_last, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda carried_value, window: F.coalesce(
            F.last(value, ignorenulls=True).over(window.rowsBetween(*_RUNNING_FRAME)),
            carried_value,
        ),
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **columns: WindowColumn,
) -> DataFrame:
    """Add window `columns`, partitioned by `keys` and ascending by `order_by`. Without keys, all rows form one group.

    `order_by` must be unique within a group; negate a numeric column to sort descending. The input is
    scanned up to three times, so materialize it first if it is expensive to compute.
    """
    sort_key = F.struct(
        *(as_column(term).alias(f"term_{index}") for index, term in enumerate(order_by))
    )
    # A literal key would be constant-folded, leaving the joins on it without a condition.
    group_key = F.struct(*keys) if keys else F.xxhash64(sort_key) % 1
    keyed_df = df.withColumns({"_group": group_key, "_order": sort_key})
    split_points = (
        _sample_split_points(keyed_df)
        if estimate_size_bytes(df) > ROWS_PER_SLICE * _BYTES_PER_ROW
        else None
    )
    if split_points is not None:
        sliced_df = _assign_slices(keyed_df, split_points)
        keyed_df = sliced_df.join(
            F.broadcast(_compute_slice_carries(sliced_df, columns)),
            ["_group", "_slice"],
            "left",
        )
    else:
        keyed_df = keyed_df.withColumns(
            {"_slice": F.lit(0), **{f"_{name}": F.lit(None) for name in columns}}
        )
    slice_window = Window.partitionBy(*keys or ["_group"], "_slice").orderBy(*order_by)
    window_exprs = (
        column.finish(F.col(f"_{name}"), slice_window).alias(name)
        for name, column in columns.items()
    )
    return keyed_df.select(*df.columns, *window_exprs)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1, as `row_number` would."""
    return with_window_columns(df, keys, order_by, **{name: row_position()}).withColumn(
        name, F.col(name).cast("int")
    )


def _sample_split_points(df: DataFrame) -> DataFrame | None:
    """Return sorted split points for each group large enough to be sampled more than once, or None if no group is."""
    hash_threshold = -(2**63) + (2**64 - 1) // ROWS_PER_SLICE
    split_points = materialize(
        df.select(F.xxhash64("_group", "_order").alias("_draw"), "_group", "_order")
        .filter(F.col("_draw") <= hash_threshold)
        .orderBy("_draw")
        .limit(MAX_SPLIT_POINTS)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_order")).alias("_cuts"))
        .filter(F.size("_cuts") > 1)
    )
    return None if split_points.isEmpty() else split_points


def _assign_slices(df: DataFrame, split_points: DataFrame) -> DataFrame:
    """Add `_slice`, the number of the group's split points at or before the row, found by binary search."""
    [max_split_count] = split_points.agg(F.max(F.size("_cuts"))).first()
    sliced_df = df.join(F.broadcast(split_points), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    for step in (2**bit for bit in reversed(range(max_split_count.bit_length()))):
        is_at_or_after_split = F.get("_cuts", F.col("_slice") + (step - 1)) <= F.col(
            "_order"
        )
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") + F.when(is_at_or_after_split, step).otherwise(0)
        )
    return sliced_df.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")


def _compute_slice_carries(
    sliced_df: DataFrame, columns: Mapping[str, WindowColumn]
) -> DataFrame:
    """Compute the values carried into each slice of a split group from the group's other slices."""
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return (
        sliced_df.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*(column.summary.alias(f"_{name}") for name, column in columns.items()))
        .withColumns(
            {
                f"_{name}": column.carry(F.col(f"_{name}"), group_window)
                for name, column in columns.items()
            }
        )
    )
