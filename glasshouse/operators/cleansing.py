"""Cleansing transformations and checks that depend on all rows of a delivery.

Each aggregates first and joins back the few affected deliveries, because a window function would
process each delivery in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.lookup import join_lookup

# The value downstream systems expect in an address column that the sender omitted entirely.
PLACEHOLDER = "0"


def fill_default_if_all_empty(
    df: DataFrame,
    group_keys: Sequence[str],
    defaults: Mapping[str, str],
    *,
    decided_by: Mapping[str, str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Fill each column with its default in the groups where it is null or '' in every row.

    For a column in `decided_by`, only rows matching its SQL condition are checked, and a group
    with no matching rows is left unchanged.
    """
    empty_flags = {name: f"_no_{name}" for name in defaults}
    empty_checks = (
        F.expr(
            f"bool_and(coalesce(`{name}`, '') = '') FILTER (WHERE {decided_by.get(name, 'true')}) AS `{flag}`"
        )
        for name, flag in empty_flags.items()
    )
    groups_to_fill = (
        df.groupBy(*group_keys)
        .agg(*empty_checks)
        .filter(F.array_contains(F.array(*empty_flags.values()), True))
    )
    fill_exprs = {
        name: F.coalesce(F.when(F.col(flag), defaults[name]), name)
        for name, flag in empty_flags.items()
    }
    return (
        join_lookup(df, groups_to_fill, group_keys, spread_by=spread_by)
        .withColumns(fill_exprs)
        .select(df.columns)
    )


def with_duplicate_groups(
    df: DataFrame, keys: Sequence[str], row_key: str, how: str = "left"
) -> DataFrame:
    """Add group_size and first_row_id to rows with duplicate `keys`, using null-safe equality.

    Unique rows get nulls, or are dropped with how='inner'.
    """
    join_key = F.struct(*keys).alias("_shared")
    duplicate_groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_size"), F.min(row_key).alias("first_row_id"))
        .filter(F.col("group_size") > 1)
        .select(join_key, "group_size", "first_row_id")
    )
    keyed_df = df.select("*", join_key)
    return join_lookup(
        keyed_df,
        duplicate_groups,
        ["_shared"],
        how,
        spread_by=[row_key],
        counted_in="group_size",
    ).drop("_shared")


def find_duplicates(df: DataFrame, keys: Sequence[str], row_key: str) -> DataFrame:
    """Return the rows that duplicate an earlier row's `keys`, with the first occurrence as first_row_id."""
    return with_duplicate_groups(df, keys, row_key, how="inner").filter(
        F.col(row_key) != F.col("first_row_id")
    )
