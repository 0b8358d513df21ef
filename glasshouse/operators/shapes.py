"""Helpers for validating and aligning DataFrame schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that a job requires."""


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return `rows` unchanged, or raise MissingColumnsError listing every missing required column."""
    existing_columns = set(rows.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required column(s): {', '.join(missing)}"
        )
    return rows


def ensure_string_columns(rows: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Cast each named column to string, adding it as null if it is missing."""
    dtypes = dict(rows.dtypes)
    casts = {
        name: (F.col(name) if name in dtypes else F.lit(None)).cast("string")
        for name in column_names
        if dtypes.get(name) != "string"
    }
    return rows.withColumns(casts) if casts else rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to unite")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_constant_df(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame of a few literals, for results that need a row even where there is no data."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.array(*map(F.lit, values))).alias(name)
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After a plain `withColumns`, Catalyst inlines the whole expression into every filter on the new
    column. It doesn't do so for the output of a generator.
    """
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(record)))
