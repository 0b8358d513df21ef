"""Top-N and latest-row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`.

    Spark applies this limit within each input partition before the shuffle (a partial
    WindowGroupLimit), so even the hottest key shuffles at most `n` rows per partition.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version_columns` for each key, treating null as lowest."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in version_columns], 1, "_rank"
    ).drop("_rank")
