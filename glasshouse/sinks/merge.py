"""Incremental merges into a stored table. Only key and version columns are scanned, and only changed rows are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.latest import latest_per_key
from glasshouse.sinks.store import Store


def merge_latest(
    store: Store,
    name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert the highest-version row for each key, and return the table.

    Stale and duplicate rows are ignored, so the merge is idempotent and batches can arrive in any order.
    """
    changes_df = latest_per_key(source_df, keys, version_cols)
    if store.exists(name):
        stored_versions_df = store.read(name).select(
            *keys, F.struct(*version_cols).alias("_stored")
        )
        is_newer = F.isnull("_stored") | (F.struct(*version_cols) > F.col("_stored"))
        changes_df = (
            changes_df.join(stored_versions_df, list(keys), "left")
            .filter(is_newer)
            .drop("_stored")
        )
    return store.upsert(name, changes_df, keys)


def backfill_then_merge(
    store: Store,
    name: str,
    source_df: DataFrame,
    is_backfill: Column,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Like `merge_latest`, but commit a new table's backfill rows first, so that they survive an interrupted run."""
    if not store.exists(name):
        merge_latest(store, name, source_df.filter(is_backfill), keys, version_cols)
        source_df = source_df.filter(~is_backfill)
    return merge_latest(store, name, source_df, keys, version_cols)
