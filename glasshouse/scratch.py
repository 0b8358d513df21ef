"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, supports column pruning, and gives the optimizer
accurate size statistics, which a cached or checkpointed plan does not.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from glasshouse.filesystem import TemporaryFolder
from glasshouse.session import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glasshouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back. They last until the application or `short_lived` block exits."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, new_scratch_path(spark, "step"))
    _scoped_temp_folders.get([]).append(folder)
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def short_lived() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit, so that temporary data doesn't accumulate.

    Yields a function that materializes a DataFrame in the enclosing scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()
