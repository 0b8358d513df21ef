"""Helpers for running NumPy code inside Spark tasks on size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glasshouse.llm.arrays import chunk_by_size

# Bytes of text per chunk, small enough for intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# One eighth of Spark's default, since both the executor and its Python worker hold several batches at a time.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), text_bytes())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields plain columns in the order of `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_with_memory_release(batches)):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to all rows in chunks of `chunk_bytes` of text. A longer text is passed unsplit in its own chunk."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_by_size(row_sizes, chunk_bytes))


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def as_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        release_memory()


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is written, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
