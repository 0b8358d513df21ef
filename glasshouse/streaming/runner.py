"""Run streaming queries that write to a `Store`."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glasshouse.scratch import short_lived
from glasshouse.sinks.store import Store

_INITIAL_BATCH_ID = -1

BatchProcessor = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an `interval`, such as '5 minutes', the query stops after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_batches(
    stream: DataFrame,
    store: Store,
    table: str,
    process_batch: BatchProcessor,
    pace: Pace,
    output_mode: str = "append",
) -> DataFrame:
    """Call `process_batch(batch, batch_id)` on each micro-batch until the query terminates, then return `table`."""
    _start_query(
        stream, store, table, process_batch, pace, output_mode
    ).awaitTermination()
    if not store.exists(table):
        process_batch(store.spark.createDataFrame([], stream.schema), _INITIAL_BATCH_ID)
    return store.read(table)


def upsert_streaming_aggregate(
    aggregate: DataFrame, store: Store, table: str, keys: Sequence[str], pace: Pace
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into `table`.

    The running totals are held in Spark's state store, so micro-batches never read the table.
    """
    return run_batches(
        aggregate, store, table, partial(store.append, table, keys=keys), pace, "update"
    )


@contextmanager
def keeping_all(
    stream: DataFrame, store: Store, table: str, pace: Pace
) -> Iterator[None]:
    """Append each row of a secondary stream to `table` exactly once while the `with` block runs the main query."""
    query = _start_query(
        stream, store, table, partial(store.append, table), pace, "append"
    )
    try:
        yield
        if query.exception() or not pace.interval:
            query.awaitTermination()
    finally:
        query.stop()


def _start_query(
    stream: DataFrame,
    store: Store,
    table: str,
    process_batch: BatchProcessor,
    pace: Pace,
    output_mode: str,
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(short_lived()(process_batch))
        .option("checkpointLocation", f"{store.root}/checkpoints/{table}")
        .trigger(**trigger)
        .start()
    )
