"""Comparing the members of buckets inside tasks, so that only the pairs worth keeping ever become rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.tasks import (
    Columns,
    rows_to_columns,
    as_rows,
    iter_chunks,
    map_partitions,
)

_ROW_BATCH_SIZE = 10_000


def compare_tiles(
    members: DataFrame, compare: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The rows that `compare` yields when it is given two tiles of a bucket at a time.

    A member has a `bucket` and a `tile` in it, and is to meet the bucket's first `tiles_to_meet`
    tiles. Its other columns go to `compare`, as sequences that are sorted by all but the last of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        meetings = groupby(
            chain.from_iterable(map(as_rows, iter_chunks(batches))), itemgetter(0)
        )
        found = chain.from_iterable(
            compare(*rows_to_columns(rows)[1:]) for _, rows in meetings
        )
        while columns := rows_to_columns(islice(found, _ROW_BATCH_SIZE)):
            yield columns

    compared = members.drop("bucket", "tile", "tiles_to_meet").columns
    meeting = F.xxhash64(
        "bucket", F.least("tile", "other_tile"), F.greatest("tile", "other_tile")
    )
    gathered = (
        members.withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles_to_meet") - 1))
        )
        .select(meeting.alias("meeting"), *compared)
        .repartition("meeting")
        .sortWithinPartitions("meeting", *compared[:-1])
    )
    return map_partitions(gathered, run, schema)
