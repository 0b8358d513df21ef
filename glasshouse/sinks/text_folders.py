"""Write lines to a large number of small text files, one per partition folder.

On a mounted filesystem, Hadoop writes a checksum file for every file and, without its native library, forks
a process to set permissions on each file and folder. The driver then moves them sequentially. This overhead
far exceeds the cost of writing the data, so on mounted filesystems the tasks write the files directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.filesystem import Location, TemporaryFolder
from glasshouse.functions.text import empty_if_null

# Hive-style encoding of partition values, as expected by Spark's partition discovery.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_FILE_NAME = "part-00000.txt"

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PartitionedTextWriter:
    """Writes the `line` column partitioned by `folders`: one file per `<column>=<value>/...` folder, sorted by `order`."""

    lines: DataFrame
    folders: Sequence[str]
    order: Sequence[str] = ()

    def save(self, path: str) -> None:
        spark = self.lines.sparkSession
        partitioned_df = self.lines.repartition(*self.folders).sortWithinPartitions(
            *self.folders, *self.order
        )
        output_dir = Location(spark, path).mounted_path
        if output_dir is None:
            partitioned_df.select(*self.folders, "line").write.partitionBy(
                *self.folders
            ).text(path)
            return
        text_df = partitioned_df.select(
            *(F.col(name).cast("string") for name in self.folders),
            empty_if_null("line").alias("line"),
        )
        staging = TemporaryFolder(spark, f"{path}/_drafts")
        try:
            text_df.mapInArrow(
                _make_write_task(output_dir, staging.mounted_path), "files long"
            ).collect()
        finally:
            staging.remove()
        Location(spark, f"{path}/_SUCCESS").create_text("")


def _make_write_task(
    output_dir: str, staging_dir: str
) -> Callable[[_Batches], _Batches]:
    """Build the `mapInArrow` writer. Files are staged and atomically renamed, so retries leave no partial or duplicate files."""

    def iter_partition_chunks(
        batches: _Batches,
    ) -> Iterator[tuple[dict, pa.StringScalar]]:
        for batch in batches:
            keys, lines = batch.drop_columns("line"), batch.column("line")
            run_ends = {
                end
                for key in keys.columns
                for end in pc.run_end_encode(key).run_ends.to_pylist()
            }
            offsets = pa.array([0, *sorted(run_ends)], pa.int32())
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
            )
            yield from zip(keys.take(offsets[:-1]).to_pylist(), chunks)

    def format_partition_folder(column: str, value: str | None) -> str:
        return f"{column}=" + _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _DEFAULT_PARTITION_NAME
        )

    def write_partitions(batches: _Batches) -> _Batches:
        file_count = 0
        for partition_key, partition_chunks in groupby(
            iter_partition_chunks(batches), itemgetter(0)
        ):
            staged_path = Path(staging_dir, uuid.uuid4().hex)
            with staged_path.open("wb") as file:
                for _, chunk in partition_chunks:
                    file.writelines([chunk.as_buffer(), b"\n"])
            folder = Path(
                output_dir,
                *map(format_partition_folder, partition_key, partition_key.values()),
            )
            folder.mkdir(parents=True, exist_ok=True)
            staged_path.replace(folder / _FILE_NAME)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    return write_partitions
