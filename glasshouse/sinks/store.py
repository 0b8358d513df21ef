"""A table store with atomic commits, so that interrupted or retried jobs never corrupt a table.

Each write goes to a new edition (version) folder, `<root>/<name>/edition=<n>`, and becomes visible only
once its commit marker exists. The marker lists the editions that make up the current snapshot, so a table
can be overwritten by a query that reads from it. Exports and streaming micro-batches are staged and then
renamed into place. Published data is never deleted. Concurrent writes to the same name are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glasshouse.filesystem import Location, TemporaryFolder
from glasshouse.functions.numbers import zero_if_null
from glasshouse.functions.text import map_lookup
from glasshouse.operators.latest import latest_per_key
from glasshouse.scratch import new_scratch_path
from glasshouse.session import run_concurrently
from glasshouse.sinks.text_folders import PartitionedTextWriter

_EDITION_COLUMN = "edition"
_BATCH_COLUMN = "batch"
_COMMIT_MARKER_FILE = "_published.json"

# Upserts write only the changed rows; once a table has this many editions, they are compacted into one.
MAX_UPSERT_EDITIONS = 16


@dataclass(frozen=True)
class _CommitMarker:
    schema: str
    editions: list[int] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    edition_of_date: dict[str, int] = field(default_factory=dict)

    def stored_schema(self, partition_col: str) -> StructType:
        return StructType.fromJson(json.loads(self.schema)).add(partition_col, "long")


class Store:
    """Manages the tables and exports under `root`, which defaults to a new path in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "output")).rstrip("/")

    def exists(self, name: str) -> bool:
        return bool(self._stream_marker(name) or self._marker(name))

    def folders(self, name: str) -> list[str]:
        """Return the edition folders in a published table's current snapshot. Other editions are obsolete."""
        return [
            self._folder(name, edition)
            for edition in self._existing_marker(name).editions
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot."""
        marker = self._stream_marker(name)
        if marker is None:
            return self._rows(name, self._existing_marker(name))
        df = self._scan(
            name, marker.stored_schema(_BATCH_COLUMN), [f"{self.root}/{name}"]
        )
        return (
            latest_per_key(df, marker.keys, [_BATCH_COLUMN]) if marker.keys else df
        ).drop(_BATCH_COLUMN)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back."""
        edition = self._write(name, df.write.partitionBy(*partition_by))
        return self._rows(
            name, self._commit(name, _CommitMarker(df.schema.json()), edition)
        )

    def publish_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> list[DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        partition_cols_by_table = partition_by or {}
        writes = (
            partial(self.publish, name, df, partition_cols_by_table.get(name, ()))
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def publish_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` unless the table already exists, and return the table."""
        return self.read(name) if self.exists(name) else self.publish(name, df)

    def publish_date(
        self,
        name: str,
        df: DataFrame,
        run_date: date | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the rows for `run_date`, or the whole table if it is None, and read those rows back."""
        if run_date is None:
            return self.publish(name, df, partition_by)
        is_run_date = F.col("run_date") == run_date
        marker = self._marker(name) or _CommitMarker(df.schema.json())
        edition = self._write(
            name, df.filter(is_run_date).write.partitionBy(*partition_by)
        )
        marker = replace(
            marker,
            edition_of_date={**marker.edition_of_date, run_date.isoformat(): edition},
        )
        return self._rows(name, self._commit(name, marker, edition)).filter(is_run_date)

    def upsert(
        self, name: str, changes_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert rows by `keys`, which must be unique and non-null, and return the table."""
        marker = self._marker(name) or _CommitMarker(changes_df.schema.json())
        if len(marker.editions) >= MAX_UPSERT_EDITIONS:
            changes_df = _upsert_rows(self._rows(name, marker), changes_df, keys)
            marker = replace(marker, editions=[])
        edition = self._write(name, changes_df.write)
        return self._rows(
            name, self._commit(name, replace(marker, keys=list(keys)), edition)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Append a micro-batch as `<name>/batch=<id>`, unless it is a replay, and return the stored batch.

        Earlier batches are never listed or read. With `keys`, a row supersedes earlier rows with the same key.
        """
        if self._batch_folder(name, batch_id + 1).exists():
            raise ValueError(
                f"{name} already has a batch after {batch_id}: the stream has lost its checkpoint"
            )
        folder = self._batch_folder(name, batch_id)
        # A replayed batch must still be evaluated, because that is what updates the streaming state.
        with self._staged(
            df.write.format("parquet").partitionBy(*partition_by)
        ) as staged:
            if not folder.exists():
                staged.move_to(folder)
        if self._stream_marker(name) is None:
            self._put_marker(
                f"{self.root}/{name}", _CommitMarker(df.schema.json(), keys=list(keys))
            )
        return self.batch(name, batch_id)

    def batch(self, name: str, batch_id: int) -> DataFrame | None:
        """Return the rows appended by one micro-batch, or None if the batch does not exist."""
        folder = self._batch_folder(name, batch_id)
        if not folder.exists():
            return None
        return self._scan(
            name, self._stream_marker(name).stored_schema(_BATCH_COLUMN), [folder.path]
        ).drop(_BATCH_COLUMN)

    def export(self, name: str, writer: DataFrameWriter | PartitionedTextWriter) -> str:
        """Replace `<root>/<name>` with the writer's output, as plain files for external readers, and return its path.

        Output from earlier runs is archived under `<root>/superseded/<name>`.
        """
        folder, archive = (
            Location(self.spark, f"{self.root}/{path}")
            for path in (name, f"superseded/{name}")
        )
        with self._staged(writer) as staged:
            if folder.exists():
                run_no = max(map(int, archive.child_names()), default=0) + 1
                folder.move_to(Location(self.spark, f"{archive.path}/{run_no}"))
            staged.move_to(folder)
        return folder.path

    @contextmanager
    def _staged(
        self, writer: DataFrameWriter | PartitionedTextWriter
    ) -> Iterator[Location]:
        staging = TemporaryFolder(
            self.spark, f"{self.root}/_staging-{uuid.uuid4().hex}"
        )
        try:
            writer.save(f"{staging.path}/files")
            yield Location(self.spark, f"{staging.path}/files")
        finally:
            staging.remove()

    def _batch_folder(self, name: str, batch_id: int) -> Location:
        return Location(self.spark, f"{self.root}/{name}/{_BATCH_COLUMN}={batch_id}")

    def _folder(self, name: str, edition: int) -> str:
        return f"{self.root}/{name}/{_EDITION_COLUMN}={edition}"

    def _editions(self, name: str) -> list[int]:
        """List all editions on disk, including uncommitted ones, newest first."""
        children = Location(self.spark, f"{self.root}/{name}").child_names()
        prefix = f"{_EDITION_COLUMN}="
        return sorted(
            (
                int(child.removeprefix(prefix))
                for child in children
                if child.startswith(prefix)
            ),
            reverse=True,
        )

    def _marker_in(self, folder: str) -> _CommitMarker | None:
        marker_file = Location(self.spark, f"{folder}/{_COMMIT_MARKER_FILE}")
        return (
            _CommitMarker(**json.loads(marker_file.read_text()))
            if marker_file.exists()
            else None
        )

    def _put_marker(self, folder: str, marker: _CommitMarker) -> None:
        Location(self.spark, f"{folder}/{_COMMIT_MARKER_FILE}").create_text(
            json.dumps(asdict(marker))
        )

    def _stream_marker(self, name: str) -> _CommitMarker | None:
        return self._marker_in(f"{self.root}/{name}")

    def _marker(self, name: str) -> _CommitMarker | None:
        markers = (
            self._marker_in(self._folder(name, edition))
            for edition in self._editions(name)
        )
        return next(filter(None, markers), None)

    def _existing_marker(self, name: str) -> _CommitMarker:
        marker = self._marker(name)
        if marker is None:
            raise FileNotFoundError(f"{name} has not been published in {self.root}")
        return marker

    def _write(self, name: str, writer: DataFrameWriter) -> int:
        edition = max(self._editions(name), default=0) + 1
        writer.parquet(self._folder(name, edition))
        return edition

    def _commit(self, name: str, marker: _CommitMarker, edition: int) -> _CommitMarker:
        marker = replace(marker, editions=[*marker.editions, edition])
        self._put_marker(self._folder(name, edition), marker)
        return marker

    def _scan(self, name: str, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*folders).select(schema.names)

    def _rows(self, name: str, marker: _CommitMarker) -> DataFrame:
        schema = marker.stored_schema(_EDITION_COLUMN)
        df = self._scan(
            name, schema, [self._folder(name, edition) for edition in marker.editions]
        )
        if marker.edition_of_date:
            latest_edition_for_date = map_lookup(
                F.col("run_date").cast("string"), marker.edition_of_date
            )
            df = df.filter(
                F.col(_EDITION_COLUMN) >= zero_if_null(latest_edition_for_date)
            )
        if marker.keys and len(marker.editions) > 1:
            is_base_edition = F.col(_EDITION_COLUMN) == marker.editions[0]
            changes_df = df.filter(~is_base_edition)
            if len(marker.editions) > 2:
                changes_df = latest_per_key(changes_df, marker.keys, [_EDITION_COLUMN])
            df = _upsert_rows(df.filter(is_base_edition), changes_df, marker.keys)
        return df.select(schema.names).drop(_EDITION_COLUMN)


def _upsert_rows(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return base_df.join(changes_df, list(keys), "left_anti").unionByName(
        changes_df, allowMissingColumns=True
    )
