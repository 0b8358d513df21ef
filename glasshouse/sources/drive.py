"""Read shared drive files from the `drive_items` table or directly from directories."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.filesystem import Location
from glasshouse.sources.tables import read_table

_LISTING_SCHEMA = "path string, modified_millis bigint"


def read_drive_files(
    spark: SparkSession, data_dir: str, loose_files: bool = False
) -> DataFrame:
    """Return item_id, drive_id, name, modified_at and content for every file.

    With `loose_files`, `data_dir` is a directory of raw files or a glob of directories. Each directory
    is then treated as a drive, and the IDs are hashes of the paths.
    """
    if loose_files:
        return _read_folder_files(spark, data_dir)
    return exclude_folders(read_table(spark, data_dir, "drive_items"))


def exclude_folders(items: DataFrame) -> DataFrame:
    return items.filter(~F.col("is_folder")).select(
        "item_id", "drive_id", "name", "modified_at", "content"
    )


def _read_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    regular_files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            "path",
            F.unix_millis("modificationTime").alias("modified_millis"),
            "content",
        )
        .filter(~F.col("path").rlike(r"/_[^/]*\z"))
    )
    return regular_files.unionByName(_read_underscore_files(spark, folder)).select(
        F.xxhash64("path").alias("item_id"),
        F.xxhash64(F.regexp_replace("path", r"/[^/]*\z", "")).alias("drive_id"),
        F.substring_index("path", "/", -1).alias("name"),
        F.timestamp_millis("modified_millis")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        "content",
    )


def _read_underscore_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files whose names start with '_' using PyArrow, because Spark's file sources silently skip them."""
    listing = spark.createDataFrame(
        Location(spark, f"{folder}/_*").matching_files(), _LISTING_SCHEMA
    )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch.column("path").to_pylist()):
                filesystem, fs_path = FileSystem.from_uri(
                    quote(path.replace("s3a://", "s3://", 1), safe="/:@")
                )
                with filesystem.open_input_file(fs_path) as file:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([file.read()], pa.binary())
                    )

    return listing.mapInArrow(read_contents, f"{_LISTING_SCHEMA}, content binary")
