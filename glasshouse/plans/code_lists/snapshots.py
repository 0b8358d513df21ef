"""Load code lists from snapshot files: headerless ';'-delimited text named by list prefix and ddMMyy date (CP310125.txt)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasshouse.functions.dates import short_date
from glasshouse.functions.encoding import utf8_or_latin1
from glasshouse.functions.text import (
    first_matching_label,
    map_lookup,
    matches,
    null_if_empty,
    empty_if_null,
    string_array,
)
from glasshouse.layouts import SNAPSHOT_LISTS
from glasshouse.operators.latest import top_n_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store
from glasshouse.sources.delimited import explode_records, split_records
from glasshouse.sources.drive import read_drive_files

# Lineage columns stored with every record.
PROVENANCE_COLUMNS = ("drive_id", "record_no", "file_name", "file_date")

_SNAPSHOT_NAME_PATTERN = rf"(?s)(?:{'|'.join(SNAPSHOT_LISTS)}).{{6}}\.txt"
_DRIVE_LIST_KEY = ["drive_id", "prefix"]


def snapshot_table_name(list_name: str) -> str:
    return f"snapshots/{list_name}"


def code_list_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Load the latest snapshot (UTF-8 or Latin-1) per drive and code list, and return one row per record and field.

    Overwrites the 15 string-typed tables `snapshots/<list>`. Code lists missing from a drive are written to missing_snapshots.
    """
    files = read_drive_files(spark, data_dir, loose_files)
    records = materialize(
        parse_snapshot_records(files, get_latest_snapshots(files, 1))
        .withColumn("file_date", empty_if_null(F.date_format("date", "dd-MM-yyyy")))
        .select(*PROVENANCE_COLUMNS, "cells", "prefix"),
        partition_by=["prefix"],
    )
    tables = {
        snapshot_table_name(code_list.name): records.filter(
            F.col("prefix") == prefix
        ).selectExpr(
            *(
                f"nullif(get(cells, {index}), '') AS {name}"
                for index, name in enumerate(code_list.layout)
            ),
            *PROVENANCE_COLUMNS,
        )
        for prefix, code_list in SNAPSHOT_LISTS.items()
    }
    Store(spark, output_dir).publish_all(
        {**tables, "missing_snapshots": find_missing_lists(files, SNAPSHOT_LISTS)}
    )
    return (
        records.select("*", F.posexplode(snapshot_layout()).alias("index", "field"))
        .withColumn("value", null_if_empty(F.get("cells", "index")))
        .select(
            *_DRIVE_LIST_KEY,
            F.col("record_no").cast("bigint"),
            "field",
            "value",
            "file_name",
            "file_date",
        )
    )


def code_list_snapshot_diff(
    spark: SparkSession, data_dir: str, *, loose_files: bool = False
) -> DataFrame:
    """Compare the two latest snapshots per drive and code list, and return the added, removed and changed keys.

    Records are keyed on their second column. If a file has duplicate keys, the last record is used.
    """
    files = read_drive_files(spark, data_dir, loose_files)
    is_latest = F.col("recency") == 1
    drive_list_window = Window.partitionBy(*_DRIVE_LIST_KEY)
    snapshot_pairs = (
        get_latest_snapshots(files, 2)
        .withColumn(
            "old_item_id",
            F.max(F.when(~is_latest, F.col("item_id"))).over(drive_list_window),
        )
        .withColumn(
            "new_item_id",
            F.max(F.when(is_latest, F.col("item_id"))).over(drive_list_window),
        )
        .filter(F.isnotnull("old_item_id"))
    )
    changed_fields = F.filter(
        snapshot_layout(),
        lambda _, i: empty_if_null(F.get("old", i)) != empty_if_null(F.get("new", i)),
    )
    change_type = first_matching_label(
        {
            "added": F.isnull("old"),
            "removed": F.isnull("new"),
            "changed": F.col("changed_fields") != "",
        }
    )
    return (
        parse_snapshot_records(files, snapshot_pairs)
        .groupBy(
            *_DRIVE_LIST_KEY,
            "old_item_id",
            "new_item_id",
            F.get("cells", 1).alias("record_key"),
        )
        .agg(
            F.max_by("cells", F.when(~is_latest, F.col("record_no"))).alias("old"),
            F.max_by("cells", F.when(is_latest, F.col("record_no"))).alias("new"),
        )
        .withColumn(
            "changed_fields",
            F.when(
                F.isnotnull("old") & F.isnotnull("new"),
                F.array_join(changed_fields, ","),
            ),
        )
        .withColumn("change", F.when(F.col("record_key") != "", change_type))
        .filter(F.isnotnull("change"))
        .select(
            *_DRIVE_LIST_KEY,
            "record_key",
            "change",
            "changed_fields",
            "old_item_id",
            "new_item_id",
        )
    )


def get_latest_snapshots(files: DataFrame, n: int) -> DataFrame:
    """Return metadata for the `n` latest snapshots per drive and code list, ranked in `recency`. Invalid dates rank last."""
    snapshots = files.filter(matches("name", _SNAPSHOT_NAME_PATTERN)).select(
        "item_id",
        "drive_id",
        F.substring("name", 1, 2).alias("prefix"),
        F.col("name").alias("file_name"),
        short_date(F.substring("name", 3, 6)).alias("date"),
    )
    return top_n_per_key(
        snapshots,
        _DRIVE_LIST_KEY,
        [F.desc_nulls_last("date"), F.desc("item_id")],
        n,
        "recency",
    )


def parse_snapshot_records(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parse the given `snapshots` into one row per record, with its record_no and cells."""
    contents = files.filter(
        matches("name", _SNAPSHOT_NAME_PATTERN) & F.isnotnull("content")
    ).select("item_id", "content")
    snapshot_files = join_lookup(
        contents,
        materialize(snapshots),
        ["item_id"],
        "inner",
        spread_by=["item_id"],
        stored=True,
    )
    return explode_records(
        snapshot_files, split_records(utf8_or_latin1("content"), ";"), ";"
    )


def snapshot_layout() -> Column:
    return map_lookup(
        "prefix",
        {
            prefix: list(code_list.layout)
            for prefix, code_list in SNAPSHOT_LISTS.items()
        },
    )


def find_missing_lists(files: DataFrame, prefixes: Collection[str]) -> DataFrame:
    """Return the (drive_id, prefix) pairs that have no snapshot file."""
    prefix = F.when(matches("name", _SNAPSHOT_NAME_PATTERN), F.substring("name", 1, 2))
    return (
        files.groupBy("drive_id")
        .agg(F.collect_set(prefix).alias("present"))
        .select(
            "drive_id",
            F.explode(F.array_except(string_array(prefixes), "present")).alias(
                "prefix"
            ),
        )
    )
