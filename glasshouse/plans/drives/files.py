"""List, decode and parse the files stored on shared drives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.encoding import is_utf8, lossy_utf8, utf8_or_latin1
from glasshouse.functions.numbers import zero_if_null
from glasshouse.operators.graphs import find_roots
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.ordered import with_row_number
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store
from glasshouse.sources.drive import read_drive_files
from glasshouse.sources.mail import is_spreadsheet_name
from glasshouse.sources.tables import read_table
from glasshouse.sources.workbooks import filled_cells, sheet_rows


def text_file_decode(
    spark: SparkSession, data_dir: str, *, loose_files: bool = False
) -> DataFrame:
    """Decode every stored text file as UTF-8 with a Latin-1 fallback, and also as UTF-8 with invalid bytes replaced."""
    return (
        read_drive_files(spark, data_dir, loose_files)
        .filter(F.col("name").rlike(r"(?i)\.txt\z") & F.isnotnull("content"))
        .select(
            "item_id",
            F.when(is_utf8("content"), "utf-8").otherwise("latin-1").alias("encoding"),
            utf8_or_latin1("content").alias("text"),
            lossy_utf8("content").alias("replaced_text"),
        )
    )


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Flatten every stored workbook into one searchable row per non-empty cell, with its address and type.

    Unreadable workbooks are listed in quarantine/workbooks.
    """
    workbooks = read_drive_files(spark, data_dir, loose_files).filter(
        F.col("name").rlike(r"(?i)\.xlsx\z") & F.isnotnull("content")
    )
    rows = materialize(sheet_rows(workbooks.select("item_id", "content")))
    unreadable_workbooks = rows.filter(F.isnotnull("problem")).select(
        "item_id", F.col("problem").alias("reason")
    )
    Store(spark, output_dir).publish("quarantine/workbooks", unreadable_workbooks)
    return filled_cells(rows).select(
        "item_id", "sheet_no", "row_no", "col_no", "sheet", "kind", "value"
    )


def drive_tabular_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drive's spreadsheets with their full paths, numbered by ascending folder depth.

    Files are excluded if an ancestor folder is missing, belongs to another drive or is part of a cycle.
    """
    parent_key = F.when(
        F.isnotnull("parent_id"),
        F.struct("drive_id", F.col("parent_id").alias("item_id")),
    )
    items = read_table(spark, data_dir, "drive_items").withColumn("parent", parent_key)
    folders = items.filter("is_folder").select(
        F.struct("drive_id", "item_id").alias("node"),
        "parent",
        F.col("name").alias("path"),
    )
    folder_paths = (
        find_roots(folders)
        .filter(F.col("outcome") == "root")
        .select(F.col("node").alias("parent"), "depth", "path")
    )
    spreadsheets = items.filter(
        ~F.col("is_folder") & is_spreadsheet_name(F.col("name"))
    ).drop("content")
    spreadsheet_paths = materialize(
        join_lookup(
            spreadsheets, folder_paths, ["parent"], spread_by=["item_id"], stored=True
        )
        .filter(F.isnull("parent_id") | F.isnotnull("path"))
        .select(
            "item_id",
            "drive_id",
            zero_if_null(F.col("depth") + 1).alias("depth"),
            F.concat_ws("/", "path", "name").alias("path"),
        )
    )
    return with_row_number(
        spreadsheet_paths, ["drive_id"], ["depth", "path", "item_id"]
    )
