"""Parse emailed mutation files: CSV files or Excel workbooks with a 'Mutaties' sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.encoding import is_utf8, decode_utf8_strict, strip_bom
from glasshouse.operators.lookup import join_lookup
from glasshouse.scratch import materialize
from glasshouse.sources.delimited import explode_records, split_records
from glasshouse.sources.mail import MESSAGE_COLUMNS, extract_attachments
from glasshouse.sources.workbooks import sheet_rows

SHEET_NAME = "Mutaties"
FILE_KEY = ("message_id", "position")

_FILE_COLUMNS = (*MESSAGE_COLUMNS, "position", "name")


def read_mutation_rows(messages: DataFrame) -> DataFrame:
    """Parse all spreadsheet attachments into rows with `row_no` and the `cells` and `kinds` arrays.

    The result is materialized so that each file is parsed only once. An unreadable file produces a
    single row with `problem` set.
    """
    files = materialize(extract_attachments(messages).filter("is_table"))
    is_csv = F.col("name").rlike(r"(?i)\.csv\z")
    csv_files = files.filter(is_csv).withColumn(
        "problem", F.coalesce("problem", F.when(~is_utf8("content"), "invalid UTF-8"))
    )
    records = split_records(strip_bom(decode_utf8_strict("content")), ",")
    csv_rows = explode_records(csv_files, records, ",", keep_empty=True).select(
        *_FILE_COLUMNS,
        F.col("record_no").alias("row_no"),
        "cells",
        F.array_repeat(F.lit("text"), F.size("cells")).alias("kinds"),
        "problem",
    )
    workbooks = files.filter(~is_csv).select(
        *_FILE_COLUMNS, F.col("problem").alias("mail_problem"), "content"
    )
    workbook_rows = sheet_rows(workbooks, [SHEET_NAME]).withColumn(
        "problem", F.coalesce("mail_problem", "problem")
    )
    return materialize(workbook_rows.select(csv_rows.columns).unionByName(csv_rows))


def find_unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the files that `read_mutation_rows` could not parse, with the reason."""
    return rows.filter(F.isnotnull("problem")).select(
        *_FILE_COLUMNS, F.col("problem").alias("reason")
    )


def extract_header_rows(rows: DataFrame) -> DataFrame:
    """Return the first row of each file as a `header` array."""
    return rows.filter(F.col("row_no") == 1).select(
        *FILE_KEY, F.col("cells").alias("header")
    )


def extract_data_rows(rows: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Return the data rows, inner-joined to `file_metadata` on the file key."""
    data_rows = rows.filter(F.col("row_no") > 1).drop("sheet", "problem")
    return join_lookup(
        data_rows, file_metadata, FILE_KEY, "inner", spread_by=["row_no"]
    )
