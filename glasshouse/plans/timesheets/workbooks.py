"""Parse exported timesheet workbooks: eight banner rows, a two-row header in rows 9 and 10, then the entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.durations import to_hours, parse_workbook_nanos
from glasshouse.functions.text import first_matching_label, matches
from glasshouse.operators.lookup import join_lookup
from glasshouse.plans.timesheets.report import (
    GREEN,
    build_status_documents,
    compute_status_metrics,
    aggregate_bookings,
)
from glasshouse.scratch import materialize
from glasshouse.sinks.files import export_json
from glasshouse.sinks.store import Store
from glasshouse.sources.drive import read_drive_files
from glasshouse.sources.headers import column_indices
from glasshouse.sources.workbooks import FIRST_SHEET, sheet_rows

WORKBOOK_NAME_PATTERN = r"(?s)Rapport .*\.xlsx"
HEADER_ROW, SUBHEADER_ROW = 9, 10

# Accepted header names for the person column, in order of preference.
PERSON_HEADERS = ("Persoon", "Medewerker", "Naam", "User", "Gebruiker")


def timesheet_workbook_rows(
    spark: SparkSession, data_dir: str, *, loose_files: bool = False
) -> DataFrame:
    """Extract each entry's person, task and hours from the exported workbooks, skipping invalid workbooks."""
    rows_df = _read_report_rows(read_drive_files(spark, data_dir, loose_files))
    return _extract_entries(rows_df, _detect_layouts(rows_df)).select(
        "item_id",
        "row_no",
        F.col("persoon").alias("person"),
        F.col("taak").alias("task"),
        to_hours("nanos").alias("hours"),
    )


def timesheet_workbook_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Build the status report for each exported workbook, and record the rejection reason for invalid ones.

    Publishes timesheet_workbook_status and exports one JSON record per valid workbook to
    reports/timesheet_workbooks. Invalid workbooks are listed in quarantine/timesheet_workbooks.
    """
    store = Store(spark, output_dir)
    rows_df = _read_report_rows(read_drive_files(spark, data_dir, loose_files))
    layouts_df = _detect_layouts(rows_df)
    bookings_df = aggregate_bookings(_extract_entries(rows_df, layouts_df), "item_id")
    counts_df = bookings_df.groupBy("item_id").agg(
        F.sum("entries").alias("entries"), F.count_distinct("persoon").alias("persons")
    )
    workbooks_df = layouts_df.select("item_id", "status")
    is_valid = F.col("status").isin("ok", "empty")
    metrics_df = (
        workbooks_df.filter(is_valid)
        .join(counts_df, "item_id", "left")
        .join(compute_status_metrics(bookings_df, "item_id"), "item_id", "left")
        .fillna(0)
        .fillna(GREEN)
    )
    status_df, quarantined_df = store.publish_all(
        {
            "timesheet_workbook_status": metrics_df,
            "quarantine/timesheet_workbooks": workbooks_df.filter(~is_valid),
        }
    )
    export_json(
        store,
        "reports/timesheet_workbooks",
        build_status_documents(status_df, bookings_df, "item_id"),
    )
    return status_df.drop("leave_hours", "overtime_hours", "beheer_hours").unionByName(
        quarantined_df, allowMissingColumns=True
    )


def _read_report_rows(files_df: DataFrame) -> DataFrame:
    return materialize(
        sheet_rows(
            files_df.filter(matches("name", WORKBOOK_NAME_PATTERN)).select(
                "item_id", "content"
            ),
            FIRST_SHEET,
        )
    )


def _detect_layouts(rows_df: DataFrame) -> DataFrame:
    """Return each workbook's validation status and the indices of its task, duration and person columns."""
    header_cells, subheader_cells = (
        F.coalesce(F.max(F.when(F.col("row_no") == row_no, F.col("cells"))), F.array())
        for row_no in (HEADER_ROW, SUBHEADER_ROW)
    )
    header = F.zip_with(
        header_cells,
        subheader_cells,
        lambda name, fallback: F.when(~name.contains("Unnamed"), name).otherwise(
            fallback
        ),
    )
    header_aliases = {
        "task_at": ["Taak"],
        "duration_at": ["Duur"],
        "person_at": PERSON_HEADERS,
    }
    status = first_matching_label(
        {
            "unreadable": F.isnotnull("problem"),
            "no_duration": F.isnull("duration_at"),
            "empty": F.col("last_row") <= SUBHEADER_ROW,
            "no_task": F.isnull("task_at"),
        },
        otherwise="ok",
    )
    return materialize(
        rows_df.groupBy("item_id")
        .agg(
            header.alias("header"),
            F.max("row_no").alias("last_row"),
            F.max("problem").alias("problem"),
        )
        .withColumns(
            {
                index_col: F.get(
                    F.array_remove(column_indices("header", aliases), -1), 0
                )
                for index_col, aliases in header_aliases.items()
            }
        )
        .select("item_id", status.alias("status"), *header_aliases)
    )


def _extract_entries(rows_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    data_rows_df = rows_df.filter(F.col("row_no") > SUBHEADER_ROW)
    valid_layouts_df = layouts_df.filter(F.col("status") == "ok")
    return join_lookup(
        data_rows_df,
        valid_layouts_df,
        ["item_id"],
        "inner",
        spread_by=["row_no"],
        stored=True,
    ).select(
        "item_id",
        "row_no",
        F.get("cells", "person_at").alias("persoon"),
        F.get("cells", "task_at").alias("taak"),
        parse_workbook_nanos(
            F.get("kinds", "duration_at"), F.get("cells", "duration_at")
        ).alias("nanos"),
    )
