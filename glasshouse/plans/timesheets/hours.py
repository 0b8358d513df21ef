"""Hours per entry, per task and per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.durations import parse_entry_nanos, to_rounded_hours, to_hours
from glasshouse.functions.numbers import sum_or_zero
from glasshouse.functions.text import as_column, empty_if_null
from glasshouse.operators.cleansing import find_duplicates
from glasshouse.operators.ordered import with_row_number
from glasshouse.scratch import materialize
from glasshouse.sources.tables import read_table

# Flag column -> regex matched case-insensitively against the task name. A task can match several flags.
TASK_FLAGS = {
    "is_sick": "ziek",
    "is_leave": "verlof",
    "is_overtime": "overuren|overwerk",
}

# Per-person panel -> flag column that filters its entries (None includes all entries).
PERSON_PANELS = {
    "ziekteverzuim": "is_sick",
    "verlof": "is_leave",
    "overuren": "is_overtime",
    "per_persoon_totaal": None,
}


def duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's duration normalized to hours, with its sick, leave and overtime flags."""
    return read_entries(spark, data_dir).select(
        "entry_id", to_hours("nanos").alias("hours"), *TASK_FLAGS
    )


def hours_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each report's tasks by total hours, descending. Spelling variants count as separate tasks."""
    task_entries_df = read_entries(spark, data_dir).filter(F.isnotnull("taak"))
    return rank_by_hours(task_entries_df, ["report_id"], "taak").select(
        "report_id", "taak", to_rounded_hours("nanos").alias("hours"), "position"
    )


def hours_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by hours in each report's four per-person panels: sickness, leave, overtime and total."""
    panel_entries_df = (
        read_entries(spark, data_dir)
        .withColumn("panel", F.explode(person_panels()))
        .dropna(subset=["panel", "persoon"])
    )
    return rank_by_hours(panel_entries_df, ["report_id", "panel"], "persoon").select(
        "report_id", "panel", "persoon", to_hours("nanos").alias("hours"), "position"
    )


def timesheet_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that duplicate an earlier entry's person, date, task and duration, across all reports.

    Durations are compared after parsing, so '90min' matches '01:30:00'. Duplicates still count toward report totals.
    """
    key_cols = ["persoon", "datum", "taak", "nanos"]
    entries_df = materialize(
        read_entries(spark, data_dir).select("entry_id", "report_id", *key_cols)
    ).dropna()
    return find_duplicates(entries_df, key_cols, "entry_id").select(
        "entry_id",
        F.col("first_row_id").alias("first_entry_id"),
        "report_id",
        "persoon",
        "datum",
        "taak",
        to_hours("nanos").alias("hours"),
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration_and_flags(read_table(spark, data_dir, "time_entries"))


def with_duration_and_flags(entries_df: DataFrame) -> DataFrame:
    """Add each entry's exact duration as `nanos`, along with the task flag columns."""
    return with_flags(
        entries_df.withColumn(
            "nanos", parse_entry_nanos(F.col("duur.kind"), F.col("duur.value"))
        )
    )


def with_flags(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumns(
        {
            flag: empty_if_null("taak").rlike(f"(?iu){pattern}")
            for flag, pattern in TASK_FLAGS.items()
        }
    )


def sum_nanos(condition: Column | str | None = None) -> Column:
    """Sum `nanos`, optionally filtered by a flag column or condition. Returns 0 if no rows match."""
    if condition is None:
        return sum_or_zero("nanos")
    return sum_or_zero(F.when(as_column(condition), F.col("nanos")))


def person_panels() -> Column:
    """Return an array of the entry's panel keys, with null for each panel it does not belong to."""
    return F.array(
        *(
            F.when(F.col(flag), panel) if flag else F.lit(panel)
            for panel, flag in PERSON_PANELS.items()
        )
    )


def rank_by_hours(
    entries_df: DataFrame, partition_cols: list[str], name_col: str
) -> DataFrame:
    """Sum `nanos` per `name_col` and rank the totals within each partition, descending, breaking ties by name."""
    totals_df = materialize(
        entries_df.groupBy(*partition_cols, name_col).agg(sum_nanos().alias("nanos"))
    )
    return with_row_number(totals_df, partition_cols, [-F.col("nanos"), name_col])
