"""Timesheet status report: hour totals, sickness rate and traffic-light status colors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.durations import to_rounded_hours, to_hours
from glasshouse.functions.numbers import bucketize, rounded_ratio
from glasshouse.plans.timesheets.hours import (
    PERSON_PANELS,
    person_panels,
    rank_by_hours,
    read_entries,
    sum_nanos,
    with_flags,
)
from glasshouse.scratch import materialize
from glasshouse.sinks.files import export_json, collect_ordered
from glasshouse.sinks.store import Store

GREEN, ORANGE, RED = "groen", "oranje", "rood"
COLORS = (GREEN, ORANGE, RED)

# (orange, red) thresholds: management hours for the report color, sickness percentage for the sickness panel.
MANAGEMENT_TASK = "Beheer"
MANAGEMENT_THRESHOLDS = (200, 300)
SICKNESS_THRESHOLDS = (3, 5)

TASK_PANEL = "totale_uren_per_taak"

# Panels in display order, as (key, label, column shown as the panel total).
PANELS = (
    ("ziekteverzuim", "Ziekteverzuim", "sick_hours"),
    ("verlof", "Verlof", "leave_hours"),
    ("overuren", "Overuren", "overtime_hours"),
    ("per_persoon_totaal", "Uren per persoon (totaal)", "total_hours"),
    (TASK_PANEL, "Totale uren per taak", "total_hours"),
)


def timesheet_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each team's monthly report: hours by category, sickness rate and two status colors.

    Publishes timesheet_status and exports one JSON record per report, including its panels, to reports/timesheets.
    """
    store = Store(spark, output_dir)
    bookings_df = aggregate_bookings(read_entries(spark, data_dir), "report_id")
    status_df = store.publish(
        "timesheet_status", compute_status_metrics(bookings_df, "report_id")
    )
    export_json(
        store,
        "reports/timesheets",
        build_status_documents(status_df, bookings_df, "report_id"),
    )
    return status_df


def aggregate_bookings(entries_df: DataFrame, report_col: str) -> DataFrame:
    """Aggregate entries by report, person and task. All report metrics are derived from this result."""
    totals_df = entries_df.groupBy(report_col, "persoon", "taak").agg(
        F.sum("nanos").alias("nanos"), F.count("*").alias("entries")
    )
    return with_flags(materialize(totals_df))


def compute_status_metrics(bookings_df: DataFrame, report_col: str) -> DataFrame:
    duration_aggs = {
        "total_hours": sum_nanos(),
        "sick_hours": sum_nanos("is_sick"),
        "leave_hours": sum_nanos("is_leave"),
        "overtime_hours": sum_nanos("is_overtime"),
        "beheer_hours": sum_nanos(F.col("taak") == MANAGEMENT_TASK),
    }
    return (
        bookings_df.groupBy(report_col)
        .agg(*(nanos.alias(f"exact_{name}") for name, nanos in duration_aggs.items()))
        .select(
            report_col,
            *(to_rounded_hours(f"exact_{name}").alias(name) for name in duration_aggs),
            percentage(F.col("exact_sick_hours"), F.col("exact_total_hours")).alias(
                "sick_pct"
            ),
        )
        .withColumns(
            {
                "color": bucketize("beheer_hours", MANAGEMENT_THRESHOLDS, COLORS),
                "sick_color": sickness_color("sick_pct"),
            }
        )
    )


def build_status_documents(
    status_df: DataFrame, bookings_df: DataFrame, report_col: str
) -> DataFrame:
    """Build one dashboard record per row of `status_df`. Reports without bookings get empty tasks and panels."""
    panel_bookings_df = (
        bookings_df.withColumn(
            "panel", F.explode(F.array_append(person_panels(), TASK_PANEL))
        )
        .withColumn(
            "name",
            F.when(F.col("panel") == TASK_PANEL, F.col("taak")).otherwise(
                F.col("persoon")
            ),
        )
        .dropna(subset=["panel", "name"])
    )

    def collect_ranking(panel: str, hours: Column) -> Column:
        return collect_ordered(
            F.struct("name", hours.alias("hours")),
            ["position"],
            only=F.col("panel") == panel,
        ).alias(panel)

    rankings_df = (
        rank_by_hours(panel_bookings_df, [report_col, "panel"], "name")
        .groupBy(report_col)
        .agg(
            *(collect_ranking(panel, to_hours("nanos")) for panel in PERSON_PANELS),
            collect_ranking(TASK_PANEL, to_rounded_hours("nanos")),
        )
    )
    panels = F.array(*(_build_panel(*panel) for panel in PANELS))
    has_bookings_df = bookings_df.select(
        report_col, F.lit(True).alias("has_bookings")
    ).distinct()
    return (
        status_df.join(has_bookings_df, report_col, "left")
        .join(rankings_df, report_col, "left")
        .select(
            report_col,
            "color",
            F.map_from_entries(F.coalesce(TASK_PANEL, F.array())).alias("per_task"),
            "sick_hours",
            "sick_pct",
            F.when(F.col("has_bookings"), panels).otherwise(F.array()).alias("panels"),
        )
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    return rounded_ratio(numerator * 100, denominator)


def sickness_color(sick_pct_col: str) -> Column:
    return bucketize(sick_pct_col, SICKNESS_THRESHOLDS, COLORS)


def _build_panel(key: str, label: str, total_col: str) -> Column:
    is_sickness = key == "ziekteverzuim"
    return F.struct(
        F.lit(key).alias("key"),
        F.lit(label).alias("label"),
        (
            F.col("sick_color")
            if is_sickness
            else F.lit(ORANGE if key == "overuren" else GREEN)
        ).alias("color"),
        F.col(total_col).alias("total_hours"),
        (F.col("sick_pct") if is_sickness else F.lit(None)).alias("sick_pct"),
        (F.coalesce(key, F.array()) if key in PERSON_PANELS else F.lit(None)).alias(
            "per_person"
        ),
    )
