"""Streaming aggregates for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.dates import month_label
from glasshouse.functions.durations import to_hours
from glasshouse.functions.numbers import sum_money
from glasshouse.functions.text import normalize_text
from glasshouse.layouts import NO_DATE
from glasshouse.plans.revenue.totals import RELATION_TYPES
from glasshouse.plans.timesheets.hours import with_duration_and_flags, sum_nanos
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import stream_table
from glasshouse.streaming.runner import AVAILABLE_NOW, Pace, upsert_streaming_aggregate

# An entry is late if it is booked more than this many days after the work date.
BOOKING_GRACE_DAYS = 14
OTHER_RELATION = "overig"


def stream_weekly_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running totals per person and week in weekly_hours. Late entries count toward the week worked."""
    weekly_totals = (
        with_duration_and_flags(
            stream_table(spark, data_dir, "time_entries", pace.files_per_batch)
        )
        .dropna(subset=["persoon", "datum"])
        .groupBy("persoon", F.trunc("datum", "week").alias("week_start"))
        .agg(
            F.count("*").alias("entries"),
            to_hours(sum_nanos()).alias("hours"),
            to_hours(sum_nanos("is_sick")).alias("sick_hours"),
            to_hours(sum_nanos("is_overtime")).alias("overtime_hours"),
            F.count_if(F.datediff("booked_at", "datum") > BOOKING_GRACE_DAYS).alias(
                "late_entries"
            ),
        )
    )
    return upsert_streaming_aggregate(
        weekly_totals,
        Store(spark, output_dir),
        "weekly_hours",
        ["persoon", "week_start"],
        pace,
    )


def stream_revenue_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain revenue_totals, so that the dashboard shows new contracts without a full report run.

    The table has one row per start month and customer type. Types outside `RELATION_TYPES` are grouped
    under 'overig' (other).
    """
    relation_type = normalize_text("relatietype")
    totals = (
        stream_table(spark, data_dir, "subscriptions", pace.files_per_batch)
        .groupBy(
            F.coalesce(month_label("startdatum"), F.lit(NO_DATE)).alias("month"),
            F.when(relation_type.isin(*RELATION_TYPES), relation_type)
            .otherwise(OTHER_RELATION)
            .alias("relation"),
        )
        .agg(F.count("*").alias("contracts"), sum_money("netto_prijs").alias("revenue"))
    )
    return upsert_streaming_aggregate(
        totals, Store(spark, output_dir), "revenue_totals", ["month", "relation"], pace
    )
