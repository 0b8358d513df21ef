"""Sickness absence metrics across all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasshouse.functions.dates import month_label, month_start, next_business_day
from glasshouse.functions.durations import to_hours
from glasshouse.plans.timesheets.hours import read_entries, sum_nanos
from glasshouse.plans.timesheets.report import percentage, sickness_color

TREND_MONTHS = 3


def sickness_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's consecutive sick days into spells, to distinguish long absences from frequent ones.

    Weekends don't end a spell. Entries are pre-aggregated by day, so each window partition has at most one row per date.
    """
    person_window = Window.partitionBy("persoon").orderBy("datum")
    is_same_spell = F.col("datum") <= next_business_day(F.col("day_before"))
    return (
        read_entries(spark, data_dir)
        .filter("is_sick")
        .dropna(subset=["persoon", "datum"])
        .groupBy("persoon", "datum")
        .agg(sum_nanos().alias("nanos"))
        .withColumn("day_before", F.lag("datum").over(person_window))
        .withColumn(
            "spell_no",
            F.sum(F.when(is_same_spell, 0).otherwise(1))
            .over(person_window)
            .cast("int"),
        )
        .groupBy("persoon", "spell_no")
        .agg(
            F.min("datum").alias("first_day"),
            F.max("datum").alias("last_day"),
            F.count("*").cast("int").alias("sick_days"),
            to_hours(F.sum("nanos")).alias("hours"),
        )
        .select("persoon", "first_day", "last_day", "spell_no", "sick_days", "hours")
    )


def sickness_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and rolling three-month sickness rates across all teams."""
    monthly_df = (
        read_entries(spark, data_dir)
        .filter(F.isnotnull("datum"))
        .groupBy(month_start("datum").alias("month"))
        .agg(
            sum_nanos().alias("total"),
            sum_nanos("is_sick").alias("sick"),
            F.count_distinct(F.when(F.col("is_sick"), F.col("persoon"))).alias(
                "sick_persons"
            ),
        )
    )
    current_month = {
        name: F.max(F.when(F.col("ahead") == 0, F.col(name)))
        for name in ("total", "sick", "sick_persons")
    }
    return (
        monthly_df.withColumn("ahead", F.explode(F.lit(list(range(TREND_MONTHS)))))
        .groupBy(month_label(F.add_months("month", "ahead")).alias("month"))
        .agg(
            to_hours(current_month["total"]).alias("total_hours"),
            to_hours(current_month["sick"]).alias("sick_hours"),
            current_month["sick_persons"].alias("sick_persons"),
            percentage(current_month["sick"], current_month["total"]).alias("sick_pct"),
            percentage(F.sum("sick"), F.sum("total")).alias("sick_pct_3m"),
        )
        .filter(F.isnotnull("total_hours"))
        .withColumn("color", sickness_color("sick_pct"))
    )
