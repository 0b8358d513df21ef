"""Current master records and change history for companies and locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.dates import compact_date, month_label, month_start
from glasshouse.functions.identifiers import is_gln, strip_float_suffix
from glasshouse.functions.numbers import sum_or_zero
from glasshouse.functions.text import is_digits, null_if_empty, strip
from glasshouse.layouts import (
    CHANGE_TIME_DIGITS,
    DEFAULT_CUTOVER,
    DEFAULT_RUN_DATE,
    UNKNOWN,
)
from glasshouse.operators.latest import latest_per_key
from glasshouse.operators.ordered import (
    lead_values,
    group_sum,
    with_window_columns,
    row_position,
    lag_values,
)
from glasshouse.plans.registry.cleaning import ADDRESS_COLUMNS, GLN
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.merge import backfill_then_merge
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table

REGISTRY_MASTER = "registry_master"
ORGANISATION_GLN = "gln_company_address_code_organisation"

# Order by change time first, so a late-arriving row never overwrites a newer one.
VERSION_ORDER = ("change_date_time", "delivered_at", "row_id")

# A change in any of these columns starts a new version in the history table.
TRACKED_COLUMNS = ("company_name", *ADDRESS_COLUMNS, "expiry_date")


def registry_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutover: date = DEFAULT_CUTOVER,
) -> DataFrame:
    """Upsert the delivered rows into registry_master, which holds the current record of every GLN.

    Rows with an invalid GLN or change time are written to quarantine/registry_rows.
    """
    store = Store(spark, output_dir)
    registry_df = read_table(spark, data_dir, "registry_rows")
    is_backfill = F.col("delivered_at") < cutover
    master_df, _ = run_concurrently(
        spark,
        lambda: backfill_then_merge(
            store,
            REGISTRY_MASTER,
            to_master_records(registry_df),
            is_backfill,
            ["gln"],
            VERSION_ORDER,
        ),
        lambda: store.publish(
            "quarantine/registry_rows", find_invalid_rows(registry_df)
        ),
    )
    return master_df.drop("delivered_at")


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build registry_history, an SCD Type 2 table that tracks each GLN's name, address and expiry date."""
    records_df = to_master_records(read_table(spark, data_dir, "registry_rows")).select(
        "gln", *VERSION_ORDER, *TRACKED_COLUMNS
    )
    ordered_df = with_window_columns(
        records_df,
        ["gln"],
        VERSION_ORDER,
        place=row_position(),
        gln_rows=group_sum(F.lit(1)),
        before=lag_values(*TRACKED_COLUMNS),
    )
    version_starts_df = materialize(
        ordered_df.filter(~F.equal_null("before", F.struct(*TRACKED_COLUMNS))).drop(
            "before"
        )
    )
    versions_df = with_window_columns(
        version_starts_df,
        ["gln"],
        ["place"],
        version=row_position(),
        successor=lead_values("place", "change_date_time"),
    ).select(
        "gln",
        F.col("version").cast("int"),
        "row_id",
        F.col("change_date_time").alias("valid_from"),
        F.col("successor.change_date_time").alias("valid_to"),
        *TRACKED_COLUMNS,
        (F.coalesce("successor.place", F.col("gln_rows") + 1) - F.col("place")).alias(
            "row_count"
        ),
    )
    return Store(spark, output_dir).publish("registry_history", versions_df)


def registry_active_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2024, 1, 1),
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count new, expired and month-end active records per feed, country and month.

    Records with unparseable dates, or with an expiry date before the entry date, are excluded.
    """
    entry, expiry = F.col("entry"), F.col("expiry")
    intervals_df = (
        read_master(spark, data_dir)
        .withColumns(
            {
                "entry": compact_date("entry_date"),
                "expiry": compact_date(strip_float_suffix("expiry_date")),
            }
        )
        .filter(entry.isNotNull() & (F.isnull("expiry_date") | (expiry >= entry)))
        .withColumn(
            "country",
            F.coalesce(
                null_if_empty(F.upper(strip("country_name_code"))), F.lit(UNKNOWN)
            ),
        )
    )
    events_df = (
        intervals_df.select(
            "feed",
            "country",
            F.posexplode(F.array(entry, expiry)).alias("is_end", "day"),
        )
        .groupBy("feed", "country", "is_end", month_start("day").alias("event_month"))
        .count()
    )
    report_months = F.sequence(
        month_start(F.lit(first_month)), F.lit(run_date), F.expr("INTERVAL 1 MONTH")
    )
    is_end = F.col("is_end") == 1
    count = F.col("count")
    in_month = F.col("event_month") == F.col("shown")
    through_month = F.col("event_month") <= F.col("shown")
    return (
        events_df.withColumn("shown", F.explode(report_months))
        .groupBy("feed", "country", month_label("shown").alias("month"))
        .agg(
            sum_or_zero(F.when(in_month & ~is_end, count)).alias("started"),
            sum_or_zero(F.when(in_month & is_end, count)).alias("ended"),
            sum_or_zero(
                F.when(through_month, F.when(is_end, -count).otherwise(count))
            ).alias("in_force"),
        )
    )


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each GLN, computed directly from the delivered rows."""
    return build_current_master(read_table(spark, data_dir, "registry_rows"))


def build_current_master(registry_df: DataFrame) -> DataFrame:
    return latest_per_key(to_master_records(registry_df), ["gln"], VERSION_ORDER)


def to_master_records(registry_df: DataFrame) -> DataFrame:
    """Project the valid rows onto the master schema, without cleaning them."""
    return registry_df.filter(_is_valid_row()).select(
        F.col(GLN).alias("gln"),
        "row_id",
        "feed",
        "company_name",
        "chamber_registration_number",
        "phytosanitary_registration_number",
        *ADDRESS_COLUMNS,
        "country_name_code",
        F.col(ORGANISATION_GLN).alias("organisation"),
        "entry_date",
        "expiry_date",
        "change_date_time",
        F.when(F.isnull("expiry_date"), "active").otherwise("expired").alias("status"),
        "delivered_at",
    )


def find_invalid_rows(registry_df: DataFrame) -> DataFrame:
    reason = F.when(is_gln(GLN), "change time is not 12 digits").otherwise(
        "GLN is not 13 digits"
    )
    return registry_df.filter(~_is_valid_row()).withColumn("reason", reason)


def _is_valid_row() -> Column:
    return is_gln(GLN) & is_digits("change_date_time", CHANGE_TIME_DIGITS)
