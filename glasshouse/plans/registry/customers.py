"""Validate subscription customers against the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import first_matching_label, is_blank
from glasshouse.operators.ordered import group_sum, forward_fill, with_window_columns
from glasshouse.operators.shapes import union_all
from glasshouse.plans.registry.master import to_master_records
from glasshouse.sources.tables import read_tables


def subscription_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each contract's customer in the registry as of its start date, flagging unknown or expired ones.

    The as-of join unions contracts and registry rows into one timeline per GLN and forward-fills the latest
    registry record. This avoids a many-to-many join between the contracts and registry rows of a hot GLN.
    """
    subscriptions_df, registry_df = read_tables(
        spark, data_dir, "subscriptions", "registry_rows"
    )
    changes_df = to_master_records(registry_df).select(
        "gln",
        F.col("change_date_time").alias("moment"),
        "delivered_at",
        F.struct("row_id", "company_name", "status").alias("record"),
    )
    contract_starts_df = subscriptions_df.select(
        F.col("relatie_gln").alias("gln"),
        F.date_format("startdatum", "yyyyMMdd'2359'").alias("moment"),
        "subscription_id",
    )
    # Registry rows have a null subscription_id, so they sort before contracts in the same minute.
    timeline_df = with_window_columns(
        union_all([changes_df, contract_starts_df]),
        ["gln"],
        ["moment", "subscription_id", "delivered_at", "record.row_id"],
        applicable=forward_fill("record"),
        customer_rows=group_sum(F.isnotnull("record").cast("int")),
    )
    unmatched_reason = first_matching_label(
        {
            "no_gln": is_blank("gln"),
            "unknown": F.col("customer_rows") == 0,
            "no_start": F.isnull("moment"),
            "not_yet_known": F.isnull("applicable"),
        }
    )
    return timeline_df.filter(F.isnotnull("subscription_id")).select(
        "subscription_id",
        F.coalesce(unmatched_reason, "applicable.status").alias("outcome"),
        "applicable.row_id",
        "applicable.company_name",
    )
