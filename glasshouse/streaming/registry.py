"""Streaming ingestion of registry files and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import sum_or_zero
from glasshouse.functions.text import is_empty
from glasshouse.layouts import REGISTRY_FEEDS
from glasshouse.operators.validation import count_findings, explode_findings
from glasshouse.plans.registry.cleaning import clean_deliveries
from glasshouse.plans.registry.master import to_master_records, find_invalid_rows
from glasshouse.session import run_concurrently
from glasshouse.sinks.store import Store
from glasshouse.sources.drive import exclude_folders
from glasshouse.sources.tables import on_all_cores, stream_table
from glasshouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    upsert_streaming_aggregate,
    keeping_all,
    run_batches,
)

# Cleaning may overwrite these columns, so the stream also stores their raw values.
_SUMMARY_COLUMNS = ("fh_registration_nr", "expiry_date", "postal_identification_code")


def stream_registry_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean, validate and publish new deliveries, and summarize each one in delivery_summaries.

    Rows are appended to cleaned_deliveries and findings to delivery_findings. The job is stateless, so
    each delivery must arrive within one micro-batch, which is guaranteed if it is in a single file.
    """
    store = Store(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        raw_columns = {f"delivered_{name}": F.col(name) for name in _SUMMARY_COLUMNS}
        cleaned = clean_deliveries(on_all_cores(batch).withColumns(raw_columns))
        stored = store.append(
            "cleaned_deliveries", cleaned, batch_id, partition_by=["dataset"]
        )
        run_concurrently(
            spark,
            lambda: store.append(
                "delivery_findings",
                explode_findings(stored, "row_id", "delivery_id", "feed"),
                batch_id,
            ),
            lambda: store.append(
                "delivery_summaries", _summarize_deliveries(stored), batch_id
            ),
        )

    registry_stream = stream_table(
        spark, data_dir, "registry_rows", pace.files_per_batch
    )
    return run_batches(
        registry_stream, store, "delivery_summaries", process_batch, pace
    )


def stream_registry_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain gln_status, a lookup table with the latest company name, city and status for each GLN.

    It also tracks the first and last change timestamps and the row count. Invalid rows are written to
    quarantine/streamed_registry_rows.
    """
    store = Store(spark, output_dir)
    registry_stream = stream_table(
        spark, data_dir, "registry_rows", pace.files_per_batch
    )
    attributes = F.struct("row_id", "company_name", "city_name", "status")
    version_cols = ("change_date_time", "delivered_at", "row_id")
    gln_status = (
        to_master_records(registry_stream)
        .groupBy("gln")
        .agg(
            F.max_by(attributes, F.struct(*version_cols)).alias("newest"),
            F.min("change_date_time").alias("first_change"),
            F.max("change_date_time").alias("last_change"),
            F.count("*").alias("rows_seen"),
        )
        .select("gln", "newest.*", "first_change", "last_change", "rows_seen")
    )
    with keeping_all(
        find_invalid_rows(registry_stream),
        store,
        "quarantine/streamed_registry_rows",
        pace,
    ):
        return upsert_streaming_aggregate(
            gln_status, store, "gln_status", ["gln"], pace
        )


def _summarize_deliveries(cleaned: DataFrame) -> DataFrame:
    is_company = F.col("feed") == "company"
    return (
        cleaned.groupBy(
            "delivery_id",
            "feed",
            F.when(is_company, F.col("delivered_fh_registration_nr")),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count("delivered_expiry_date").alias("expired"),
            F.sum(count_findings()).alias("findings"),
            F.bool_and(is_empty("delivered_postal_identification_code")).alias(
                "no_postcode"
            ),
        )
        .groupBy("delivery_id", "feed")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("expired").alias("expired_rows"),
            F.sum("findings").alias("field_findings"),
            sum_or_zero(F.when(is_company & (F.col("rows") > 1), F.col("rows"))).alias(
                "duplicate_rows"
            ),
            (~is_company & F.bool_and("no_postcode")).alias("postcode_defaulted"),
        )
    )
