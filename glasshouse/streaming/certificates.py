"""Streaming ingestion of certificate pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.plans.certificates.extraction import (
    parse_pages,
    find_rejected_records,
    extract_table_rows,
)
from glasshouse.plans.certificates.register import LISTING_ORDER
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import stream_table
from glasshouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    upsert_streaming_aggregate,
    keeping_all,
)


def stream_certificate_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each certificate's first and last listing into certificate_watch, flagging expiry date changes.

    A late-arriving page can become the first listing. Rejected records are written to
    quarantine/streamed_certificate_pages.
    """
    store = Store(spark, output_dir)
    pages = parse_pages(
        stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    )
    listing = F.struct(*LISTING_ORDER, "expires_on")
    listing_stats = (
        extract_table_rows(pages)
        .filter(F.col("reference") != "")
        .groupBy("reference")
        .agg(
            F.min(listing).alias("first"),
            F.max(listing).alias("last"),
            F.count("*").alias("listings"),
        )
    )
    certificate_status = listing_stats.selectExpr(
        "reference",
        "first.fetched_at AS first_seen",
        "last.fetched_at AS last_seen",
        "first.expires_on AS first_expires_on",
        "last.expires_on AS last_expires_on",
        "first.expires_on != last.expires_on AS expiry_changed",
        "listings",
    )
    with keeping_all(
        find_rejected_records(pages),
        store,
        "quarantine/streamed_certificate_pages",
        pace,
    ):
        return upsert_streaming_aggregate(
            certificate_status, store, "certificate_watch", ["reference"], pace
        )
