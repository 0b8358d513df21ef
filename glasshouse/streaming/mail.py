"""Streaming ingestion of GLN feed emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import sum_or_zero
from glasshouse.functions.text import first_matching_label
from glasshouse.operators.shapes import union_all
from glasshouse.operators.validation import count_findings
from glasshouse.plans.mail.gln_cleaning import (
    FEED_RULES,
    clean_feed_lines,
    extract_feed_files,
    find_invalid_files,
)
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.store import Store
from glasshouse.sources.mail import GLN_FEED, MailFeed, mask_unsupported_attachments
from glasshouse.sources.tables import on_all_cores, stream_table
from glasshouse.streaming.runner import AVAILABLE_NOW, Pace, run_batches

MAIL_LOG = "gln_mail_log"


def stream_gln_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = GLN_FEED,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean every new GLN message, even when several arrive together, and log each one in gln_mail_log.

    Messages that are polled again are deduplicated by ID using Spark's state store. Cleaned lines are
    appended to gln_lines, partitioned into 'kept' and 'removed'. Invalid files are written to
    quarantine/streamed_gln_files.
    """
    store = Store(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        messages = materialize(batch)
        files = extract_feed_files(on_all_cores(messages))
        cleaned = (
            FEED_RULES.with_findings(clean_feed_lines(files))
            .withColumn("fate", F.when(F.col("expired"), "removed").otherwise("kept"))
            .drop("expired")
        )
        lines, invalid_files = run_concurrently(
            spark,
            lambda: store.append("gln_lines", cleaned, batch_id, partition_by=["fate"]),
            lambda: store.append(
                "quarantine/streamed_gln_files", find_invalid_files(files), batch_id
            ),
        )
        store.append(
            MAIL_LOG, _build_log_entries(messages, lines, invalid_files), batch_id
        )

    message_stream = stream_table(
        spark, data_dir, "mail_messages", pace.files_per_batch
    )
    accepted = mask_unsupported_attachments(message_stream.filter(feed.accepts()))
    return run_batches(
        accepted.dropDuplicates(["message_id"]), store, MAIL_LOG, process_batch, pace
    )


def _build_log_entries(
    messages: DataFrame, lines: DataFrame, invalid_files: DataFrame
) -> DataFrame:
    message_keys = ["message_id", "mailbox_id"]
    status = first_matching_label(
        {"processed": F.count("fate") > 0, "unusable": F.count("reason") > 0}, "no_file"
    )
    log_inputs = [
        messages.select(message_keys),
        lines.select(*message_keys, "fate", count_findings().alias("findings")),
        invalid_files.select(*message_keys, "reason"),
    ]
    return (
        union_all(log_inputs)
        .groupBy(message_keys)
        .agg(
            status.alias("status"),
            F.count_if(F.col("fate") == "kept").alias("kept_rows"),
            F.count_if(F.col("fate") == "removed").alias("removed_rows"),
            sum_or_zero("findings").alias("findings"),
        )
    )
