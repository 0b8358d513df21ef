"""Triage stored email messages and extract their attachments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.dates import descending_time_key
from glasshouse.functions.text import map_lookup
from glasshouse.operators.ordered import with_row_number
from glasshouse.sinks.store import Store
from glasshouse.sources.mail import (
    GLN_FEED,
    MESSAGE_COLUMNS,
    MUTATION_FEED,
    MailFeed,
    extract_attachments,
    deduplicate_messages,
)
from glasshouse.sources.tables import read_table


def mail_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: Sequence[MailFeed] = (GLN_FEED, MUTATION_FEED),
) -> DataFrame:
    """Rank feed messages by recency within their folder, and flag which are accepted and selected for processing."""
    is_accepted = F.coalesce(
        *(F.when(feed.in_folder(), feed.accepts()) for feed in feeds)
    )
    messages = (
        read_table(spark, data_dir, "mail_messages")
        .filter(F.col("folder").isin([feed.folder for feed in feeds]))
        .select(*MESSAGE_COLUMNS, "folder", is_accepted.alias("accepted"))
        .distinct()
    )
    is_recent = F.col("recency") <= map_lookup(
        "folder", {feed.folder: feed.newest for feed in feeds}
    )
    return (
        with_row_number(
            messages,
            ["mailbox_id", "folder"],
            [descending_time_key("received_at"), "message_id"],
            "recency",
        )
        .withColumn("selected", F.col("accepted") & is_recent)
        .select("message_id", "mailbox_id", "folder", "recency", "accepted", "selected")
    )


def mail_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the GLN files and spreadsheets from all messages, and return their size and checksum.

    The decoded bytes are stored in mail_attachments; undecodable files are listed in quarantine/attachments.
    """
    store = Store(spark, output_dir)
    messages = deduplicate_messages(
        read_table(spark, data_dir, "mail_messages").filter("has_attachments")
    )
    metadata_columns = {
        "size_bytes": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }
    files = store.publish(
        "mail_attachments", extract_attachments(messages).withColumns(metadata_columns)
    )
    store.publish(
        "quarantine/attachments",
        files.filter(F.isnotnull("problem")).select(
            "message_id", "position", "name", F.col("problem").alias("reason")
        ),
    )
    return files.select(
        "message_id",
        "position",
        "name",
        "is_gln",
        "is_table",
        "last_gln",
        *metadata_columns,
    )
