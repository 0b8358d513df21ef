"""Select the email messages for each feed and extract their attachments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.encoding import from_base64
from glasshouse.operators.latest import top_n_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import with_computed

MESSAGE_COLUMNS = ("message_id", "mailbox_id", "received_at")

_DEDUP_BUCKETS = 2**21


@dataclass(frozen=True)
class MailFeed:
    """Selection criteria for a feed: the `newest` N messages in a folder, filtered by sender and keyword."""

    folder: str
    senders: Sequence[str]
    newest: int
    keyword: str | None = None

    def in_folder(self) -> Column:
        return F.col("folder") == self.folder

    def accepts(self) -> Column:
        """Return a predicate for messages that match the folder, an allowed sender and the keyword, if set.

        A null sender or keyword match is treated as false.
        """
        is_accepted = F.lower("sender.email_address.address").isin(
            [sender.lower() for sender in self.senders]
        )
        if self.keyword:
            keyword = self.keyword.lower()
            is_accepted &= F.lower("subject").contains(keyword) | F.lower(
                "body_preview"
            ).contains(keyword)
        return self.in_folder() & F.coalesce(is_accepted, F.lit(False))


GLN_FEED = MailFeed(
    "gln_feed",
    ("feed@auction.example", "codes@office.example"),
    newest=1,
    keyword="mutatie gln codes",
)
MUTATION_FEED = MailFeed(
    "mutations", ("admin@bulbs.example", "office@broker.example"), newest=2
)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages that were polled more than once.

    Duplicates are detected from the ID column alone and hashed into a fixed number of buckets. The
    affected bucket IDs are broadcast, so only the messages in those buckets are shuffled.
    """
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(_DEDUP_BUCKETS)).alias("_slot")
    duplicate_ids = messages.groupBy("message_id").count().filter(F.col("count") > 1)
    duplicate_buckets = F.broadcast(duplicate_ids.select(bucket).distinct())
    bucketed = messages.select("*", bucket)
    unique, candidates = (
        bucketed.join(duplicate_buckets, "_slot", how).drop("_slot")
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(
        _drop_duplicate_ids(mask_unsupported_attachments(candidates))
    )


def mask_unsupported_attachments(messages: DataFrame) -> DataFrame:
    """Set attachments that are neither GLN files nor spreadsheets to null, preserving array positions."""

    def mask_attachment(attachment: Column) -> Column:
        return F.when(
            _is_gln_file_name(attachment["name"])
            | is_spreadsheet_name(attachment["name"]),
            attachment,
        )

    return messages.withColumn(
        "attachments", F.transform("attachments", mask_attachment)
    )


def filter_accepted_messages(messages: DataFrame, feed: MailFeed) -> DataFrame:
    """Return all messages that the feed accepts, deduplicated and regardless of age."""
    return deduplicate_messages(messages.filter(feed.accepts()))


def select_latest_messages(messages: DataFrame, feed: MailFeed) -> DataFrame:
    """Return the accepted messages among the latest `feed.newest` in each mailbox.

    Ranking precedes the sender and keyword filter, so a newer message from an unknown sender displaces
    an older valid one. It uses only message metadata, so only the selected attachments are shuffled.
    """
    metadata = messages.filter(feed.in_folder()).select(*MESSAGE_COLUMNS).distinct()
    latest = top_n_per_key(
        metadata,
        ["mailbox_id"],
        [F.desc("received_at"), F.asc("message_id")],
        feed.newest,
        "recency",
    )
    accepted = mask_unsupported_attachments(messages.filter(feed.accepts()))
    return _drop_duplicate_ids(
        join_lookup(
            accepted,
            latest.select("message_id"),
            ["message_id"],
            "left_semi",
            spread_by=["message_id"],
        )
    )


def extract_attachments(messages: DataFrame) -> DataFrame:
    """Return one row per GLN file or spreadsheet, with its 1-based position among all the message's attachments.

    `content` holds the decoded bytes; when it is null, `problem` holds the reason.
    """
    gln_indices = F.transform(
        "attachments",
        lambda attachment, index: F.when(_is_gln_file_name(attachment["name"]), index),
    )
    name = F.col("attachment.name")
    files = (
        messages.filter("has_attachments")
        .withColumn("last_gln_index", F.array_max(gln_indices))
        .select(
            *MESSAGE_COLUMNS,
            "last_gln_index",
            F.posexplode("attachments").alias("index", "attachment"),
        )
        .select(
            *MESSAGE_COLUMNS,
            (F.col("index") + 1).alias("position"),
            name,
            _is_gln_file_name(name).alias("is_gln"),
            is_spreadsheet_name(name).alias("is_table"),
            F.equal_null("index", "last_gln_index").alias("last_gln"),
            "attachment.content_bytes",
        )
        .filter(F.col("is_gln") | F.col("is_table"))
    )
    error_reason = F.when(F.isnull("content_bytes"), "no content").when(
        F.isnull("content"), "invalid base64"
    )
    return (
        with_computed(files, content=from_base64("content_bytes"))
        .withColumn("problem", error_reason)
        .drop("content_bytes")
    )


def has_gln_file() -> Column:
    return F.col("has_attachments") & F.exists(
        "attachments", lambda attachment: _is_gln_file_name(attachment["name"])
    )


def is_spreadsheet_name(name: Column) -> Column:
    return name.rlike(r"(?i)\.(?:csv|xlsx|xls)\z")


def _drop_duplicate_ids(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["message_id"])


def _is_gln_file_name(name: Column) -> Column:
    return name.rlike(r"(?i)\Aglnple")
