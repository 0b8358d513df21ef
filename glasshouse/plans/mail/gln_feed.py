"""The auction's GLN feed: company and location changes, emailed as text files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import (
    is_gln,
    repaired_leniently,
    repaired_strictly,
)
from glasshouse.functions.text import (
    first_matching_label,
    concat_matching_names,
    normalize_text,
    empty_if_null,
)
from glasshouse.layouts import DEFAULT_CUTOVER
from glasshouse.operators.latest import latest_per_key
from glasshouse.plans.mail.gln_cleaning import (
    COLUMNS_TO_REPAIR,
    clean_feed_lines,
    extract_feed_files,
    validate_lines,
    removed_registrations,
    find_invalid_files,
)
from glasshouse.plans.registry.cleaning import ADDRESS_COLUMNS, GLN, KVK
from glasshouse.plans.registry.master import read_master
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import export_json, export_with_dynamic_columns
from glasshouse.sinks.merge import backfill_then_merge
from glasshouse.sinks.store import Store
from glasshouse.sources.gln_files import explode_gln_lines, split_gln_files
from glasshouse.sources.mail import (
    GLN_FEED,
    MailFeed,
    filter_accepted_messages,
    extract_attachments,
    has_gln_file,
    deduplicate_messages,
    select_latest_messages,
)
from glasshouse.sources.tables import read_table

# Maximum number of rows per file that the downstream import system accepts.
MAX_IMPORT_ROWS = 65_535

LINE_ORDER = ("received_at", "message_id", "line_no")
RECORD_COLUMNS = ("company_name", KVK, *ADDRESS_COLUMNS)


def gln_feed_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = GLN_FEED,
) -> DataFrame:
    """Clean each mailbox's latest GLN file for the import system, which rejects corrupted and expired lines.

    Writes ';'-delimited rows to exports/gln_import, using the union of all files' columns. Also publishes
    gln_removed_registrations, gln_feed_findings and quarantine/gln_feed_files.
    """
    store = Store(spark, output_dir)
    files = materialize(_read_latest_files(spark, data_dir, feed))
    lines = materialize(clean_feed_lines(files))
    active_lines = lines.filter(~F.col("expired")).drop("received_at", "expired")
    tables = {
        "gln_removed_registrations": lines.filter("expired").select(
            "message_id", "line_no", "auction_registration_nr"
        ),
        "gln_feed_findings": validate_lines(lines),
        "quarantine/gln_feed_files": find_invalid_files(files),
    }
    run_concurrently(
        spark,
        lambda: export_with_dynamic_columns(
            store,
            "exports/gln_import",
            active_lines,
            "other_cells",
            ";",
            MAX_IMPORT_ROWS,
        ),
        lambda: store.publish_all(tables),
    )
    return active_lines.select(
        "message_id",
        "line_no",
        "mailbox_id",
        "gln_code_requester",
        "auction_registration_nr",
        KVK,
        "company_name",
        "street_number",
        "postal_identification_code",
        "country_prod_code",
        "sector_code",
        GLN,
        "change_date_time",
        "request_date_time",
    )


def gln_feed_findings(
    spark: SparkSession, data_dir: str, *, feed: MailFeed = GLN_FEED
) -> DataFrame:
    """Return the cells in the latest GLN files that fail format validation after cleaning, including on expired lines."""
    return validate_lines(
        clean_feed_lines(_read_latest_files(spark, data_dir, feed))
    ).drop("message")


def gln_feed_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = GLN_FEED,
) -> DataFrame:
    """Summarize each cleaned GLN file for the importer: line count, removed registrations and validation errors.

    Writes two JSON reports: reports/gln_feed has one record per message with its counts and removed
    registration numbers, and reports/gln_feed_errors has one record per error.
    """
    store = Store(spark, output_dir)
    files = materialize(
        _read_latest_files(spark, data_dir, feed).filter(F.isnull("problem"))
    )
    errors = materialize(validate_lines(clean_feed_lines(files)))
    report = (
        files.select(
            "message_id",
            "mailbox_id",
            F.size("data_lines").cast("bigint").alias("line_count"),
            removed_registrations().alias("removed"),
        )
        .withColumn("count_removed", F.size("removed").cast("bigint"))
        .join(
            errors.groupBy("message_id").agg(F.count("*").alias("count_errors")),
            "message_id",
            "left",
        )
        .fillna({"count_errors": 0})
    )
    run_concurrently(
        spark,
        lambda: export_json(store, "reports/gln_feed", report),
        lambda: export_json(store, "reports/gln_feed_errors", errors),
    )
    return report.withColumn("removed", F.array_join("removed", ", ")).select(
        "message_id",
        "mailbox_id",
        "line_count",
        "count_removed",
        "removed",
        "count_errors",
    )


def gln_file_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every mailed GLN file into named cells. Unreadable and too short ones go to quarantine/gln_files."""
    files = materialize(_read_all_files(spark, data_dir))
    Store(spark, output_dir).publish("quarantine/gln_files", find_invalid_files(files))
    return _cells(files)


def gln_identifier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lenient and strict repair of the requester GLNs and timestamps in all GLN attachments."""
    return (
        _cells(_read_all_files(spark, data_dir))
        .filter(F.col("field").isin(*COLUMNS_TO_REPAIR))
        .withColumns(
            {
                "lenient": repaired_leniently("value"),
                "strict": repaired_strictly("value"),
            }
        )
    )


def gln_feed_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = GLN_FEED,
    cutover: date = DEFAULT_CUTOVER,
) -> DataFrame:
    """Replay all accepted GLN messages and return the latest line for each GLN that has not expired.

    gln_feed_state retains expired lines as tombstones, so older messages cannot restore a removed GLN. Invalid
    files go to quarantine/gln_backfill_files, and lines without a valid GLN to quarantine/gln_backfill_lines.
    """
    store = Store(spark, output_dir)
    files = materialize(_read_accepted_files(spark, data_dir, feed))
    lines = materialize(_build_line_records(files))
    has_gln = is_gln("gln")
    is_before_cutover = F.col("received_at") < cutover
    quarantine_tables = {
        "quarantine/gln_backfill_files": find_invalid_files(files),
        "quarantine/gln_backfill_lines": lines.filter(~has_gln).withColumn(
            "reason", F.lit("GLN is not 13 digits")
        ),
    }
    state, _ = run_concurrently(
        spark,
        lambda: backfill_then_merge(
            store,
            "gln_feed_state",
            lines.filter(has_gln),
            is_before_cutover,
            ["gln"],
            LINE_ORDER,
        ),
        lambda: store.publish_all(quarantine_tables),
    )
    return state.filter(~F.col("expired")).select(
        "gln", "message_id", "line_no", *RECORD_COLUMNS
    )


def gln_feed_reconcile(
    spark: SparkSession, data_dir: str, *, feed: MailFeed = GLN_FEED
) -> DataFrame:
    """Reconcile the auction feed with the registry, flagging unknown, expired and mismatched GLNs.

    The comparison ignores case and leading or trailing whitespace.
    """
    lines = _build_line_records(_read_accepted_files(spark, data_dir, feed)).filter(
        is_gln("gln")
    )
    normalized_values = F.struct(
        *(normalize_text(empty_if_null(name)).alias(name) for name in RECORD_COLUMNS)
    )
    feed_records = (
        latest_per_key(lines, ["gln"], LINE_ORDER)
        .filter(~F.col("expired"))
        .select("gln", normalized_values.alias("mailed"))
    )
    master_records = read_master(spark, data_dir).select(
        "gln", "row_id", "status", normalized_values.alias("registered")
    )
    differing_fields = concat_matching_names(
        {
            name: F.col(f"mailed.{name}") != F.col(f"registered.{name}")
            for name in RECORD_COLUMNS
        }
    )
    outcome = first_matching_label(
        {
            "unknown": F.isnull("row_id"),
            "expired_in_registry": F.col("status") == "expired",
            "different": F.col("differing_fields") != "",
        },
        otherwise="same",
    )
    return (
        feed_records.join(master_records, "gln", "left")
        .withColumn("differing_fields", F.when(F.isnotnull("row_id"), differing_fields))
        .select("gln", outcome.alias("outcome"), "differing_fields", "row_id")
    )


def _read_latest_files(spark: SparkSession, data_dir: str, feed: MailFeed) -> DataFrame:
    return extract_feed_files(
        select_latest_messages(read_table(spark, data_dir, "mail_messages"), feed)
    )


def _read_accepted_files(
    spark: SparkSession, data_dir: str, feed: MailFeed
) -> DataFrame:
    return extract_feed_files(
        filter_accepted_messages(read_table(spark, data_dir, "mail_messages"), feed)
    )


def _read_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "mail_messages")
    return split_gln_files(
        extract_attachments(
            deduplicate_messages(messages.filter(has_gln_file()))
        ).filter("is_gln")
    )


def _build_line_records(files: DataFrame) -> DataFrame:
    return clean_feed_lines(files).select(
        F.col(GLN).alias("gln"), *LINE_ORDER, *RECORD_COLUMNS, "expired"
    )


def _cells(files: DataFrame) -> DataFrame:
    line_key = ("message_id", "position", "line_no")
    return (
        explode_gln_lines(files)
        .select(
            *line_key, "header", F.posexplode_outer("cells").alias("index", "value")
        )
        .select(
            *line_key,
            (F.col("index") + 1).alias("field_no"),
            F.get("header", "index").alias("field"),
            "value",
        )
    )
