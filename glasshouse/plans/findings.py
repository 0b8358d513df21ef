"""Summary of format validation findings across all three registry feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import sum_or_zero
from glasshouse.layouts import REGISTRY_FEEDS
from glasshouse.operators.shapes import create_constant_df, union_all
from glasshouse.operators.validation import count_findings
from glasshouse.plans.mail.gln_cleaning import (
    FEED_RULES,
    clean_feed_lines,
    extract_feed_files,
)
from glasshouse.plans.registry.cleaning import REGISTRY_RULES, filter_known_feeds
from glasshouse.sources.mail import GLN_FEED, MailFeed, select_latest_messages
from glasshouse.sources.tables import read_tables

_GLN_FEED = "gln_feed"


def findings_summary(
    spark: SparkSession, data_dir: str, *, feed: MailFeed = GLN_FEED
) -> DataFrame:
    """Count rows, format findings and expired rows for the company, location and GLN feeds, plus an 'all' total row."""
    registry_rows, messages = read_tables(
        spark, data_dir, "registry_rows", "mail_messages"
    )
    validated_registry_rows = REGISTRY_RULES.with_findings(
        filter_known_feeds(registry_rows)
    )
    validated_gln_lines = FEED_RULES.with_findings(
        clean_feed_lines(extract_feed_files(select_latest_messages(messages, feed)))
    )
    finding_count = count_findings().alias("findings")
    feed_dfs = [
        validated_registry_rows.select(
            "feed", finding_count, F.isnotnull("expiry_date").alias("expired")
        ),
        validated_gln_lines.select(
            F.lit(_GLN_FEED).alias("feed"), finding_count, "expired"
        ),
        create_constant_df(spark, "feed", [*REGISTRY_FEEDS, _GLN_FEED]),
    ]
    return (
        union_all(feed_dfs)
        .rollup("feed")
        .agg(
            F.count("findings").alias("row_count"),
            sum_or_zero("findings").alias("findings"),
            F.count_if("expired").alias("expired_rows"),
        )
        .fillna({"feed": "all"})
    )
