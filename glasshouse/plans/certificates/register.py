"""The latest record for each certificate, and the reports derived from it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.dates import day_first_date
from glasshouse.functions.text import first_matching_label, folded, null_if_empty, strip
from glasshouse.layouts import DEFAULT_CUTOVER, DEFAULT_RUN_DATE, UNKNOWN
from glasshouse.operators.latest import latest_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.plans.certificates.extraction import (
    parse_pages,
    extract_table_rows,
    with_operator_parts,
)
from glasshouse.plans.registry.identity import read_companies
from glasshouse.scratch import materialize, materialize_all
from glasshouse.sinks.merge import backfill_then_merge
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table

LISTING_ORDER = ("fetched_at", "page_id", "row_no")
EXPIRY_WARNING = timedelta(days=90)

# Shorter postcodes would cause false positives when matched as substrings of an address.
MIN_POSTCODE_LENGTH = 4


def certificate_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    cutover: date = DEFAULT_CUTOVER,
) -> DataFrame:
    """Upsert each certificate's latest listing into certificate_register and flag those expiring within 90 days."""
    listings = materialize(
        extract_listings(read_table(spark, data_dir, "fetched_pages"))
    )
    is_before_cutover = F.col("fetched_at") < cutover
    register = backfill_then_merge(
        Store(spark, output_dir),
        "certificate_register",
        listings,
        is_before_cutover,
        ["reference"],
        LISTING_ORDER,
    )
    return register.drop("fetched_at", "row_no").withColumn(
        "status", _expiry_status(run_date)
    )


def certificate_activity_counts(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count current certificates by expiry status, and their distinct authorities, per country and activity."""
    activities = F.array_distinct(
        F.array_remove(F.transform(F.split("activities", ","), strip), "")
    )
    column_by_status = {
        "valid": "valid",
        "expiring": "expiring",
        "expired": "expired",
        "unknown": "unknown_expiry",
    }
    return (
        _read_latest_certificates(spark, data_dir)
        .select(
            "land",
            "authority",
            _expiry_status(run_date).alias("status"),
            F.explode_outer(activities).alias("activity"),
        )
        .groupBy(
            F.coalesce(null_if_empty("land"), F.lit(UNKNOWN)).alias("country"),
            F.coalesce("activity", F.lit("none")).alias("activity"),
        )
        .agg(
            F.count("*").alias("certificates"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for status, name in column_by_status.items()
            ),
            F.count_distinct("authority").alias("authorities"),
        )
    )


def certificate_company_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each certificate to companies with the same name, preferring those whose postcode is in its address.

    Companies are pre-aggregated by name and postcode, and address substrings serve as join keys, so a
    common name never produces a Cartesian product of its certificates and companies.
    """
    operators = _read_latest_certificates(spark, data_dir).select(
        "reference",
        folded("bedrijfsnaam").alias("name"),
        folded("adres").alias("address"),
    )
    companies = (
        read_companies(spark, data_dir)
        .groupBy(
            folded("company_name").alias("name"),
            folded("postal_identification_code").alias("postcode"),
        )
        .agg(F.min("gln").alias("gln"), F.count("*").alias("candidates"))
    )
    operators, companies = materialize_all(operators, companies)
    companies = companies.filter(F.col("name") != "")

    match_summary = F.struct(
        F.min("gln").alias("gln"), F.sum("candidates").alias("candidates")
    )
    postcode_length = F.length("postcode")
    companies_by_name = companies.groupBy("name").agg(
        match_summary.alias("namesakes"),
        F.collect_set(
            F.when(postcode_length >= MIN_POSTCODE_LENGTH, postcode_length)
        ).alias("lengths"),
    )
    name_matches = join_lookup(
        operators, companies_by_name, ["name"], spread_by=["reference"]
    )
    postcode_candidates = name_matches.select(
        "reference",
        "name",
        F.explode(_substrings("address", "lengths")).alias("postcode"),
    )
    postcode_matches = (
        join_lookup(
            postcode_candidates,
            companies,
            ["name", "postcode"],
            "inner",
            spread_by=["reference"],
            stored=True,
        )
        .groupBy("reference")
        .agg(match_summary.alias("confirmed"))
    )
    match_level = first_matching_label(
        {"name_postcode": F.isnotnull("confirmed"), "name": F.isnotnull("namesakes")},
        "none",
    )
    return name_matches.join(postcode_matches, "reference", "left").select(
        "reference",
        match_level.alias("match_level"),
        F.coalesce("confirmed.gln", "namesakes.gln").alias("gln"),
        F.coalesce("confirmed.candidates", "namesakes.candidates", F.lit(0)).alias(
            "candidates"
        ),
    )


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return one row per page listing of a certificate with a non-empty reference, with its dates parsed."""
    return with_operator_parts(
        extract_table_rows(parse_pages(pages)).filter(F.col("reference") != "")
    ).select(
        "reference",
        *LISTING_ORDER,
        "bedrijfsnaam",
        "adres",
        "land",
        "authority",
        "activities",
        *(day_first_date(name).alias(name) for name in ("issued_on", "expires_on")),
    )


def _read_latest_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(
        extract_listings(read_table(spark, data_dir, "fetched_pages")),
        ["reference"],
        LISTING_ORDER,
    )


def _expiry_status(run_date: date) -> Column:
    expiry = F.col("expires_on")
    return first_matching_label(
        {
            "unknown": expiry.isNull(),
            "expired": expiry < run_date,
            "expiring": expiry <= run_date + EXPIRY_WARNING,
        },
        otherwise="valid",
    )


def _substrings(text_col: str, lengths_col: str) -> Column:
    """Return the distinct substrings of `text_col` for each length in `lengths_col`."""
    start_positions = F.sequence(F.lit(1), F.length(text_col) + 1)

    def substrings_of_length(length: Column) -> Column:
        substrings = F.transform(
            start_positions, lambda start: F.substr(text_col, start, length)
        )
        return F.filter(substrings, lambda substring: F.length(substring) == length)

    return F.array_distinct(F.flatten(F.transform(lengths_col, substrings_of_length)))
