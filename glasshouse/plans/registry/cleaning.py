"""Validate and clean delivered company and location rows. Each delivery is processed independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import KVK_LENGTH
from glasshouse.functions.text import is_digits, matches, strip, string_array
from glasshouse.layouts import REGISTRY_CELLS, REGISTRY_FEEDS, REGISTRY_FORMATS
from glasshouse.operators.cleansing import (
    PLACEHOLDER,
    fill_default_if_all_empty,
    with_duplicate_groups,
)
from glasshouse.operators.shapes import require_columns, ensure_string_columns
from glasshouse.operators.validation import (
    FormatRules,
    build_finding,
    count_findings,
    explode_findings,
)
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import on_all_cores, read_table

GLN = "gln_company_address_code"
KVK = "chamber_registration_number"
ADDRESS_COLUMNS = (
    "street_name",
    "street_number",
    "postal_identification_code",
    "city_name",
)

# The sector code that companies are published under.
SECTOR_CODE = "1"

# These columns are filled with a placeholder if they are empty in every row of a delivery.
DEFAULTED_COLUMNS = ("postal_identification_code", "street_number")

# Columns required for cleaning, per feed. All other registry columns are optional.
REQUIRED_COLUMNS = {
    "company": (GLN, *ADDRESS_COLUMNS, KVK, "fh_registration_nr", "expiry_date"),
    "location": (*DEFAULTED_COLUMNS, "expiry_date"),
}

# Company rows skip format validation for auction membership columns and for columns that cleaning overwrites.
_COMPANY_UNVALIDATED_COLUMNS = (
    "fh_registration_nr",
    "fha_registration_nr",
    "auction_registration_nr",
    "sector_code",
    "expiry_date",
)
REGISTRY_RULES = FormatRules(
    {
        col_name: col_format
        for col_name, col_format in REGISTRY_FORMATS.items()
        if col_name != GLN
    },
    row_label="source_row",
    drops_float_suffix=True,
    only_where=dict.fromkeys(_COMPANY_UNVALIDATED_COLUMNS, "feed = 'location'"),
)

# Messages for the validation rules applied to company rows before cleaning.
_RAW_FINDING_MESSAGES = {
    "delimiter": "contains ';'",
    "required": "is missing although there is a GLN",
    "kvk": "is not eight digits",
    "duplicate": "occurs more than once in the delivery",
}

_OUTPUT_COLUMNS = ("row_id", "delivery_id", GLN, "company_name")
_ROW_COLUMNS = ("row_id", "delivery_id", "source_row", "feed")
_REGISTRATION_KEY = ("delivery_id", "fh_registration_nr")


def company_registry_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate company rows, set their sector code and clear expired auction registrations.

    Publishes the companies table, with all 25 registry columns, and company_findings.
    """
    store = Store(spark, output_dir)
    rows = _read_feed_rows(spark, data_dir, "company")
    duplicate = F.array(
        _build_raw_finding(
            F.lit("fh_registration_nr"), "duplicate", F.col("fh_registration_nr")
        )
    )
    raw_findings = F.concat(
        _raw_findings(),
        F.when(F.isnotnull("group_size"), duplicate).otherwise(F.array()),
    )
    cleaned_df = (
        with_duplicate_groups(rows, _REGISTRATION_KEY, "row_id")
        .transform(on_all_cores, like=rows)
        .select(*rows.columns, raw_findings.alias("as_delivered"))
        .transform(_apply_company_rules)
        .transform(REGISTRY_RULES.with_findings)
        .withColumn("findings", F.concat("as_delivered", "findings"))
        .drop("as_delivered")
    )
    companies_df = store.publish("companies", cleaned_df)
    store.publish(
        "company_findings", explode_findings(companies_df, "row_id", "delivery_id")
    )
    return companies_df.select(
        *_OUTPUT_COLUMNS,
        "sector_code",
        "fh_registration_nr",
        "expiry_date",
        count_findings("delimiter", "required", "kvk").alias("raw_findings"),
        (count_findings("duplicate") > 0).alias("is_duplicate"),
        count_findings("length", "type").alias("field_findings"),
    )


def location_registry_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply defaults to location rows, validate them and split them into active ('in') and expired ('uit').

    Publishes the locations table, with all 25 registry columns and partitioned by status, and location_findings.
    """
    store = Store(spark, output_dir)
    rows = _read_feed_rows(spark, data_dir, "location")
    validated_df = REGISTRY_RULES.with_findings(
        on_all_cores(_with_location_defaults(rows), like=rows)
    )
    locations_df = store.publish(
        "locations",
        validated_df.withColumn("status", _location_status()),
        partition_by=["status"],
    )
    store.publish(
        "location_findings", explode_findings(locations_df, "row_id", "delivery_id")
    )
    return locations_df.select(
        *_OUTPUT_COLUMNS,
        "street_number",
        "postal_identification_code",
        "expiry_date",
        "status",
        count_findings().alias("field_findings"),
    )


def registry_field_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that would fail an import's length or type validation, so senders can correct them."""
    rows = filter_known_feeds(read_table(spark, data_dir, "registry_rows"))
    return REGISTRY_RULES.findings(rows, "row_id", "delivery_id", "feed").select(
        "row_id", "field", "rule", "delivery_id", "feed", "value", "message"
    )


def company_raw_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw company rows for problems that the format rules do not cover.

    Values must not contain ';', which would shift the columns of an export. A company with a GLN must have
    a full address, and a KvK number must have eight digits.
    """
    findings_df = _read_feed_rows(spark, data_dir, "company").select(
        "row_id", "delivery_id", F.inline(_raw_findings())
    )
    return findings_df.select("row_id", "field", "rule", "delivery_id", "value")


def company_duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all company rows whose auction registration number is duplicated within their delivery.

    Rows with a null number count as duplicates of each other.
    """
    rows = _read_feed_rows(spark, data_dir, "company").select(
        "row_id", *_REGISTRATION_KEY
    )
    return with_duplicate_groups(rows, _REGISTRATION_KEY, "row_id", how="inner")


def clean_deliveries(rows: DataFrame) -> DataFrame:
    """Clean both feeds in one pass, adding the columns `findings` and `dataset` ('company', 'in' or 'uit')."""
    cleaned_df = _apply_company_rules(_with_location_defaults(filter_known_feeds(rows)))
    dataset = F.when(F.col("feed") == "company", "company").otherwise(
        _location_status()
    )
    return REGISTRY_RULES.with_findings(cleaned_df).withColumn("dataset", dataset)


def filter_known_feeds(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("feed").isin(*REGISTRY_FEEDS))


def _raw_findings() -> Column:
    """Build the findings array for a raw company row. A cheap precheck guards each rule's per-column checks."""

    def check_rule(
        rule: str,
        columns: Sequence[str],
        is_invalid: Callable[[Column], Column],
        precheck: Column,
    ) -> Column:
        def check_value(name: Column, value: Column) -> Column:
            return F.when(is_invalid(value), _build_raw_finding(name, rule, value))

        findings = F.array_compact(
            F.zip_with(string_array(columns), F.array(*columns), check_value)
        )
        return F.when(precheck, findings).otherwise(F.array())

    def has_delimiter(value: Column) -> Column:
        return value.contains(";")

    def is_invalid_kvk(value: Column) -> Column:
        return ~matches(strip(value), rf"\p{{Nd}}{{{KVK_LENGTH}}}")

    return F.concat(
        check_rule(
            "delimiter",
            REGISTRY_CELLS,
            has_delimiter,
            precheck=has_delimiter(F.concat_ws("", *REGISTRY_CELLS)),
        ),
        check_rule(
            "required",
            ADDRESS_COLUMNS,
            F.isnull,
            precheck=F.isnotnull(GLN) & F.concat(*ADDRESS_COLUMNS).isNull(),
        ),
        check_rule("kvk", [KVK], is_invalid_kvk, precheck=~is_digits(KVK, KVK_LENGTH)),
    )


def _build_raw_finding(field: Column, rule: str, value: Column) -> Column:
    return build_finding(
        field,
        rule,
        value,
        F.format_string(
            f"%s[row %s]: {_RAW_FINDING_MESSAGES[rule]}", field, "source_row"
        ),
    )


def _apply_company_rules(rows: DataFrame) -> DataFrame:
    """Set the sector code and clear the expiry date of company rows, leaving location rows unchanged.

    Any non-null expiry date, even a malformed or future one, also clears the auction registration.
    """
    is_location = F.col("feed") == "location"
    return rows.withColumns(
        {
            "sector_code": F.when(is_location, F.col("sector_code")).otherwise(
                SECTOR_CODE
            ),
            "fh_registration_nr": F.when(
                is_location | F.isnull("expiry_date"), F.col("fh_registration_nr")
            ),
            "expiry_date": F.when(is_location, F.col("expiry_date")),
        }
    )


def _with_location_defaults(rows: DataFrame) -> DataFrame:
    """Fill each of `DEFAULTED_COLUMNS` with a placeholder if it is empty in every row of a location delivery."""
    return fill_default_if_all_empty(
        rows,
        ["delivery_id", "feed"],
        dict.fromkeys(DEFAULTED_COLUMNS, PLACEHOLDER),
        decided_by=dict.fromkeys(DEFAULTED_COLUMNS, "feed = 'location'"),
        spread_by=["row_id"],
    )


def _location_status() -> Column:
    return F.when(F.isnull("expiry_date"), "in").otherwise("uit")


def _read_feed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    rows = read_table(spark, data_dir, "registry_rows")
    require_columns(rows, [*_ROW_COLUMNS, *REQUIRED_COLUMNS[feed]], "registry_rows")
    return ensure_string_columns(rows.filter(F.col("feed") == feed), REGISTRY_CELLS)
