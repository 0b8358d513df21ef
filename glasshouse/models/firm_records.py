"""Read firm records from all four sources and standardize them to a common schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import (
    KVK_LENGTH,
    has_valid_check_digit,
    strip_float_suffix,
)
from glasshouse.functions.text import folded, matches, null_if_empty, strip
from glasshouse.operators.cleansing import PLACEHOLDER
from glasshouse.operators.shapes import union_all
from glasshouse.plans.certificates.register import extract_listings
from glasshouse.plans.mail.gln_cleaning import clean_feed_lines, extract_feed_files
from glasshouse.plans.mail.mutations import MASTER_COLUMN_MAP, merge_mutation_files
from glasshouse.plans.registry.cleaning import ADDRESS_COLUMNS, GLN, KVK
from glasshouse.sources.mail import GLN_FEED, MUTATION_FEED, filter_accepted_messages
from glasshouse.sources.mutation_files import read_mutation_rows
from glasshouse.sources.tables import on_all_cores, read_tables

DESCRIPTION_COLUMNS = ("company_name", *ADDRESS_COLUMNS)

_REGISTRY_COLUMN_MAP = {
    GLN: "gln",
    KVK: "kvk",
    "phytosanitary_registration_number": "plant_health_nr",
    "gln_company_address_code_organisation": "owner_gln",
}
_MUTATION_COLUMN_MAP = {
    **MASTER_COLUMN_MAP,
    "gln_company_addres_code_organisation": "owner_gln",
}

# Captures street, house number, postcode and town from a certificate's single-line address.
_ADDRESS_LINE_PATTERN = r"\A(.*) ([0-9]\S*) ([0-9]{4} ?[A-Z]{2}|[0-9]{4,6}) (.*)\z"

# Legal form abbreviations, which senders include and punctuate inconsistently.
_LEGAL_FORM_PATTERN = (
    r"(?iU)\b(?:b\.?v|n\.?v|c\.?v|v\.?o\.?f|gmbh|ltd|s\.?r\.?l|mts|zn)\b"
)
_ACCENTED = "àáâäåçèéêëìíîïñòóôöøùúûü"
_UNACCENTED = "aaaaaceeeeiiiinooooouuuu"


def read_firm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's source, record_id, seen_at, four identifiers, name and address, as received.

    `is_seat` flags the registry's company records. Other records may describe any of a firm's locations.
    """
    registry_rows, messages, pages = read_tables(
        spark, data_dir, "registry_rows", "mail_messages", "fetched_pages"
    )
    registry = on_all_cores(registry_rows).withColumn(
        "is_seat", F.col("feed") == "company"
    )
    feed_lines = clean_feed_lines(
        extract_feed_files(filter_accepted_messages(messages, GLN_FEED))
    )
    mutations = merge_mutation_files(
        read_mutation_rows(filter_accepted_messages(messages, MUTATION_FEED))
    )
    certificates = extract_listings(pages).withColumns(
        {
            cell: F.regexp_extract("adres", _ADDRESS_LINE_PATTERN, group)
            for group, cell in enumerate(ADDRESS_COLUMNS, start=1)
        }
    )

    def to_common_schema(
        source: str, records: DataFrame, timestamp_column: str, *key_columns: str
    ) -> DataFrame:
        return records.withColumnsRenamed(
            {
                **_REGISTRY_COLUMN_MAP,
                **_MUTATION_COLUMN_MAP,
                timestamp_column: "seen_at",
            }
        ).withColumns(
            {
                "source": F.lit(source),
                "record_id": F.concat_ws("/", F.lit(source), *key_columns),
            }
        )

    return union_all(
        [
            to_common_schema("registry", registry, "delivered_at", "row_id"),
            to_common_schema(
                "gln_feed", feed_lines, "received_at", "message_id", "line_no"
            ),
            to_common_schema(
                "mutation", mutations, "received_at", "message_id", "position", "row_no"
            ),
            to_common_schema(
                "certificate", certificates, "fetched_at", "page_id", "row_no"
            ),
        ]
    ).select(
        "source",
        "record_id",
        "seen_at",
        "is_seat",
        *_REGISTRY_COLUMN_MAP.values(),
        *DESCRIPTION_COLUMNS,
    )


def standardize_records(records: DataFrame) -> DataFrame:
    """Normalize identifiers, set invalid ones to null, and add name, postcode and address match keys."""
    cleaned = _transform_columns(
        _transform_columns(
            records, list(_REGISTRY_COLUMN_MAP.values()), _normalize_identifier
        ),
        DESCRIPTION_COLUMNS,
        strip,
        _null_if_placeholder,
    )
    postcode = null_if_empty(
        F.regexp_extract(folded("postal_identification_code"), "[0-9].*", 0)
    )
    house_number = null_if_empty(F.regexp_extract("street_number", "[0-9]+", 0))
    normalized_name = folded(F.regexp_replace("company_name", _LEGAL_FORM_PATTERN, ""))
    is_ascii = F.length("name") == F.octet_length("name")
    unaccented = F.when(is_ascii, F.col("name")).otherwise(
        F.translate("name", _ACCENTED, _UNACCENTED)
    )
    return cleaned.withColumn("name", normalized_name).withColumns(
        {
            **{
                name: F.when(has_valid_check_digit(name), F.col(name))
                for name in ("gln", "owner_gln")
            },
            "kvk": F.when(
                matches("kvk", "(?=.{5,8}$)0*[1-9][0-9]{4,}"),
                F.lpad("kvk", KVK_LENGTH, "0"),
            ),
            "plant_health_nr": F.when(
                matches("plant_health_nr", "(?!0+$)[0-9]{10}"), F.col("plant_health_nr")
            ),
            "name": null_if_empty(unaccented),
            "postcode": postcode,
            "address": F.concat(postcode, F.lit(" "), house_number),
        }
    )


def _transform_columns(
    records: DataFrame, columns: Sequence[str], *transforms: Callable[[Column], Column]
) -> DataFrame:
    """Apply the same transforms to several columns. Using an array keeps the generated code small enough to compile."""
    transformed = records.withColumn(
        "_changed", reduce(F.transform, transforms, F.array(*columns))
    )
    return transformed.withColumns(
        {name: F.get("_changed", index) for index, name in enumerate(columns)}
    ).drop("_changed")


def _normalize_identifier(identifier: Column) -> Column:
    normalized = F.translate(
        strip_float_suffix(strip(identifier)), "０１２３４５６７８９", "0123456789"
    )
    return F.when(identifier.rlike("[^0-9]"), normalized).otherwise(identifier)


def _null_if_placeholder(cell: Column) -> Column:
    return F.when(~cell.isin("", PLACEHOLDER), cell)
