"""Transform GLN file attachments into import rows.

File-level values are computed before each file is exploded into lines, so cleaning needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import padded_kvk, repaired_leniently
from glasshouse.functions.text import is_blank, is_empty, empty_if_null, string_array
from glasshouse.layouts import GLN_FEED_FORMATS
from glasshouse.operators.cleansing import PLACEHOLDER
from glasshouse.operators.shapes import with_computed
from glasshouse.operators.validation import FormatRules
from glasshouse.plans.registry.cleaning import DEFAULTED_COLUMNS, KVK, SECTOR_CODE
from glasshouse.sources.gln_files import explode_gln_lines, line_fields, split_gln_files
from glasshouse.sources.headers import (
    column_indices,
    missing_columns_reason,
    cells_by_name,
)
from glasshouse.sources.mail import MESSAGE_COLUMNS, extract_attachments

REQUIRED_COLUMNS = (
    "gln_code_requester",
    "street_number",
    KVK,
    "auction_registration_nr",
)

# Long numeric values that the sender's spreadsheet converts to scientific notation.
COLUMNS_TO_REPAIR = ("gln_code_requester", "change_date_time", "request_date_time")

# Columns present in every import file. Any missing from the source file are appended in this order.
IMPORT_COLUMNS = (
    "postal_identification_code",
    "city_name",
    "country_name_code",
    "gln_company_address_code",
    "gln_company_address_code_organisation",
    "entry_date",
    "expiry_date",
    "change_date_time",
    "request_date_time",
    "record_id",
    "sector_code",
    "country_prod_code",
    "coc_branch_number",
    "phytosanitary_registration_number",
)

FEED_RULES = FormatRules(GLN_FEED_FORMATS, row_label="line_no")


def extract_feed_files(messages: DataFrame) -> DataFrame:
    """Return the last GLN attachment of each message, split into lines. Invalid files have a non-null `problem`."""
    files = split_gln_files(extract_attachments(messages).filter("last_gln"))
    return files.withColumn(
        "problem",
        F.coalesce(
            "problem", missing_columns_reason("header", string_array(REQUIRED_COLUMNS))
        ),
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    return files.filter(F.isnotnull("problem")).select(
        *MESSAGE_COLUMNS, "position", "name", F.col("problem").alias("reason")
    )


def clean_feed_lines(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the lines of all valid files with values repaired and defaults filled, including `expired` lines.

    Columns outside the feed schema are preserved as (key, value) pairs in other_cells. Duplicate columns
    are stored there too, keyed by their name and 1-based position.
    """

    def describe_extra_column(name: Column, index: Column) -> Column:
        key = F.when(
            _column_index(name) < index, F.format_string("%s (%d)", name, index + 1)
        ).otherwise(name)
        return F.when(
            ~key.isin(*GLN_FEED_FORMATS),
            F.struct(key.alias("key"), index.alias("place")),
        )

    def get_extra_cell(column: Column) -> Column:
        return F.struct(
            column["key"].alias("key"), F.get("cells", column["place"]).alias("value")
        )

    valid_files = with_computed(
        files.filter(F.isnull("problem")),
        places=column_indices("header", GLN_FEED_FORMATS),
        other_columns=F.array_compact(F.transform("header", describe_extra_column)),
        **{f"no_{name}": _is_column_empty(name) for name in DEFAULTED_COLUMNS},
    )
    cleaning_exprs = {
        **{name: repaired_leniently(name) for name in COLUMNS_TO_REPAIR},
        **{
            name: F.when(F.col(f"no_{name}"), PLACEHOLDER).otherwise(F.col(name))
            for name in DEFAULTED_COLUMNS
        },
        "sector_code": F.when(
            is_blank("gln_code_requester"), F.col("sector_code")
        ).otherwise(SECTOR_CODE),
        "country_prod_code": F.col("country_name_code"),
        KVK: padded_kvk(KVK),
        "other_cells": F.transform("other_columns", get_extra_cell),
        "expired": ~is_blank("expiry_date"),
    }
    return (
        explode_gln_lines(valid_files)
        .withColumns(cells_by_name(GLN_FEED_FORMATS))
        .withColumns(cleaning_exprs)
        .select(
            *MESSAGE_COLUMNS,
            "line_no",
            *GLN_FEED_FORMATS,
            "other_cells",
            "expired",
            *passthrough_columns,
        )
    )


def build_import_lines(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the unexpired lines from `clean_feed_lines`, with an import_cells array aligned with `import_header`."""
    cleaned_names = string_array(GLN_FEED_FORMATS)

    def get_source_index(name: Column, index: Column) -> Column:
        """Return a column's index in the array of cleaned cells followed by raw cells."""
        is_cleaned = name.isin(*GLN_FEED_FORMATS) & ~_column_index(name).between(
            0, index - 1
        )
        return F.when(is_cleaned, F.array_position(cleaned_names, name) - 1).otherwise(
            index + len(GLN_FEED_FORMATS)
        )

    indexed_files = with_computed(
        files, sources=F.transform(import_header(), get_source_index).cast("array<int>")
    )
    active_lines = clean_feed_lines(
        indexed_files, "sources", "cells", *passthrough_columns
    ).filter("NOT expired")
    return with_computed(
        active_lines, all_cells=F.concat(F.array(*GLN_FEED_FORMATS), "cells")
    ).select(
        *MESSAGE_COLUMNS,
        "line_no",
        F.transform("sources", lambda index: F.get("all_cells", index)).alias(
            "import_cells"
        ),
        *passthrough_columns,
    )


def import_header() -> Column:
    """Return the file's `header` with any missing `IMPORT_COLUMNS` appended."""
    return F.concat("header", F.array_except(string_array(IMPORT_COLUMNS), "header"))


def validate_lines(lines: DataFrame) -> DataFrame:
    return FEED_RULES.findings(lines, "message_id", "line_no")


def removed_registrations() -> Column:
    """Return the auction registration numbers of expired lines, in line order, for a file from `extract_feed_files`."""
    expired_lines = F.filter(
        "data_lines", lambda line: ~is_blank(_get_cell(line, "expiry_date"))
    )
    return F.transform(
        expired_lines,
        lambda line: empty_if_null(_get_cell(line, "auction_registration_nr")),
    )


def _is_column_empty(name: str) -> Column:
    return F.forall("data_lines", lambda line: is_empty(_get_cell(line, name)))


def _get_cell(line: Column, name: str) -> Column:
    return F.get(line_fields(line), _column_index(name))


def _column_index(name: Column | str) -> Column:
    return F.array_position("header", name).cast("int") - 1
