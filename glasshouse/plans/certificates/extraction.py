"""Extract certificates from the stored HTML result pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.functions.text import first_matching_label, empty_if_null, strip
from glasshouse.operators.shapes import union_all
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store
from glasshouse.sources.formats.html_table import table_body
from glasshouse.sources.per_file import parse_files
from glasshouse.sources.tables import read_table

TABLE_ID = "organicOperatorCertificates"

# Column names for the cells of a certificate row, in order. LIST_COLUMNS hold their items in <span> elements.
CELL_COLUMNS = (
    "reference",
    "operator",
    "authority",
    "activities",
    "categories",
    "issued_on",
    "expires_on",
)
LIST_COLUMNS = ("activities", "categories")


def certificate_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the certificates from the stored pages, splitting the operator details into separate columns.

    Publishes raw_certificates and certificates. Pages without the table and rows with too few cells are
    written to quarantine/certificate_pages.
    """
    pages = materialize(parse_pages(read_table(spark, data_dir, "fetched_pages")))
    raw_certificates = extract_table_rows(pages).drop("fetched_at")
    certificates, *_ = Store(spark, output_dir).publish_all(
        {
            "certificates": with_operator_parts(raw_certificates),
            "raw_certificates": raw_certificates,
            "quarantine/certificate_pages": find_rejected_records(pages),
        }
    )
    return certificates


def certificate_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a crawl by reporting each page's status and its counts of complete and incomplete rows."""
    full_row_count = zero_if_null(F.array_size(F.filter("rows", _has_all_cells)))
    return parse_pages(read_table(spark, data_dir, "fetched_pages")).select(
        "page_id",
        "status",
        full_row_count.alias("full_rows"),
        (zero_if_null(F.array_size("rows")) - full_row_count).alias("short_rows"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each certificate page into its table `rows` and a status: no_body, no_table, empty or ok."""
    certificate_pages = pages.filter(F.col("site") == "certificates").select(
        "page_id", "fetched_at", F.isnull("body").alias("no_body"), "body"
    )
    schema = "rows array<array<struct<text: string, spans: array<string>>>>"
    status = first_matching_label(
        {
            "no_body": F.col("no_body"),
            "no_table": F.isnull("rows"),
            "empty": F.size("rows") == 0,
        },
        otherwise="ok",
    )
    return (
        parse_files(certificate_pages, "body", table_body, schema, table_id=TABLE_ID)
        .withColumn("status", status)
        .drop("no_body")
    )


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the seven cells of each complete row in the output of `parse_pages`."""

    def extract_cell(index: int, name: str) -> Column:
        cell = F.get("cells", index)
        return (
            F.array_join(cell["spans"], ", ")
            if name in LIST_COLUMNS
            else strip(cell["text"])
        ).alias(name)

    return (
        _explode_numbered_rows(pages)
        .filter(_has_all_cells(F.col("cells")))
        .select(
            "page_id",
            "row_no",
            "fetched_at",
            *(extract_cell(index, name) for index, name in enumerate(CELL_COLUMNS)),
        )
    )


def find_rejected_records(pages: DataFrame) -> DataFrame:
    """Return pages without the table and incomplete rows from the output of `parse_pages`, each with a `reason`."""
    short_rows = _explode_numbered_rows(pages).filter(~_has_all_cells(F.col("cells")))
    return union_all(
        [
            short_rows.select(
                "page_id",
                "row_no",
                F.lit("short_row").alias("reason"),
                F.col("cells.text").alias("cells"),
            ),
            pages.filter(F.col("status").isin("no_body", "no_table")).select(
                "page_id", F.col("status").alias("reason")
            ),
        ]
    )


def with_operator_parts(df: DataFrame) -> DataFrame:
    """Split the lines of `operator` into bedrijfsnaam, adres, land and groep_exploitanten; missing parts are ''.

    The company name is the first line. The country is the first non-blank line surrounded by blank lines, and
    the address is everything in between. The group is the last non-blank line that is neither name nor country.
    """
    lines = F.col("_lines")
    country_index = F.col("_country_at")

    def index_if_between_blanks(line: Column, index: Column) -> Column:
        return F.when(
            (line != "")
            & (F.get(lines, index - 1) == "")
            & (F.get(lines, index + 1) == ""),
            index,
        )

    excluded_lines = F.array(F.lit(""), "bedrijfsnaam", "land")
    group_lines = F.filter(lines, lambda line: ~F.array_contains(excluded_lines, line))
    return (
        df.withColumn(
            "_lines", F.transform(F.split(empty_if_null("operator"), r"\R"), strip)
        )
        .withColumn(
            "_country_at", F.array_min(F.transform(lines, index_if_between_blanks))
        )
        .withColumns(
            {
                "bedrijfsnaam": F.get(lines, 0),
                "adres": F.concat_ws(
                    " ", F.array_remove(F.slice(lines, 2, country_index - 1), "")
                ),
                "land": empty_if_null(F.get(lines, country_index)),
            }
        )
        .withColumn(
            "groep_exploitanten",
            empty_if_null(F.try_element_at(group_lines, F.lit(-1))),
        )
        .drop("_lines", "_country_at")
    )


def _explode_numbered_rows(pages: DataFrame) -> DataFrame:
    rows = pages.select(
        "page_id", "fetched_at", F.posexplode("rows").alias("index", "cells")
    )
    return rows.withColumn("row_no", F.col("index") + 1)


def _has_all_cells(cells: Column) -> Column:
    return F.size(cells) >= len(CELL_COLUMNS)
