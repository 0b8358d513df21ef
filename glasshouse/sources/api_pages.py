"""Parse landed pages from the code-list API. Each page is a JSON object with its records in the 'value' array."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.operators.lookup import join_lookup
from glasshouse.sources.formats.json_leaves import page_leaves, page_length
from glasshouse.sources.per_file import parse_files

REQUEST_KEY = ("fetch_id", "list_name", "skip_rows")


def filter_api_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("site") == "api")


def get_latest_pages(pages: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Return the API pages for `list_names`, deduplicated to the latest response per request.

    The few superseded pages are identified from the request key columns, which avoids shuffling the page bodies.
    """
    list_pages_df = filter_api_pages(pages).filter(F.col("list_name").isin(*list_names))
    request_key = F.struct(*REQUEST_KEY).alias("_request")
    duplicate_requests_df = (
        list_pages_df.groupBy(*REQUEST_KEY)
        .agg(F.max("page_id").alias("_last_answer"), F.count("*").alias("answers"))
        .filter(F.col("answers") > 1)
        .select(request_key, "_last_answer")
    )
    return (
        join_lookup(
            list_pages_df.select("*", request_key),
            duplicate_requests_df,
            ["_request"],
            spread_by=["page_id"],
        )
        .filter(F.coalesce("_last_answer", "page_id") == F.col("page_id"))
        .select(list_pages_df.columns)
    )


def parse_record_leaves(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per record: `leaves` maps paths to non-null values, and `numbers` lists the numeric paths.

    A page that fails to parse produces a single row with the error in `problem`.
    """
    schema = "position int, leaves map<string, string>, numbers array<string>, problem string"
    records_df = parse_files(
        pages.select("page_id", *REQUEST_KEY, "body"), "body", page_leaves, schema
    )
    record_no = (zero_if_null("skip_rows").cast("bigint") + F.col("position")).alias(
        "record_no"
    )
    return records_df.select(
        "page_id", "fetch_id", "list_name", record_no, "leaves", "numbers", "problem"
    )


def extract_record_fields(
    pages: DataFrame, field_paths: Mapping[str, str]
) -> DataFrame:
    """Parse records from the valid pages, replacing `leaves` with the columns in `field_paths` (name -> dotted path)."""
    field_cols = {
        name: F.try_element_at("leaves", F.lit(path))
        for name, path in field_paths.items()
    }
    return (
        parse_record_leaves(pages)
        .filter(F.isnull("problem"))
        .withColumns(field_cols)
        .drop("leaves", "problem")
    )


def with_record_count(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its record count in `records`, which is null if the page fails to parse."""
    return parse_files(pages, "body", page_length, "records int")
