"""Ingest code lists from the paginated API."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import map_lookup, string_array
from glasshouse.layouts import CODE_LISTS
from glasshouse.operators.lookup import join_lookup
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import export_with_dynamic_columns
from glasshouse.sinks.store import Store
from glasshouse.sources.api_pages import (
    REQUEST_KEY,
    filter_api_pages,
    get_latest_pages,
    parse_record_leaves,
    with_record_count,
)
from glasshouse.sources.tables import read_table

PREFIX_BY_LIST_NAME = {
    code_list.name: prefix for prefix, code_list in CODE_LISTS.items()
}


def api_code_list_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the API responses into one row per record and field, without assuming a schema.

    Each list is exported as CSV to `exports/code_lists/<prefix>`, with a column per observed field plus
    the fetch ID and fetch date. Unparseable pages are written to quarantine/api_pages.
    """
    store = Store(spark, output_dir)
    pages = read_table(spark, data_dir, "fetched_pages")
    fetch_dates = (
        filter_api_pages(pages)
        .groupBy("fetch_id")
        .agg(F.date_format(F.min("fetched_at"), "yyyyMMdd").alias("fetch_date"))
    )
    flattened = parse_record_leaves(get_latest_pages(pages, list(PREFIX_BY_LIST_NAME)))
    with_fetch_date = join_lookup(
        flattened, fetch_dates, ["fetch_id"], spread_by=["page_id"]
    )
    parsed = materialize(
        with_fetch_date.withColumn(
            "prefix", map_lookup("list_name", PREFIX_BY_LIST_NAME)
        ),
        partition_by=["prefix"],
    )
    is_valid = F.isnull("problem")
    records = parsed.filter(is_valid)

    def export_code_list(prefix: str) -> None:
        list_records = records.filter(F.col("prefix") == prefix)
        export_df = list_records.select(
            "fetch_id", "fetch_date", F.map_entries("leaves").alias("fields")
        )
        export_with_dynamic_columns(
            store, f"exports/code_lists/{prefix}", export_df, "fields"
        )

    invalid_pages = parsed.filter(~is_valid).select(
        "page_id", "fetch_id", "list_name", F.col("problem").alias("reason")
    )
    run_concurrently(
        spark,
        partial(store.publish, "quarantine/api_pages", invalid_pages),
        *(partial(export_code_list, prefix) for prefix in CODE_LISTS),
    )
    return records.select("*", F.explode("leaves").alias("field", "value")).select(
        "page_id", "record_no", "field", "fetch_id", "prefix", "value"
    )


def api_fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partially fetched lists, whose missing records would otherwise look like deletions.

    A list is complete if it has contiguous full pages from offset 0, without gaps or overlaps, followed by
    a final page that is not full. Contiguity is checked per boundary offset, where one page must end and
    the next begin, which avoids sorting the pages of a list.
    """
    pages = filter_api_pages(read_table(spark, data_dir, "fetched_pages"))
    latest_responses = (
        pages.filter(
            F.col("list_name").isin(*PREFIX_BY_LIST_NAME)
            & F.isnotnull("skip_rows")
            & F.isnotnull("page_size")
        )
        .select(*REQUEST_KEY, "page_id", "page_size", "body")
        .transform(with_record_count)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max_by("page_size", "page_id").alias("page_size"),
            F.max_by("records", "page_id").alias("records"),
            F.count("*").alias("answers"),
        )
    )
    start_offset = F.col("skip_rows").cast("bigint")
    page_size = F.col("page_size")
    record_count = F.col("records")
    is_full = (record_count == page_size) & (page_size > 0)
    all_full_but_one = (F.count_if(record_count < page_size) == 1) & (
        F.count_if(is_full) == F.count("*") - 1
    )
    list_keys = ["fetch_id", "list_name"]
    list_stats = latest_responses.groupBy(*list_keys).agg(
        F.count("*").alias("pages"),
        F.sum(F.col("answers") - 1).alias("refetched"),
        F.count_if(record_count.isNull()).alias("failed"),
        F.sum(record_count).alias("records"),
        ((F.min(start_offset) == 0) & all_full_but_one).alias("whole"),
    )
    page_boundaries = F.array(
        F.when(start_offset > 0, start_offset),
        F.when(is_full, start_offset + page_size),
    )
    lists_with_gaps = (
        latest_responses.select(
            *list_keys, F.posexplode(page_boundaries).alias("is_end", "offset")
        )
        .filter(F.isnotnull("offset"))
        .groupBy(*list_keys, "offset")
        .agg(((F.count("*") != 2) | (F.sum("is_end") != 1)).alias("has_gap"))
        .filter("has_gap")
        .drop("offset")
        .distinct()
    )
    return (
        pages.select("fetch_id")
        .distinct()
        .withColumn("list_name", F.explode(string_array(PREFIX_BY_LIST_NAME)))
        .join(list_stats, list_keys, "left")
        .join(lists_with_gaps, list_keys, "left")
        .withColumn("complete", F.coalesce("whole", F.lit(False)) & F.isnull("has_gap"))
        .drop("whole", "has_gap")
        .fillna(0)
    )
