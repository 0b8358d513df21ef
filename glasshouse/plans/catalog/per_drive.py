"""End-to-end job that builds each drive's classified products and code lists from its workbook and lookup files.

The same products appear on multiple drives, whose lookups conflict. Every table and join key here therefore
includes the drive, so all drives are processed in a single plan while their data stays isolated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import map_lookup, matches, string_array
from glasshouse.layouts import DEFAULT_RUN_DATE
from glasshouse.operators.latest import latest_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import union_all
from glasshouse.plans.catalog.classification import CLASSIFIED_PRODUCTS
from glasshouse.plans.catalog.exports import (
    LIST_NUMBERS,
    export_file_name,
    build_hierarchy_lists,
)
from glasshouse.plans.catalog.loading import (
    LOOKUP_FILES,
    PRODUCT_OUTPUT_COLUMNS,
    parse_lookup_records,
    split_lookup_tables,
    find_unreadable_lookups,
)
from glasshouse.plans.catalog.rules import LOOKUP_TABLES, BrickRules
from glasshouse.plans.catalog.sheets import (
    PRODUCT_KEYS,
    SHEET_TABLES,
    WORKBOOK_NAME_PATTERN,
    CatalogSheets,
    product_status,
    cast_product_keys,
)
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import array_to_escaped_line, to_escaped_line, export_lines
from glasshouse.sinks.store import Store
from glasshouse.sources.drive import read_drive_files, exclude_folders
from glasshouse.sources.tables import has_table, read_table

DRIVE_KEY = ["source", "drive_id"]
DRIVE_TABLES = ("drive_items", "catalog_drive_items")

_WORKBOOK_ROLE = "workbook"


def catalog_workbook_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    loose_files: bool = False,
) -> DataFrame:
    """Classify the products in each drive's latest workbook, using that drive's own plants and latest lookups.

    Overwrites the `drive_catalog/...` tables, and writes lists 30 to 33 and 39 to a directory per drive
    under `exports/drive_catalogs_<yyyyMMdd>`. Records with an invalid key go to quarantine/drive_products.
    A drive with a missing or unusable file is skipped, and the reason is recorded in drives_without_catalog.
    Returns every product record with its status, brick and rule.
    """
    store = Store(spark, output_dir)
    files = _read_files_with_roles(spark, data_dir, loose_files)
    latest_files = _get_latest_files(files)
    sheets = CatalogSheets(latest_files, DRIVE_KEY)
    errors = union_all(
        [
            _find_missing_files(files),
            sheets.faults(),
            find_unreadable_lookups(latest_files, *DRIVE_KEY),
        ]
    )
    failed_drives = store.publish("drives_without_catalog", errors).select(DRIVE_KEY)

    def drop_failed_drives(df: DataFrame, salt_column: str) -> DataFrame:
        return join_lookup(
            df,
            failed_drives,
            DRIVE_KEY,
            "left_anti",
            spread_by=[salt_column],
            stored=True,
        )

    records = drop_failed_drives(sheets.records("Product"), "row_no")
    lookups = split_lookup_tables(
        drop_failed_drives(parse_lookup_records(latest_files, *DRIVE_KEY), "record_no"),
        *DRIVE_KEY,
    ) | {
        table: drop_failed_drives(sheets.records(sheet), "row_no").drop("cells")
        for sheet, table in SHEET_TABLES.items()
        if table in LOOKUP_TABLES
    }
    stored = store.publish_all(
        {f"drive_catalog/{table}": lookups[table] for table in LOOKUP_TABLES}
    )
    is_loaded = product_status() == "loaded"
    classified = materialize(
        BrickRules(*stored, scope=DRIVE_KEY).classify(
            cast_product_keys(records.filter(is_loaded))
        )
    )
    lines = _build_code_list_lines(
        classified, sheets.headers("Product"), *stored[-2:], run_date
    )
    tables = {
        "drive_catalog/products": classified.drop("cells", "status"),
        "quarantine/drive_products": records.filter(~is_loaded).drop("cells"),
    }
    (_, rejected), _ = run_concurrently(
        spark,
        lambda: store.publish_all(tables),
        lambda: export_lines(
            store,
            f"exports/drive_catalogs_{run_date:%Y%m%d}",
            lines,
            [*DRIVE_KEY, "file_name"],
        ),
    )
    all_records = union_all([classified, cast_product_keys(rejected)])
    return all_records.select(
        *DRIVE_KEY, *PRODUCT_OUTPUT_COLUMNS, "brick_code", "matched_rule"
    )


def _read_files_with_roles(
    spark: SparkSession, data_dir: str, loose_files: bool
) -> DataFrame:
    """Read the files of all drives and add a `role` column, which is null for files the job does not need."""
    if loose_files:
        sources = {"folder": read_drive_files(spark, data_dir, loose_files)}
    else:
        existing_tables = [
            table for table in DRIVE_TABLES if has_table(spark, data_dir, table)
        ]
        sources = {
            table: exclude_folders(read_table(spark, data_dir, table))
            for table in existing_tables or DRIVE_TABLES
        }
    role = F.when(matches("name", WORKBOOK_NAME_PATTERN), _WORKBOOK_ROLE).otherwise(
        map_lookup("name", LOOKUP_FILES)
    )
    return union_all(
        files.withColumns({"source": F.lit(name), "role": role})
        for name, files in sources.items()
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each drive and role. Files are ranked on metadata only, without their content."""
    candidates = files.filter(F.isnotnull("role"))
    latest = latest_per_key(
        candidates.drop("content"), [*DRIVE_KEY, "role"], ["modified_at", "item_id"]
    )
    join_keys = ["source", "item_id"]
    return materialize(
        join_lookup(
            candidates,
            latest.select(join_keys),
            join_keys,
            "left_semi",
            spread_by=["item_id"],
        )
    )


def _find_missing_files(files: DataFrame) -> DataFrame:
    missing_roles = F.array_except(
        string_array([_WORKBOOK_ROLE, *LOOKUP_FILES.values()]), F.collect_set("role")
    )
    missing_files = (
        files.groupBy(DRIVE_KEY)
        .agg(missing_roles.alias("roles"))
        .withColumn("role", F.explode("roles"))
    )
    return missing_files.select(
        *DRIVE_KEY, F.format_string("no %s file", "role").alias("reason")
    )


def _build_code_list_lines(
    products: DataFrame,
    headers: DataFrame,
    groups: DataFrame,
    bricks: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return the file_name and formatted line of every record to export for each drive."""
    lines_by_table = {
        name: df.select(
            *DRIVE_KEY,
            to_escaped_line(df.drop(*DRIVE_KEY, "code_list_id").columns).alias("line"),
        )
        for name, df in build_hierarchy_lists(groups, bricks, DRIVE_KEY).items()
    }
    product_rows = products.select(
        *DRIVE_KEY, "item_id", "row_no", "cells", *PRODUCT_KEYS, "brick_code"
    )
    with_headers = join_lookup(
        product_rows,
        headers,
        [*DRIVE_KEY, "item_id"],
        spread_by=["row_no"],
        stored=True,
    )
    lines_by_table[CLASSIFIED_PRODUCTS] = with_headers.select(
        *DRIVE_KEY, _format_product_line().alias("line")
    )
    return union_all(
        lines.withColumn(
            "file_name", F.lit(export_file_name(LIST_NUMBERS[name], run_date))
        )
        for name, lines in lines_by_table.items()
    )


def _format_product_line() -> Column:
    """Format a product's export line: its sheet's named columns in order, except code_list_id, then brick_code."""

    def get_cell_value(index: Column) -> Column:
        typed_keys = F.create_map(
            *(
                part
                for key in PRODUCT_KEYS
                for part in (F.lit(key), F.col(key).cast("string"))
            )
        )
        name = F.get("names", index)
        return F.when(name.isin(*PRODUCT_KEYS), typed_keys[name]).otherwise(
            F.get("cells", index)
        )

    indices = F.transform(
        F.coalesce("names", F.array()),
        lambda name, index: F.when(name != "code_list_id", index),
    )
    cells = F.transform(F.array_compact(indices), get_cell_value)
    return array_to_escaped_line(
        F.array_append(cells, F.col("brick_code").cast("string"))
    )
