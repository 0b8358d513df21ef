"""Load the catalog from its workbooks, and the group and brick lookup tables from their text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.encoding import is_utf8, decode_utf8_strict, strip_bom
from glasshouse.functions.names import column_name
from glasshouse.functions.numbers import whole_number
from glasshouse.functions.text import first_matching_label, map_lookup, empty_if_null
from glasshouse.operators.shapes import with_computed
from glasshouse.plans.catalog.sheets import (
    PRODUCT_KEYS,
    SHEET_TABLES,
    CatalogSheets,
    read_catalog_rows,
    product_status,
    extract_sheet_headers,
    cast_product_keys,
)
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store
from glasshouse.sources.delimited import explode_records, split_cells, split_records
from glasshouse.sources.drive import read_drive_files
from glasshouse.sources.headers import column_indices, cells_by_name
from glasshouse.sources.tables import column_names

PRODUCT_OUTPUT_COLUMNS = (
    "item_id",
    "row_no",
    *PRODUCT_KEYS,
    "plant_registration_number",
    "combined_product",
    "status",
)

# Export files of the two manually maintained lookups, and the tables they overwrite.
LOOKUP_FILES = {
    "_import_Groups_With_Genus_Species.txt": "groups",
    "_import_Bricks_With_Genus_Species.txt": "bricks",
}
LOOKUP_TARGETS = {"groups": "product_groups", "bricks": "bricks"}
LOOKUP_KEYS = (
    "group_code",
    "gpc_application",
    "brick_code_through_group_code",
    "brick_code",
)

_SHEET_KEY = ["item_id", "sheet"]


def catalog_header_map(
    spark: SparkSession, data_dir: str, *, loose_files: bool = False
) -> DataFrame:
    """Map each raw header in the catalog workbooks to its English column name, and flag name collisions."""
    name = F.col("column_name")
    return (
        extract_sheet_headers(
            read_catalog_rows(read_drive_files(spark, data_dir, loose_files))
        )
        .select(*_SHEET_KEY, "names", F.posexplode("cells").alias("index", "header"))
        .filter(F.isnotnull("header"))
        .withColumns(
            {"col_no": F.col("index") + 1, "column_name": F.get("names", "index")}
        )
        .withColumn(
            "collides", F.size("names") - F.size(F.array_remove("names", name)) > 1
        )
        .select(*_SHEET_KEY, "col_no", "header", "column_name", "collides")
    )


def catalog_workbook_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Load the catalog workbooks into the plants, genera, species and products tables, with English column names.

    Every named column of a sheet is kept. Product rows with an invalid key go to quarantine/catalog_products.
    Unreadable workbooks, missing sheets and sheets with colliding headers are recorded in
    quarantine/catalog_sheets. Returns all product rows with their status.
    """
    sheets = CatalogSheets(read_drive_files(spark, data_dir, loose_files))
    tables = {
        table: sheets.records(sheet).drop("cells")
        for sheet, table in SHEET_TABLES.items()
    }
    records = tables["products"]
    is_loaded = product_status() == "loaded"
    tables["products"] = cast_product_keys(records.filter(is_loaded)).drop("status")
    tables["quarantine/catalog_products"] = records.filter(~is_loaded)
    tables["quarantine/catalog_sheets"] = sheets.faults()
    Store(spark, output_dir).publish_all(tables)
    return cast_product_keys(records).select(*PRODUCT_OUTPUT_COLUMNS)


def catalog_lookup_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Load the group and brick exports into the product_groups and bricks tables, resolving columns by name.

    Invalid keys are set to null and their rows are kept. Unreadable files are recorded in quarantine/lookup_files.
    """
    files = read_drive_files(spark, data_dir, loose_files)
    records = parse_lookup_records(files)
    tables = {
        **split_lookup_tables(records),
        "quarantine/lookup_files": find_unreadable_lookups(files),
    }
    Store(spark, output_dir).publish_all(tables)
    return records


def parse_lookup_records(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Parse the lookup files in `files` into records with the combined columns of both lookup tables."""
    columns = list(
        dict.fromkeys(
            name for table in LOOKUP_TARGETS.values() for name in column_names(table)
        )
    )
    parsed_files = (
        files.filter(F.col("name").isin(*LOOKUP_FILES))
        .transform(
            with_computed,
            records=split_records(strip_bom(decode_utf8_strict("content")), ";"),
        )
        .transform(
            with_computed,
            header=F.transform(split_cells(F.get("records", 0), ";"), column_name),
        )
        .withColumn("places", column_indices("header", columns))
    )
    return materialize(
        explode_records(
            parsed_files, F.slice("records", 2, F.size("records")), ";"
        ).select(
            *keep_columns,
            "item_id",
            F.col("record_no").cast("bigint"),
            map_lookup("name", LOOKUP_FILES).alias("lookup"),
            *(
                (
                    whole_number(cell) if name in LOOKUP_KEYS else empty_if_null(cell)
                ).alias(name)
                for name, cell in cells_by_name(columns).items()
            ),
        )
    )


def split_lookup_tables(records: DataFrame, *keep_columns: str) -> dict[str, DataFrame]:
    return {
        table: records.filter(F.col("lookup") == lookup).select(
            *column_names(table), *keep_columns, "item_id", "record_no"
        )
        for lookup, table in LOOKUP_TARGETS.items()
    }


def find_unreadable_lookups(files: DataFrame, *keep_columns: str) -> DataFrame:
    reason = first_matching_label(
        {"no content": F.isnull("content"), "invalid UTF-8": ~is_utf8("content")}
    )
    lookup_files = files.filter(F.col("name").isin(*LOOKUP_FILES))
    return lookup_files.select(
        *keep_columns, "item_id", "name", reason.alias("reason")
    ).filter(F.isnotnull("reason"))
