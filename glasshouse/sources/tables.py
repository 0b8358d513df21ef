"""Schemas and readers for the input tables.

Each table is either a Parquet file or directory named `<table>.parquet` in the data directory, or a table
published there by a load job, so one job's output directory can be the next job's input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glasshouse.filesystem import Location
from glasshouse.layouts import REGISTRY_CELLS
from glasshouse.operators.lookup import estimate_size_bytes
from glasshouse.session import run_concurrently
from glasshouse.sinks.store import Store

SCHEMAS = {
    "products": """
        product_id bigint, group_code bigint, plant_registration_number string, combined_product string,
        entry_date string, expiry_date string, change_date_time string""",
    "plants": """
        plant_registration_number string, genus_id string, species_id string, cultivar_id string,
        registrar_id string, entry_date string""",
    "species": "plant_registration_number string, species_id string, latin_species_name string",
    "genera": "genus_id string, latin_genus_name string, entry_date string",
    "product_groups": """
        group_code bigint, gpc_application bigint, genusspecies_name string, genus_name string,
        brick_code_through_group_code bigint, dutch_group_description string""",
    "bricks": """
        brick_code bigint, gpc_application bigint, genus_species string, match_on_x string,
        brick_description string""",
    "registry_rows": "row_id bigint, delivery_id bigint, source_row int, feed string, delivered_at timestamp_ntz, "
    + ", ".join(f"{cell} string" for cell in REGISTRY_CELLS),
    "mail_messages": """
        message_id bigint, mailbox_id bigint, folder string, received_at timestamp_ntz,
        sender struct<email_address: struct<name: string, address: string>>, subject string, body_preview string,
        has_attachments boolean, attachments array<struct<name: string, content_bytes: string>>""",
    "drive_items": """
        item_id bigint, drive_id bigint, parent_id bigint, name string, is_folder boolean,
        modified_at timestamp_ntz, content binary""",
    "fetched_pages": """
        page_id bigint, fetch_id bigint, site string, list_name string, skip_rows int, page_size int,
        fetched_at timestamp_ntz, body string""",
    "subscriptions": """
        subscription_id bigint, relatie_gln string, landcode string, naam_dienst string, netto_prijs double,
        startdatum timestamp_ntz, relatietype string""",
    "time_entries": """
        entry_id bigint, report_id bigint, datum date, persoon string, taak string,
        duur struct<kind: string, value: string>, booked_at timestamp_ntz""",
}
SCHEMAS["catalog_drive_items"] = SCHEMAS["drive_items"]

MEGABYTE = 1024 * 1024


def column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return Location(spark, f"{data_dir}/{table}.parquet").exists() or Store(
        spark, data_dir
    ).exists(table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column causes an error instead of reading as null."""
    store = Store(spark, data_dir)
    return (
        store.read(table)
        if store.exists(table)
        else spark.read.parquet(f"{data_dir}/{table}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def on_all_cores(
    rows: DataFrame, bytes_per_core: int = MEGABYTE, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Larger inputs are not shuffled.

    The size of a join result is unknown, so pass a similarly sized table as `like` to estimate it.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not rows.isStreaming
        and estimate_size_bytes(like or rows) < cores * bytes_per_core
    )
    return rows.repartition(cores) if is_small else rows
