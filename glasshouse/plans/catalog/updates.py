"""Incremental updates to products and their classification from the code list API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import whole_number
from glasshouse.functions.text import first_matching_label, is_digits
from glasshouse.layouts import CHANGE_TIME_DIGITS, RECORD_DATES
from glasshouse.operators.latest import latest_per_key
from glasshouse.plans.catalog.classification import CLASSIFIED_PRODUCTS
from glasshouse.plans.catalog.rules import BrickRules
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import export_csv
from glasshouse.sinks.store import Store
from glasshouse.sources.api_pages import get_latest_pages, extract_record_fields
from glasshouse.sources.tables import read_tables

CURRENT_PRODUCTS = "current_products"

# Maps each product column to its field path in an API record.
PRODUCT_PATHS = {
    "group_code": "group.code",
    "plant_registration_number": "plant.registration_number",
    "combined_product": "combined_product",
    **{name: name for name in RECORD_DATES},
}


def product_api_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched product records into current_products, a persisted copy of the product table.

    Returns every product with its action: inserted, updated or kept. Records without a valid ID or
    change timestamp are written to quarantine/product_records.
    """
    store = Store(spark, output_dir)
    products, pages = read_tables(spark, data_dir, "products", "fetched_pages")
    products = products.select("product_id", *PRODUCT_PATHS)
    existing_products, records = run_concurrently(
        spark,
        lambda: store.publish_if_absent(CURRENT_PRODUCTS, products),
        lambda: materialize(parse_product_records(pages)),
    )
    upserts = materialize(get_product_upserts(existing_products, records))
    run_concurrently(
        spark,
        lambda: store.upsert(CURRENT_PRODUCTS, upserts.drop("action"), ["product_id"]),
        lambda: store.publish(
            "quarantine/product_records", records.filter(F.isnotnull("reason"))
        ),
    )
    return upserts.unionByName(
        existing_products.join(upserts, "product_id", "left_anti").withColumn(
            "action", F.lit("kept")
        )
    )


def product_reclassification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally reclassify new and updated products and report the brick changes to subscribers.

    The new codes are upserted into classified_products, which is built first if it does not exist. The
    change list for subscribers is exported to exports/brick_changes.
    """
    store = Store(spark, output_dir)
    products, pages = read_tables(spark, data_dir, "products", "fetched_pages")
    rules, upserts = run_concurrently(
        spark,
        lambda: BrickRules.read(spark, data_dir),
        lambda: materialize(
            get_product_upserts(products, materialize(parse_product_records(pages)))
        ),
    )
    new_classifications = rules.classify(upserts.drop("action"))
    old_classifications = rules.classify(
        products.join(upserts, "product_id", "left_semi")
    ).select(
        "product_id",
        F.col("brick_code").alias("old_brick_code"),
        F.col("matched_rule").alias("old_rule"),
    )
    brick_changes = (
        new_classifications.join(old_classifications, "product_id", "left")
        .filter(~F.equal_null("brick_code", "old_brick_code"))
        .select(
            "product_id",
            F.when(F.isnull("old_rule"), "new").otherwise("moved").alias("change"),
            "old_brick_code",
            "old_rule",
            F.col("brick_code").alias("new_brick_code"),
            F.col("matched_rule").alias("new_rule"),
        )
    )
    published_changes, _ = run_concurrently(
        spark,
        lambda: store.publish("brick_changes", brick_changes),
        lambda: store.publish_if_absent(CLASSIFIED_PRODUCTS, rules.classify(products)),
    )
    run_concurrently(
        spark,
        lambda: store.upsert(CLASSIFIED_PRODUCTS, new_classifications, ["product_id"]),
        lambda: export_csv(store, "exports/brick_changes", published_changes),
    )
    return published_changes


def parse_product_records(pages: DataFrame) -> DataFrame:
    """Parse product records from the fetched pages, setting `reason` on those that fail validation."""
    rejection_reason = first_matching_label(
        {
            "no integer product_id": F.isnull("product_id"),
            "no valid change_date_time": ~is_digits(
                "change_date_time", CHANGE_TIME_DIGITS
            ),
        }
    )
    return (
        extract_record_fields(
            get_latest_pages(pages, ["Product"]),
            {"product_id": "product_id", **PRODUCT_PATHS},
        )
        .withColumn(
            "product_id",
            F.when(
                F.array_contains("numbers", "product_id"), whole_number("product_id")
            ),
        )
        .withColumns(
            {"group_code": whole_number("group_code"), "reason": rejection_reason}
        )
        .drop("numbers")
    )


def get_product_upserts(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return each product's latest valid record as 'inserted' or 'updated', unless `products` is already up to date."""
    valid_records = records.filter(F.isnull("reason"))
    existing_products = products.selectExpr(
        "product_id", "true AS is_known", "change_date_time AS stored_time"
    )
    return (
        latest_per_key(
            valid_records, ["product_id"], ["change_date_time", "page_id", "record_no"]
        )
        .join(existing_products, "product_id", "left")
        .filter(
            F.isnull("stored_time") | (F.col("stored_time") < F.col("change_date_time"))
        )
        .select(
            "product_id",
            F.when(F.col("is_known"), "updated").otherwise("inserted").alias("action"),
            *PRODUCT_PATHS,
        )
    )
