"""Streaming product classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.plans.catalog.rules import BrickRules
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import stream_table
from glasshouse.streaming.runner import AVAILABLE_NOW, Pace, run_batches


def stream_product_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Classify new products into arrived_products, and maintain counts per brick and rule in brick_counts.

    The lookup tables are prepared once per run rather than per micro-batch. They also bound the number
    of bricks, so each micro-batch writes a full snapshot of the running counts.
    """
    store = Store(spark, output_dir)
    rules = BrickRules.read(spark, data_dir)
    keys = ["brick_code", "matched_rule"]
    aggregations = [
        F.sum("product_count").alias("product_count"),
        F.min("first_product_id").alias("first_product_id"),
        F.max("last_product_id").alias("last_product_id"),
    ]

    def process_batch(products: DataFrame, batch_id: int) -> None:
        classified = store.append(
            "arrived_products", rules.classify(products), batch_id
        )
        counts = classified.selectExpr(
            *keys,
            "1 AS product_count",
            "product_id AS first_product_id",
            "product_id AS last_product_id",
        )
        if previous_counts := store.batch("brick_counts", batch_id - 1):
            counts = counts.unionByName(previous_counts)
        store.append(
            "brick_counts", counts.groupBy(keys).agg(*aggregations), batch_id, keys=keys
        )

    product_stream = stream_table(spark, data_dir, "products", pace.files_per_batch)
    return run_batches(product_stream, store, "brick_counts", process_batch, pace)
