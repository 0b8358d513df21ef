"""Product classification, with reports on which rule assigned each product's brick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import null_if_blank
from glasshouse.operators.shapes import create_constant_df
from glasshouse.plans.catalog.rules import FALLBACK_RULE, LOOKUP_TABLES, BrickRules
from glasshouse.plans.catalog.taxonomy import join_applications_by_name, build_taxonomy
from glasshouse.session import run_concurrently
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table, read_tables

CLASSIFIED_PRODUCTS = "classified_products"
TAXONOMY_VIEW = "plant_taxonomy"

# A group code's trailing zeros determine its hierarchy level: codes at each level are multiples of its unit.
LEVEL_UNITS = {"segment": 1_000_000, "family": 10_000, "class": 100}


def catalog_classify_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a classification brick to every product and record which of the eight rules matched.

    Overwrites the classified_products and product_name_keys tables, and registers the plant_taxonomy temp view.
    """
    store = Store(spark, output_dir)
    products, plants, genera, species, groups, bricks = read_tables(
        spark, data_dir, "products", *LOOKUP_TABLES
    )
    rules, _ = run_concurrently(
        spark,
        lambda: BrickRules(plants, genera, species, groups, bricks),
        lambda: build_taxonomy(plants, genera, species).createOrReplaceTempView(
            TAXONOMY_VIEW
        ),
    )
    classified, _ = store.publish_all(
        {
            CLASSIFIED_PRODUCTS: rules.classify(products),
            "product_name_keys": join_applications_by_name(products, groups),
        }
    )
    return classified.select("product_id", "brick_code", "matched_rule")


def brick_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate bricks for each product and rule, and flag the one that was chosen."""
    is_chosen = (F.col("rule") == F.col("matched_rule")) & (
        F.col("code") == F.col("brick_code")
    )
    return (
        _count_offers_per_rule(spark, data_dir)
        .withColumn("code", F.explode("codes"))
        .select(
            "product_id",
            "rule",
            F.col("code").alias("brick_code"),
            is_chosen.alias("chosen"),
        )
    )


def brick_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage metrics for each rule.

    Counts the products for which the rule has candidates (`reached`), assigns the brick (`won`), assigns it
    from several candidates (`ambiguous`), or would have assigned a different brick (`overruled`).
    """
    has_candidates = F.array_size("codes") > 0
    is_matched_rule = F.col("rule") == F.col("matched_rule")
    counts = (
        _count_offers_per_rule(spark, data_dir)
        .groupBy("rule")
        .agg(
            F.count_if(has_candidates).alias("reached"),
            F.count_if(is_matched_rule).alias("won"),
            F.count_if(is_matched_rule & (F.array_size("codes") > 1)).alias(
                "ambiguous"
            ),
            F.count_if(
                has_candidates & ~F.array_contains("codes", F.col("brick_code"))
            ).alias("overruled"),
            (F.count_if(is_matched_rule) / F.count("*")).alias("won_share"),
        )
    )
    return (
        create_constant_df(spark, "rule", range(1, FALLBACK_RULE + 1))
        .join(counts, "rule", "left")
        .fillna(0)
    )


def catalog_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up classification metrics by segment, family and class, with a grand total for the catalog.

    Each node has counts of its products, distinct bricks, and products classified by the fallback rule.
    """
    group_code = F.col("group_code")
    nodes = [
        F.struct(
            F.lit(level).alias("level"),
            (group_code - F.pmod(group_code, F.lit(unit))).alias("code"),
        )
        for level, unit in LEVEL_UNITS.items()
    ]
    total = F.struct(
        F.lit("total").alias("level"), F.lit(0).cast("bigint").alias("code")
    )
    descriptions = (
        read_table(spark, data_dir, "product_groups")
        .groupBy(group_code.alias("code"))
        .agg(F.min(null_if_blank("dutch_group_description")).alias("description"))
    )
    return (
        read_classified_products(spark, data_dir)
        .groupBy("group_code", "brick_code")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("matched_rule") == FALLBACK_RULE).alias("fallbacks"),
        )
        .select("brick_code", "products", "fallbacks", F.inline(F.array(*nodes, total)))
        .filter(F.isnotnull("code"))
        .groupBy("level", "code")
        .agg(
            F.sum("products").alias("product_count"),
            F.count_distinct("brick_code").alias("brick_count"),
            F.sum("fallbacks").alias("fallback_count"),
        )
        .join(descriptions, "code", "left")
        .withColumn(
            "description", F.when(F.col("level") != "total", F.col("description"))
        )
        .select(
            "level",
            "code",
            "description",
            "product_count",
            "brick_count",
            "fallback_count",
        )
    )


def read_classified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with their candidate bricks (`offers`), brick_code and matched_rule. Publishes nothing."""
    products, *lookups = read_tables(spark, data_dir, "products", *LOOKUP_TABLES)
    return BrickRules(*lookups).explain(products)


def _count_offers_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_classified_products(spark, data_dir)
        .select(
            "product_id",
            "brick_code",
            "matched_rule",
            F.posexplode_outer("offers").alias("index", "codes"),
        )
        .withColumn("rule", F.col("index") + 1)
    )
