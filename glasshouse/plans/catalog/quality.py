"""Data quality checks for product classification: broken references and misspelled names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.names import extract_genus
from glasshouse.functions.text import is_empty, strip
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import union_all
from glasshouse.operators.spelling import join_within_edit_distance
from glasshouse.plans.catalog.classification import read_classified_products
from glasshouse.plans.catalog.rules import FALLBACK_RULE
from glasshouse.plans.catalog.taxonomy import (
    PLANT_KEY,
    TAXONOMY_TABLES,
    build_distinct_taxonomy,
)
from glasshouse.sources.tables import read_tables


def catalog_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity problems that prevent rules from matching, with one row per product and problem.

    A group or plant foreign key may be missing or orphaned, and a plant may lack a genus or species or
    resolve to multiple names.
    """
    products, groups, plants, genera, species = read_tables(
        spark, data_dir, "products", "product_groups", *TAXONOMY_TABLES
    )
    known_groups = groups.select(
        "group_code", F.lit(True).alias("known_group")
    ).distinct()
    known_plants = (
        union_all(
            [plants.select(PLANT_KEY), build_distinct_taxonomy(plants, genera, species)]
        )
        .filter(~is_empty(PLANT_KEY))
        .groupBy(PLANT_KEY)
        .agg(
            F.bool_or(F.isnotnull("genus_species")).alias("has_genus"),
            F.bool_or(~is_empty("latin_species_name")).alias("has_species"),
            (F.min("genus_species") != F.max("genus_species")).alias(
                "has_several_names"
            ),
        )
    )
    problem_conditions = {
        "no_group": F.isnull("group_code"),
        "unknown_group": F.isnotnull("group_code") & F.isnull("known_group"),
        "no_plant": is_empty(PLANT_KEY),
        "unknown_plant": ~is_empty(PLANT_KEY) & F.isnull("has_genus"),
        "unknown_genus": ~F.col("has_genus"),
        "no_species": F.col("has_genus") & ~F.col("has_species"),
        "ambiguous_plant": F.col("has_several_names"),
    }
    problem_labels = F.array(
        *(F.when(condition, name) for name, condition in problem_conditions.items())
    )
    products_with_plants = join_lookup(
        products, known_plants, [PLANT_KEY], spread_by=["product_id"]
    )
    return (
        join_lookup(
            products_with_plants, known_groups, ["group_code"], spread_by=["product_id"]
        )
        .select("product_id", F.explode(problem_labels).alias("problem"))
        .filter(F.isnotnull("problem"))
    )


def genus_spelling_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest known genus, by edit distance, for each unrecognized first word of a product name."""
    products, genera = read_tables(spark, data_dir, "products", "genera")
    known_genera = (
        genera.select(strip("latin_genus_name").alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )
    unknown_words = (
        products.groupBy(extract_genus("combined_product").alias("word"))
        .agg(F.count("*").alias("product_count"))
        .filter(F.isnotnull("word"))
        .join(known_genera, F.col("word") == F.col("term"), "left_anti")
    )
    closest_matches = (
        join_within_edit_distance(
            unknown_words.select("word"), known_genera, max_distance
        )
        .groupBy("word")
        .agg(F.min(F.struct("distance", "term")).alias("nearest"))
    )
    return unknown_words.join(closest_matches, "word", "left").select(
        "word",
        "product_count",
        F.col("nearest.term").alias("suggestion"),
        "nearest.distance",
    )


def brick_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the manually maintained lookups by counting fallback classifications per group and genus."""
    is_fallback = F.col("matched_rule") == FALLBACK_RULE
    return (
        read_classified_products(spark, data_dir)
        .groupBy("group_code", extract_genus("combined_product").alias("genus"))
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(is_fallback).alias("fallback_count"),
            F.min(F.when(is_fallback, F.col("product_id"))).alias("first_product_id"),
        )
        .filter(F.col("fallback_count") > 0)
    )
