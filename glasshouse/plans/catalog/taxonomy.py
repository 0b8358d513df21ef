"""Botanical names of registered plants and of products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.names import botanical_name, extract_genus, genus_species_key
from glasshouse.operators.lookup import join_many_to_many
from glasshouse.sources.tables import read_tables

PLANT_KEY = "plant_registration_number"
TAXONOMY_TABLES = ("plants", "genera", "species")

# Duplicate plant rows are numbered in chunks of this size to keep the sequence arrays bounded.
_CHUNK_SIZE = 10_000


def plant_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plant's Latin name, which the classification rules match on.

    Plants with an unknown genus are dropped, plants without a species are kept, and duplicate join keys fan out.
    """
    return build_taxonomy(*read_tables(spark, data_dir, *TAXONOMY_TABLES))


def product_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract genus and species from each product name and join the application of every group with that name."""
    return join_applications_by_name(
        *read_tables(spark, data_dir, "products", "product_groups")
    )


def build_taxonomy(
    plants: DataFrame, genera: DataFrame, species: DataFrame
) -> DataFrame:
    """Join plants, genera and species. Null strings become '', as in the source sheets, so missing keys match.

    Plants without keys therefore join to every species row without keys. Duplicate plant rows are numbered
    so that a skewed join can distribute even identical rows across tasks.
    """
    plants, genera, species = _select_text_columns(plants, genera, species)
    plant_counts = plants.groupBy(plants.columns).agg(F.count("*").alias("copies"))
    chunk_end = F.least(F.col("run") + (_CHUNK_SIZE - 1), "copies")
    numbered_plants = (
        plant_counts.join(genera, "genus_id")
        .withColumn(
            "run", F.explode(F.sequence(F.lit(1), "copies", F.lit(_CHUNK_SIZE)))
        )
        .withColumn("copy", F.explode(F.sequence("run", chunk_end)))
    )
    return _with_botanical_name(
        join_many_to_many(
            numbered_plants,
            species,
            [PLANT_KEY, "species_id"],
            spread_by=["genus_id", "copy"],
        )
    )


def build_distinct_taxonomy(
    plants: DataFrame, genera: DataFrame, species: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return a deduplicated version of `build_taxonomy`, computed separately for each value of the `scope` columns."""
    plants, genera, species = (
        table.distinct()
        for table in _select_text_columns(plants, genera, species, scope)
    )
    joined = plants.join(genera, [*scope, "genus_id"]).join(
        species, [*scope, PLANT_KEY, "species_id"], "left"
    )
    return _with_botanical_name(joined, scope)


def _select_text_columns(
    plants: DataFrame, genera: DataFrame, species: DataFrame, scope: Sequence[str] = ()
) -> list[DataFrame]:
    return [
        plants.select(*scope, PLANT_KEY, "genus_id", "species_id").fillna(""),
        genera.select(*scope, "genus_id", "latin_genus_name").fillna(""),
        species.select(*scope, PLANT_KEY, "species_id", "latin_species_name").fillna(
            ""
        ),
    ]


def _with_botanical_name(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    name = botanical_name(F.col("latin_genus_name"), F.col("latin_species_name")).alias(
        "genus_species"
    )
    return df.select(
        *scope,
        PLANT_KEY,
        "genus_id",
        "latin_genus_name",
        "species_id",
        "latin_species_name",
        name,
    )


def with_name_keys(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "genus_species": genus_species_key("combined_product"),
            "genus": extract_genus("combined_product"),
        }
    )


def join_applications_by_name(products: DataFrame, groups: DataFrame) -> DataFrame:
    group_applications = groups.select(
        F.col("genusspecies_name").alias("genus_species"), "gpc_application"
    )
    return (
        with_name_keys(products)
        .join(group_applications, "genus_species", "left")
        .select("product_id", "genus_species", "genus", "gpc_application")
    )
