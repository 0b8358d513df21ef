"""Ownership hierarchy, derived from the parent organisation GLN on each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import is_gln
from glasshouse.functions.text import (
    first_matching_label,
    is_blank,
    null_if_blank,
    empty_if_null,
)
from glasshouse.operators.graphs import find_roots
from glasshouse.operators.latest import top_n_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.plans.registry.cleaning import GLN
from glasshouse.plans.registry.master import (
    ORGANISATION_GLN,
    build_current_master,
    read_master,
)
from glasshouse.scratch import materialize
from glasshouse.sinks.files import collect_ordered
from glasshouse.sources.tables import read_table


def organisation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GLN's root owner and its depth in the ownership hierarchy.

    The outcome is 'dangling' if the chain ends at an unregistered owner, and 'cycle' if it loops.
    """
    parent_gln = F.nullif(null_if_blank("organisation"), F.col("gln"))
    roots_df = find_roots(
        read_master(spark, data_dir).select(
            F.col("gln").alias("node"), parent_gln.alias("parent")
        )
    )
    return roots_df.select(
        F.col("node").alias("gln"), "outcome", F.col("top").alias("root_gln"), "depth"
    )


def registry_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active locations that are not owned by an active company, with the reason for each."""
    master_df = materialize(
        read_master(spark, data_dir).select(
            "gln", "feed", "status", "company_name", "organisation"
        )
    )
    owners_df = master_df.select(
        F.col("gln").alias("organisation"),
        F.struct("feed", "status", "company_name").alias("owner"),
    )
    locations_df = master_df.filter("feed = 'location' AND status = 'active'").select(
        "gln", "organisation"
    )
    orphan_reason = first_matching_label(
        {
            "missing": is_blank("organisation"),
            "unknown": F.isnull("owner"),
            "not_a_company": F.col("owner.feed") != "company",
            "expired": F.col("owner.status") == "expired",
        }
    )
    return (
        join_lookup(
            locations_df, owners_df, ["organisation"], spread_by=["gln"], stored=True
        )
        .select(
            "gln",
            "organisation",
            orphan_reason.alias("problem"),
            F.col("owner.company_name").alias("owner_name"),
        )
        .filter(F.isnotnull("problem"))
    )


def organisation_footprint(
    spark: SparkSession, data_dir: str, *, towns: int = 3
) -> DataFrame:
    """Aggregate members, deliveries and top cities per organisation, over all rows that ever referenced it."""
    registry_df = read_table(spark, data_dir, "registry_rows")
    org_rows_df = registry_df.withColumnRenamed(
        ORGANISATION_GLN, "organisation"
    ).filter(~is_blank("organisation"))
    member_gln = F.when(is_gln(GLN) & (F.col(GLN) != F.col("organisation")), F.col(GLN))
    totals_df = org_rows_df.groupBy("organisation").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count_distinct(member_gln).alias("members"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    city_counts_df = (
        org_rows_df.filter(~is_blank("city_name"))
        .groupBy("organisation", "city_name")
        .count()
    )
    top_cities_df = (
        top_n_per_key(
            city_counts_df,
            ["organisation"],
            [F.desc("count"), F.asc("city_name")],
            towns,
            "place",
        )
        .groupBy("organisation")
        .agg(
            F.array_join(collect_ordered(F.col("city_name"), ["place"]), "|").alias(
                "top_cities"
            )
        )
    )
    names_df = build_current_master(registry_df).selectExpr(
        "gln AS organisation", "company_name AS organisation_name"
    )
    return (
        totals_df.join(top_cities_df, "organisation", "left")
        .join(names_df, "organisation", "left")
        .withColumn("top_cities", empty_if_null("top_cities"))
        .select(
            "organisation",
            "organisation_name",
            "row_count",
            "deliveries",
            "members",
            "top_cities",
            "last_delivered_at",
        )
    )
