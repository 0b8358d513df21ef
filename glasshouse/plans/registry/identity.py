"""Entity resolution for companies that are registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.functions.text import folded, matches
from glasshouse.operators.graphs import connected_components, build_star_edges
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.similarity import expand_to_member_pairs, find_similar_texts
from glasshouse.plans.registry.master import read_master
from glasshouse.scratch import materialize

# Official identifiers that are unique to a company, mapped to their length in digits.
COMPANY_ID_LENGTHS = {
    "chamber_registration_number": 8,
    "phytosanitary_registration_number": 10,
}


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies that share a KvK or phytosanitary number, directly or transitively.

    Only full-length numbers are used as match keys, and the all-zero placeholder is ignored.
    """
    companies_df = materialize(
        read_companies(spark, data_dir).select(
            F.col("gln").alias("node"), *COMPANY_ID_LENGTHS
        )
    )
    match_keys = (
        F.when(
            matches(col_name, rf"(?!0+\z)[0-9]{{{length}}}"),
            F.concat(F.lit(f"{id_type}:"), col_name),
        )
        for id_type, (col_name, length) in enumerate(COMPANY_ID_LENGTHS.items())
    )
    node_keys_df = companies_df.select(
        "node", F.explode(F.array(*match_keys)).alias("key")
    ).filter(F.isnotnull("key"))
    components_df = connected_components(build_star_edges(node_keys_df))
    non_root_counts_df = components_df.groupBy(
        F.col("component").alias("cluster_gln")
    ).count()
    clustered_df = companies_df.join(components_df, "node", "left").select(
        F.col("node").alias("gln"), F.coalesce("component", "node").alias("cluster_gln")
    )
    return join_lookup(
        clustered_df, non_root_counts_df, ["cluster_gln"], spread_by=["gln"]
    ).select("gln", "cluster_gln", (zero_if_null("count") + 1).alias("cluster_size"))


def company_name_near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of companies whose names have a trigram similarity of at least `threshold`.

    Case, whitespace and punctuation are ignored. Names are deduplicated before they are compared.
    """
    companies_df = materialize(
        read_companies(spark, data_dir)
        .select(F.col("gln").alias("id"), folded("company_name").alias("text"))
        .filter(F.length("text") >= 3)
    )
    name_counts_df = companies_df.groupBy("text").count()
    exact_matches_df = name_counts_df.filter(F.col("count") > 1).selectExpr(
        "text AS text_a", "text AS text_b", "1D AS similarity"
    )
    name_pairs_df = find_similar_texts(
        name_counts_df.select("text"), threshold
    ).unionByName(exact_matches_df)
    return expand_to_member_pairs(companies_df, name_pairs_df).toDF(
        "gln_a", "gln_b", "similarity"
    )


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master records of all companies, including expired ones."""
    return read_master(spark, data_dir).filter(F.col("feed") == "company")
