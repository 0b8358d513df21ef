"""Record linkage of registry, feed, mutation and certificate records into firms.

A trained model first determines which records describe the same site. The sites of a firm differ in GLN and
address, so they are then grouped by KvK number and owner.

Records with identical values are deduplicated into one description with a node ID. All linkage runs on these
descriptions, so the records themselves are joined only once, to assign their firm_id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.models.agreement import (
    estimate_match_probabilities,
    count_pairs_per_pattern,
    build_pattern_keys,
    find_minimal_match_patterns,
)
from glasshouse.models.firm_records import standardize_records, read_firm_records
from glasshouse.operators.graphs import connected_components, build_star_edges
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import union_all
from glasshouse.plans.registry.cleaning import ADDRESS_COLUMNS
from glasshouse.scratch import materialize, materialize_all
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import on_all_cores

COMPARISON_FIELDS = ("gln", "kvk", "plant_health_nr", "name", "address")
SOURCES = ("registry", "gln_feed", "mutation", "certificate")

# Shorter names are not fuzzy matched: a one-character difference could be another firm's name.
MIN_FUZZY_NAME_LENGTH = 6

# A KvK number shared by more head offices than this is treated as a placeholder and not used to group sites.
MAX_HEAD_OFFICES_PER_KVK = 5

# The columns used for matching. Identical profiles are deduplicated before comparison.
_PROFILE_COLUMNS = (*COMPARISON_FIELDS, "alone")

# Long keys sort much faster when prefixed with their hash. The full key still determines equality.
_DESCRIPTION_KEY = ("description_hash", "description")


class LinkageResult(NamedTuple):
    records: DataFrame
    model: DataFrame


def company_record_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.9,
) -> DataFrame:
    """Link the records of the four sources and merge them into one record per firm.

    Publishes firms, firm_links (the firm_id of every source record) and models/firm_agreement
    (the estimated match probability of each agreement pattern).
    """
    linkage = link_records(read_firm_records(spark, data_dir), threshold)
    firms, *_ = Store(spark, output_dir).publish_all(
        {
            "firms": merge_firms(linkage.records),
            "firm_links": linkage.records.select("source", "record_id", "firm_id"),
            "models/firm_agreement": linkage.model,
        }
    )
    return firms


def link_records(records: DataFrame, threshold: float) -> LinkageResult:
    """Assign each record a firm_id: the lowest record_id among its direct and transitive matches."""
    standardized = _with_description(materialize(standardize_records(records)))
    descriptions = materialize(_distinct_descriptions(standardized))
    canonical = materialize(
        _canonicalize_names(descriptions.select("node", "records", "description.*"))
    )
    profiles = materialize(
        canonical.groupBy(*_PROFILE_COLUMNS).agg(
            F.min("node").alias("node"), F.count("*").alias("spellings")
        )
    )
    comparison_df = on_all_cores(profiles)

    pair_counts = count_pairs_per_pattern(comparison_df, COMPARISON_FIELDS)
    probabilities = estimate_match_probabilities(pair_counts)
    match_keys = build_pattern_keys(
        comparison_df,
        COMPARISON_FIELDS,
        find_minimal_match_patterns(probabilities, threshold),
    )
    # Compared values never contain '|', so concatenating the key fields cannot cause collisions.
    flat_keys = match_keys.select(
        "node", F.concat_ws("|", F.hex(F.hash("key")), "key.*").alias("key")
    )
    edges = build_star_edges(flat_keys).unionByName(
        _link_equal_profiles(canonical, profiles)
    )
    labels = connected_components(edges).join(
        canonical.select("node", "usual_name").dropna(), "node", "full"
    )
    site_descriptions = materialize(
        _with_component(descriptions, labels)
        .drop("node")
        .withColumnRenamed("component", "node")
    )
    site_lookup = site_descriptions.select(
        *_DESCRIPTION_KEY, "usual_name", "records", "node"
    )
    firm_lookup = materialize(
        join_lookup(
            site_lookup,
            _assign_firm_ids(site_descriptions),
            ["node"],
            spread_by=["description_hash"],
        )
    )
    linked_records = (
        join_lookup(
            standardized,
            firm_lookup,
            _DESCRIPTION_KEY,
            spread_by=["record_id"],
            stored=True,
            counted_in="records",
        )
        .select("*", "description.*")
        .withColumn("name", F.coalesce("usual_name", "name"))
        .select(*records.columns, "name", "postcode", "address", "firm_id")
    )

    model_rows = [
        (
            [field for bit, field in enumerate(COMPARISON_FIELDS) if pattern & 2**bit],
            float(count),
            float(probability),
        )
        for pattern, (count, probability) in enumerate(zip(pair_counts, probabilities))
    ]
    return LinkageResult(
        materialize(linked_records),
        records.sparkSession.createDataFrame(
            model_rows, "agreeing array<string>, pairs double, match_probability double"
        ),
    )


def merge_firms(linked_records: DataFrame) -> DataFrame:
    """Return one row per firm with the latest non-null value of each field, preferring head office records.

    All address columns are taken from the same record.
    """

    def latest_value(value: Column, required_col: Column) -> Column:
        return F.max_by(
            value,
            F.when(
                required_col.isNotNull(), F.struct("is_seat", "seen_at", "record_id")
            ),
        )

    value_columns = ("company_name", "gln", "kvk", "plant_health_nr")
    source_counts = {
        f"{source}_records": F.count_if(F.col("source") == source) for source in SOURCES
    }
    return (
        linked_records.groupBy(F.xxhash64("firm_id"), "firm_id")
        .agg(
            *(
                latest_value(F.col(name), F.col(name)).alias(name)
                for name in value_columns
            ),
            latest_value(F.struct(*ADDRESS_COLUMNS), F.col("address")).alias("seat"),
            F.max("seen_at").alias("last_seen"),
            *(count.alias(name) for name, count in source_counts.items()),
        )
        .select("firm_id", *value_columns, "seat.*", "last_seen", *source_counts)
    )


def _with_description(records: DataFrame) -> DataFrame:
    """Pack the linkage fields into a hashed struct. `alone` keeps records too sparse to deduplicate safely distinct."""
    lacks_identifiers = F.coalesce(
        "gln", "kvk", "plant_health_nr", F.concat("name", "address")
    ).isNull()
    description = F.struct(
        *COMPARISON_FIELDS,
        "postcode",
        F.when(lacks_identifiers, F.col("record_id")).alias("alone"),
    )
    packed = records.withColumn("description", description).drop(
        *COMPARISON_FIELDS, "postcode"
    )
    return packed.withColumn("description_hash", F.xxhash64("description"))


def _distinct_descriptions(records: DataFrame) -> DataFrame:
    """Return one row per description, with a `node` ID and the record aggregates needed for linkage."""

    def latest_non_null(name: str) -> Column:
        return F.max(
            F.when(
                F.isnotnull(name),
                F.struct("seen_at", "record_id", F.col(name).alias("value")),
            )
        )

    return (
        records.groupBy(*_DESCRIPTION_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min("record_id").alias("first_record"),
            (F.count_if("is_seat") > 0).alias("is_seat"),
            latest_non_null("description.kvk").alias("newest_kvk"),
            latest_non_null("owner_gln").alias("newest_owner"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _link_equal_profiles(descriptions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build edges (node, other) between descriptions that are equal on all profile columns."""
    key_columns = [
        F.xxhash64(*_PROFILE_COLUMNS).alias("profile_hash"),
        F.struct(*_PROFILE_COLUMNS).alias("profile"),
    ]
    shared_profiles = profiles.filter(F.col("spellings") > 1).select(
        *key_columns, F.col("node").alias("other"), "spellings"
    )
    return join_lookup(
        descriptions.select(*key_columns, "node"),
        shared_profiles,
        ["profile_hash", "profile"],
        "inner",
        spread_by=["node"],
        counted_in="spellings",
    ).select("node", "other")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`, defaulting to its own ID if it is not connected to a lower node."""
    labelled = nodes.join(components.hint("merge"), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _assign_firm_ids(site_descriptions: DataFrame) -> DataFrame:
    """Return the firm_id of each site (node)."""
    sites, head_offices = materialize_all(
        site_descriptions.groupBy("node").agg(
            F.min("first_record").alias("first_record"),
            F.max("newest_kvk")["value"].alias("kvk"),
            F.max("newest_owner")["value"].alias("owner_gln"),
            F.bool_or("is_seat").alias("is_seat"),
        ),
        site_descriptions.filter("is_seat")
        .select("node", "description.gln", "description.kvk", "is_seat")
        .distinct(),
    )
    components = connected_components(
        build_star_edges(_build_firm_keys(head_offices, sites.filter("NOT is_seat")))
    )
    members = materialize(
        _with_component(sites.select("node", "first_record"), components)
    )
    firms = members.groupBy("component").agg(
        F.min("first_record").alias("firm_id"), F.count("*").alias("sites")
    )
    return join_lookup(
        members,
        materialize(firms),
        ["component"],
        spread_by=["node"],
        stored=True,
        counted_in="sites",
    ).select("node", "firm_id")


def _build_firm_keys(head_offices: DataFrame, branches: DataFrame) -> DataFrame:
    """Build the join keys that group sites (node) into firms.

    A head office gets all its GLNs and KvK numbers. Any other site gets a single key, so that a sold location
    cannot merge two firms: its KvK number if a head office shares it, else its owner's GLN, else its KvK number.
    """
    head_office_counts = materialize(
        head_offices.groupBy("kvk").agg(F.count_distinct("node").alias("seats"))
    )
    sites = join_lookup(
        union_all([head_offices, branches]),
        head_office_counts,
        ["kvk"],
        spread_by=["node"],
        stored=True,
    )
    valid_kvk = F.when(zero_if_null("seats") <= MAX_HEAD_OFFICES_PER_KVK, F.col("kvk"))
    branch_key = F.coalesce(
        F.when(F.col("seats") > 0, valid_kvk), "owner_gln", valid_kvk
    )
    keys = F.when(F.col("is_seat"), F.array("gln", valid_kvk)).otherwise(
        F.array(branch_key)
    )
    return materialize(
        sites.select("node", F.explode(F.array_compact(keys)).alias("key"))
    )


def _canonicalize_names(descriptions: DataFrame) -> DataFrame:
    """Replace each name with the most frequent name in its postcode that differs by at most one typo.

    Uses symmetric delete matching: such names are equal after deleting at most one character from each,
    so an equi-join finds them. Where a name changes, the new name is also returned as usual_name.
    """
    name_key = ["postcode", "name"]
    name_counts = materialize(
        descriptions.filter(
            F.isnotnull("postcode") & (F.length("name") >= MIN_FUZZY_NAME_LENGTH)
        )
        .groupBy(name_key)
        .agg(F.sum("records").alias("count"))
    )
    variants = (
        on_all_cores(_find_typo_candidates(name_counts))
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.length("name") + 1)))
        .select(
            *name_key,
            "count",
            F.xxhash64("postcode", _delete_char_at(F.col("gap"))).alias("variant"),
        )
    )
    shared_variants = materialize(
        variants.groupBy("variant")
        .agg(
            F.max(F.struct("count", "name")).alias("usual"),
            (F.min("name") != F.max("name")).alias("is_shared"),
            F.count("*").alias("names"),
        )
        .filter("is_shared")
    )
    corrections = (
        join_lookup(
            variants,
            shared_variants,
            ["variant"],
            "inner",
            spread_by=["name"],
            stored=True,
            counted_in="names",
        )
        .groupBy(name_key)
        .agg(F.max("usual")["name"].alias("usual_name"))
        .filter(F.col("usual_name") != F.col("name"))
    )
    joined = join_lookup(
        descriptions,
        materialize(corrections),
        name_key,
        spread_by=["node"],
        stored=True,
    )
    return joined.withColumn("name", F.coalesce("usual_name", "name"))


def _find_typo_candidates(names: DataFrame) -> DataFrame:
    """Keep the names that share a blocking key with another name, since no others can match.

    The blocking key is the postcode plus the length and last character of a deletion variant. All deletions
    before the last character give the same key, so three positions cover every case.
    """
    variants = (
        _delete_char_at(position)
        for position in (F.lit(1), F.length("name"), F.length("name") + 1)
    )
    blocking_keys = F.array(
        *(
            F.xxhash64("postcode", F.length(name), F.substring(name, -1, 1))
            for name in variants
        )
    )
    keyed_names = names.withColumn("shape", F.explode(F.array_distinct(blocking_keys)))
    shared_keys = materialize(
        keyed_names.groupBy("shape")
        .agg(F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    candidates = join_lookup(
        keyed_names,
        shared_keys,
        ["shape"],
        "left_semi",
        spread_by=["name"],
        stored=True,
        counted_in="names",
    )
    return materialize(candidates.select(names.columns).distinct())


def _delete_char_at(position: Column) -> Column:
    return F.overlay("name", F.lit(""), position, 1)
