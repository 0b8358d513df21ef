"""The eight rules that assign a classification brick to a product, in priority order.

1. Genus and species of the product's registered plant.
2. Genus and species in the name of its product group.
3. Genus of its plant.
4. Genus of its group.
5. Genus and species in the product name.
6. Genus in the product name, if a group with the same application matches the name's genus and species.
7. The default brick of its group.
8. A fallback based on the group code range.

Rules 1 to 4 require a known plant. Rules 1 to 5 only match bricks with the same application (cut flower,
house plant, garden plant) as the product's group. The result is the lowest code from the first matching rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import empty_if_null
from glasshouse.operators.lookup import can_broadcast, join_lookup
from glasshouse.operators.shapes import union_all
from glasshouse.plans.catalog.taxonomy import (
    PLANT_KEY,
    TAXONOMY_TABLES,
    build_distinct_taxonomy,
    with_name_keys,
)
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sources.tables import on_all_cores, read_tables

LOOKUP_TABLES = (*TAXONOMY_TABLES, "product_groups", "bricks")
FALLBACK_RULE = 8

# Rule 8: fallback bricks for group codes below the low limit, above the high limit, and for all others.
LOW_GROUP_LIMIT = 10_700_000
LOW_GROUP_BRICK = 10_006_502
HIGH_GROUP_LIMIT = 20_000_000
HIGH_GROUP_BRICK = 10_006_679
OTHER_GROUP_BRICK = 10_006_547


@dataclass(frozen=True)
class _MaterializedLookup:
    """A materialized lookup with one row per scope and key. Its broadcast size check runs once for all joins."""

    table: DataFrame
    scope: Sequence[str]
    key: str
    fits: bool

    @classmethod
    def of(cls, df: DataFrame, scope: Sequence[str], key: str) -> _MaterializedLookup:
        table = materialize(df)
        return cls(table, scope, key, can_broadcast(table))

    def added_to(
        self, df: DataFrame, key: str, *columns: str, keyed_like: DataFrame
    ) -> DataFrame:
        """Join this lookup to `df` on the scope and `key`, adding the given columns (all by default)."""
        join_keys = [*self.scope, key]
        lookup_df = self.table.withColumnRenamed(self.key, key)
        selected_df = lookup_df.select(*join_keys, *columns) if columns else lookup_df
        return join_lookup(
            df,
            selected_df,
            join_keys,
            spread_by=["spread"],
            stored=True,
            fits=self.fits,
            keyed_like=keyed_like,
        )


def _join_lookups(
    df: DataFrame, *join_specs: tuple[_MaterializedLookup, *tuple[str, ...]]
) -> DataFrame:
    """Join multiple lookups, each specified as a (lookup, join key, *columns) tuple.

    Each lookup that is too large to broadcast has to count the join keys in `df`. The counts run on a
    materialized copy of `df` to avoid recomputing the preceding joins.
    """
    joined = df = (
        df if all(lookup.fits for lookup, *_ in join_specs) else materialize(df)
    )
    for lookup, *columns in join_specs:
        joined = lookup.added_to(joined, *columns, keyed_like=df)
    return joined


class BrickRules:
    """Classifies products using lookups pre-aggregated to one row per plant, per group and per name.

    The joins never fan out, so all eight rules are evaluated in one pass, and products are shuffled
    only if the plant lookup is too large to broadcast. Array sizes are bounded by the manually
    maintained group and brick tables, regardless of the number of plants.

    With `scope` columns, the tables hold multiple catalogs, and each product is matched only within its own.
    """

    def __init__(
        self,
        plants: DataFrame,
        genera: DataFrame,
        species: DataFrame,
        groups: DataFrame,
        bricks: DataFrame,
        scope: Sequence[str] = (),
    ):
        groups = groups.fillna("")
        self._scope = scope
        self._by_name = name_lookup = _MaterializedLookup.of(
            _by_name(groups, bricks.fillna(""), scope), scope, "name"
        )
        plant_names = build_distinct_taxonomy(plants, genera, species, scope)
        self._by_plant, self._by_group = run_concurrently(
            plants.sparkSession,
            lambda: _MaterializedLookup.of(
                _by_plant(plant_names, name_lookup, scope), scope, "plant"
            ),
            lambda: _MaterializedLookup.of(
                _by_group(groups, name_lookup, scope), scope, "group_code"
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> BrickRules:
        return cls(*read_tables(spark, data_dir, *LOOKUP_TABLES))

    def classify(self, products: DataFrame) -> DataFrame:
        """Add the brick_code and matched_rule columns."""
        return self.explain(products).drop("offers")

    def explain(self, products: DataFrame) -> DataFrame:
        """Like `classify`, but also add an `offers` column with the candidate brick codes from each rule."""
        has_plant = F.isnotnull("plant_species_codes")
        name_matches_group = F.arrays_overlap("applications", "name_applications")
        candidate_codes = {
            "offer_1": _codes_for_group_applications("plant_species_codes"),
            "offer_2": F.when(has_plant, F.col("group_species_codes")),
            "offer_3": _codes_for_group_applications("plant_genus_codes"),
            "offer_4": F.when(has_plant, F.col("group_genus_codes")),
            "offer_5": _codes_for_group_applications("species_codes"),
            "offer_6": F.when(name_matches_group, F.col("genus_codes")),
            "offer_7": F.col("default_codes"),
            "offer_8": F.array(_fallback_brick_code(F.col("group_code"))),
        }
        matching_rules = (
            F.when(F.size(codes_col) > 0, rule)
            for rule, codes_col in enumerate(candidate_codes, start=1)
        )
        return (
            self._with_lookups(on_all_cores(products))
            .withColumns(candidate_codes)
            .select(
                "product.*",
                F.array(*candidate_codes).alias("offers"),
                F.coalesce(*map(F.array_min, candidate_codes)).alias("brick_code"),
                F.coalesce(*matching_rules).alias("matched_rule"),
            )
        )

    def _with_lookups(self, products: DataFrame) -> DataFrame:
        # Nest the product columns in a struct so their names cannot collide with the lookup columns.
        required_cols = [
            *self._scope,
            "group_code",
            "combined_product",
            empty_if_null(PLANT_KEY).alias("plant"),
        ]
        nested_df = products.select(
            F.struct("*").alias("product"),
            F.col("product_id").alias("spread"),
            *required_cols,
        )
        return _join_lookups(
            with_name_keys(nested_df),
            (self._by_name, "genus_species", "species_codes", "name_applications"),
            (self._by_name, "genus", "genus_codes"),
            (self._by_plant, "plant"),
            (self._by_group, "group_code"),
        )


def _by_name(groups: DataFrame, bricks: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build the name lookup: each name's species and genus bricks, and the applications of groups with that name."""
    bricks_and_groups = union_all(
        [
            bricks.filter(F.isnotnull("brick_code")).withColumnRenamed(
                "genus_species", "name"
            ),
            groups.select(
                *scope,
                F.col("genusspecies_name").alias("name"),
                F.col("gpc_application").alias("of_group"),
            ),
        ]
    )
    brick = F.struct("gpc_application", "brick_code")
    return (
        bricks_and_groups.groupBy(*scope, "name")
        .agg(
            F.collect_set(F.when(F.col("match_on_x") == "GS", brick)).alias(
                "species_bricks"
            ),
            F.collect_set(F.when(F.col("match_on_x") == "G", brick)).alias(
                "genus_bricks"
            ),
            F.collect_set("of_group").alias("name_applications"),
        )
        .withColumn("species_codes", _brick_codes_by_application("species_bricks"))
        .withColumn("genus_codes", F.array_distinct("genus_bricks.brick_code"))
    )


def _by_plant(
    plant_names: DataFrame, name_lookup: _MaterializedLookup, scope: Sequence[str]
) -> DataFrame:
    return (
        _join_bricks(plant_names, name_lookup, "genus_species", "latin_genus_name")
        .groupBy(*scope, F.col(PLANT_KEY).alias("plant"))
        .agg(
            *(
                _collect_distinct_elements(F.col(bricks)).alias(bricks)
                for bricks in ("species_bricks", "genus_bricks")
            )
        )
        .select(
            *scope,
            "plant",
            _brick_codes_by_application("species_bricks").alias("plant_species_codes"),
            _brick_codes_by_application("genus_bricks").alias("plant_genus_codes"),
        )
    )


def _by_group(
    groups: DataFrame, name_lookup: _MaterializedLookup, scope: Sequence[str]
) -> DataFrame:
    group_application = F.col("gpc_application")
    return (
        _join_bricks(groups, name_lookup, "genusspecies_name", "genus_name")
        .groupBy(*scope, "group_code")
        .agg(
            F.collect_set("gpc_application").alias("applications"),
            _collect_distinct_elements(
                _brick_codes_for_application("species_bricks", group_application)
            ).alias("group_species_codes"),
            _collect_distinct_elements(
                _brick_codes_for_application("genus_bricks", group_application)
            ).alias("group_genus_codes"),
            F.collect_set("brick_code_through_group_code").alias("default_codes"),
        )
    )


def _join_bricks(
    df: DataFrame, name_lookup: _MaterializedLookup, species_col: str, genus_col: str
) -> DataFrame:
    return _join_lookups(
        df.withColumn("spread", F.xxhash64("*")),
        (name_lookup, species_col, "species_bricks"),
        (name_lookup, genus_col, "genus_bricks"),
    )


def _collect_distinct_elements(array_col: Column) -> Column:
    """Aggregate an array column into a single array of its distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _brick_codes_for_application(bricks: str, application: Column) -> Column:
    return F.filter(bricks, lambda brick: brick["gpc_application"] == application)[
        "brick_code"
    ]


def _brick_codes_by_application(bricks: str) -> Column:
    """Build a map from each application to its brick codes."""
    applications = F.array_distinct(F.array_compact(F.col(bricks)["gpc_application"]))
    codes_map = F.map_from_arrays(
        applications,
        F.transform(
            applications,
            lambda application: _brick_codes_for_application(bricks, application),
        ),
    )
    return F.when(F.size(bricks) > 0, codes_map).otherwise(F.create_map())


def _codes_for_group_applications(codes_map: str) -> Column:
    """Look up the codes for the product group's applications in `codes_map`. Most groups have only one application."""
    code_arrays = F.transform(
        "applications", lambda application: F.try_element_at(codes_map, application)
    )
    return F.when(
        F.size("applications") > 1,
        F.array_distinct(F.flatten(F.array_compact(code_arrays))),
    ).otherwise(F.try_element_at(codes_map, F.get("applications", 0)))


def _fallback_brick_code(group_code: Column) -> Column:
    return (
        F.when(group_code < LOW_GROUP_LIMIT, LOW_GROUP_BRICK)
        .when(group_code > HIGH_GROUP_LIMIT, HIGH_GROUP_BRICK)
        .otherwise(OTHER_GROUP_BRICK)
        .cast("bigint")
    )
