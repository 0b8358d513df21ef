"""Data quality and coverage metrics for registry deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasshouse.functions.dates import month_label
from glasshouse.functions.identifiers import (
    gln_check_digit,
    has_valid_check_digit,
    is_gln,
)
from glasshouse.functions.numbers import zero_if_null, sum_or_zero
from glasshouse.functions.text import is_blank
from glasshouse.layouts import REGISTRY_CELLS
from glasshouse.operators.validation import count_findings
from glasshouse.plans.registry.cleaning import GLN, REGISTRY_RULES, filter_known_feeds
from glasshouse.plans.registry.master import ORGANISATION_GLN
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table

GLN_FIELDS = ["gln_code_requester", GLN, ORGANISATION_GLN]

# 2**14 buckets give a standard error of 0.8 percent in a sketch of 16 kB.
SKETCH_BITS = 14


def gln_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid values in the three GLN columns, with a row count for each.

    If only the check digit is wrong, expected_digit holds the correct one.
    """
    is_well_formed = is_gln("value")
    return (
        read_table(spark, data_dir, "registry_rows")
        .unpivot("row_id", GLN_FIELDS, "field", "value")
        .filter((F.col("value") != "") & ~has_valid_check_digit("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .select(
            "field",
            "value",
            F.when(is_well_formed, "check_digit").otherwise("format").alias("problem"),
            F.when(is_well_formed, gln_check_digit("value")).alias("expected_digit"),
            "row_count",
            "first_row_id",
        )
    )


def registry_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per feed and month. Feed subtotals and the grand total are labelled 'all'."""
    registry_df = filter_known_feeds(read_table(spark, data_dir, "registry_rows"))
    delivery_metrics_df = (
        REGISTRY_RULES.with_findings(registry_df)
        .groupBy("feed", F.to_date("delivered_at").alias("day"), "delivery_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(count_findings("length")).alias("length_findings"),
            F.sum(count_findings("type")).alias("type_findings"),
            F.count_if(count_findings() > 0).alias("flawed_rows"),
        )
    )
    count_columns = ("row_count", "length_findings", "type_findings", "flawed_rows")
    return (
        delivery_metrics_df.withColumn("month", month_label("day"))
        .rollup("feed", "month")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .fillna("all", ["feed", "month"])
        .withColumn(
            "clean_share",
            (F.col("row_count") - F.col("flawed_rows")) / F.col("row_count"),
        )
    )


def registry_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 25 registry columns, as a basis for choosing validation rules and defaults.

    For each feed and column, returns the null, empty and whitespace-only counts, the distinct count, the
    maximum length and the most frequent value.
    """
    value, frequency = F.col("value"), F.col("count")
    is_populated = ~is_blank(value)
    most_frequent = F.min(
        F.when(is_populated, F.struct((-frequency).alias("negated_count"), value))
    )
    return (
        read_table(spark, data_dir, "registry_rows")
        .unpivot("feed", list(REGISTRY_CELLS), "field", "value")
        .groupBy("feed", "field", "value")
        .count()
        .groupBy("feed", "field")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), frequency)).alias("null_cells"),
            sum_or_zero(F.when(value == "", frequency)).alias("empty_cells"),
            sum_or_zero(F.when((value != "") & ~is_populated, frequency)).alias(
                "space_cells"
            ),
            F.count_if(is_populated).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["negated_count"]).alias("top_count"),
        )
    )


def registry_distinct_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_month: date | None = None,
) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct GLNs in each feed.

    Upserts one HyperLogLog sketch per feed and month into gln_sketches. If `first_month` is set, only rows
    from that month onwards are read, and the stored sketches are reused for earlier months.
    """
    registry_df = read_table(spark, data_dir, "registry_rows").filter(is_gln(GLN))
    if first_month:
        registry_df = registry_df.filter(
            F.col("delivered_at") >= first_month.replace(day=1)
        )
    monthly_sketches_df = registry_df.groupBy(
        "feed", month_label("delivered_at").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.col(GLN).cast("bigint"), SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("feed").orderBy("month")
    )
    return (
        Store(spark, output_dir)
        .upsert("gln_sketches", monthly_sketches_df, ["feed", "month"])
        .withColumn("glns_in_month", F.hll_sketch_estimate("sketch"))
        .withColumn("glns_so_far", F.hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )
