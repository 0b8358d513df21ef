"""Revenue by customer type, country and time. Prices are rounded to cents before they are summed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasshouse.functions.dates import month_label, month_start
from glasshouse.functions.numbers import MONEY_TYPE, sum_money, sum_or_zero, to_money
from glasshouse.functions.text import is_blank, normalize_text, string_array
from glasshouse.layouts import NO_DATE, UNKNOWN
from glasshouse.operators.cleansing import find_duplicates
from glasshouse.operators.latest import top_n_per_key
from glasshouse.sources.tables import read_table

# Reported customer types, in display order: growers, traders and software suppliers.
RELATION_TYPES = ("kweker", "handelaar", "softwareleverancier")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of contracts, customers and revenue by country, customer type and start year.

    Rolled-up dimensions show '*'. The rolled_up column is the grouping ID bitmask: 4 for country, 2 for
    customer type and 1 for start year.
    """
    dimensions = {
        "country": F.coalesce("landcode", F.lit(UNKNOWN)),
        "relation": F.coalesce(normalize_text("relatietype"), F.lit(UNKNOWN)),
        "start_year": F.coalesce(F.date_format("startdatum", "yyyy"), F.lit(NO_DATE)),
    }
    contracts_df = read_table(spark, data_dir, "subscriptions").withColumns(dimensions)
    totals_df = (
        contracts_df.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("contracts"),
            sum_money("netto_prijs").alias("revenue"),
        )
        .fillna("*")
    )
    # After the union, each slice has one totals row plus one row per distinct customer.
    return (
        totals_df.unionByName(
            _distinct_customers_per_slice(contracts_df, list(dimensions)),
            allowMissingColumns=True,
        )
        .groupBy("rolled_up", *dimensions)
        .agg(
            sum_or_zero("contracts").alias("contracts"),
            F.count("relatie_gln").alias("customers"),
            F.max("revenue").alias("revenue"),
        )
    )


def _distinct_customers_per_slice(
    contracts_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return one row per cube slice and non-null customer with a contract in that slice.

    A distinct count inside a cube shuffles each customer once per slice. To avoid that, rows are
    repartitioned by customer before they are expanded into grouping sets. Deduplicating first limits skew:
    even the largest customer contributes only one row per combination of dimension values.
    """
    # AQE sizes partitions by their input, but these rows are exploded later. An explicit count prevents coalescing.
    num_partitions = int(
        contracts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = (
        contracts_df.filter(F.isnotnull("relatie_gln"))
        .select(*dimensions, "relatie_gln")
        .distinct()
    )
    expanded_df = _expand_grouping_sets(
        distinct_df.repartition(num_partitions, "relatie_gln"), dimensions
    )
    # Deduplicate by ranking, which buffers the rows in one sort; distinct() would need two hash tables.
    dedup_keys = ["relatie_gln", "rolled_up", *dimensions]
    return top_n_per_key(
        expanded_df, dedup_keys, [F.col("relatie_gln")], 1, "_rank"
    ).drop("_rank")


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Repeat each row once per grouping set. Rolled-up dimensions show '*'; rolled_up matches SQL's grouping_id."""
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1))
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 1, "*").otherwise(
            F.col(name)
        )
        for bit, name in enumerate(reversed(dimensions))
    }
    return df.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(
        masked_dimensions
    )


def revenue_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly new contracts and new, cumulative and prior-year revenue for each customer type.

    Months without contracts are zero-filled, so each window partition has one row per calendar month.
    """
    monthly_df = (
        read_table(spark, data_dir, "subscriptions")
        .select(
            normalize_text("relatietype").alias("relation"),
            month_start("startdatum").alias("month"),
            "netto_prijs",
        )
        .filter(F.col("relation").isin(*RELATION_TYPES) & F.isnotnull("month"))
        .groupBy("relation", "month")
        .agg(
            F.count("*").alias("new_contracts"),
            sum_money("netto_prijs").alias("new_revenue"),
        )
    )
    calendar_df = (
        monthly_df.agg(
            F.sequence(
                F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")
            ).alias("months")
        )
        .withColumn("relation", F.explode(string_array(RELATION_TYPES)))
        .select("relation", F.explode("months").alias("month"))
    )
    month_window = Window.partitionBy("relation").orderBy("month")
    return (
        calendar_df.join(monthly_df, ["relation", "month"], "left")
        .fillna(0)
        .withColumn(
            "cumulative_revenue",
            F.sum("new_revenue").over(month_window).cast(MONEY_TYPE),
        )
        .withColumn("year_earlier_revenue", F.lag("new_revenue", 12).over(month_window))
        .withColumn("month", month_label("month"))
    )


def subscription_double_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that duplicate an earlier one under a new ID, with the revenue each double-counts.

    All reports include these duplicates. Only contracts with a customer and a start date can be matched.
    """
    contracts_df = read_table(spark, data_dir, "subscriptions").filter(
        ~is_blank("relatie_gln") & F.isnotnull("startdatum")
    )
    match_keys = [
        "relatie_gln",
        "landcode",
        "naam_dienst",
        "netto_prijs",
        "startdatum",
        "relatietype",
    ]
    return find_duplicates(contracts_df, match_keys, "subscription_id").select(
        "subscription_id",
        F.col("first_row_id").alias("first_subscription_id"),
        "relatie_gln",
        "naam_dienst",
        to_money("netto_prijs").alias("surplus_revenue"),
    )
