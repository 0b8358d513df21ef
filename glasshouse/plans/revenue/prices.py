"""Distribution statistics for subscription prices. NaN and infinite prices are treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import finite, to_money
from glasshouse.layouts import UNKNOWN
from glasshouse.operators.distributions import (
    bin_number,
    compute_box_plot_stats,
    compute_equal_width_edges,
)
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import create_constant_df
from glasshouse.scratch import materialize
from glasshouse.sources.tables import read_table

HISTOGRAM_BINS = 30

# Minimum number of contracts a service needs for a box plot, including contracts without a price.
MIN_BOX_PLOT_ROWS = 15

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def price_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the dashboard's equal-width histogram over the full price range, including empty bins."""
    prices_df = _filter_priced(read_table(spark, data_dir, "subscriptions"))
    price = F.col("netto_prijs")
    edges = compute_equal_width_edges(prices_df, price, bins)
    bin_counts_df = prices_df.groupBy(bin_number(price, edges).alias("bin_no")).agg(
        F.count("*").alias("frequency")
    )
    return (
        create_constant_df(spark, "bin_no", range(1, bins + 1))
        .withColumn("edges", F.lit(edges))
        .selectExpr(
            "bin_no", "edges[bin_no - 1] AS lower_edge", "edges[bin_no] AS upper_edge"
        )
        .join(bin_counts_df, "bin_no", "left")
        .fillna({"frequency": 0})
    )


def service_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw prices of services with at least `MIN_BOX_PLOT_ROWS` contracts, for client-side box plots."""
    return select_box_plot_prices(read_table(spark, data_dir, "subscriptions"))


def service_price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per eligible service, from prices rounded to cents."""
    frequencies_df = materialize(
        service_price_lists(spark, data_dir)
        .groupBy("naam_dienst", to_money("netto_prijs").alias("value"))
        .count()
        .filter(F.isnotnull("value"))
    )
    stat_columns = (
        F.col(name).cast("double")
        for name in ("q1", "median", "q3", "whisker_low", "whisker_high")
    )
    return compute_box_plot_stats(frequencies_df, "naam_dienst").select(
        "naam_dienst", F.col("size").alias("price_count"), *stat_columns, "outliers"
    )


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price percentiles per country and overall, using mergeable sketches to avoid a full sort."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        _filter_priced(read_table(spark, data_dir, "subscriptions"))
        .fillna({"landcode": UNKNOWN})
        .rollup("landcode")
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx("netto_prijs", fractions, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            F.when(F.isnull("landcode"), "all").otherwise("country").alias("scope"),
            F.coalesce("landcode", F.lit("*")).alias("country"),
            "price_count",
            *(
                F.get("estimates", index).alias(f"p{percentile:02}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def select_box_plot_prices(subscriptions_df: DataFrame) -> DataFrame:
    eligible_services_df = (
        subscriptions_df.groupBy("naam_dienst")
        .agg(F.count("*").alias("service_rows"))
        .filter(F.col("service_rows") >= MIN_BOX_PLOT_ROWS)
    )
    priced_df = _filter_priced(subscriptions_df)
    return join_lookup(
        priced_df,
        eligible_services_df,
        ["naam_dienst"],
        "inner",
        spread_by=["subscription_id"],
    ).select("subscription_id", "naam_dienst", "netto_prijs", "service_rows")


def _filter_priced(subscriptions_df: DataFrame) -> DataFrame:
    return subscriptions_df.filter(finite("netto_prijs").isNotNull())
