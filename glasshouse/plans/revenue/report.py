"""Build and export the data for the revenue dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.dates import month_label
from glasshouse.functions.numbers import MONEY_TYPE, finite, sum_money
from glasshouse.functions.text import map_lookup, normalize_text, string_array
from glasshouse.layouts import DEFAULT_RUN_DATE, NO_DATE, UNKNOWN
from glasshouse.operators.distributions import bin_number, compute_equal_width_edges
from glasshouse.operators.ordered import with_row_number
from glasshouse.operators.shapes import create_constant_df, union_all
from glasshouse.plans.revenue.prices import (
    HISTOGRAM_BINS,
    MIN_BOX_PLOT_ROWS,
    select_box_plot_prices,
)
from glasshouse.plans.revenue.totals import RELATION_TYPES
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import export_json, collect_ordered
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table

TOP_SERVICES = 10

# Fixed revenue that is not in the contract export, added to a customer type's total.
SUPPLEMENTS = {"kweker": 400_000}

DEFAULT_REPORT_TIME = datetime.combine(DEFAULT_RUN_DATE, time.min)


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    generated_at: datetime = DEFAULT_REPORT_TIME,
    supplements: Mapping[str, int] = SUPPLEMENTS,
) -> DataFrame:
    """Build the six sections of the revenue dashboard, as one row per section and label.

    The sections hold contract counts by country, top service, price bin and start month, price counts per
    box plot, and total revenue by customer type. The dashboard reads the report JSON from reports/revenue
    and the raw box plot prices from reports/revenue_box_plot_prices.
    """
    store = Store(spark, output_dir)
    subscriptions_df = read_table(spark, data_dir, "subscriptions").withColumn(
        "price", finite("netto_prijs")
    )

    def publish_report() -> DataFrame:
        edges = compute_equal_width_edges(
            subscriptions_df, F.col("price"), HISTOGRAM_BINS
        )
        sections_df = store.publish(
            "revenue_report",
            _build_sections(
                materialize(_aggregate_totals(subscriptions_df, edges)), supplements
            ),
        )
        export_json(
            store,
            "reports/revenue",
            _build_report_document(sections_df, edges, generated_at),
        )
        return sections_df

    report_df, _ = run_concurrently(
        spark,
        publish_report,
        lambda: export_json(
            store,
            "reports/revenue_box_plot_prices",
            select_box_plot_prices(subscriptions_df),
        ),
    )
    return report_df


def _aggregate_totals(subscriptions_df: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Aggregate contract counts, price counts and revenue by label, for all five dimensions in one scan."""
    spark = subscriptions_df.sparkSession
    dimensions = {
        "country": F.coalesce("landcode", F.lit(UNKNOWN)),
        "service": F.col("naam_dienst"),
        "bin": bin_number(F.col("price"), edges).cast("string"),
        "month": F.coalesce(month_label("startdatum"), F.lit(NO_DATE)),
        "relation": normalize_text("relatietype"),
    }
    required_label_dfs = [
        create_constant_df(
            spark, "bin", [str(bin_no) for bin_no in range(1, len(edges))]
        ),
        create_constant_df(spark, "relation", RELATION_TYPES),
    ]
    return (
        union_all(
            [
                subscriptions_df.withColumns({**dimensions, "contract": F.lit(1)}),
                *required_label_dfs,
            ]
        )
        .unpivot(["contract", "price"], list(dimensions), "dimension", "label")
        .filter(F.isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(
            F.count("contract").alias("contracts"),
            F.count("price").alias("prices"),
            sum_money("price").alias("revenue"),
        )
    )


def _build_sections(totals_df: DataFrame, supplements: Mapping[str, int]) -> DataFrame:
    contract_count = F.col("contracts")
    label = F.col("label")
    constant_sort_key = F.lit(0)
    supplement = map_lookup(
        label, {relation: supplements.get(relation, 0) for relation in RELATION_TYPES}
    )

    def build_entry(
        section: str, dimension: str, value: Column, sort_key: Column
    ) -> Column:
        entry = F.struct(
            F.lit(section).alias("section"),
            value.cast(MONEY_TYPE).alias("value"),
            sort_key.cast("bigint").alias("order"),
        )
        return F.when(F.col("dimension") == dimension, entry)

    entries = F.array(
        build_entry("land_counts", "country", contract_count, constant_sort_key),
        build_entry("dienst_counts", "service", contract_count, -contract_count),
        build_entry("histogram", "bin", contract_count, label),
        build_entry(
            "boxplot",
            "service",
            F.when(contract_count >= MIN_BOX_PLOT_ROWS, F.col("prices")),
            -contract_count,
        ),
        build_entry("nieuw_per_maand", "month", contract_count, constant_sort_key),
        build_entry(
            "totaal_per_relatietype",
            "relation",
            F.col("revenue") + supplement,
            F.array_position(string_array(RELATION_TYPES), label),
        ),
    )
    entries_df = totals_df.select("label", F.inline(entries)).filter(
        F.isnotnull("value")
    )
    return (
        with_row_number(entries_df, ["section"], ["order", "label"])
        .filter(
            (F.col("section") != "dienst_counts") | (F.col("position") <= TOP_SERVICES)
        )
        .select("section", "label", "position", "value")
    )


def _build_report_document(
    sections_df: DataFrame, edges: Sequence[float], generated_at: datetime
) -> DataFrame:
    count = F.col("value").cast("bigint")

    def collect_entries(section: str, entry: Column) -> Column:
        return collect_ordered(entry, ["position"], only=F.col("section") == section)

    def build_label_map(section: str, value: Column = count) -> Column:
        return F.map_from_entries(
            collect_entries(section, F.struct("label", value))
        ).alias(section)

    bin_edges = F.lit([round(edge, 2) for edge in edges])
    return sections_df.agg(
        F.lit(generated_at.isoformat()).alias("generated_at"),
        build_label_map("land_counts"),
        build_label_map("dienst_counts"),
        F.struct(
            bin_edges.alias("bins"), collect_entries("histogram", count).alias("freq")
        ).alias("histogram"),
        build_label_map("boxplot"),
        build_label_map("nieuw_per_maand"),
        build_label_map("totaal_per_relatietype", F.col("value")),
    )
