"""Derive the hierarchy, brick and color code lists, and export all code lists as dated text files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import first_matching_label, map_lookup
from glasshouse.layouts import DEFAULT_RUN_DATE, RECORD_DATES, SNAPSHOT_LISTS
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import create_constant_df, union_all
from glasshouse.plans.catalog.classification import (
    CLASSIFIED_PRODUCTS,
    LEVEL_UNITS,
    catalog_classify_products,
)
from glasshouse.plans.code_lists.snapshots import (
    PROVENANCE_COLUMNS,
    find_missing_lists,
    get_latest_snapshots,
    snapshot_layout,
    parse_snapshot_records,
    snapshot_table_name,
)
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import array_to_escaped_line, to_escaped_line, export_lines
from glasshouse.sinks.store import Store
from glasshouse.sources.api_pages import get_latest_pages, extract_record_fields
from glasshouse.sources.drive import read_drive_files
from glasshouse.sources.tables import has_table, read_table, read_tables

log = logging.getLogger(__name__)

# Maps each stored table to the code list number used in its export.
LIST_NUMBERS = {
    snapshot_table_name("Application"): 15,
    "color_list": 20,
    snapshot_table_name("Name"): 21,
    snapshot_table_name("NameType"): 22,
    "segment_list": 30,
    "family_list": 31,
    "class_list": 32,
    "brick_list": 33,
    snapshot_table_name("FeatureType"): 34,
    snapshot_table_name("FeatureValue"): 35,
    snapshot_table_name("FeatureGroup"): 36,
    snapshot_table_name("ProductFeature"): 37,
    CLASSIFIED_PRODUCTS: 39,
}

# Color list columns that subscribers expect but no source populates.
COLOR_PLACEHOLDERS = (
    "sub_color_name",
    "rgb",
    "red",
    "green",
    "blue",
    "upov_color_group",
    "upov_color_name",
)
COLOR_KEYWORD = "kleur"

_EXPORT_EXCLUDED_COLUMNS = (
    "code_list_id",
    "matched_rule",
    "item_id",
    "row_no",
    *PROVENANCE_COLUMNS,
)


def hierarchy_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the segment, family, class and brick lists that subscribers need to interpret a classification.

    Each is stored as `<level>_list`. Existing tables are not overwritten, as they may have been edited.
    """
    store = Store(spark, output_dir)
    code_lists = build_hierarchy_lists(
        *read_tables(spark, data_dir, "product_groups", "bricks")
    )
    stored = run_concurrently(
        spark,
        *(
            partial(store.publish_if_absent, name, df)
            for name, df in code_lists.items()
        ),
    )
    return union_all(stored).select("code_list_id", "code", "description")


def build_hierarchy_lists(
    groups: DataFrame, bricks: DataFrame, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the four code lists keyed by table name, deduplicated within each value of the `scope` columns."""
    group_level = first_matching_label(
        {level: F.col("group_code") % unit == 0 for level, unit in LEVEL_UNITS.items()}
    )
    sources = {
        f"{level}_list": groups.filter(group_level == level).select(
            *scope, "group_code", "dutch_group_description"
        )
        for level in LEVEL_UNITS
    }
    sources["brick_list"] = bricks.select(*scope, "brick_code", "brick_description")
    null_dates = [
        F.lit(None).cast("date").alias(column)
        for column in ("entry_date", "expiry_date", "change_date")
    ]
    return {
        name: df.toDF(*scope, "code", "description")
        .fillna("")
        .distinct()
        .select(F.lit(LIST_NUMBERS[name]).alias("code_list_id"), "*", *null_dates)
        for name, df in sources.items()
    }


def color_code_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the color list from the fetched feature values, as the API does not provide one.

    A value is a color if the description of its feature type, in the same fetch, contains 'kleur'.
    The result is stored as color_list unless that table already exists.
    """
    pages = read_table(spark, data_dir, "fetched_pages")
    join_keys = ["fetch_id", "type_id"]
    color_types = (
        extract_record_fields(
            get_latest_pages(pages, ["FeatureType"]),
            {"type_id": "kenmerktype_id", "about": "omschrijving"},
        )
        .filter(F.col("about").rlike(f"(?i){COLOR_KEYWORD}"))
        .select(*join_keys)
        .distinct()
    )
    feature_values = extract_record_fields(
        get_latest_pages(pages, ["FeatureValue"]),
        {
            "type_id": "kenmerktype_id",
            "color_id": "kenmerkwaarde_id",
            "color_name": "omschrijving",
        }
        | {name: name for name in RECORD_DATES},
    )
    colors = join_lookup(
        feature_values,
        color_types,
        join_keys,
        "left_semi",
        spread_by=["page_id", "record_no"],
    ).select(
        F.lit(LIST_NUMBERS["color_list"]).alias("code_list_id"),
        "color_id",
        "color_name",
        *(F.lit("").alias(name) for name in COLOR_PLACEHOLDERS),
        *RECORD_DATES,
    )
    return (
        Store(spark, output_dir)
        .publish_if_absent("color_list", colors.distinct())
        .drop(*COLOR_PLACEHOLDERS)
    )


def catalog_code_list_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export the daily subscriber files: the classified products and every other stored code list.

    Each list is written to `exports/C<number>_<yyyyMMdd>.txt`. Lists without a table are skipped and
    recorded in skipped_code_lists. Returns the exported lines.
    """
    store = Store(spark, output_dir)
    steps = [catalog_classify_products, hierarchy_code_lists]
    if has_table(spark, data_dir, "fetched_pages"):
        steps.append(color_code_list)
    run_concurrently(
        spark, *(partial(step, spark, data_dir, store.root) for step in steps)
    )
    return export_code_lists(store, run_date)


def snapshot_code_list_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    loose_files: bool = False,
) -> DataFrame:
    """Export each drive's application, name and feature lists for subscribers, directly from its latest snapshots.

    Output is written to `exports/snapshot_lists_<yyyyMMdd>`, partitioned by drive and file name. Lists for
    which a drive has no snapshot are recorded in skipped_snapshot_lists. Returns the exported lines.
    """
    store = Store(spark, output_dir)
    tables = {
        prefix: snapshot_table_name(code_list.name)
        for prefix, code_list in SNAPSHOT_LISTS.items()
    }
    list_numbers = {
        prefix: LIST_NUMBERS[table]
        for prefix, table in tables.items()
        if table in LIST_NUMBERS
    }
    file_names = {
        prefix: export_file_name(number, run_date)
        for prefix, number in list_numbers.items()
    }
    files = read_drive_files(spark, data_dir, loose_files)
    snapshot_files = files.filter(F.substring("name", 1, 2).isin(*list_numbers))
    cells_after_list_id = F.transform(
        F.sequence(F.lit(1), F.size(snapshot_layout()) - 1), lambda i: F.get("cells", i)
    )
    lines = materialize(
        parse_snapshot_records(
            snapshot_files, get_latest_snapshots(snapshot_files, 1)
        ).select(
            "drive_id",
            map_lookup("prefix", list_numbers).alias("list_number"),
            F.col("record_no").cast("bigint"),
            map_lookup("prefix", file_names).alias("file_name"),
            array_to_escaped_line(cells_after_list_id).alias("line"),
        )
    )
    export_dir = f"exports/snapshot_lists_{run_date:%Y%m%d}"
    run_concurrently(
        spark,
        lambda: export_lines(
            store, export_dir, lines, ["drive_id", "file_name"], "record_no"
        ),
        lambda: store.publish(
            "skipped_snapshot_lists", find_missing_lists(files, list_numbers)
        ),
    )
    return lines


def export_file_name(list_number: int, run_date: date) -> str:
    return f"C{list_number}_{run_date:%Y%m%d}.txt"


def export_code_lists(store: Store, run_date: date) -> DataFrame:
    def export_table(table: str) -> DataFrame:
        df = store.read(table).drop(*_EXPORT_EXCLUDED_COLUMNS)
        lines = df.select(to_escaped_line(df.columns).alias("line"))
        file_name = export_file_name(LIST_NUMBERS[table], run_date)
        export_lines(store, f"exports/{file_name}", lines)
        return lines.select(
            F.lit(LIST_NUMBERS[table]).alias("list_number"),
            F.lit(file_name).alias("file_name"),
            "line",
        )

    existing_tables = [table for table in LIST_NUMBERS if store.exists(table)]
    log.info(
        "exporting %d of %d code lists; the others have no table",
        len(existing_tables),
        len(LIST_NUMBERS),
    )
    skipped = create_constant_df(store.spark, "table", list(LIST_NUMBERS)).filter(
        ~F.col("table").isin(existing_tables)
    )
    _, *exported = run_concurrently(
        store.spark,
        partial(store.publish, "skipped_code_lists", skipped),
        *(partial(export_table, table) for table in existing_tables),
    )
    return union_all(exported)
