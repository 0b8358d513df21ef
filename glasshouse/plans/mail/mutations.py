"""Company mutations (change records) that brokers email as spreadsheets, each with its own schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.identifiers import is_gln, padded_kvk
from glasshouse.functions.numbers import sum_or_zero
from glasshouse.functions.text import (
    first_matching_label,
    is_blank,
    null_if_blank,
    null_if_empty,
    string_array,
)
from glasshouse.layouts import DEFAULT_RUN_DATE, MUTATION_COLUMNS
from glasshouse.operators.cleansing import PLACEHOLDER, fill_default_if_all_empty
from glasshouse.operators.latest import latest_per_key
from glasshouse.operators.shapes import create_constant_df, union_all
from glasshouse.plans.registry.master import read_master
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import export_csv
from glasshouse.sinks.store import Store
from glasshouse.sources.headers import column_indices
from glasshouse.sources.mail import (
    MUTATION_FEED,
    MailFeed,
    deduplicate_messages,
    select_latest_messages,
)
from glasshouse.sources.mutation_files import (
    FILE_KEY,
    extract_data_rows,
    extract_header_rows,
    read_mutation_rows,
    find_unreadable_files,
)
from glasshouse.sources.tables import read_table
from glasshouse.sources.workbooks import filled_cells

# Every merged row is imported with these level and role codes.
FIXED_CODES = {"company_level_code": "2", "company_role_code": "O"}

# Columns filled with a placeholder when they are empty in all of a mailbox's retained rows.
DEFAULTED_COLUMNS = ("postcode", "straat")

# Maps each mutation column to the master column it updates.
MASTER_COLUMN_MAP = {
    "bedrijfsnaam": "company_name",
    "straat": "street_name",
    "huisnr": "street_number",
    "postcode": "postal_identification_code",
    "plaats": "city_name",
}


def mutation_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = MUTATION_FEED,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Merge the latest mutation spreadsheets into one import table, regardless of each sender's schema.

    Publishes merged_mutations and the CSV `exports/mutation_import_<yyyyMMdd>`. Unreadable files go to
    quarantine/merged_mutation_files; mailboxes with no rows to merge are listed in mailboxes_without_mutations.
    """
    store = Store(spark, output_dir)
    messages = read_table(spark, data_dir, "mail_messages")
    rows = read_mutation_rows(select_latest_messages(messages, feed))
    mutations, _ = store.publish_all(
        {
            "merged_mutations": merge_mutation_files(rows),
            "quarantine/merged_mutation_files": find_unreadable_files(rows),
        }
    )
    import_rows = mutations.select(*MUTATION_COLUMNS.values()).toDF(*MUTATION_COLUMNS)
    mailboxes_without_mutations = (
        messages.select("mailbox_id")
        .distinct()
        .join(mutations.select("mailbox_id").distinct(), "mailbox_id", "left_anti")
    )
    run_concurrently(
        spark,
        lambda: export_csv(
            store, f"exports/mutation_import_{run_date:%Y%m%d}", import_rows
        ),
        lambda: store.publish(
            "mailboxes_without_mutations", mailboxes_without_mutations
        ),
    )
    return mutations.drop("received_at")


def mutation_file_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = MUTATION_FEED,
) -> DataFrame:
    """Parse every mutation attachment into its non-empty cells. Unreadable files go to quarantine/mutation_files."""
    rows = _read_all_mutation_rows(spark, data_dir, feed)
    Store(spark, output_dir).publish(
        "quarantine/mutation_files", find_unreadable_files(rows)
    )
    return _get_cells_with_headers(rows).select(
        *FILE_KEY, "row_no", "col_no", "header", "kind", "value"
    )


def mutation_layout_drift(
    spark: SparkSession, data_dir: str, *, feed: MailFeed = MUTATION_FEED
) -> DataFrame:
    """Report schema drift by profiling the columns senders populate. The merge drops headers with no target_position."""
    file_column_stats = (
        _get_cells_with_headers(_read_all_mutation_rows(spark, data_dir, feed))
        .groupBy("header", *FILE_KEY, "mailbox_id", "received_at")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.col("kind") == "number").alias("numeric_cells"),
        )
    )
    target_position = F.nullif(
        F.array_position(string_array(MUTATION_COLUMNS), F.col("header")), F.lit(0)
    ).cast("int")
    return (
        union_all(
            [
                file_column_stats,
                create_constant_df(spark, "header", list(MUTATION_COLUMNS)),
            ]
        )
        .groupBy("header", target_position.alias("target_position"))
        .agg(
            sum_or_zero("cells").alias("cells"),
            sum_or_zero("numeric_cells").alias("numeric_cells"),
            F.count("message_id").alias("files"),
            F.count_distinct("mailbox_id").alias("mailboxes"),
            F.max("received_at").alias("last_seen"),
        )
    )


def mutation_master_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: MailFeed = MUTATION_FEED,
) -> DataFrame:
    """Upsert company names and addresses from the latest mutation files into the master table, keyed on GLN.

    Publishes mutated_master. Rows without a valid GLN go to quarantine/mutation_rows.
    """
    messages = select_latest_messages(
        read_table(spark, data_dir, "mail_messages"), feed
    )
    mutations = materialize(merge_mutation_files(read_mutation_rows(messages)))
    has_gln = is_gln("gln")
    master, _ = Store(spark, output_dir).publish_all(
        {
            "mutated_master": apply_mutations(
                read_master(spark, data_dir), mutations.filter(has_gln)
            ),
            "quarantine/mutation_rows": mutations.filter(~has_gln).withColumn(
                "reason", F.lit("GLN is not 13 digits")
            ),
        }
    )
    return master.select("gln", "action", "message_id", *MASTER_COLUMN_MAP.values())


def merge_mutation_files(rows: DataFrame) -> DataFrame:
    """Map `read_mutation_rows` output to the import schema, keeping rows whose company name is non-blank text.

    A column defaults to '' if it is empty in all of a mailbox's rows, including dropped rows. Only the
    retained rows determine whether the address placeholders apply.
    """
    header_indices = extract_header_rows(rows).select(
        *FILE_KEY, column_indices("header", MUTATION_COLUMNS).alias("places")
    )
    columns = list(MUTATION_COLUMNS.values())
    row_key = [*FILE_KEY, "row_no"]
    aligned_rows = (
        extract_data_rows(rows, header_indices)
        .withColumn(
            "in_order",
            F.transform("places", lambda index: null_if_empty(F.get("cells", index))),
        )
        .selectExpr(
            *row_key,
            "mailbox_id",
            "received_at",
            *(
                f"get(in_order, {index}) AS {name}"
                for index, name in enumerate(columns)
            ),
            f"get(kinds, places[{columns.index('bedrijfsnaam')}]) AS name_kind",
        )
        .withColumn(
            "is_kept", (F.col("name_kind") == "text") & ~is_blank("bedrijfsnaam")
        )
    )
    defaults = dict.fromkeys(columns, "") | dict.fromkeys(
        DEFAULTED_COLUMNS, PLACEHOLDER
    )
    row_filters = dict.fromkeys(DEFAULTED_COLUMNS, "is_kept")
    return (
        fill_default_if_all_empty(
            aligned_rows,
            ["mailbox_id"],
            defaults,
            decided_by=row_filters,
            spread_by=row_key,
        )
        .filter("is_kept")
        .withColumns({name: F.lit(code) for name, code in FIXED_CODES.items()})
        .withColumn("kvk", padded_kvk("kvk"))
        .drop("name_kind", "is_kept")
    )


def apply_mutations(master: DataFrame, mutations: DataFrame) -> DataFrame:
    """Upsert each GLN's latest mutation into the master table. Blanks and placeholders never overwrite existing values."""
    latest_mutations = latest_per_key(
        mutations, ["gln"], ["received_at", *FILE_KEY, "row_no"]
    ).select("gln", "message_id", *MASTER_COLUMN_MAP)
    master_values = F.struct(*MASTER_COLUMN_MAP.values())
    updates = {
        target_column: F.coalesce(
            F.nullif(null_if_blank(source_column), F.lit(PLACEHOLDER)), target_column
        )
        for source_column, target_column in MASTER_COLUMN_MAP.items()
    }
    action = first_matching_label(
        {"inserted": F.isnull("before"), "updated": F.col("before") != master_values},
        "unchanged",
    )
    return (
        master.drop("action", "message_id")
        .withColumn("before", master_values)
        .join(latest_mutations, "gln", "full")
        .withColumns(updates)
        .withColumn("action", action)
        .drop("before", *MASTER_COLUMN_MAP)
    )


def _read_all_mutation_rows(
    spark: SparkSession, data_dir: str, feed: MailFeed
) -> DataFrame:
    return read_mutation_rows(
        deduplicate_messages(
            read_table(spark, data_dir, "mail_messages").filter(feed.in_folder())
        )
    )


def _get_cells_with_headers(rows: DataFrame) -> DataFrame:
    return (
        filled_cells(extract_data_rows(rows, extract_header_rows(rows)))
        .withColumn("header", F.try_element_at("header", "col_no"))
        .filter(F.col("header") != "")
    )
