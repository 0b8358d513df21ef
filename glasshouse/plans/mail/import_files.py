"""Export one import file per mailbox and feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.dates import descending_time_key
from glasshouse.functions.text import string_array
from glasshouse.layouts import DEFAULT_RUN_DATE, MUTATION_COLUMNS
from glasshouse.operators.ordered import with_row_number
from glasshouse.operators.shapes import with_computed
from glasshouse.plans.mail.gln_cleaning import (
    extract_feed_files,
    import_header,
    build_import_lines,
)
from glasshouse.plans.mail.gln_feed import MAX_IMPORT_ROWS
from glasshouse.plans.mail.mutations import merge_mutation_files
from glasshouse.scratch import materialize
from glasshouse.session import run_concurrently
from glasshouse.sinks.files import export_lines, to_quoted_line
from glasshouse.sinks.store import Store
from glasshouse.sources.mail import (
    GLN_FEED,
    MESSAGE_COLUMNS,
    MUTATION_FEED,
    select_latest_messages,
)
from glasshouse.sources.mutation_files import read_mutation_rows
from glasshouse.sources.tables import read_table

_FILE_KEY = ["mailbox_id", "feed"]


def mailbox_import_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export each mailbox's cleaned GLN lines and merged mutations as two ';'-delimited files and return their lines.

    Files are written to `exports/mailbox_imports_<yyyyMMdd>`, partitioned by mailbox and feed, in numbered
    parts of at most 65,535 rows that each start with the header. The header is returned as record 0.
    Feeds that produce no file are listed in mailboxes_without_import_file.
    """
    store = Store(spark, output_dir)
    messages = read_table(spark, data_dir, "mail_messages")
    gln_lines, mutation_lines = run_concurrently(
        spark,
        lambda: _build_gln_lines(messages),
        lambda: _build_mutation_lines(messages),
    )
    sort_keys = [descending_time_key("received_at"), "message_id", "position", "row_no"]
    numbered_lines = materialize(
        with_row_number(
            gln_lines.unionByName(mutation_lines), _FILE_KEY, sort_keys, "record_no"
        )
    )

    row_index = F.col("record_no") - 1
    output_lines = numbered_lines.withColumns(
        {
            "part": F.floor(row_index / MAX_IMPORT_ROWS) + 1,
            "line": F.concat_ws(
                "\n",
                F.when(row_index % MAX_IMPORT_ROWS == 0, F.col("header_line")),
                "line",
            ),
        }
    )
    headers = numbered_lines.filter(row_index == 0).select(
        *_FILE_KEY, F.lit(0), "header_line"
    )
    expected_files = messages.select("mailbox_id").distinct()
    expected_files = expected_files.withColumn(
        "feed", F.explode(string_array([GLN_FEED.folder, MUTATION_FEED.folder]))
    )
    missing_files = expected_files.join(headers.hint("merge"), _FILE_KEY, "left_anti")
    run_concurrently(
        spark,
        lambda: export_lines(
            store,
            f"exports/mailbox_imports_{run_date:%Y%m%d}",
            output_lines,
            [*_FILE_KEY, "part"],
            "record_no",
        ),
        lambda: store.publish("mailboxes_without_import_file", missing_files),
    )
    return numbered_lines.select(
        *_FILE_KEY, F.col("record_no").cast("bigint"), "line"
    ).union(headers)


def _build_gln_lines(messages: DataFrame) -> DataFrame:
    files = extract_feed_files(select_latest_messages(messages, GLN_FEED))
    import_lines = build_import_lines(
        with_computed(files, header_line=to_quoted_line(import_header(), ";")),
        "position",
        "header_line",
    )
    return materialize(
        import_lines.select(
            *MESSAGE_COLUMNS,
            "position",
            F.col("line_no").alias("row_no"),
            F.lit(GLN_FEED.folder).alias("feed"),
            "header_line",
            to_quoted_line(F.col("import_cells"), ";").alias("line"),
        )
    )


def _build_mutation_lines(messages: DataFrame) -> DataFrame:
    return materialize(
        merge_mutation_files(
            read_mutation_rows(select_latest_messages(messages, MUTATION_FEED))
        ).select(
            *MESSAGE_COLUMNS,
            "position",
            "row_no",
            F.lit(MUTATION_FEED.folder).alias("feed"),
            F.lit(";".join(MUTATION_COLUMNS)).alias("header_line"),
            to_quoted_line(F.array(*MUTATION_COLUMNS.values()), ";").alias("line"),
        )
    )
