"""CSV, JSON and text exports for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.text import ColumnOrName, empty_if_null, string_array
from glasshouse.sinks.store import Store
from glasshouse.sinks.text_folders import PartitionedTextWriter

_SPECIAL_CHARS_PATTERN = r'[;"\\\r\n]'

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_MAX_ROWS_PER_TASK = 2**33


def export_csv(store: Store, name: str, rows: DataFrame) -> str:
    """Write CSV with a header in every file. Whitespace is preserved, and quotes are escaped by doubling."""
    return store.export(
        name,
        rows.write.format("csv").options(
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ),
    )


def export_with_dynamic_columns(
    store: Store,
    name: str,
    rows: DataFrame,
    fields_col: str,
    separator: str = ",",
    max_rows_per_file: int = 0,
) -> str:
    """Write CSV with an extra column for each distinct key in `fields_col`, an array of (key, value) structs.

    The dynamic columns never appear in the query plan, so their number is unbounded. The header is
    prepended to the first row of each file. Empty input produces a single header-only file.
    """
    static_cols = [column for column in rows.columns if column != fields_col]
    keys = F.col(f"{fields_col}.key")
    values = F.col(f"{fields_col}.value")
    distinct_keys = (
        rows.select(F.explode(keys).alias("key"))
        .agg(F.sort_array(F.collect_set("key")))
        .scalar()
    )
    dynamic_headers = F.transform(
        "_keys",
        lambda key: F.when(
            key.isin(static_cols), F.concat(key, F.lit(" (2)"))
        ).otherwise(key),
    )
    dynamic_cells = F.transform(
        "_keys", lambda key: F.get(values, F.array_position(keys, key).cast("int") - 1)
    )
    header = to_quoted_line(
        F.concat(string_array(static_cols), dynamic_headers), separator
    )
    line = to_quoted_line(
        F.concat(
            F.array(*(F.col(column).cast("string") for column in static_cols)),
            dynamic_cells,
        ),
        separator,
    )
    is_first_in_file = (
        F.monotonically_increasing_id()
        % _MAX_ROWS_PER_TASK
        % (max_rows_per_file or _MAX_ROWS_PER_TASK)
        == 0
    )
    lines = rows.withColumn("_keys", distinct_keys).select(
        F.concat_ws("\n", F.when(is_first_in_file, header), line)
    )
    if rows.isEmpty():
        lines = store.spark.range(0, 1, 1, 1).select(
            to_quoted_line(string_array(static_cols), separator)
        )
    return store.export(
        name, lines.write.format("text").option("maxRecordsPerFile", max_rows_per_file)
    )


def export_json(store: Store, name: str, records: DataFrame) -> str:
    """Write one JSON record per line. Null fields are omitted."""
    return store.export(name, records.write.format("json"))


def export_lines(
    store: Store,
    name: str,
    lines: DataFrame,
    folders: Sequence[str] = (),
    order: str | None = None,
) -> str:
    """Write the `line` column as UTF-8 text, partitioned by the `folders` columns.

    Each partition folder holds a single file, written by one task and sorted by `order` if given.
    """
    if folders:
        return store.export(
            name, PartitionedTextWriter(lines, folders, [order] if order else [])
        )
    return store.export(name, lines.select("line").write.format("text"))


def to_quoted_line(cells: Column, separator: str) -> Column:
    """Join an array of cells into a CSV line. Only cells with a separator, quote or line break are quoted, with quotes doubled."""

    def quote_if_needed(cell: Column) -> Column:
        quoted_cell = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(rf'[{separator}"\r\n]'), quoted_cell).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), separator, "")


def to_escaped_line(columns: Sequence[str]) -> Column:
    """Join columns with ';' without quoting, backslash-escaping separators, quotes, backslashes and line breaks."""
    cells = [empty_if_null(F.col(name).cast("string")) for name in columns]
    escaped_line = F.concat_ws(";", *map(_escape_cell, cells))
    return F.when(
        F.concat(*cells).rlike(_SPECIAL_CHARS_PATTERN), escaped_line
    ).otherwise(F.concat_ws(";", *cells))


def array_to_escaped_line(cells: Column) -> Column:
    """Like `to_escaped_line`, but for an array of cells."""
    return F.array_join(F.transform(cells, _escape_cell), ";", "")


def _escape_cell(cell: Column) -> Column:
    return F.regexp_replace(cell, _SPECIAL_CHARS_PATTERN, r"\\$0")


def collect_ordered(
    value: Column, order: Sequence[ColumnOrName], only: Column | None = None
) -> Column:
    """Collect `value` into an array sorted by `order`, optionally filtered by `only`. Intended for pre-aggregated rows."""
    sortable_item = F.struct(F.struct(*order).alias("place"), value.alias("entry"))
    return F.sort_array(
        F.collect_list(sortable_item if only is None else F.when(only, sortable_item))
    )["entry"]
