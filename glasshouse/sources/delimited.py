"""Parse delimited text stored in a column, such as the content of attachments and drive files.

Double-quoted cells may contain separators, doubled quotes and line breaks. The regexes use possessive
quantifiers throughout, so they run in linear time and don't overflow the stack on long cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.text import ColumnOrName

_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def split_records(text: ColumnOrName, separator: str) -> Column:
    """Split text into an array of raw records, skipping empty lines."""
    cell_pattern = _cell_pattern(separator)
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[^\r\n]){cell_pattern}(?:[{separator}]{cell_pattern})*+"), 0
    )


def split_cells(record: ColumnOrName, separator: str) -> Column:
    """Split a record into an array of cells, unquoting them but preserving whitespace."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(separator), record),
        F.lit(f"[{separator}]({_cell_pattern(separator)})"),
        1,
    )
    has_quotes = F.contains(record, F.lit('"'))
    return F.when(has_quotes, F.transform(raw_cells, _unquote_cell)).otherwise(
        F.split(record, f"\\{separator}")
    )


def explode_records(
    files_df: DataFrame, records: Column, separator: str, keep_empty: bool = False
) -> DataFrame:
    """Explode the `records` array to one row per record, with the file's columns, a 1-based `record_no` and `cells`.

    With `keep_empty`, a file without records produces one row with null `record_no` and `cells`.
    """
    exploded = F.posexplode_outer(records) if keep_empty else F.posexplode(records)
    return files_df.select("*", exploded.alias("_index", "_record")).select(
        *files_df.columns,
        (F.col("_index") + 1).alias("record_no"),
        split_cells("_record", separator).alias("cells"),
    )


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^{separator}\r\n]*+'


def _unquote_cell(cell: Column) -> Column:
    unescaped_text = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped_text, F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)
