"""Parse emailed GLN files: unquoted, semicolon-delimited text with ragged rows and a two-line header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.encoding import lossy_utf8
from glasshouse.functions.text import strip
from glasshouse.operators.shapes import with_computed

_HEADER_LINES = 2


def split_gln_files(files: DataFrame) -> DataFrame:
    """Replace `content` with the `header` and `data_lines` arrays. Both are null for a file with a `problem`."""
    files_with_lines = with_computed(
        files, lines=F.array_remove(F.split(lossy_utf8("content"), r"\r?\n"), "")
    )
    has_data_lines = F.size("lines") > _HEADER_LINES
    header_lines = (
        F.rtrim(F.get("lines", index), F.lit(";")) for index in range(_HEADER_LINES)
    )
    header = F.transform(F.concat(*map(line_fields, header_lines)), strip)
    return (
        with_computed(files_with_lines, header=F.when(has_data_lines, header))
        .withColumn(
            "data_lines",
            F.when(
                has_data_lines, F.slice("lines", _HEADER_LINES + 1, F.size("lines"))
            ),
        )
        .withColumn(
            "problem",
            F.coalesce("problem", F.when(~has_data_lines, "fewer than three lines")),
        )
        .drop("content", "lines")
    )


def explode_gln_lines(files: DataFrame) -> DataFrame:
    """Explode the output of `split_gln_files` into one row per data line.

    `line_no` is 1-based, and `cells` is padded with '' or truncated to the header width.
    """
    width = F.size("header")
    cells = F.slice(
        F.concat(line_fields(F.col("_line")), F.array_repeat(F.lit(""), width)),
        1,
        width,
    )
    return (
        files.select("*", F.posexplode_outer("data_lines").alias("_index", "_line"))
        .filter(F.isnotnull("_index"))
        .withColumns({"line_no": F.col("_index") + 1, "cells": cells})
        .drop("data_lines", "_index", "_line")
    )


def line_fields(line: Column) -> Column:
    return F.split(line, ";")
