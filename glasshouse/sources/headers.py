"""Map positional cells to named columns when each file has its own header.

Column indices are resolved once per file and then applied to each of its rows, so a single query
plan handles any number of file layouts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.text import ColumnOrName, string_array


def column_indices(header: ColumnOrName, names: Iterable[str]) -> Column:
    """Return the first index of each name in the `header` array, or -1 if it is absent."""
    return F.transform(
        string_array(names), lambda name: F.array_position(header, name).cast("int") - 1
    )


def cells_by_name(names: Iterable[str]) -> dict[str, Column]:
    """Map each name to the `cells` element at its index in `places`, or null if the column or cell is missing."""
    return {
        name: F.expr(f"get(cells, get(places, {index}))")
        for index, name in enumerate(names)
    }


def missing_columns_reason(header: ColumnOrName, required_columns: Column) -> Column:
    """Return an error message listing the `required_columns` missing from the header, or null if all are present."""
    missing = F.array_except(required_columns, F.coalesce(header, F.array()))
    return F.when(
        F.size(missing) > 0,
        F.concat(F.lit("lacks column(s) "), F.array_join(missing, ", ")),
    )
