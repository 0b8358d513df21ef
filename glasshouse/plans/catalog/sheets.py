"""Parse catalog workbook sheets into tables with English column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.names import column_name
from glasshouse.functions.numbers import whole_number
from glasshouse.functions.text import (
    is_blank,
    map_lookup,
    matches,
    empty_if_null,
    string_array,
)
from glasshouse.layouts import RECORD_DATES
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import union_all, with_computed
from glasshouse.scratch import materialize
from glasshouse.sources.headers import column_indices, cells_by_name
from glasshouse.sources.tables import column_names
from glasshouse.sources.workbooks import sheet_rows

WORKBOOK_NAME_PATTERN = r"(?s)Catalogus_.*\.xlsx"
HEADER_ROW = 3

# Target table for each sheet.
SHEET_TABLES = {
    "Gewas": "plants",
    "Geslacht": "genera",
    "Soort": "species",
    "Product": "products",
}
PRODUCT_KEYS = ("product_id", "group_code")

# Normalized Dutch headers mapped to English names. The shared mapping applies first, then the per-sheet ones.
TRANSLATIONS = {
    "codelijst": "code_list_id",
    "registratie_autoriteit": "registrar_id",
    "gewas_id": "plant_registration_number",
    "geslacht_id": "genus_id",
    "soort_id": "species_id",
    "ingangsdatum": "entry_date",
    "eindigingsdatum": "expiry_date",
    "wijzigings_tijdstip": "change_date_time",
    "gecombineerd_product": "combined_product",
    "latijnse_soortnaam": "latin_species_name",
    "naam": "latin_genus_name",
    "latijnse_geslachtsnaam": "latin_genus_name",
}
SHEET_TRANSLATIONS = {
    "Soort": {"latin_genus_name": "latin_species_name"},
    "Product": {"groepscode": "group_code", "productid": "product_id"},
}

# Sheet columns with these names are stored as `<name> (sheet)` to avoid colliding with the tables' own columns.
_RESERVED_COLUMN_NAMES = (
    "",
    "source",
    "drive_id",
    "item_id",
    "row_no",
    "cells",
    "status",
    "brick_code",
    "matched_rule",
)


def read_catalog_rows(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    workbooks = files.filter(matches("name", WORKBOOK_NAME_PATTERN)).select(
        *passthrough_cols, "item_id", "content"
    )
    return sheet_rows(workbooks, list(SHEET_TABLES)).drop("kinds")


def extract_sheet_headers(rows: DataFrame) -> DataFrame:
    """Return each sheet's header row, with the English column names in `names`."""
    headers = rows.filter(F.col("row_no") == HEADER_ROW).drop(
        "sheet_no", "row_no", "problem"
    )
    return with_computed(
        headers, names=F.transform(F.transform("cells", column_name), _translate_header)
    )


class CatalogSheets:
    """The four sheets of each catalog workbook in `files`, read once. `passthrough_cols` and item_id identify a file."""

    def __init__(self, files: DataFrame, passthrough_cols: Sequence[str] = ()):
        self._workbook = [*passthrough_cols, "item_id"]
        self._rows = materialize(read_catalog_rows(files, *passthrough_cols))
        self._headers = materialize(extract_sheet_headers(self._rows))
        header_names = self._headers.select("sheet", F.explode("names").alias("name"))
        self._names = dict(
            header_names.groupBy("sheet")
            .agg(F.sort_array(F.collect_set("name")))
            .collect()
        )

    def headers(self, sheet: str) -> DataFrame:
        """Return the column `names` of the given sheet in each workbook."""
        return self._headers.filter(F.col("sheet") == sheet).select(
            *self._workbook, "names"
        )

    def records(self, sheet: str) -> DataFrame:
        """Return the data rows with the raw `cells` and a string column per header in any workbook ('' if missing)."""
        expected_names = [
            "code_list_id",
            *column_names(SHEET_TABLES[sheet]),
            *RECORD_DATES,
        ]
        names = list(dict.fromkeys([*expected_names, *self._names.get(sheet, ())]))
        layouts = self.headers(sheet).withColumns(
            {
                "places": column_indices("names", names),
                "collides": _has_duplicate_names(),
            }
        )
        data_rows = self._rows.filter(
            (F.col("sheet") == sheet) & (F.col("row_no") > HEADER_ROW)
        )
        columns = (
            empty_if_null(cell).alias(
                f"{name} (sheet)" if name in _RESERVED_COLUMN_NAMES else name
            )
            for name, cell in cells_by_name(names).items()
        )
        rows_with_layout = join_lookup(
            data_rows,
            layouts.drop("names"),
            self._workbook,
            spread_by=["row_no"],
            stored=True,
        )
        return rows_with_layout.filter("collides IS NOT TRUE").select(
            *columns, *self._workbook, "row_no", "cells"
        )

    def faults(self) -> DataFrame:
        """Unreadable workbooks, missing sheets and sheets with colliding headers, with the `reason`."""
        workbooks = (
            self._rows.filter(F.isnull("row_no"))
            .groupBy(self._workbook)
            .agg(
                F.max("problem").alias("reason"), F.collect_set("sheet").alias("sheets")
            )
        )
        missing_sheet = F.explode(F.array_except(string_array(SHEET_TABLES), "sheets"))
        error_dfs = [
            self._headers.filter(_has_duplicate_names()).withColumn(
                "reason", F.lit("colliding headers")
            ),
            workbooks.filter(F.isnull("reason"))
            .withColumn("sheet", missing_sheet)
            .fillna({"reason": "missing sheet"}),
            workbooks.filter(F.isnotnull("reason")),
        ]
        return union_all(error_dfs).select(*self._workbook, "sheet", "reason")


def product_status() -> Column:
    """Return 'rejected' if any non-blank product key is not a valid integer, otherwise 'loaded'."""
    id_is_invalid, group_is_invalid = (
        ~is_blank(key) & whole_number(key).isNull() for key in PRODUCT_KEYS
    )
    return F.when(id_is_invalid | group_is_invalid, "rejected").otherwise("loaded")


def cast_product_keys(records: DataFrame) -> DataFrame:
    """Add the status column and cast the product keys to integers."""
    return records.withColumn("status", product_status()).withColumns(
        {key: whole_number(key) for key in PRODUCT_KEYS}
    )


def _has_duplicate_names() -> Column:
    non_null_names = F.array_compact("names")
    return F.size(F.array_distinct(non_null_names)) < F.size(non_null_names)


def _translate_header(dutch: Column) -> Column:
    name = F.coalesce(map_lookup(dutch, TRANSLATIONS), dutch)
    sheet_overrides = (
        F.when(F.col("sheet") == sheet, map_lookup(name, mapping))
        for sheet, mapping in SHEET_TRANSLATIONS.items()
    )
    return F.coalesce(*sheet_overrides, name)
