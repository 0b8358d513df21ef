"""Test helpers for building small input datasets and comparing results."""

from __future__ import annotations

import base64
import csv
import io
import json
import math
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glasshouse.sinks.store import Store
from glasshouse.sources.tables import SCHEMAS
from glasshouse.sql_files import load_sql

DEFAULT_TIMESTAMP = datetime(2025, 3, 3, 12)

# Default values for non-nullable columns, used unless a test overrides them.
_COLUMN_DEFAULTS = {
    "registry_rows": {
        "delivery_id": 1,
        "source_row": 0,
        "feed": "company",
        "delivered_at": DEFAULT_TIMESTAMP,
    },
    "mail_messages": {
        "mailbox_id": 1,
        "folder": "inbox",
        "received_at": DEFAULT_TIMESTAMP,
        "has_attachments": True,
    },
    "drive_items": {
        "drive_id": 1,
        "is_folder": False,
        "modified_at": DEFAULT_TIMESTAMP,
    },
    "catalog_drive_items": {
        "drive_id": 1,
        "is_folder": False,
        "modified_at": DEFAULT_TIMESTAMP,
    },
    "fetched_pages": {"fetch_id": 1, "fetched_at": DEFAULT_TIMESTAMP, "site": "api"},
    "time_entries": {"report_id": 1},
    "products": {},
    "subscriptions": {},
}


class InputDataBuilder:
    """Build input tables by appending one Parquet file at a time. IDs auto-increment from 1 unless provided."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._rows = Counter()

    def add(self, table: str, *rows: Mapping, without: Sequence[str] = ()) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        filled_rows = []
        for row in rows:
            self._rows[table] += 1
            filled_rows.append(
                {schema.names[0]: self._rows[table], **_COLUMN_DEFAULTS[table], **row}
                if table in _COLUMN_DEFAULTS
                else row
            )
        assert all(set(row) <= set(schema.names) for row in filled_rows)
        folder = Path(self.path, f"{table}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        part_path = folder / f"part-{len(list(folder.iterdir())):03}.parquet"
        temp_path = Path(self.path, "draft")
        pq.write_table(
            pa.Table.from_pylist(filled_rows, schema).drop_columns(list(without)),
            temp_path,
        )
        temp_path.rename(part_path)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns. Nulls sort first."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in records(df.select(*columns or df.columns))),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert rows are equal as multisets, matching columns by name. Doubles are compared to 12 significant digits."""

    def to_multiset(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            tuple(
                sorted((name, _normalize_value(value)) for name, value in row.items())
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def get_physical_plan(df: DataFrame, with_columns: bool = False) -> str:
    execution = df._jdf.queryExecution()
    if with_columns:
        return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return execution.executedPlan().toString()


@contextmanager
def recorded_plans(
    spark: SparkSession, with_columns: bool = False
) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, including intermediate tables."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def recording_write(df: DataFrame):
        plans.append(get_physical_plan(df, with_columns))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(recording_write))
        yield plans


@contextmanager
def paths_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling auto-broadcast and shrinking salt, slice and bucket sizes."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("glasshouse.operators.lookup.ROWS_PER_SALT", 5)
            patch.setattr("glasshouse.operators.ordered.ROWS_PER_SLICE", 4)
            patch.setattr("glasshouse.operators.similarity.BUCKET_SIZE", 3)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run_sql(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(load_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_exported_files(store: Store, name: str) -> list[str]:
    """Read every part file in the export directory directly from disk, as an external consumer would."""
    return [
        file.read_bytes().decode()
        for file in sorted(Path(store.root, name).rglob("part-*"))
    ]


def read_exported_json(store: Store, name: str) -> list[dict]:
    return [
        json.loads(line)
        for text in read_exported_files(store, name)
        for line in text.split("\n")
        if line
    ]


def read_exported_csv(store: Store, name: str, separator: str = ",") -> list[dict]:
    files = (io.StringIO(text, newline="") for text in read_exported_files(store, name))
    return [row for file in files for row in csv.DictReader(file, delimiter=separator)]


def make_attachment(name: str | None, content: bytes | str) -> dict:
    raw = content.encode() if isinstance(content, str) else content
    return {"name": name, "content_bytes": base64.b64encode(raw).decode()}


def make_sender(address: str | None) -> dict:
    return {"email_address": {"name": None, "address": address}}


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Cell style indexes in generated workbooks: the default (0), two built-in number formats and three custom ones.
TIME, ELAPSED, CUSTOM_ELAPSED, CUSTOM_DATE, CUSTOM_NUMBER = range(1, 6)
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="[hh]:mm"/>'
    '<numFmt numFmtId="165" formatCode="[$-413]d mmm yyyy"/>'
    '<numFmt numFmtId="166" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>'
    + "".join(
        f'<xf numFmtId="{number_format}"/>'
        for number_format in (0, 21, 46, 164, 165, 166)
    )
    + "</cellXfs></styleSheet>"
)


class RawCell(str):
    """A raw cell XML fragment starting at the attributes, such as 't="e"><v>#N/A</v>'."""


def make_styled_cell(number: float, style: int) -> RawCell:
    return RawCell(f's="{style}"><v>{number}</v>')


def make_workbook(
    sheets: Mapping[str, Mapping[int, Sequence]], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an xlsx file from rows keyed by sheet name and row number. Sheet files are numbered in reverse tab order."""

    def build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
        relationships = (
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [
                *(("worksheet", path) for path in sheet_paths),
                ("styles", "/xl/styles.xml"),
                ("sharedStrings", "strings.xml"),
            ]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": _STYLES_XML,
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        **{
            f"xl/{path}": _build_sheet_xml(rows)
            for path, rows in zip(sheet_paths, sheets.values())
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for path, xml in parts.items():
            package.writestr(path, xml)
    return buffer.getvalue()


def _build_sheet_xml(rows: Mapping[int, Sequence]) -> str:
    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, cells: Sequence) -> str:
        return "".join(
            render_cell(f"{chr(ord('A') + index)}{row_no}", value)
            for index, value in enumerate(cells)
        )

    body = "".join(
        f'<row r="{row_no}">{render_row(row_no, cells)}</row>'
        for row_no, cells in rows.items()
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
