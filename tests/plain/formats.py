"""Minimal file parsers, sufficient for the well-formed files in the sample data."""

import csv
import io
import re
import zipfile
from xml.etree import ElementTree

# Exclude the separator control characters U+001C-U+001F, which Python treats as whitespace but Unicode does not.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)


def strip(text):
    return (text or "").strip(WHITE_SPACE)


def select_fields(row, field_names):
    return {name: row[name] for name in field_names.split()}


def last_per_key(rows, key, order_by):
    return {
        row[key]: row
        for row in sorted(
            rows, key=lambda row: [row[name] for name in order_by.split()]
        )
    }


def try_decode_utf8(content):
    try:
        return None if content is None else content.decode()
    except UnicodeDecodeError:
        return None


def parse_csv_records(text, delimiter):
    return [
        record
        for record in csv.reader(
            io.StringIO(text or "", newline=""), delimiter=delimiter
        )
        if record
    ]


def try_parse_long(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", strip(text))
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def find_violated_rules(value, field_type, max_length):
    type_pattern = {"N": r"\d*", "A": "[A-Za-z]*", "AN": "(?s).*"}[field_type]
    return ["length"] * (len(value) > max_length) + ["type"] * (
        not re.fullmatch(type_pattern, value)
    )


def read_workbook(content):
    """Parse an XLSX file into {sheet: {row_no: {col_no: (kind, value)}}} in sheet order, or None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    parts = {
        path: ElementTree.fromstring(archive.read(path)) for path in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", ())
    ]
    number_format_ids = [
        style.get("numFmtId") for style in parts["xl/styles.xml"].find("{*}cellXfs")
    ]
    targets = {
        relationship.get("Id"): relationship.get("Target")
        for relationship in parts["xl/_rels/workbook.xml.rels"]
    }
    sheets = {}
    for sheet in parts["xl/workbook.xml"].find("{*}sheets"):
        rows = sheets[sheet.get("name")] = {}
        [target] = [
            targets[value] for name, value in sheet.items() if name.endswith("}id")
        ]
        for cell in parts[f"xl/{target}"].iterfind(".//{*}c"):
            col_letters, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(col_letters))
            )
            raw_value = "".join(
                "".join(child.itertext())
                for child in cell
                if not child.tag.endswith("}f")
            )
            if not raw_value or cell.get("t") == "e":
                continue
            if cell.get("t") == "b":
                typed_value = "boolean", str(raw_value == "1").lower()
            elif cell.get("t", "n") != "n":
                typed_value = "text", (
                    shared_strings[int(raw_value)]
                    if cell.get("t") == "s"
                    else raw_value
                )
            else:
                typed_value = {"0": "number", "46": "duration"}.get(
                    number_format_ids[int(cell.get("s", 0))], "date"
                ), raw_value
            rows.setdefault(int(row_no), {})[col_no] = typed_value
    return sheets


def key_by_header(header, cells):
    """Key cells {col_no: cell} by name using header {col_no: name}, keeping the leftmost of any duplicate names."""
    return {
        name: cells.get(col_no) for col_no, name in sorted(header.items(), reverse=True)
    }


def cell_texts(cells):
    return {col_no: value for col_no, (_, value) in cells.items()}
