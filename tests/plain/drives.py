import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import pandas as pd

from tests.plain.formats import (
    find_violated_rules,
    key_by_header,
    parse_csv_records,
    last_per_key,
    select_fields,
    read_workbook,
    strip,
    cell_texts,
    try_decode_utf8,
    try_parse_long,
)
from tests.plain.layouts import (
    LOOKUP_FILES,
    REGISTRY_FORMATS,
    COLUMN_NAMES_BY_SHEET,
    SNAPSHOT_LAYOUTS,
)
from tests.support import read_table_rows

# Required columns per feed. A registry workbook missing any of them is unusable.
REQUIRED_COLUMNS = {
    "company": [
        "gln_company_address_code",
        "street_name",
        "street_number",
        "postal_identification_code",
        "city_name",
        "chamber_registration_number",
        "fh_registration_nr",
        "expiry_date",
    ],
    "location": ["postal_identification_code", "street_number", "expiry_date"],
}


def _find_files(data_dir, pattern, table="drive_items"):
    items = read_table_rows(data_dir, table)
    return [
        item
        for item in items
        if not item["is_folder"] and re.fullmatch(pattern, item["name"], re.DOTALL)
    ]


def _decode_text(content):
    return try_decode_utf8(content) or (content or b"").decode("latin-1")


def text_file_decode(data_dir):
    for file in _find_files(data_dir, r"(?i).*\.txt"):
        if (content := file["content"]) is not None:
            yield {
                "item_id": file["item_id"],
                "encoding": "latin-1" if try_decode_utf8(content) is None else "utf-8",
                "text": _decode_text(content),
                "replaced_text": content.decode(errors="replace"),
            }


def workbook_cells(data_dir):
    for file in _find_files(data_dir, r"(?i).*\.xlsx"):
        for sheet_no, (sheet, rows) in enumerate(
            (read_workbook(file["content"]) or {}).items(), start=1
        ):
            for row_no, cells in rows.items():
                for col_no, (kind, value) in cells.items():
                    cell_key = {
                        "item_id": file["item_id"],
                        "sheet_no": sheet_no,
                        "row_no": row_no,
                        "col_no": col_no,
                    }
                    yield {**cell_key, "sheet": sheet, "kind": kind, "value": value}


def _read_snapshots(data_dir):
    """Yield each code list's key and its snapshot files, newest first, with records parsed into dicts."""
    files_by_code_list = defaultdict(list)
    for file in _find_files(data_dir, rf"({'|'.join(SNAPSHOT_LAYOUTS)}).{{6}}\.txt"):
        try:
            file["date"] = datetime.strptime(file["name"][2:8], "%d%m%y")
        except ValueError:
            file["date"] = None
        layout = SNAPSHOT_LAYOUTS[file["name"][:2]]
        file["records"] = [
            {
                field: cell or None
                for field, cell in zip(layout, record + [""] * len(layout))
            }
            for record in parse_csv_records(_decode_text(file["content"]), ";")
        ]
        files_by_code_list[file["drive_id"], file["name"][:2]].append(file)
    for (drive_id, prefix), files in files_by_code_list.items():
        files.sort(
            key=lambda file: (file["date"] or datetime.min, file["item_id"]),
            reverse=True,
        )
        yield {"drive_id": drive_id, "prefix": prefix}, files


def code_list_snapshot_load(data_dir):
    for code_list, (file, *_) in _read_snapshots(data_dir):
        file_metadata = {
            "file_name": file["name"],
            "file_date": f"{file['date']:%d-%m-%Y}" if file["date"] else "",
        }
        for record_no, record in enumerate(file["records"], start=1):
            for field, value in record.items():
                yield {
                    **code_list,
                    **file_metadata,
                    "record_no": record_no,
                    "field": field,
                    "value": value,
                }


def snapshot_code_list_export(data_dir):
    list_numbers = {
        "CA": 15,
        "CN": 21,
        "CM": 22,
        "CE": 34,
        "CV": 35,
        "CU": 36,
        "CF": 37,
    }
    for code_list, (file, *_) in _read_snapshots(data_dir):
        if list_number := list_numbers.get(code_list["prefix"]):
            target = {
                "drive_id": code_list["drive_id"],
                "list_number": list_number,
                "file_name": f"C{list_number}_20250630.txt",
            }
            for record_no, record in enumerate(file["records"], start=1):
                _, *cells = (
                    re.sub(r'[;"\\\r\n]', r"\\\g<0>", cell or "")
                    for cell in record.values()
                )
                yield {**target, "record_no": record_no, "line": ";".join(cells)}


def code_list_snapshot_diff(data_dir):
    for code_list, files in _read_snapshots(data_dir):
        if len(files) < 2:
            continue
        new_records, old_records = (
            {list(record.values())[1]: record for record in file["records"]}
            for file in files[:2]
        )
        snapshot_pair = {
            **code_list,
            "new_item_id": files[0]["item_id"],
            "old_item_id": files[1]["item_id"],
        }
        for key in (new_records.keys() | old_records.keys()) - {None}:
            if key not in old_records or key not in new_records:
                yield {
                    **snapshot_pair,
                    "record_key": key,
                    "change": "added" if key in new_records else "removed",
                    "changed_fields": None,
                }
            elif changed_fields := [
                field
                for field in new_records[key]
                if new_records[key][field] != old_records[key][field]
            ]:
                yield {
                    **snapshot_pair,
                    "record_key": key,
                    "change": "changed",
                    "changed_fields": ",".join(changed_fields),
                }


def _normalize_header(header):
    return re.sub(r"\W", "", strip(header).lower().replace(" ", "_"))


def _parse_sheets(file):
    for sheet, rows in (read_workbook(file["content"]) or {}).items():
        if sheet in COLUMN_NAMES_BY_SHEET:
            dutch_names = {
                col_no: _normalize_header(header)
                for col_no, header in cell_texts(rows.get(3, {})).items()
            }
            yield file["item_id"], sheet, rows, {
                col_no: COLUMN_NAMES_BY_SHEET[sheet].get(name, name)
                for col_no, name in dutch_names.items()
            }


def _read_catalog_sheets(data_dir):
    return [
        sheet
        for file in _find_files(data_dir, r"Catalogus_.*\.xlsx")
        for sheet in _parse_sheets(file)
    ]


def _parse_sheet_records(file):
    """Return each sheet's records keyed by row number, skipping sheets with duplicate column names."""
    return {
        sheet: {
            row_no: key_by_header(column_names, cell_texts(cells))
            for row_no, cells in rows.items()
            if row_no > 3
        }
        for _, sheet, rows, column_names in _parse_sheets(file)
        if len(set(column_names.values())) == len(column_names)
    }


def catalog_header_map(data_dir):
    for item_id, sheet, rows, column_names in _read_catalog_sheets(data_dir):
        for col_no, name in column_names.items():
            header_cell = {
                "item_id": item_id,
                "sheet": sheet,
                "col_no": col_no,
                "header": rows[3][col_no][1],
            }
            yield {
                **header_cell,
                "column_name": name,
                "collides": list(column_names.values()).count(name) > 1,
            }


def _products(item_id, records):
    for row_no, cells in records.items():
        keys = {
            key: try_parse_long(cells.get(key)) for key in ("product_id", "group_code")
        }
        has_invalid_key = any(
            parsed_value is None and strip(cells.get(key))
            for key, parsed_value in keys.items()
        )
        text_fields = {
            name: cells.get(name) or ""
            for name in ("plant_registration_number", "combined_product")
        }
        yield {
            "item_id": item_id,
            "row_no": row_no,
            **keys,
            **text_fields,
            "status": "rejected" if has_invalid_key else "loaded",
        }


def catalog_workbook_load(data_dir):
    for file in _find_files(data_dir, r"Catalogus_.*\.xlsx"):
        yield from _products(
            file["item_id"], _parse_sheet_records(file).get("Product", {})
        )


def _parse_lookup_records(file):
    key_columns = "group_code gpc_application brick_code brick_code_through_group_code"
    text_columns = "genusspecies_name genus_name dutch_group_description genus_species match_on_x brick_description"
    header, *records = parse_csv_records(try_decode_utf8(file["content"]), ";") or [[]]
    for record_no, record in enumerate(records, start=1):
        cells = key_by_header(
            dict(enumerate(map(_normalize_header, header))), dict(enumerate(record))
        )
        yield {
            "item_id": file["item_id"],
            "record_no": record_no,
            "lookup": LOOKUP_FILES[file["name"]],
            **{key: try_parse_long(cells.get(key)) for key in key_columns.split()},
            **{name: cells.get(name) or "" for name in text_columns.split()},
        }


def catalog_lookup_load(data_dir):
    for file in _find_files(data_dir, "|".join(map(re.escape, LOOKUP_FILES))):
        yield from _parse_lookup_records(file)


def load_drive_catalogs(data_dir):
    """Yield the key and six catalog tables of each drive whose latest workbook and two lookup files are valid."""
    for source in ("drive_items", "catalog_drive_items"):
        workbooks, group_files, brick_files = (
            last_per_key(
                _find_files(data_dir, pattern, source),
                "drive_id",
                "modified_at item_id",
            )
            for pattern in (r"Catalogus_.*\.xlsx", *map(re.escape, LOOKUP_FILES))
        )
        for drive_id in workbooks.keys() & group_files.keys() & brick_files.keys():
            sheets = _parse_sheet_records(workbooks[drive_id])
            if len(sheets) == 4 and None not in (
                try_decode_utf8(group_files[drive_id]["content"]),
                try_decode_utf8(brick_files[drive_id]["content"]),
            ):
                tables = {
                    "products": list(
                        _products(workbooks[drive_id]["item_id"], sheets["Product"])
                    ),
                    "plants": sheets["Gewas"].values(),
                    "genera": sheets["Geslacht"].values(),
                    "species": sheets["Soort"].values(),
                    "product_groups": _parse_lookup_records(group_files[drive_id]),
                    "bricks": _parse_lookup_records(brick_files[drive_id]),
                }
                yield {"source": source, "drive_id": drive_id}, tables


def _parse_registry_rows(content, feed):
    rows = next(iter((read_workbook(content) or {}).values()), {})
    header = {
        col_no: name.lower() for col_no, name in cell_texts(rows.pop(1, {})).items()
    }
    if not set(REQUIRED_COLUMNS[feed]) <= set(header.values()):
        return None
    return [
        {
            **dict.fromkeys(REGISTRY_FORMATS),
            **key_by_header(header, cell_texts(cells)),
            "row_no": row_no,
        }
        for row_no, cells in rows.items()
    ]


def _clean_registry_rows(rows, feed):
    unvalidated_fields = {"gln_company_address_code"}
    if feed == "company":
        unvalidated_fields |= {
            "fh_registration_nr",
            "fha_registration_nr",
            "auction_registration_nr",
        }
    defaults = {
        field: "0"
        for field in ("postal_identification_code", "street_number")
        if not any(row[field] for row in rows)
    }
    for row in rows:
        is_expired = row["expiry_date"] is not None
        if feed == "location":
            row.update(defaults, dataset="uit" if is_expired else "in")
        else:
            row.update(
                {"fh_registration_nr": None} if is_expired else {},
                dataset=feed,
                sector_code="1",
                expiry_date=None,
            )
        row["field_findings"] = sum(
            len(
                find_violated_rules(
                    (row[field] or "").removesuffix(".0"), *REGISTRY_FORMATS[field]
                )
            )
            for field in REGISTRY_FORMATS.keys() - unvalidated_fields
        )
        yield select_fields(
            row,
            "row_no dataset gln_company_address_code company_name sector_code fh_registration_nr street_number "
            "postal_identification_code expiry_date field_findings",
        )


def _to_seconds(kind, value):
    if kind == "text":
        return (
            Fraction(pd.Timedelta(value).value, 10**9)
            if re.search(r"\d(:|h|min|H)", value)
            else None
        )
    if kind not in ("duration", "date"):
        return None
    days, seconds = divmod(round(float(value) * 86_400), 86_400)
    if kind == "date":
        days = (date(1899, 12, 31) + timedelta(max(days, 1) - (days >= 60))).day - 1
    return days * 86_400 + seconds


def _read_timesheets(data_dir):
    """Yield (item_id, status, entries) for each exported timesheet."""
    for file in _find_files(data_dir, r"Rapport .*\.xlsx"):
        sheets = read_workbook(file["content"])
        rows = next(iter(sheets.values())) if sheets else {}
        top_header = {
            col_no: name
            for col_no, name in cell_texts(rows.get(9, {})).items()
            if "Unnamed" not in name
        }
        header = cell_texts(rows.get(10, {})) | top_header
        person_column = next(
            (
                name
                for name in ("Persoon", "Medewerker", "Naam", "User", "Gebruiker")
                if name in header.values()
            ),
            None,
        )
        entries = []
        for row_no in filter(lambda row_no: row_no > 10, rows):
            cells = key_by_header(header, cell_texts(rows[row_no]))
            duration = key_by_header(header, rows[row_no]).get("Duur")
            seconds = duration and _to_seconds(*duration)
            entries.append(
                {
                    "row_no": row_no,
                    "person": cells.get(person_column),
                    "task": cells.get("Taak"),
                    "seconds": seconds,
                }
            )
        failure_conditions = {
            "unreadable": not sheets,
            "no_duration": "Duur" not in header.values(),
            "empty": not entries,
            "no_task": "Taak" not in header.values(),
        }
        yield file["item_id"], next(
            (status for status, failed in failure_conditions.items() if failed), "ok"
        ), entries


def timesheet_workbook_rows(data_dir):
    for item_id, status, entries in _read_timesheets(data_dir):
        for entry in entries if status == "ok" else ():
            hours = (
                None if entry["seconds"] is None else float(entry["seconds"] / 3_600)
            )
            yield {
                "item_id": item_id,
                **select_fields(entry, "row_no person task"),
                "hours": hours,
            }


def timesheet_workbook_report(data_dir):
    def sum_hours(entries):
        return Fraction(sum(entry["seconds"] or 0 for entry in entries), 3_600)

    colors = ("groen", "oranje", "rood")
    for item_id, status, entries in _read_timesheets(data_dir):
        total_hours = sum_hours(entries)
        sick_hours = sum_hours(
            entry for entry in entries if "ziek" in (entry["task"] or "").lower()
        )
        management_hours = round(
            sum_hours(entry for entry in entries if entry["task"] == "Beheer"), 2
        )
        sick_pct = round(100 * sick_hours / total_hours, 2) if total_hours > 0 else 0
        metrics = {
            "entries": len(entries),
            "persons": len({entry["person"] for entry in entries} - {None}),
            "total_hours": float(round(total_hours, 2)),
            "sick_hours": float(round(sick_hours, 2)),
            "sick_pct": float(sick_pct),
            "color": colors[(management_hours >= 200) + (management_hours >= 300)],
            "sick_color": colors[(sick_pct >= 3) + (sick_pct >= 5)],
        }
        yield {
            "item_id": item_id,
            "status": status,
            **(metrics if status in ("ok", "empty") else dict.fromkeys(metrics)),
        }
