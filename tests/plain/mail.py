import base64
import csv
import io
import re
from collections import defaultdict
from decimal import Decimal

from tests.plain.formats import (
    find_violated_rules,
    parse_csv_records,
    last_per_key,
    select_fields,
    read_workbook,
    strip,
    cell_texts,
    try_decode_utf8,
)
from tests.plain.layouts import GLN_FEED_FORMATS, MUTATION_COLUMNS
from tests.support import run_sql, read_table_rows

REPAIRABLE_FIELDS = ("gln_code_requester", "change_date_time", "request_date_time")
REQUIRED_FIELDS = (
    "gln_code_requester",
    "street_number",
    "chamber_registration_number",
    "auction_registration_nr",
)
MASTER_COLUMN_MAPPING = {
    "bedrijfsnaam": "company_name",
    "straat": "street_name",
    "huisnr": "street_number",
    "postcode": "postal_identification_code",
    "plaats": "city_name",
}

_COMPARED_COLUMNS = "company_name chamber_registration_number street_name street_number postal_identification_code city_name"


def _read_attachments(data_dir):
    messages = {
        message["message_id"]: message
        for message in read_table_rows(data_dir, "mail_messages")
    }
    triage = {row["message_id"]: row for row in run_sql(data_dir, "mail_triage")}
    for file in run_sql(data_dir, "mail_attachments"):
        message = messages[file["message_id"]]
        encoded = message["attachments"][file["position"] - 1]["content_bytes"]
        content = base64.b64decode(encoded) if file["sha256"] else None
        yield {
            **message,
            **triage.get(file["message_id"], {}),
            **file,
            "content": content,
        }


def _parse_gln_file(content):
    lines = [
        line.rstrip(";").split(";")
        for line in re.split(r"\r?\n", (content or b"").decode(errors="replace"))
        if line
    ]
    if len(lines) < 3:
        return [], []
    header = [strip(field) for field in lines[0] + lines[1]]
    return header, [
        (fields + [""] * len(header))[: len(header)] for fields in lines[2:]
    ]


def gln_file_cells(data_dir):
    for file in _read_attachments(data_dir):
        header, lines = _parse_gln_file(file["content"] if file["is_gln"] else None)
        for line_no, cells in enumerate(lines, start=1):
            for field_no, (field, value) in enumerate(zip(header, cells), start=1):
                yield {
                    **select_fields(file, "message_id position"),
                    "line_no": line_no,
                    "field_no": field_no,
                    "field": field,
                    "value": value,
                }


def lenient(value):
    normalized = strip(value).translate({ord(","): ".", ord(" "): None})
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", normalized
    )
    return (
        _format_int64_or_default(int(Decimal(normalized)), value)
        if is_number
        else value
    )


def strict(value):
    is_scientific_notation = re.fullmatch("[0-9]+,[0-9]+[eE][+-]?[0-9]+", strip(value))
    return (
        _format_int64_or_default(round(Decimal(strip(value).replace(",", "."))), value)
        if is_scientific_notation
        else value
    )


def _format_int64_or_default(number, otherwise):
    return str(number) if -(2**63) <= number < 2**63 else otherwise


def gln_identifier_repair(data_dir):
    for cell in gln_file_cells(data_dir):
        if cell["field"] in REPAIRABLE_FIELDS:
            yield {
                **cell,
                "lenient": lenient(cell["value"]),
                "strict": strict(cell["value"]),
            }


def _pad_kvk_number(kvk):
    return "0" * (2 <= len(kvk or "") <= 7) + (kvk or "")


def _read_gln_feed_files(data_dir, triage_flag):
    """Yield the last GLN file of each 'accepted' or 'selected' message and its cleaned lines (empty if unusable)."""
    for file in _read_attachments(data_dir):
        if not (
            file["folder"] == "gln_feed" and file[triage_flag] and file["last_gln"]
        ):
            continue
        header, raw_rows = _parse_gln_file(file["content"])
        lines = [
            dict.fromkeys(GLN_FEED_FORMATS) | dict(zip(header[::-1], cells[::-1]))
            for cells in raw_rows
        ]
        empty_fields = [
            field
            for field in ("postal_identification_code", "street_number")
            if not any(line[field] for line in lines)
        ]
        for line_no, line in enumerate(lines, start=1):
            line.update(
                {field: lenient(line[field]) for field in REPAIRABLE_FIELDS},
                **dict.fromkeys(empty_fields, "0"),
            )
            line.update(
                select_fields(file, "message_id mailbox_id received_at"),
                line_no=line_no,
                sector_code=(
                    "1" if strip(line["gln_code_requester"]) else line["sector_code"]
                ),
                country_prod_code=line["country_name_code"],
                chamber_registration_number=_pad_kvk_number(
                    line["chamber_registration_number"]
                ),
                expired=bool(strip(line["expiry_date"])),
            )
        yield file, lines if set(REQUIRED_FIELDS) <= set(header) else []


def _findings(lines):
    return [
        {
            **select_fields(line, "message_id line_no"),
            "field": field,
            "rule": rule,
            "value": line[field],
        }
        for line in lines
        for field, field_format in GLN_FEED_FORMATS.items()
        for rule in find_violated_rules(line[field] or "", *field_format)
    ]


def gln_feed_clean(data_dir):
    output_columns = (
        "message_id line_no mailbox_id gln_code_requester auction_registration_nr chamber_registration_number "
        "company_name street_number postal_identification_code country_prod_code sector_code "
        "gln_company_address_code change_date_time request_date_time"
    )
    return [
        select_fields(line, output_columns)
        for _, lines in _read_gln_feed_files(data_dir, "selected")
        for line in lines
        if not line["expired"]
    ]


def gln_feed_findings(data_dir):
    return [
        finding
        for _, lines in _read_gln_feed_files(data_dir, "selected")
        for finding in _findings(lines)
    ]


def gln_feed_report(data_dir):
    for file, lines in _read_gln_feed_files(data_dir, "selected"):
        removed_registrations = [
            line["auction_registration_nr"] for line in lines if line["expired"]
        ]
        if lines:
            counts = {
                "line_count": len(lines),
                "count_removed": len(removed_registrations),
                "count_errors": len(_findings(lines)),
            }
            yield {
                **select_fields(file, "message_id mailbox_id"),
                **counts,
                "removed": ", ".join(removed_registrations),
            }


def findings_summary(data_dir):
    counts = [
        (row["feed"], row["row_count"], row["field_findings"], row["expired_rows"])
        for row in run_sql(data_dir, "stream_registry_deliveries")
    ]
    for row in gln_feed_report(data_dir):
        counts.append(
            ("gln_feed", row["line_count"], row["count_errors"], row["count_removed"])
        )
    for feed in ("company", "location", "gln_feed", "all"):
        totals = (
            sum(row[index] for row in counts if feed in (row[0], "all"))
            for index in (1, 2, 3)
        )
        yield dict(zip(("row_count", "findings", "expired_rows"), totals), feed=feed)


def stream_gln_feed(data_dir):
    lines_by_message = {
        file["message_id"]: lines
        for file, lines in _read_gln_feed_files(data_dir, "accepted")
    }
    for message in run_sql(data_dir, "mail_triage"):
        if message["folder"] == "gln_feed" and message["accepted"]:
            lines = lines_by_message.get(message["message_id"], [])
            yield {
                **select_fields(message, "message_id mailbox_id"),
                "status": (
                    "processed"
                    if lines
                    else (
                        "unusable"
                        if message["message_id"] in lines_by_message
                        else "no_file"
                    )
                ),
                "kept_rows": sum(not line["expired"] for line in lines),
                "removed_rows": sum(line["expired"] for line in lines),
                "findings": len(_findings(lines)),
            }


def _is_gln(text):
    return re.fullmatch("[0-9]{13}", text or "")


def gln_feed_backfill(data_dir):
    lines = [
        line
        for _, lines in _read_gln_feed_files(data_dir, "accepted")
        for line in lines
    ]
    for gln, line in last_per_key(
        lines, "gln_company_address_code", "received_at message_id line_no"
    ).items():
        if _is_gln(gln) and not line["expired"]:
            yield {
                "gln": gln,
                **select_fields(line, f"message_id line_no {_COMPARED_COLUMNS}"),
            }


def _load_master_by_gln(data_dir):
    return {row["gln"]: row for row in run_sql(data_dir, "registry_master_upsert")}


def gln_feed_reconcile(data_dir):
    master = _load_master_by_gln(data_dir)
    for line in gln_feed_backfill(data_dir):
        if (master_row := master.get(line["gln"])) is None:
            yield {
                "gln": line["gln"],
                "outcome": "unknown",
                "differing_fields": None,
                "row_id": None,
            }
            continue
        differing_fields = [
            field
            for field in _COMPARED_COLUMNS.split()
            if strip(line[field]).lower() != strip(master_row[field]).lower()
        ]
        outcome = (
            "expired_in_registry"
            if master_row["status"] == "expired"
            else "different" if differing_fields else "same"
        )
        yield {
            **select_fields(master_row, "gln row_id"),
            "outcome": outcome,
            "differing_fields": ",".join(differing_fields),
        }


def _read_mutation_cells(data_dir):
    for file in _read_attachments(data_dir):
        if file["folder"] != "mutations" or not file["is_table"]:
            continue
        if file["name"].lower().endswith(".csv"):
            records = parse_csv_records(
                (try_decode_utf8(file["content"]) or "").removeprefix("\ufeff"), ","
            )
            rows = {
                row_no: {
                    col_no: ("text", cell)
                    for col_no, cell in enumerate(record, start=1)
                }
                for row_no, record in enumerate(records, start=1)
            }
        else:
            rows = (read_workbook(file["content"]) or {}).get("Mutaties", {})
        header = cell_texts(rows.pop(1, {}))
        for row_no, cells in rows.items():
            for col_no, (kind, value) in cells.items():
                if value and header.get(col_no):
                    yield {
                        **file,
                        "row_no": row_no,
                        "col_no": col_no,
                        "header": header[col_no],
                        "kind": kind,
                        "value": value,
                    }


def mutation_file_cells(data_dir):
    return [
        select_fields(cell, "message_id position row_no col_no header kind value")
        for cell in _read_mutation_cells(data_dir)
    ]


def mutation_layout_drift(data_dir):
    positions = {
        header: position for position, header in enumerate(MUTATION_COLUMNS, start=1)
    }
    cells_by_header = defaultdict(list, {header: [] for header in positions})
    for cell in _read_mutation_cells(data_dir):
        cells_by_header[cell["header"]].append(cell)
    for header, cells in cells_by_header.items():
        yield {
            "header": header,
            "target_position": positions.get(header),
            "cells": len(cells),
            "numeric_cells": sum(cell["kind"] == "number" for cell in cells),
            "files": len({(cell["message_id"], cell["position"]) for cell in cells}),
            "mailboxes": len({cell["mailbox_id"] for cell in cells}),
            "last_seen": max((cell["received_at"] for cell in cells), default=None),
        }


def _merge_mutation_rows(data_dir):
    rows_by_mailbox = defaultdict(lambda: defaultdict(dict))
    for cell in _read_mutation_cells(data_dir):
        if cell["selected"]:
            row = rows_by_mailbox[cell["mailbox_id"]][
                cell["message_id"], cell["position"], cell["row_no"]
            ]
            row.setdefault(cell["header"], cell)
    for rows in rows_by_mailbox.values():
        populated_headers = {header for cells in rows.values() for header in cells}
        valid_rows = [
            select_fields(
                name_cell, "message_id position row_no mailbox_id received_at"
            )
            | {
                column: (
                    cells[header]["value"]
                    if header in cells
                    else None if header in populated_headers else ""
                )
                for header, column in MUTATION_COLUMNS.items()
            }
            for cells in rows.values()
            if (name_cell := cells.get("Bedrijfsnaam"))
            and name_cell["kind"] == "text"
            and strip(name_cell["value"])
        ]
        defaults = {
            column: "0"
            for column in ("postcode", "straat")
            if not any(row[column] for row in valid_rows)
        }
        for row in valid_rows:
            yield {
                **row,
                **defaults,
                "company_level_code": "2",
                "company_role_code": "O",
                "kvk": _pad_kvk_number(row["kvk"]),
            }


def mutation_merge(data_dir):
    return [
        {name: value for name, value in row.items() if name != "received_at"}
        for row in _merge_mutation_rows(data_dir)
    ]


def mailbox_import_files(data_dir):
    required_output_columns = (
        "postal_identification_code city_name country_name_code gln_company_address_code "
        "gln_company_address_code_organisation entry_date expiry_date change_date_time request_date_time record_id "
        "sector_code country_prod_code coc_branch_number phytosanitary_registration_number"
    )
    output_files = defaultdict(lambda: [list(MUTATION_COLUMNS)])
    for file, lines in _read_gln_feed_files(data_dir, "selected"):
        header, raw_rows = _parse_gln_file(file["content"])
        header += [
            name for name in required_output_columns.split() if name not in header
        ]
        output_files[file["mailbox_id"], "gln_feed"] = [header] + [
            [
                line[name] if header.index(name) == index else cells[index]
                for index, name in enumerate(header)
            ]
            for line, cells in zip(lines, raw_rows)
            if not line["expired"]
        ]
    recency = {
        row["message_id"]: row["recency"] for row in run_sql(data_dir, "mail_triage")
    }
    for row in sorted(
        _merge_mutation_rows(data_dir),
        key=lambda row: (recency[row["message_id"]], row["position"], row["row_no"]),
    ):
        output_files[row["mailbox_id"], "mutations"].append(
            [row[column] for column in MUTATION_COLUMNS.values()]
        )
    for (mailbox_id, feed), records in output_files.items():
        for record_no, cells in enumerate(records if len(records) > 1 else []):
            yield {
                "mailbox_id": mailbox_id,
                "feed": feed,
                "record_no": record_no,
                "line": _format_csv_line(cells),
            }


def _format_csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def mutation_master_merge(data_dir):
    master = _load_master_by_gln(data_dir)
    changes = last_per_key(
        _merge_mutation_rows(data_dir), "gln", "received_at message_id position row_no"
    )
    for gln in filter(_is_gln, master.keys() | changes.keys()):
        change = changes.get(gln, {})
        before = {
            field: master.get(gln, {}).get(field)
            for field in MASTER_COLUMN_MAPPING.values()
        }
        updates = {
            field: change.get(column) for column, field in MASTER_COLUMN_MAPPING.items()
        }
        after = before | {
            field: value
            for field, value in updates.items()
            if strip(value) and value != "0"
        }
        action = (
            "inserted"
            if gln not in master
            else "unchanged" if after == before else "updated"
        )
        yield {
            "gln": gln,
            "action": action,
            "message_id": change.get("message_id"),
            **after,
        }
