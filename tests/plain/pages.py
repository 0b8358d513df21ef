import html
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime

from tests.plain.formats import last_per_key, select_fields, strip
from tests.plain.layouts import LIST_PREFIXES
from tests.support import run_sql, read_table_rows


def api_code_list_import(data_dir):
    for record in run_sql(data_dir, "api_records"):
        stack = (
            list(json.loads(record["record"]).items())
            if record["list_name"] in LIST_PREFIXES
            else []
        )
        while stack:
            field, value = stack.pop()
            if isinstance(value, dict):
                stack += [
                    (f"{field}.{name}", nested_value)
                    for name, nested_value in value.items()
                ]
            elif value is not None:
                leaf = {
                    "field": field,
                    "value": value if isinstance(value, str) else json.dumps(value),
                }
                prefix = LIST_PREFIXES[record["list_name"]]
                yield {
                    **select_fields(record, "page_id record_no fetch_id"),
                    "prefix": prefix,
                    **leaf,
                }


def _find_elements(tag, markup):
    return re.findall(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>", markup)


def _extract_text(markup):
    return html.unescape(re.sub("<[^>]*>", "", markup))


def _parse_certificate_pages(data_dir):
    for page in read_table_rows(data_dir, "fetched_pages"):
        if page["site"] == "certificates":
            table_match = re.search(
                r"(?is)<table[^>]* id=.?organicOperatorCertificates.*?<tbody>(.*?)</tbody>",
                page["body"] or "",
            )
            yield page, table_match and [
                cells
                for row in _find_elements("tr", table_match[1])
                if (cells := _find_elements("td", row))
            ]


def certificate_page_audit(data_dir):
    for page, rows in _parse_certificate_pages(data_dir):
        status = (
            "no_body"
            if page["body"] is None
            else "no_table" if rows is None else "ok" if rows else "empty"
        )
        row_counts = Counter(len(cells) >= 7 for cells in rows or ())
        yield {
            "page_id": page["page_id"],
            "status": status,
            "full_rows": row_counts[True],
            "short_rows": row_counts[False],
        }


def _parse_operator(operator):
    name, *detail_lines = [strip(line) for line in operator.splitlines()] or [""]
    line_mask = "".join("x" if line else "." for line in detail_lines)
    country_index = line_mask.find(".x.") + 1
    country = detail_lines[country_index] if country_index else ""
    group_candidates = [
        "",
        *(line for line in detail_lines if line and line not in (name, country)),
    ]
    return {
        "bedrijfsnaam": name,
        "adres": " ".join(filter(None, detail_lines[:country_index])),
        "land": country,
        "groep_exploitanten": group_candidates[-1],
    }


def _parse_certificate_listings(data_dir):
    for page, rows in _parse_certificate_pages(data_dir):
        for row_no, cells in enumerate(rows or (), start=1):
            if len(cells) >= 7:
                text_columns = {
                    "reference": 0,
                    "operator": 1,
                    "authority": 2,
                    "issued_on": 5,
                    "expires_on": 6,
                }
                row = {
                    name: strip(_extract_text(cells[index]))
                    for name, index in text_columns.items()
                }
                for name, index in {"activities": 3, "categories": 4}.items():
                    row[name] = ", ".join(
                        map(_extract_text, _find_elements("span", cells[index]))
                    )
                yield {
                    **select_fields(page, "page_id fetched_at"),
                    "row_no": row_no,
                    **row,
                    **_parse_operator(row["operator"]),
                }


def certificate_extract(data_dir):
    return [
        {name: value for name, value in row.items() if name != "fetched_at"}
        for row in _parse_certificate_listings(data_dir)
    ]


def _parse_date(text):
    try:
        return datetime.strptime(text, "%d/%m/%Y").date() if len(text) == 10 else None
    except ValueError:
        return None


def certificate_register(data_dir):
    for reference, row in last_per_key(
        _parse_certificate_listings(data_dir), "reference", "fetched_at page_id row_no"
    ).items():
        expiry = _parse_date(row["expires_on"])
        days_left = expiry and (expiry - date(2025, 6, 30)).days
        status = (
            "unknown"
            if not expiry
            else (
                "expired"
                if days_left < 0
                else "expiring" if days_left <= 90 else "valid"
            )
        )
        if reference:
            validity_fields = {
                "issued_on": _parse_date(row["issued_on"]),
                "expires_on": expiry,
                "status": status,
            }
            yield {
                **select_fields(
                    row,
                    "reference page_id bedrijfsnaam adres land authority activities",
                ),
                **validity_fields,
            }


def certificate_activity_counts(data_dir):
    groups = defaultdict(list)
    for row in certificate_register(data_dir):
        for activity in set(map(strip, row["activities"].split(","))) - {""} or [
            "none"
        ]:
            groups[row["land"] or "onbekend", activity].append(row)
    for (country, activity), rows in groups.items():
        status_counts = Counter(row["status"] for row in rows)
        yield {
            "country": country,
            "activity": activity,
            "certificates": len(rows),
            **select_fields(status_counts, "valid expiring expired"),
            "unknown_expiry": status_counts["unknown"],
            "authorities": len({row["authority"] for row in rows}),
        }


def _normalize_text(text):
    return "".join(
        character
        for character in (text or "").lower()
        if character.isalpha() or character.isdecimal()
    )


def certificate_company_match(data_dir):
    companies_by_name = defaultdict(dict)
    for row in run_sql(data_dir, "registry_master_upsert"):
        if row["feed"] == "company" and _normalize_text(row["company_name"]):
            companies_by_name[_normalize_text(row["company_name"])][row["gln"]] = (
                _normalize_text(row["postal_identification_code"])
            )
    for row in certificate_register(data_dir):
        name_matches = companies_by_name[_normalize_text(row["bedrijfsnaam"])]
        postcode_matches = [
            gln
            for gln, postcode in name_matches.items()
            if len(postcode) >= 4 and postcode in _normalize_text(row["adres"])
        ]
        yield {
            "reference": row["reference"],
            "match_level": (
                "name_postcode"
                if postcode_matches
                else "name" if name_matches else "none"
            ),
            "gln": min(postcode_matches or name_matches, default=None),
            "candidates": len(postcode_matches or name_matches),
        }


def stream_certificate_watch(data_dir):
    listings_by_reference = defaultdict(list)
    for row in _parse_certificate_listings(data_dir):
        if row["reference"]:
            listings_by_reference[row["reference"]].append(
                (row["fetched_at"], row["page_id"], row["row_no"], row["expires_on"])
            )
    for reference, listings in listings_by_reference.items():
        first, last = min(listings), max(listings)
        yield {
            "reference": reference,
            "first_seen": first[0],
            "last_seen": last[0],
            "first_expires_on": first[-1],
            "last_expires_on": last[-1],
            "expiry_changed": first[-1] != last[-1],
            "listings": len(listings),
        }
