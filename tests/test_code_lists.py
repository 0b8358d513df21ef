"""Tests for code lists loaded from API pages and snapshot files. The malformed pages are synthetic."""

import json
from datetime import datetime

from glasshouse.layouts import CODE_LISTS, SNAPSHOT_LISTS
from glasshouse.plans.catalog.exports import color_code_list, snapshot_code_list_export
from glasshouse.plans.catalog.updates import product_api_upsert
from glasshouse.plans.code_lists.service import (
    api_code_list_import,
    api_fetch_completeness,
)
from glasshouse.plans.code_lists.snapshots import (
    code_list_snapshot_diff,
    code_list_snapshot_load,
)
from glasshouse.plans.drives.files import drive_tabular_files, workbook_cells
from tests.support import read_exported_csv, read_exported_files, values, make_workbook


def test_each_list_is_exported_with_its_inferred_columns(spark, data, store):
    data.add(
        "fetched_pages",
        {
            "list_name": "Genus",
            "body": '{"value": [{"superseded": 1}]}',
            "fetched_at": datetime(2025, 3, 2, 23),
        },
        {
            "list_name": "Genus",
            "body": '{"value": [{"id": 1, "ID": "a, b"}, {"by": {"name": "x"}, "fetch_id": 5}]}',
        },
        {"list_name": "Genus", "skip_rows": 20, "body": '{"value": [{"id": '},
        {"list_name": "Other", "body": '{"value": [{"id": 1}]}'},
    )
    for _ in range(2):
        flattened_df = api_code_list_import(spark, data.path, store.root)
    assert values(flattened_df, "record_no", "field", "value") == [
        (1, "ID", "a, b"),
        (1, "id", "1"),
        (2, "by.name", "x"),
        (2, "fetch_id", "5"),
    ]
    fetch_metadata = {"fetch_id": "1", "fetch_date": "20250302"}
    assert read_exported_csv(store, "exports/code_lists/CG") == [
        {**fetch_metadata, "ID": "a, b", "by.name": "", "fetch_id (2)": "", "id": "1"},
        {**fetch_metadata, "ID": "", "by.name": "x", "fetch_id (2)": "5", "id": ""},
    ]
    assert all(
        read_exported_files(store, f"exports/code_lists/{prefix}")
        for prefix in CODE_LISTS
    )
    assert values(store.read("quarantine/api_pages"), "page_id") == [3]


def test_import_supports_very_wide_records(spark, data, store):
    record = {f"field {index}": str(index) for index in range(10_001)}
    data.add(
        "fetched_pages", {"list_name": "Genus", "body": json.dumps({"value": [record]})}
    )
    assert api_code_list_import(spark, data.path, store.root).count() == len(record)
    assert read_exported_csv(store, "exports/code_lists/CG") == [
        {"fetch_id": "1", "fetch_date": "20250303", **record}
    ]


def test_all_jobs_parse_api_pages_consistently(spark, data, store):
    timestamp_field = '"change_date_time": "202501010000"'
    records_by_list = {
        "Product": f'{{"product_id": 6, "product_id": 7, {timestamp_field}}}, 1, {{"product_id": " 9 ", {timestamp_field}}}',
        "FeatureType": '{"kenmerktype_id": 1.0, "omschrijving": "kleur"}',
        "FeatureValue": '{"kenmerktype_id": "1.0", "kenmerkwaarde_id": 1.50, "omschrijving": {"nl": "rood"}}',
    }
    pagination = {"skip_rows": 0, "page_size": 20}
    for list_name, records_json in records_by_list.items():
        data.add(
            "fetched_pages",
            {
                "list_name": list_name,
                "body": f'{{"value": [{records_json}]}}',
                **pagination,
            },
        )
    data.add("products")
    assert values(product_api_upsert(spark, data.path, store.root), "product_id") == [7]
    assert values(store.read("quarantine/product_records"), "record_no", "reason") == [
        (3, "no integer product_id")
    ]
    assert values(color_code_list(spark, data.path), "color_id", "color_name") == [
        ("1.50", None)
    ]
    assert values(
        api_fetch_completeness(spark, data.path).filter("complete"), "records"
    ) == [1, 1, 3]


def test_list_completeness_requires_contiguous_pages(spark, data):
    # Each fetch is a list of pages: (skip_rows, page_size, record count or raw body).
    complete_fetches = [
        [(0, 2, 0)],
        [(0, 2, 2), (2, 3, 3), (5, 2, 1)],
        [(0, 2, "{"), (0, 2, 1)],
    ]
    incomplete_fetches = [
        [(0, 2, 2)],
        [(2, 2, 1)],
        [(0, 2, 2), (4, 2, 1)],
        [(0, 2, 1), (2, 2, 1)],
        [(0, 2, 3), (2, 2, 1)],
        [(0, 4, 4), (2, 2, 2), (4, 2, 0)],
        [(0, 2, 2), (2, 2, 1), (4, 2, 2)],
        [(0, 0, 0)],
        [(0, 2, 1), (0, 2, '{"value": "[]"}')],
        [(0, 2, '{"value": []} and more')],
        [(0, 2, '{"value": []}}')],
        [(None, 2, 1)],
    ]
    data.add(
        "fetched_pages",
        *(
            {
                "fetch_id": fetch_id,
                "list_name": "Name",
                "skip_rows": skip_rows,
                "page_size": page_size,
                "body": (
                    count_or_body
                    if isinstance(count_or_body, str)
                    else json.dumps({"value": [{}] * count_or_body})
                ),
            }
            for fetch_id, pages in enumerate(complete_fetches + incomplete_fetches)
            for skip_rows, page_size, count_or_body in pages
        ),
    )
    completeness_df = api_fetch_completeness(spark, data.path)
    assert completeness_df.count() == len(CODE_LISTS) * len(
        complete_fetches + incomplete_fetches
    )
    assert values(
        completeness_df.filter("complete"), "fetch_id", "pages", "refetched", "records"
    ) == [
        (0, 1, 0, 0),
        (1, 3, 0, 6),
        (2, 1, 1, 1),
    ]


def test_latest_snapshot_is_selected_by_date_not_name(spark, data, store):
    data.add(
        "drive_items",
        {
            "name": "CG010225.txt",
            "content": b'7;NA;"Caf\xe9; ""x"""\r\n\r\n7;;;;;;surplus',
        },
        {"name": "CG310125.txt", "content": b"7;old"},
        {"name": "CG311299.txt", "content": b"7;last century"},
        {"name": "CGnieuw1.txt", "content": b"7;undated"},
        {"name": "CA010125.txt", "content": b"7;superseded by an empty file"},
        {"name": "CA020125.txt"},
        {"name": "CRnieuw1.txt", "content": b"7;only"},
    )
    code_list_snapshot_load(spark, data.path, store.root)
    genera = values(
        store.read("snapshots/Genus"),
        "record_no",
        "genus_id",
        "latin_genus_name",
        "file_date",
    )
    assert genera == [
        (1, "NA", 'Café; "x"', "01-02-2025"),
        (2, None, None, "01-02-2025"),
    ]
    assert values(store.read("snapshots/RegulationType"), "code", "file_date") == [
        ("only", "")
    ]
    assert (
        store.read("snapshots/Application").isEmpty()
        and store.read("snapshots/Product").isEmpty()
    )
    assert values(store.read("missing_snapshots"), "prefix") == sorted(
        SNAPSHOT_LISTS.keys() - {"CA", "CG", "CR"}
    )


def test_snapshot_export_is_partitioned_by_drive_and_idempotent(spark, data, store):
    data.add(
        "drive_items",
        {"name": "CA010125.txt", "content": b'15;1;"caf\xe9;"'},
        {"name": "CA010124.txt", "content": b"15;2;other;;;;surplus", "drive_id": 2},
        {"name": "CG010125.txt", "content": b"7;not exported"},
    )
    for _ in range(2):
        assert snapshot_code_list_export(spark, data.path, store.root).count() == 2
    path_template = (
        "exports/snapshot_lists_20250630/drive_id={}/file_name=C15_20250630.txt"
    )
    assert [
        read_exported_files(store, path_template.format(drive_id))
        for drive_id in (1, 2)
    ] == [["1;café\\;;;;\n"], ["2;other;;;\n"]]
    assert (
        values(store.read("skipped_snapshot_lists").filter("drive_id = 2"), "prefix")
        == "CE CF CM CN CU CV".split()
    )


def test_snapshot_diff_compares_parsed_values_not_raw_text(spark, data):
    data.add(
        "drive_items",
        {
            "name": "CA010125.txt",
            "content": b"1;same;\xe9\r\n1;edited;a;x\r\n1;gone\r\n1;twice;a\r\n1;;no key",
        },
        {
            "name": "CA020125.txt",
            "content": '1;"same";é;;;;more\n2;edited;a\n1;new\n1;twice;b\n1;twice;a'.encode(),
        },
        {"name": "CC010125.txt", "content": b"1;alone"},
    )
    assert values(
        code_list_snapshot_diff(spark, data.path),
        "record_key",
        "change",
        "changed_fields",
    ) == [
        ("edited", "changed", "code_list_id,entry_date"),
        ("gone", "removed", None),
        ("new", "added", None),
    ]


def test_only_files_reachable_from_root_are_listed(spark, data):
    data.add(
        "drive_items",
        {"item_id": 1, "name": "root", "is_folder": True},
        {"item_id": 2, "name": "a.csv", "is_folder": True, "parent_id": 1},
        {"item_id": 3, "name": "deep.XLS", "parent_id": 2},
        {"item_id": 4, "name": "z.csv", "parent_id": 1},
        {"item_id": 5, "name": "top.xlsx"},
        {"item_id": 6, "name": "under a file.csv", "parent_id": 5},
        {"item_id": 7, "name": "other drive.csv", "parent_id": 1, "drive_id": 2},
        {"item_id": 8, "name": "ring", "is_folder": True, "parent_id": 8},
        {"item_id": 9, "name": "in a ring.csv", "parent_id": 8},
    )
    assert values(
        drive_tabular_files(spark, data.path), "position", "depth", "path"
    ) == [
        (1, 0, "top.xlsx"),
        (2, 1, "root/z.csv"),
        (3, 2, "root/a.csv/deep.XLS"),
    ]


def test_unreadable_workbook_is_quarantined(spark, data, store):
    valid_workbook = make_workbook({"Sheet": {2: [None, 5]}})
    data.add(
        "drive_items",
        {"name": "good.XLSX", "content": valid_workbook},
        {"name": "cut.xlsx", "content": valid_workbook[:99]},
        {"name": "listed.xlsx"},
    )
    assert values(workbook_cells(spark, data.path, store.root)) == [
        (1, 1, 2, 2, "Sheet", "number", "5")
    ]
    assert values(store.read("quarantine/workbooks"), "item_id") == [2]
