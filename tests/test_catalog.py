"""Tests for the catalog jobs. All products and corrupt files are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from glasshouse.plans.catalog.classification import (
    brick_rule_coverage,
    catalog_classify_products,
)
from glasshouse.plans.catalog.exports import (
    catalog_code_list_export,
    hierarchy_code_lists,
)
from glasshouse.plans.catalog.loading import (
    catalog_header_map,
    catalog_lookup_load,
    catalog_workbook_load,
)
from glasshouse.plans.catalog.per_drive import catalog_workbook_classification
from glasshouse.plans.catalog.rules import BrickRules
from glasshouse.plans.catalog.taxonomy import plant_taxonomy
from glasshouse.plans.catalog.updates import (
    product_api_upsert,
    product_reclassification,
)
from glasshouse.plans.code_lists.snapshots import code_list_snapshot_load
from glasshouse.sources.tables import column_names, read_table
from tests.support import (
    read_exported_csv,
    read_exported_files,
    get_physical_plan,
    recorded_plans,
    values,
    make_workbook,
)

# Each rule is the first match for at least one product. Fields: group, plant, name, expected brick, expected rule.
PRODUCTS = [
    (1, "rose", None, 101, 1),
    (2, "tulip", None, 101, 2),
    (1, "tulip", "Rosa canina", 105, 3),
    (3, "bare", None, 105, 4),
    (2, "unknown", "Rosa canina Red", 101, 5),
    (1, None, "Iris alba", 106, 6),
    (4, "rose", "Iris alba", 107, 7),
    (10_699_999, "rose", "Rosa canina", 10_006_502, 8),
    (10_700_000, None, None, 10_006_547, 8),
    (20_000_000, None, None, 10_006_547, 8),
    (20_000_001, None, None, 10_006_679, 8),
    (None, None, 'a;"b"', 10_006_547, 8),
]
LOOKUPS = {
    "plants": [
        ("rose", "r", "c"),
        ("rose", "r", "c"),
        ("tulip", "t", None),
        ("bare", "r", "none"),
    ],
    "genera": [("r", "Rosa"), ("t", "Tulipa")],
    "species": [("rose", "c", "canina")],
    "product_groups": [
        (1, 1),
        (2, 9, None, None, 107),
        (2, 1, "Rosa canina"),
        (3, 1, "Iris alba", "Tulipa"),
        (4, None, "Rosa canina", None, 107),
        (10_000_000, 1, None, None, None, "segment"),
    ],
    "bricks": [
        (101, 1, "Rosa canina", "GS"),
        (None, 1, "Tulipa ", "GS"),
        (102, 1, "Rosa", "GS"),
        (103, None, "Rosa canina", "GS"),
        (109, 1, "Tulipa", "G"),
        (105, 1, "Tulipa", "G"),
        (106, None, "Iris", "G"),
    ],
}


@pytest.fixture
def catalog(data):
    data.add(
        "products",
        *(dict(zip(column_names("products")[1:4], product)) for product in PRODUCTS),
    )
    for table, rows in LOOKUPS.items():
        data.add(table, *(dict(zip(column_names(table), row)) for row in rows))
    return data


def make_api_page(list_name, *records, **overrides):
    return {"list_name": list_name, "body": json.dumps({"value": records}), **overrides}


def test_classification_selects_lowest_code_of_first_matching_rule(
    spark, catalog, store
):
    expected = [
        (product_id, *product[3:])
        for product_id, product in enumerate(PRODUCTS, start=1)
    ]
    assert (
        values(catalog_classify_products(spark, catalog.path, store.root)) == expected
    )
    assert store.read("classified_products").columns == [
        *column_names("products"),
        "brick_code",
        "matched_rule",
    ]
    assert (6, "Iris alba", "Iris", 1) in values(store.read("product_name_keys"))
    assert values(spark.table("plant_taxonomy"), "genus_species") == [
        "Rosa ",
        "Rosa canina",
        "Rosa canina",
        "Tulipa ",
    ]


def test_coverage_counts_ambiguous_and_overridden_matches(spark, catalog):
    coverage = values(brick_rule_coverage(spark, catalog.path))
    assert coverage[2] == (3, 2, 1, 1, 1, 1 / 12)


def test_export_writes_each_stored_list_and_overwrites_on_rerun(spark, catalog, store):
    catalog.add(
        "fetched_pages",
        make_api_page(
            "FeatureType", {"kenmerktype_id": "K", "omschrijving": "BloemKLEUR"}
        ),
        make_api_page(
            "FeatureValue",
            {
                "kenmerktype_id": "K",
                "kenmerkwaarde_id": "001",
                "omschrijving": "rood; wit",
            },
        ),
        make_api_page(
            "FeatureValue",
            {"kenmerktype_id": "K", "kenmerkwaarde_id": "of another fetch"},
            fetch_id=2,
        ),
    )
    catalog.add("drive_items", {"name": "CA010125.txt", "content": b"15;1;snijbloemen"})
    code_list_snapshot_load(spark, catalog.path, store.root)
    for _ in range(2):
        lines_df = catalog_code_list_export(
            spark, catalog.path, store.root, run_date=date(2025, 1, 31)
        )

    def read_exported_lines(list_number):
        return sorted(
            "".join(
                read_exported_files(store, f"exports/C{list_number}_20250131.txt")
            ).splitlines()
        )

    assert read_exported_lines(15) == ["1;snijbloemen;;;"]
    assert read_exported_lines(20) == ["001;rood\\; wit" + ";" * 10]
    assert read_exported_lines(30) == ["10000000;segment;;;"]
    assert '12;;;a\\;\\"b\\";;;;10006547' in read_exported_lines(39)
    assert read_exported_lines(39) == values(
        lines_df.filter("list_number = 39"), "line"
    )


def test_export_reports_lists_with_missing_source_table(spark, catalog, store):
    catalog.add("fetched_pages")
    catalog_code_list_export(spark, catalog.path, store.root)
    assert len(values(store.read("skipped_code_lists"))) == 7
    assert not store.exists("exports/C15_20250630.txt")


def test_loaded_workbooks_and_lookups_can_be_classified_and_exported(
    spark, data, store
):
    sheets = {
        "Gewas": {3: ["Gewas ID", "Geslacht ID", "Soort ID"], 4: [7, 8, 9]},
        "Geslacht": {3: ["Geslacht ID", "Naam"], 4: [8, "Rosa"]},
        "Soort": {3: ["Gewas ID", "Soort ID", "Naam"], 4: [7, 9, "canina"]},
        "Product": {3: ["ProductID", "Groepscode", "Gewas ID"], 4: [1, 5, 7]},
    }
    files = {
        "Catalogus_1.xlsx": make_workbook(sheets),
        "_import_Groups_With_Genus_Species.txt": b"Group_code;GPC_application\n5;1",
        "_import_Bricks_With_Genus_Species.txt": b"Brick_code;GPC_application;Genus_species;Match_on_x\n101;1;Rosa;G",
    }
    data.add(
        "drive_items",
        *({"name": name, "content": content} for name, content in files.items()),
    )
    catalog_workbook_load(spark, data.path, store.root)
    catalog_lookup_load(spark, data.path, store.root)
    lines_df = catalog_code_list_export(spark, store.root, store.root)
    assert values(lines_df, "list_number", "line") == [
        (33, "101;;;;"),
        (39, "1;5;7;;;;;101"),
    ]


def test_workbook_load_stores_all_named_columns(spark, data, store):
    sheets = {
        "Gewas": {3: ["Variëteit oud"], 4: ["Alba"]},
        "Product": {3: ["Status", "Registratie autoriteit"], 4: ["a", "b"]},
    }
    data.add(
        "drive_items", {"name": "Catalogus_1.xlsx", "content": make_workbook(sheets)}
    )
    assert values(catalog_workbook_load(spark, data.path, store.root), "status") == [
        "loaded"
    ]
    assert values(store.read("plants"), "variëteit_oud") == ["Alba"]
    assert values(store.read("products"), "status (sheet)", "registrar_id") == [
        ("a", "b")
    ]


def test_drives_with_conflicting_lookups_are_classified_independently(
    spark, data, store
):
    def make_drive_items(drive_id, brick_code, *extra_headers, missing_sheet=None):
        sheets = {
            "Gewas": {3: ["Gewas ID", "Geslacht ID"], 4: [7, 8]},
            "Geslacht": {3: ["Geslacht ID", "Naam"], 4: [8, "Rosa"]},
            "Soort": {},
            "Product": {
                3: ["Codelijst", "ProductID", "Groepscode", "Gewas ID", *extra_headers],
                4: [1, "01", 5, 7, "a;"],
                5: [1, "x"],
            },
        }
        files = {
            "Catalogus_old.xlsx": b"superseded",
            "Catalogus_new.xlsx": make_workbook(
                {name: rows for name, rows in sheets.items() if name != missing_sheet}
            ),
            "_import_Groups_With_Genus_Species.txt": b"Group_code;GPC_application\n5;1",
            "_import_Bricks_With_Genus_Species.txt": (
                f"Brick_code;GPC_application;Genus_species;Match_on_x\n{brick_code};1;Rosa;G".encode()
            ),
        }
        return [
            {"drive_id": drive_id, "name": name, "content": content}
            for name, content in files.items()
        ]

    data.add(
        "drive_items", *make_drive_items(1, 101, "Genus"), *make_drive_items(2, 102)
    )
    data.add(
        "drive_items",
        *make_drive_items(3, 100, missing_sheet="Soort"),
        *make_drive_items(4, 100)[:3],
    )
    data.add("catalog_drive_items", *make_drive_items(1, 103))
    products_df = catalog_workbook_classification(spark, data.path, store.root)
    assert values(
        products_df.filter("status = 'loaded'"),
        "source",
        "drive_id",
        "brick_code",
        "matched_rule",
    ) == [
        ("catalog_drive_items", 1, 103, 3),
        ("drive_items", 1, 101, 3),
        ("drive_items", 2, 102, 3),
    ]
    assert (
        values(products_df.filter("status = 'rejected'"), "row_no", "brick_code")
        == [(5, None)] * 3
    )
    assert values(store.read("quarantine/drive_products"), "product_id") == ["x"] * 3
    assert values(store.read("drive_catalog/products"), "genus") == ["", "", "a;"]
    failures = values(store.read("drives_without_catalog"), "drive_id", "reason")
    assert failures == [(3, "missing sheet"), (4, "no bricks file")]
    partition_prefix = "exports/drive_catalogs_20250630/source=drive_items/drive_id="
    assert read_exported_files(store, f"{partition_prefix}1") == [
        "101;;;;\n",
        "1;5;7;a\\;;101\n",
    ]
    assert read_exported_files(
        store, f"{partition_prefix}2/file_name=C39_20250630.txt"
    ) == ["1;5;7;102\n"]


@pytest.mark.usefixtures("as_if_large")
def test_large_lookups_do_not_recompute_upstream_joins(spark, catalog):
    rules = BrickRules.read(spark, catalog.path)
    with recorded_plans(spark) as plans:
        classified_df = rules.classify(read_table(spark, catalog.path, "products"))
    assert (
        "".join([*plans, get_physical_plan(classified_df)]).count("SortMergeJoin") == 4
    )
    assert values(classified_df, "brick_code", "matched_rule") == sorted(
        product[-2:] for product in PRODUCTS
    )


def test_plants_with_null_join_keys_do_not_skew_partitions(spark, data):
    data.add("plants", *[{"genus_id": "r"}] * 1000)
    data.add("genera", {"genus_id": "r"})
    data.add("species", *[{}] * 500)
    partition_sizes = values(
        plant_taxonomy(spark, data.path).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 500_000 and max(partition_sizes) < 150_000


def test_existing_code_list_is_not_overwritten(spark, catalog, store):
    original_rows = values(hierarchy_code_lists(spark, catalog.path, store.root))
    catalog.add("product_groups", {"group_code": 20_000_000})
    assert (
        values(hierarchy_code_lists(spark, catalog.path, store.root)) == original_rows
    )


def test_product_upsert_is_idempotent(spark, data, store):
    data.add(
        "products",
        {"change_date_time": "202501010000", "combined_product": "stored"},
        {"combined_product": "undated"},
    )
    data.add(
        "fetched_pages",
        make_api_page("Product", {"product_id": 9, "change_date_time": "202501010000"}),
        make_api_page(
            "Product",
            {
                "product_id": 1,
                "change_date_time": "202501010000",
                "combined_product": "no newer",
            },
            {"product_id": 2, "change_date_time": "202402020000", "group": {"code": 7}},
            {"product_id": 2, "change_date_time": "202401010000", "group": {"code": 6}},
            {"product_id": 3, "change_date_time": "202401010000", "group": None},
            {"product_id": 4, "change_date_time": "soon"},
            {"change_date_time": "202401010000"},
            "not a record",
        ),
    )
    columns = ("product_id", "group_code", "combined_product")
    expected = [(1, None, "stored"), (2, 7, None), (3, None, None)]
    first_run_df = product_api_upsert(spark, data.path, store.root)
    assert values(first_run_df, *columns, "action") == [
        (*row, action) for row, action in zip(expected, ["kept", "updated", "inserted"])
    ]
    assert (
        values(product_api_upsert(spark, data.path, store.root), "action")
        == ["kept"] * 3
    )
    assert values(store.read("current_products"), *columns) == expected
    assert values(store.read("quarantine/product_records"), "record_no") == [5, 6]


def test_reclassification_publishes_only_brick_changes(spark, catalog, store):
    def make_record(product_id, group_code, name):
        return {
            "product_id": product_id,
            "group": {"code": group_code},
            "combined_product": name,
            "change_date_time": "202501010000",
        }

    catalog.add(
        "fetched_pages",
        make_api_page(
            "Product",
            make_record(1, 1, "Rosa canina"),
            make_record(2, 4, None),
            make_record(99, 4, None),
        ),
    )
    expected_changes = [(2, "moved", 101, 2, 107, 7), (99, "new", None, None, 107, 7)]
    assert (
        values(product_reclassification(spark, catalog.path, store.root))
        == expected_changes
    )
    stored_rows = values(
        store.read("classified_products"), "product_id", "brick_code", "matched_rule"
    )
    assert (
        stored_rows[:3] == [(1, 101, 5), (2, 107, 7), (3, 105, 3)]
        and len(stored_rows) == len(PRODUCTS) + 1
    )
    assert len(read_exported_csv(store, "exports/brick_changes")) == 2


def test_workbook_load_reads_folder_and_quarantines_invalid_input(
    spark, tmp_path, store
):
    folder = tmp_path / "drop box"
    folder.mkdir()
    product_rows = {
        3: [" Product-ID*", "Groepscode", "Gewas ID"],
        4: [1, " 012.0", "007"],
        6: ["2x", 5],
        7: [None, " "],
    }
    sheets = {
        "Product": product_rows,
        "Soort": {3: ["Naam"], 4: ["canina"]},
        "Geslacht": {3: ["Naam", "Latijnse geslachtsnaam"], 4: ["a"]},
    }
    (folder / "Catalogus_1.xlsx").write_bytes(make_workbook(sheets))
    (folder / "Catalogus_2.xlsx").write_bytes(make_workbook(sheets)[:200])
    (folder / "catalogus_3.xlsx").write_bytes(make_workbook(sheets))

    result_df = catalog_workbook_load(spark, str(folder), store.root, loose_files=True)
    assert values(result_df.drop("item_id")) == [
        (4, 1, 12, "007", "", "loaded"),
        (6, None, 5, "", "", "rejected"),
        (7, None, None, "", "", "loaded"),
    ]
    assert values(store.read("products"), "row_no") == [4, 7]
    assert values(store.read("species"), "latin_species_name") == ["canina"]
    assert store.read("genera").isEmpty()
    assert values(
        store.read("quarantine/catalog_products"), "product_id", "group_code"
    ) == [("2x", "5")]
    (_, workbook_error), *sheet_errors = values(
        store.read("quarantine/catalog_sheets"), "sheet", "reason"
    )
    assert "not a readable workbook" in workbook_error
    assert sheet_errors == [
        ("Geslacht", "colliding headers"),
        ("Gewas", "missing sheet"),
    ]
    assert values(
        catalog_header_map(spark, str(folder), loose_files=True).filter("collides"),
        "col_no",
    ) == [1, 2]


def test_lookup_load_reads_underscore_prefixed_files(spark, tmp_path, store):
    for drive, bricks_content in {
        "a 100%": b"Brick_code; Match on x\r\n\r\n12.0;GS\r\nn.b.",
        "b": b"\xff",
    }.items():
        (tmp_path / "drives" / drive).mkdir(parents=True)
        (
            tmp_path / "drives" / drive / "_import_Bricks_With_Genus_Species.txt"
        ).write_bytes(bricks_content)
    groups_path = tmp_path / "drives/b/_import_Groups_With_Genus_Species.txt"
    groups_path.write_text('genus-species_name;Group_code;group_code\n"a;\nb";1;2')

    catalog_lookup_load(spark, f"{tmp_path}/drives/*", store.root, loose_files=True)
    assert values(store.read("bricks"), "record_no", "brick_code", "match_on_x") == [
        (1, 12, "GS"),
        (2, None, ""),
    ]
    assert values(
        store.read("product_groups"), "group_code", "genusspecies_name", "genus_name"
    ) == [(1, "a;\nb", "")]
    assert values(store.read("quarantine/lookup_files"), "reason") == ["invalid UTF-8"]
