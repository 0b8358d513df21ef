"""Tests for the registry jobs. All companies and identifiers are synthetic."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from glasshouse.layouts import REGISTRY_CELLS
from glasshouse.operators.shapes import MissingColumnsError
from glasshouse.plans.registry.cleaning import (
    GLN,
    KVK,
    REQUIRED_COLUMNS,
    company_registry_clean,
    location_registry_split,
    registry_field_findings,
)
from glasshouse.plans.registry.customers import subscription_registry_check
from glasshouse.plans.registry.master import registry_history, registry_master_upsert
from glasshouse.plans.registry.quality import registry_distinct_approx
from tests.support import (
    InputDataBuilder,
    read_exported_json,
    read_table_rows,
    values,
    make_workbook,
)

COMPANY_GLN = "9520000000004"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_change_record(change_time, name, **cells):
    return {
        GLN: COMPANY_GLN,
        "change_date_time": change_time,
        "company_name": name,
        **cells,
    }


def test_companies_are_validated_before_and_after_cleaning(spark, data, store):
    data.add(
        "registry_rows",
        {"fh_registration_nr": "007", "expiry_date": "so;on", "sector_code": "xx"},
        {"fh_registration_nr": "007", KVK: "12345678.0", "company_role_code": "12"},
        {
            "fh_registration_nr": "007",
            "delivery_id": 2,
            GLN: "",
            "street_name": "",
            "street_number": " ",
            "city_name": "X",
        },
    )
    cleaned_df = company_registry_clean(spark, data.path, store.root)
    assert values(cleaned_df.drop("delivery_id", GLN, "company_name")) == [
        (1, "1", None, None, 1, True, 0),
        (2, "1", "007", None, 1, True, 2),
        (3, "1", "007", None, 1, False, 0),
    ]
    assert values(store.read("company_findings"), "row_id", "field", "rule") == [
        (1, "expiry_date", "delimiter"),
        (1, "fh_registration_nr", "duplicate"),
        (2, KVK, "kvk"),
        (2, "company_role_code", "length"),
        (2, "company_role_code", "type"),
        (2, "fh_registration_nr", "duplicate"),
        (3, "postal_identification_code", "required"),
    ]


def test_field_validation_counts_code_points_and_accepts_unicode_digits(spark, data):
    cells = ["１２３４５６７８", "12345678.0", ".0", "1.0.0", "123\n", "123456789"]
    data.add(
        "registry_rows",
        *({KVK: cell, "source_row": 7, "country_name_code": "𝒶é€"} for cell in cells),
        {KVK: "x", "feed": "other"},
    )
    assert values(registry_field_findings(spark, data.path), "row_id", "message") == [
        (4, f"{KVK}[row 7]: invalid (N): '1.0'"),
        (5, f"{KVK}[row 7]: invalid (N): '123\n'"),
        (6, f"{KVK}[row 7]: length 9 > 8"),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(company_registry_clean, "companies"), (location_registry_split, "locations")],
)
def test_only_required_columns_must_be_present(
    spark, data, store, tmp_path, job, table
):
    data.add("registry_rows", {}, {"feed": "location"}, without=["coc_branch_number"])
    assert job(spark, data.path, store.root).count() == 1
    assert set(REGISTRY_CELLS) <= set(store.read(table).columns)
    incomplete_data = InputDataBuilder(tmp_path / "lacking")
    incomplete_data.add("registry_rows", {}, without=["street_number", "expiry_date"])
    with pytest.raises(MissingColumnsError, match="street_number, expiry_date"):
        job(spark, incomplete_data.path)


def test_location_default_applies_only_when_column_is_empty_for_entire_delivery(
    spark, data, store
):
    rows = [(1, None, None), (1, "", ""), (2, None, "20991231"), (2, " ", None)]
    columns = ("delivery_id", "postal_identification_code", "expiry_date")
    data.add(
        "registry_rows",
        *({"feed": "location", **dict(zip(columns, row))} for row in rows),
        {"postal_identification_code": "1"},
    )
    locations_df = location_registry_split(spark, data.path, store.root)
    assert values(locations_df, "row_id", "postal_identification_code", "status") == [
        (1, "0", "in"),
        (2, "0", "uit"),
        (3, None, "uit"),
        (4, " ", "in"),
    ]
    assert (
        spark.read.parquet(f"{store.folders('locations')[0]}/status=uit").count() == 2
    )


@pytest.fixture
def two_days(data):
    file_stems = [
        "bedrijfscoderingen_20250303",
        "locatiecoderingen_20250303",
        "BEDRIJFSCODERINGEN_20250304",
        "locatiecoderingen_20250304",
    ]
    data.add(
        "drive_items",
        *(
            {"name": f"{name}.xlsx"}
            for name in [
                *file_stems,
                "locatiecoderingen_20250305",
                "bedrijfscoderingen_20250230",
            ]
        ),
    )
    data.add(
        "registry_rows",
        {"delivery_id": 1, KVK: "x"},
        {"delivery_id": 1, KVK: "y", "source_row": 25_000},
        {"delivery_id": 2, "feed": "location", "expiry_date": "20250101"},
        {"delivery_id": 3},
    )
    return data


def test_late_arriving_row_does_not_overwrite_newer_record(spark, data, store):
    data.add(
        "registry_rows",
        make_change_record("202406010000", "newest", delivered_at=datetime(2024, 6, 1)),
        make_change_record("2024", "no time"),
        {GLN: f"{COMPANY_GLN} "},
    )
    registry_master_upsert(spark, data.path, store.root)
    data.add(
        "registry_rows",
        make_change_record("202401010000", "late"),
        make_change_record("202401010000", "other", **{GLN: "9520000000011"}),
    )
    for _ in range(2):
        assert values(
            registry_master_upsert(spark, data.path, store.root), "company_name"
        ) == ["newest", "other"]
    assert values(store.read("quarantine/registry_rows"), "row_id", "reason") == [
        (2, "change time is not 12 digits"),
        (3, "GLN is not 13 digits"),
    ]


def test_history_orders_late_arriving_rows_by_change_time(spark, data, store):
    times = [f"20240{month}010000" for month in range(1, 6)]
    data.add(
        "registry_rows",
        *(
            make_change_record(times[index], name)
            for index, name in [(0, None), (1, None), (4, None), (2, ""), (3, "")]
        ),
    )
    registry_history(spark, data.path, store.root)
    assert values(
        store.read("registry_history"),
        "version",
        "company_name",
        "valid_from",
        "valid_to",
        "row_count",
    ) == [
        (1, None, times[0], times[2], 2),
        (2, "", times[2], times[4], 2),
        (3, None, times[4], None, 1),
    ]


def test_contracts_join_registry_as_of_start_date(spark, data):
    data.add(
        "registry_rows",
        make_change_record("202503032359", "first"),
        make_change_record("202503032400", "second", expiry_date=""),
    )
    contract_starts = [
        (COMPANY_GLN, 2),
        (COMPANY_GLN, 3),
        (COMPANY_GLN, 4),
        (COMPANY_GLN, None),
        ("9520000000011", None),
        (" ", 3),
    ]
    data.add(
        "subscriptions",
        *(
            {"relatie_gln": gln, "startdatum": day and datetime(2025, 3, day)}
            for gln, day in contract_starts
        ),
    )
    assert [
        row[1:] for row in values(subscription_registry_check(spark, data.path))
    ] == [
        ("not_yet_known", None, None),
        ("active", 1, "first"),
        ("expired", 2, "second"),
        ("no_start", None, None),
        ("unknown", None, None),
        ("no_gln", None, None),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    glns = defaultdict(list)
    for row in read_table_rows(data_dir, "registry_rows"):
        if len(gln := row[GLN] or "") == 13 and gln.isascii() and gln.isdigit():
            glns[row["feed"], f"{row['delivered_at']:%Y-%m}"].append(gln)
    estimates = values(registry_distinct_approx(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group_glns)) for key, group_glns in glns.items()
    )
    cumulative_glns = defaultdict(set)
    for feed, month, _, *approx_counts in estimates:
        cumulative_glns[feed].update(glns[feed, month])
        assert approx_counts == pytest.approx(
            [len(set(glns[feed, month])), len(cumulative_glns[feed])], rel=0.05, abs=2
        )


def test_new_month_incrementally_updates_stored_sketches(spark, data, store, tmp_path):
    data.add("registry_rows", {GLN: COMPANY_GLN}, {GLN: "9520000000011"})
    registry_distinct_approx(spark, data.path, store.root)
    april_data = InputDataBuilder(tmp_path / "april")
    april_data.add(
        "registry_rows",
        *(
            {GLN: gln, "delivered_at": datetime(2025, 4, 1)}
            for gln in (COMPANY_GLN, "9520000000028")
        ),
        {GLN: COMPANY_GLN},
    )
    estimates_df = registry_distinct_approx(
        spark, april_data.path, store.root, first_month=date(2025, 4, 15)
    )
    assert values(estimates_df) == [
        ("company", "2025-03", 2, 2, 2),
        ("company", "2025-04", 2, 2, 3),
    ]
