import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from glasshouse.plans.revenue.prices import price_quantiles_approx
from glasshouse.plans.revenue.report import revenue_report
from glasshouse.plans.revenue.totals import revenue_cube
from glasshouse.plans.timesheets.hours import hours_per_task
from glasshouse.plans.timesheets.report import timesheet_report
from glasshouse.plans.timesheets.sickness import sickness_monthly_trend, sickness_spells
from glasshouse.plans.timesheets.workbooks import (
    timesheet_workbook_report,
    timesheet_workbook_rows,
)
from tests.support import (
    ELAPSED,
    assert_same_rows,
    read_exported_json,
    records,
    run_sql,
    make_styled_cell,
    read_table_rows,
    values,
    make_workbook,
)


def make_time_entry(task, duration, person="Ann", **fields):
    return {
        "taak": task,
        "duur": {"kind": "text", "value": duration},
        "persoon": person,
        **fields,
    }


def test_revenue_report_exports_expected_json(spark, data, store):
    prices = [10.005, float("nan"), None, *[20.0] * 12]
    data.add(
        "subscriptions",
        *(
            {
                "naam_dienst": "Big",
                "netto_prijs": price,
                "relatietype": " Kweker\xa0",
                "landcode": "NL",
            }
            for price in prices
        ),
        *[
            {
                "naam_dienst": "Small",
                "netto_prijs": 15.0,
                "relatietype": "overig",
                "startdatum": datetime(2025, 1, 31),
            }
        ]
        * 14,
    )
    revenue_report(spark, data.path, store.root, generated_at=datetime(2025, 7, 1, 8))
    [document] = read_exported_json(store, "reports/revenue")
    histogram = document.pop("histogram")
    assert document == {
        "generated_at": "2025-07-01T08:00:00",
        "land_counts": {"NL": 15, "onbekend": 14},
        "dienst_counts": {"Big": 15, "Small": 14},
        "boxplot": {"Big": 13},
        "nieuw_per_maand": {"2025-01": 14, "NaT": 15},
        "totaal_per_relatietype": {
            "kweker": 400_250.01,
            "handelaar": 0,
            "softwareleverancier": 0,
        },
    }
    assert (
        len(histogram["bins"]),
        histogram["bins"][1],
        histogram["freq"][-1],
        sum(histogram["freq"]),
    ) == (31, 10.34, 12, 27)
    assert len(read_exported_json(store, "reports/revenue_box_plot_prices")) == 13


def test_cube_counts_all_contracts_and_distinct_customers_per_group(spark, data):
    def make_contract(customer_gln, country, relation_type, year, price):
        return {
            "subscription_id": 1,
            "relatie_gln": customer_gln,
            "landcode": country,
            "relatietype": relation_type,
            "startdatum": year and datetime(year, 1, 1),
            "netto_prijs": price,
        }

    # The contracts are synthetic and all share the same subscription_id.
    duplicate_contract = make_contract("A", "NL", "kweker", 2024, 10.005)
    data.add(
        "subscriptions",
        duplicate_contract,
        make_contract("A", "NL", " Kweker\xa0", 2025, 5.0),
        {"subscription_id": 1},
    )
    data.add(
        "subscriptions",
        duplicate_contract,
        make_contract("A", "DE", "handelaar", 2024, -1.0),
        make_contract("", "NL", "", 2024, float("nan")),
        make_contract("B", "*", "*", None, float("inf")),
        make_contract(None, "onbekend", None, None, 2.0),
    )
    rows = records(revenue_cube(spark, data.path))
    assert_same_rows(rows, run_sql(data.path, "revenue_cube"))
    assert {tuple(row.values()) for row in rows} >= {
        (0, "NL", "kweker", "2024", 2, 1, Decimal("20.02")),
        (0, "onbekend", "onbekend", "NaT", 2, 0, 2),
        (1, "NL", "kweker", "*", 3, 1, Decimal("25.02")),
        (3, "*", "*", "*", 1, 1, 0),
        (6, "*", "*", "2024", 4, 2, Decimal("19.02")),
        (7, "*", "*", "*", 8, 3, Decimal("26.02")),
    }


def test_cube_is_empty_without_contracts_and_has_all_grouping_sets_without_customers(
    spark, data
):
    data.add("subscriptions")
    assert values(revenue_cube(spark, data.path)) == []
    data.add("subscriptions", {})
    actual = values(
        revenue_cube(spark, data.path), "rolled_up", "contracts", "customers", "revenue"
    )
    assert actual == [(grouping_id, 1, 0, 0) for grouping_id in range(8)]


def test_revenue_overflow_propagates_null_to_subtotals(spark, data):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    data.add(
        "subscriptions",
        *[{"landcode": "NL", "netto_prijs": 9e15}] * 2,
        {"landcode": "DE", "netto_prijs": 1.0},
    )
    assert set(
        values(revenue_cube(non_ansi_spark, data.path), "country", "revenue")
    ) == {("*", None), ("NL", None), ("DE", 1)}


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    prices = defaultdict(list)
    for row in read_table_rows(data_dir, "subscriptions"):
        if row["netto_prijs"] is not None and math.isfinite(row["netto_prijs"]):
            prices["all", "*"].append(row["netto_prijs"])
            prices[
                "country", "onbekend" if row["landcode"] is None else row["landcode"]
            ].append(row["netto_prijs"])
    estimates = values(price_quantiles_approx(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(group_prices)) for group, group_prices in prices.items()
    )
    for scope, country, count, *percentiles in estimates:
        sorted_prices = sorted(prices[scope, country])
        for quantile, price in zip([0.05, 0.25, 0.5, 0.75, 0.95], percentiles):
            ranks = range(
                bisect_left(sorted_prices, price) + 1,
                bisect_right(sorted_prices, price) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_timesheet_report_exports_expected_json(spark, data, store):
    data.add(
        "time_entries",
        make_time_entry("Ziekteverlof", "12h"),
        make_time_entry("Beheer", "199h 59m 42s", "Bo"),
        make_time_entry(None, "88h 18s", None),
        make_time_entry("OVERWERK", "unreadable", "Bo"),
        make_time_entry(None, "-", None, report_id=2),
    )
    assert values(timesheet_report(spark, data.path, store.root)) == [
        (1, 300, 12, 12, 0, 200, 4, "oranje", "oranje"),
        (2, 0, 0, 0, 0, 0, 0, "groen", "groen"),
    ]
    document, no_task_document = sorted(
        read_exported_json(store, "reports/timesheets"),
        key=lambda doc: doc["report_id"],
    )
    assert list(document["per_task"].items()) == [
        ("Beheer", 200),
        ("Ziekteverlof", 12),
        ("OVERWERK", 0),
    ]
    assert [
        (panel["key"], panel["color"], panel.get("per_person"))
        for panel in document["panels"]
    ] == [
        ("ziekteverzuim", "oranje", [{"name": "Ann", "hours": 12}]),
        ("verlof", "groen", [{"name": "Ann", "hours": 12}]),
        ("overuren", "oranje", [{"name": "Bo", "hours": 0}]),
        (
            "per_persoon_totaal",
            "groen",
            [{"name": "Bo", "hours": 199.995}, {"name": "Ann", "hours": 12}],
        ),
        ("totale_uren_per_taak", "groen", None),
    ]
    assert (no_task_document["per_task"], len(no_task_document["panels"])) == ({}, 5)


def test_timesheet_report_is_single_record_for_large_team(spark, data, store):
    data.add(
        "time_entries",
        *(
            make_time_entry("Beheer", "1h", f"Person {number}")
            for number in range(20_001)
        ),
    )
    timesheet_report(spark, data.path, store.root)
    [document] = read_exported_json(store, "reports/timesheets")
    assert (
        document["per_task"] == {"Beheer": 20_001}
        and len(document["panels"][3]["per_person"]) == 20_001
    )


def test_tasks_are_ranked_by_exact_total_hours(spark, data):
    data.add(
        "time_entries",
        make_time_entry("B", "0.1h"),
        make_time_entry("B", "0.2h"),
        make_time_entry("A", "0.3h"),
        make_time_entry("C", "1081s"),
        make_time_entry("D", "450s"),
    )
    assert values(hours_per_task(spark, data.path), "position", "taak", "hours") == [
        (1, "C", 0.3),
        (2, "A", 0.3),
        (3, "B", 0.3),
        (4, "D", 0.12),
    ]


def test_weekend_does_not_split_sick_leave_period(spark, data):
    friday = date(2025, 2, 28)
    monday = date(2025, 3, 3)
    wednesday = date(2025, 3, 5)
    data.add(
        "time_entries",
        *(make_time_entry("Ziek", "8h", datum=day) for day in (friday, monday, monday)),
        make_time_entry("ziek", "?", datum=wednesday),
    )
    assert values(sickness_spells(spark, data.path)) == [
        ("Ann", friday, monday, 1, 2, 24),
        ("Ann", wednesday, wednesday, 2, 1, 0),
    ]


def test_sickness_trend_rolling_window_uses_calendar_months(spark, data):
    data.add(
        "time_entries",
        *(
            make_time_entry(task, "1h", datum=date(2025, month, 1))
            for task, month in [("Ziek", 1), ("Werk", 3), ("Werk", 4)]
        ),
    )
    trend = values(
        sickness_monthly_trend(spark, data.path), "month", "sick_pct_3m", "color"
    )
    assert trend == [
        ("2025-01", 100, "rood"),
        ("2025-03", 50, "groen"),
        ("2025-04", 0, "groen"),
    ]


def test_timesheet_workbooks_are_assigned_parse_status(spark, data, store):
    header = {
        1: ["Taak"],
        9: ["Taak", None, "Naam", "Unnamed: 3"],
        10: ["x", "Duur", "y", "Medewerker"],
    }
    sheets = [
        {
            **header,
            11: ["Ziek", make_styled_cell(1.5, ELAPSED), "not preferred", "Ann"],
            13: [None, 7.5],
        },
        header,
        {9: ["Taak"], 11: ["Ziek"]},
        {9: ["Duur"], 11: ["1h"]},
    ]
    data.add(
        "drive_items",
        *(
            {"name": "Rapport 1.xlsx", "content": make_workbook({"Rapport": rows})}
            for rows in sheets
        ),
        {"name": "Rapport 2.xlsx"},
    )
    assert values(timesheet_workbook_rows(spark, data.path)) == [
        (1, 11, "Ann", "Ziek", 36),
        (1, 13, None, None, None),
    ]
    assert values(timesheet_workbook_report(spark, data.path, store.root)) == [
        (1, "ok", 2, 1, 36, 36, 100, "groen", "rood"),
        (2, "empty", 0, 0, 0, 0, 0, "groen", "groen"),
        *(
            (item_id, status, *[None] * 7)
            for item_id, status in [
                (3, "no_duration"),
                (4, "no_task"),
                (5, "unreadable"),
            ]
        ),
    ]
    documents = read_exported_json(store, "reports/timesheet_workbooks")
    assert sorted(
        (doc["item_id"], doc["per_task"], len(doc["panels"])) for doc in documents
    ) == [
        (1, {"Ziek": 36}, 5),
        (2, {}, 0),
    ]
    assert values(store.read("quarantine/timesheet_workbooks"), "item_id") == [3, 4, 5]
