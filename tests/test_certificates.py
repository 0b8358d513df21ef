"""Tests for the certificate jobs. All operators and certificates are synthetic."""

from datetime import date, datetime

from glasshouse.plans.certificates.extraction import (
    certificate_extract,
    certificate_page_audit,
)
from glasshouse.plans.certificates.register import (
    certificate_activity_counts,
    certificate_company_match,
    certificate_register,
)
from glasshouse.plans.registry.cleaning import GLN
from tests.samples import make_certificate_row, make_certificate_page
from tests.support import values


def test_operator_text_is_parsed_into_fields(spark, data):
    cases = {
        "Acme\r\nMain 1\n 1000 Town\n&nbsp;\nNetherlands\n\nNo": (
            "Acme",
            "Main 1 1000 Town",
            "Netherlands",
            "No",
        ),
        "Acme\n\nSpain\n\nSpain\nAcme": ("Acme", "", "Spain", ""),
        "Acme\nMain 1\n\nSpain\n\n": ("Acme", "", "", "Spain"),
        "Acme": ("Acme", "", "", ""),
        " ": ("", "", "", ""),
    }
    data.add(
        "fetched_pages",
        make_certificate_page(
            *(make_certificate_row("A", operator_text) for operator_text in cases)
        ),
    )
    parsed_rows = values(
        certificate_extract(spark, data.path),
        "row_no",
        "bedrijfsnaam",
        "adres",
        "land",
        "groep_exploitanten",
    )
    assert [row[1:] for row in parsed_rows] == list(cases.values())


def test_all_pages_are_audited_and_malformed_input_is_quarantined(spark, data, store):
    data.add(
        "fetched_pages",
        make_certificate_page(
            ["too", "short"], [], [*make_certificate_row("A"), "an eighth cell"]
        ),
        make_certificate_page(),
        make_certificate_page(body="<p>Closed"),
        make_certificate_page(body=None),
    )
    expected_audit = [
        (1, "ok", 1, 1),
        (2, "empty", 0, 0),
        (3, "no_table", 0, 0),
        (4, "no_body", 0, 0),
    ]
    assert values(certificate_page_audit(spark, data.path)) == expected_audit
    assert values(
        certificate_extract(spark, data.path, store.root), "page_id", "row_no"
    ) == [(1, 2)]
    assert (
        len(store.read("raw_certificates").columns),
        len(store.read("certificates").columns),
    ) == (2 + 7, 2 + 11)
    quarantined_rows = values(
        store.read("quarantine/certificate_pages"), "page_id", "row_no", "reason"
    )
    assert quarantined_rows == [
        (1, 1, "short_row"),
        (3, None, "no_table"),
        (4, None, "no_body"),
    ]


def test_register_keeps_latest_listing_per_certificate(spark, data, store):
    expiry_dates = {
        "A": "29/06/2025",
        "B": "30/06/2025",
        "C": "28/09/2025",
        "D": "29/09/2025",
        "E": "1/7/2025",
        "": "01/01/2030",
    }
    data.add(
        "fetched_pages",
        make_certificate_page(
            *(
                make_certificate_row(reference, expires_on=expiry)
                for reference, expiry in expiry_dates.items()
            )
        ),
        make_certificate_page(
            make_certificate_row("A", expires_on="01/01/2030"),
            fetched_at=datetime(2024, 1, 1),
        ),
    )
    expected = list(
        zip("ABCDE", ["expired", "expiring", "expiring", "valid", "unknown"])
    )
    for _ in range(2):
        register_df = certificate_register(
            spark, data.path, store.root, run_date=date(2025, 6, 30)
        )
        assert values(register_df, "reference", "status") == expected


def test_activities_are_deduplicated_per_certificate(spark, data):
    data.add(
        "fetched_pages",
        make_certificate_page(
            make_certificate_row("A", activities=[" Import", "Import, import", " "]),
            make_certificate_row("B"),
        ),
    )
    counts = values(
        certificate_activity_counts(spark, data.path),
        "country",
        "activity",
        "certificates",
    )
    assert counts == [
        ("onbekend", "Import", 1),
        ("onbekend", "import", 1),
        ("onbekend", "none", 1),
    ]


def test_postcode_in_address_confirms_company_name_match(spark, data):
    companies = [
        ("Acme B.V.", "9999 ZZ"),
        ("ACME BV", "1234ab"),
        ("Acme bv", "1234"),
        ("Short", "123"),
        ("...", "1234"),
    ]
    data.add(
        "registry_rows",
        *(
            {
                GLN: f"{index:013}",
                "change_date_time": "202401010000",
                "company_name": name,
                "postal_identification_code": postcode,
            }
            for index, (name, postcode) in enumerate(companies)
        ),
    )
    operators = {"A": "Acme, BV", "B": "Short", "C": "?"}
    data.add(
        "fetched_pages",
        make_certificate_page(
            *(
                make_certificate_row(reference, f"{name}\n1234 AB 1234\n\nNL\n\nNo")
                for reference, name in operators.items()
            )
        ),
    )
    assert values(certificate_company_match(spark, data.path)) == [
        ("A", "name_postcode", f"{1:013}", 2),
        ("B", "name", f"{3:013}", 1),
        ("C", "none", None, 0),
    ]
