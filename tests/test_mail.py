"""Tests for the email feeds. All messages, including the malformed ones, are synthetic."""

from datetime import datetime
from pathlib import Path

from glasshouse.layouts import MUTATION_COLUMNS
from glasshouse.plans.mail.gln_feed import (
    gln_feed_backfill,
    gln_feed_clean,
    gln_feed_report,
    gln_file_cells,
)
from glasshouse.plans.mail.import_files import mailbox_import_files
from glasshouse.plans.mail.inbox import mail_attachments, mail_triage
from glasshouse.plans.mail.mutations import (
    apply_mutations,
    mutation_master_merge,
    mutation_merge,
)
from glasshouse.plans.registry.cleaning import GLN
from tests.samples import make_gln_mail, make_mutation_mail
from tests.support import (
    InputDataBuilder,
    make_attachment,
    read_exported_csv,
    read_exported_files,
    read_exported_json,
    make_sender,
    values,
    make_workbook,
)

FIRM = "9520000000004"
OTHER_FIRM = "9520000000011"


def test_newer_message_from_unknown_sender_supersedes_valid_message(spark, data):
    valid_message = make_gln_mail(FIRM, message_id=1)
    data.add(
        "mail_messages",
        valid_message,
        valid_message,
        make_gln_mail(FIRM, sender=make_sender(None), received_at=datetime(2025, 4, 1)),
    )
    assert values(
        mail_triage(spark, data.path), "message_id", "recency", "accepted", "selected"
    ) == [
        (1, 2, True, False),
        (3, 1, False, False),
    ]
    assert gln_feed_clean(spark, data.path).isEmpty()


def test_attachments_are_stored_and_invalid_ones_quarantined(spark, data, store):
    attachments = [
        None,
        make_attachment(None, "x"),
        make_attachment("glnple.CSV", "abc"),
        {"name": "GLNPLE", "content_bytes": "**"},
        make_attachment("a.pdf", "x"),
    ]
    data.add(
        "mail_messages",
        {"attachments": attachments},
        {"attachments": attachments, "has_attachments": False},
        {"attachments": None},
    )
    attachments_df = mail_attachments(spark, data.path, store.root)
    assert values(
        attachments_df, "position", "is_gln", "is_table", "last_gln", "size_bytes"
    ) == [
        (3, True, True, False, 3),
        (4, True, False, True, None),
    ]
    assert values(store.read("mail_attachments"), "content") == [None, b"abc"]
    assert values(store.read("quarantine/attachments"), "position", "reason") == [
        (4, "invalid base64")
    ]


def test_ragged_rows_are_padded_or_truncated_to_header_width(spark, data, store):
    data.add(
        "mail_messages",
        make_gln_mail("1;2", "", '"1;2";3;4', ";", header="a;b;\r\n\nc;\n"),
        make_gln_mail(header="a\nb\n"),
    )
    cells = values(
        gln_file_cells(spark, data.path, store.root), "line_no", "field", "value"
    )
    assert [value for *_, value in cells] == ["1", "2", "", '"1', '2"', "3", "", "", ""]
    assert values(store.read("quarantine/gln_files"), "message_id", "reason") == [
        (2, "fewer than three lines")
    ]


def test_gln_feed_is_cleaned_split_into_files_and_reported(
    spark, data, store, monkeypatch
):
    monkeypatch.setattr("glasshouse.plans.mail.gln_feed.MAX_IMPORT_ROWS", 1)
    lines = [
        f"{FIRM}; ;9,52E+12;1;1234567;;Firm;a note",
        f"{FIRM};;;2",
        f"{FIRM};soon;; 3;;12",
        f"{FIRM};20991231",
    ]
    data.add(
        "mail_messages",
        make_gln_mail(*lines),
        make_gln_mail("x", header="a\nstreet_number\n", mailbox_id=2),
    )

    cleaned_df = gln_feed_clean(spark, data.path, store.root)
    columns = (
        "line_no",
        "gln_code_requester",
        "sector_code",
        "chamber_registration_number",
        "street_number",
        "postal_identification_code",
    )
    assert values(cleaned_df, *columns) == [
        (1, "9520000000000", "1", "01234567", "", "0"),
        (2, "", None, "", "", "0"),
    ]
    assert len(read_exported_files(store, "exports/gln_import")) == 2
    assert read_exported_csv(store, "exports/gln_import", ";")[0]["note"] == "a note"
    assert values(store.read("gln_removed_registrations"), "line_no") == [3, 4]
    assert values(store.read("gln_feed_findings"), "line_no", "field") == [
        (1, "expiry_date"),
        (3, "auction_registration_nr"),
        (3, "expiry_date"),
    ]
    assert (
        "gln_code_requester"
        in values(store.read("quarantine/gln_feed_files"), "reason")[0]
    )

    assert values(gln_feed_report(spark, data.path, store.root)) == [
        (1, 1, 4, 2, " 3, ", 3)
    ]
    [report] = read_exported_json(store, "reports/gln_feed")
    assert (report["removed"], report["count_removed"]) == ([" 3", ""], 2)
    errors = [
        error["message"]
        for error in read_exported_json(store, "reports/gln_feed_errors")
    ]
    assert (
        len(errors) == report["count_errors"]
        and "expiry_date[row 3]: invalid (N): 'soon'" in errors
    )


def test_import_files_are_partitioned_by_mailbox_feed_and_part(
    spark, data, store, monkeypatch
):
    monkeypatch.setattr("glasshouse.plans.mail.import_files.MAX_IMPORT_ROWS", 2)
    header = "gln_code_requester;street_number;chamber_registration_number\nauction_registration_nr;street_number;x\n"
    data.add(
        "mail_messages",
        make_gln_mail(
            *(f'9,52E+12;;1234567;{line_no};;say "hi"' for line_no in range(1, 4)),
            header=header,
        ),
        make_mutation_mail(
            make_attachment("a.csv", "Bedrijfsnaam\nOlder"), mailbox_id=2
        ),
        make_mutation_mail(
            make_attachment("b.csv", "Bedrijfsnaam\nNew;er"),
            mailbox_id=2,
            received_at=datetime(2025, 4, 1),
        ),
    )
    for _ in range(2):
        lines_df = mailbox_import_files(spark, data.path, store.root)
    header_line, *rows = (
        line
        for _, line in values(lines_df.filter("mailbox_id = 1"), "record_no", "line")
    )
    assert header_line.startswith(
        header.replace("\n", ";") + "postal_identification_code;"
    )
    assert rows[2] == '9520000000000;0;01234567;3;;"say ""hi""";0' + ";" * 10 + "1;;;"
    partition_prefix = "exports/mailbox_imports_20250630/mailbox_id="
    assert read_exported_files(store, f"{partition_prefix}1/feed=gln_feed/part=1") == [
        f"{header_line}\n{rows[0]}\n{rows[1]}\n"
    ]
    assert read_exported_files(store, f"{partition_prefix}1/feed=gln_feed/part=2") == [
        f"{header_line}\n{rows[2]}\n"
    ]
    assert [
        row["Bedrijfsnaam"]
        for row in read_exported_csv(store, f"{partition_prefix}2", ";")
    ] == ["New;er", "Older"]
    assert values(store.read("mailboxes_without_import_file")) == [
        (1, "mutations"),
        (2, "gln_feed"),
    ]


def test_writes_one_file_per_mailbox(spark, data, store):
    data.add(
        "mail_messages",
        *(
            make_gln_mail(FIRM, OTHER_FIRM, mailbox_id=mailbox_id)
            for mailbox_id in range(20)
        ),
    )
    assert mailbox_import_files(spark, data.path, store.root).count() == 60
    files = list(
        Path(store.root, "exports").glob("*/mailbox_id=*/feed=gln_feed/part=1/*")
    )
    assert [file.read_bytes().count(b"\n") for file in files] == [3] * 20


def test_backfill_restores_removed_gln_only_from_newer_message(spark, store, tmp_path):
    def run_backfill(message):
        batch = InputDataBuilder(tmp_path / f"batch {message['message_id']}")
        batch.add("mail_messages", message)
        return values(
            gln_feed_backfill(spark, batch.path, store.root), "gln", "message_id"
        )

    assert run_backfill(
        make_gln_mail(FIRM, f"{FIRM};20250101", OTHER_FIRM, message_id=1)
    ) == [(OTHER_FIRM, 1)]
    assert run_backfill(
        make_gln_mail(FIRM, OTHER_FIRM, message_id=2, received_at=datetime(2024, 1, 1))
    ) == [(OTHER_FIRM, 1)]
    assert run_backfill(
        make_gln_mail(FIRM, "952", message_id=3, received_at=datetime(2025, 6, 1))
    ) == [(FIRM, 3), (OTHER_FIRM, 1)]
    assert values(store.read("quarantine/gln_backfill_lines"), "gln") == ["952"]


def test_files_with_different_schemas_are_merged(spark, data, store):
    csv_text = '\ufeffKvK,Bedrijfsnaam,Postcode,Landcode,postcode\n\n123,"A, ""B""",,NA,ignored\n, ,1234 AB\n'
    sheet = {1: ["Bedrijfsnaam", "Straat"], 2: [42, "numeric name"], 4: ["C", "Dijk"]}
    invalid_attachments = [
        make_attachment("latin.csv", b"Bedrijfsnaam\n\xe9"),
        make_attachment("other.xlsx", make_workbook({"Other": sheet})),
        {"name": "stripped.xlsx", "content_bytes": "**"},
    ]
    data.add(
        "mail_messages",
        make_mutation_mail(
            make_attachment("a.CSV", csv_text),
            make_attachment("b.xls", make_workbook({"Mutaties": sheet})),
        ),
        make_mutation_mail(*invalid_attachments, mailbox_id=2),
    )
    merged_df = mutation_merge(spark, data.path, store.root)
    assert values(
        merged_df,
        "position",
        "row_no",
        "bedrijfsnaam",
        "kvk",
        "straat",
        "postcode",
        "landcode",
        "plaats",
    ) == [
        (1, 2, 'A, "B"', "0123", None, "0", "NA", ""),
        (2, 4, "C", "", "Dijk", "0", None, ""),
    ]
    assert [
        list(row)
        for row in read_exported_csv(store, "exports/mutation_import_20250630")
    ] == [list(MUTATION_COLUMNS)] * 2
    reasons = values(store.read("quarantine/merged_mutation_files"), "reason")
    assert reasons == [
        "has none of the sheets ['Mutaties']",
        "invalid UTF-8",
        "invalid base64",
    ]
    assert values(store.read("mailboxes_without_mutations"), "mailbox_id") == [2]


def test_mutations_upsert_non_blank_fields_into_master(spark, data, store):
    data.add(
        "registry_rows",
        {
            GLN: FIRM,
            "change_date_time": "202401010000",
            "company_name": "Old",
            "street_name": "Dijk",
            "city_name": "Veen",
        },
    )
    csv_text = f"GLN,Bedrijfsnaam,Plaats\n{FIRM},Overtaken,Dam\n{FIRM},New, \n{OTHER_FIRM},Fresh,Zande\n952,Lost\n"
    data.add("mail_messages", make_mutation_mail(make_attachment("a.csv", csv_text)))
    columns = ("gln", "company_name", "street_name", "city_name")
    merged_df = mutation_master_merge(spark, data.path, store.root)
    assert values(merged_df, *columns, "action") == [
        (FIRM, "New", "Dijk", "Veen", "updated"),
        (OTHER_FIRM, "Fresh", None, "Zande", "inserted"),
    ]
    assert values(store.read("quarantine/mutation_rows"), "bedrijfsnaam") == ["Lost"]

    mutation_merge(spark, data.path, store.root)
    reapplied_df = apply_mutations(
        store.read("mutated_master"),
        store.read("merged_mutations").filter("gln != '952'"),
    )
    assert values(reapplied_df, *columns) == values(merged_df, *columns)
    assert values(reapplied_df, "action") == ["unchanged"] * 2
