from datetime import date

import pytest

from glasshouse.cli import main
from glasshouse.plans import back_office
from glasshouse.plans.back_office import back_office_run
from glasshouse.sinks.store import Store
from tests.samples import make_gln_mail
from tests.support import run_sql, make_sender, values
from tests.test_job_results import REFERENCE_IMPLEMENTATIONS

RUN_DATE = date(2025, 6, 30)


def test_manifest_records_row_counts_for_all_daily_jobs(spark, data_dir, store):
    def count_expected_rows(job):
        return len(
            list(
                REFERENCE_IMPLEMENTATIONS[job](data_dir)
                if job in REFERENCE_IMPLEMENTATIONS
                else run_sql(data_dir, job)
            )
        )

    expected = sorted(
        (job, RUN_DATE, "done", count_expected_rows(job))
        for job in back_office.daily_jobs(RUN_DATE)
    )
    assert len(expected) == 8
    assert values(back_office_run(spark, data_dir, store.root)) == expected
    assert store.exists("2025-06-30/company_registry_clean/companies")


def test_restart_reruns_only_failed_jobs(spark, data, store, monkeypatch):
    def failing_job(*_):
        raise RuntimeError("out of order")

    data.add("registry_rows", {}, {"feed": "location"})
    jobs = ["company_registry_clean", "location_registry_split"]
    with monkeypatch.context() as patch:
        patch.setattr(back_office, "company_registry_clean", failing_job)
        first_run_df = back_office_run(spark, data.path, store.root, jobs=jobs)
    assert values(first_run_df, "job", "status", "row_count") == [
        (jobs[0], "failed", None),
        (jobs[1], "done", 1),
    ]

    monkeypatch.setattr(back_office, "location_registry_split", failing_job)
    second_run_df = back_office_run(spark, data.path, store.root, jobs=jobs)
    assert values(second_run_df, "job", "status", "row_count") == [
        (job, "done", 1) for job in jobs
    ]


def test_unknown_job_raises_value_error(spark, data):
    with pytest.raises(ValueError, match="payroll"):
        back_office_run(spark, data.path, jobs=["payroll"])


def test_cli_reports_missing_column_and_continues(spark, data, store):
    data.add("time_entries", {}, without=["duur"])
    data.add("registry_rows", {})
    jobs = ["company_registry_clean", "revenue_report", "timesheet_report"]
    path_args = ["--input", data.path, "--output", store.root]
    assert (
        main(
            ["back_office_run", *path_args, "--run-date", "2025-01-31", "--jobs", *jobs]
        )
        == 1
    )
    manifest = values(
        Store(spark, f"{store.root}/2025-01-31").read("manifest"),
        "job",
        "status",
        "error",
    )
    assert [status for _, status, _ in manifest] == ["done", "failed", "failed"]
    assert manifest[2][2] == "time_entries lacks required column(s): duur"


def test_cli_publishes_job_result(spark, data, store):
    data.add(
        "mail_messages",
        make_gln_mail("9520000000004", sender=make_sender("other@auction.example")),
    )
    path_args = ["--input", data.path, "--output", store.root]
    assert (
        main(["gln_feed_report", *path_args, "--senders", "Other@auction.example"]) == 0
    )
    assert values(store.read("results/gln_feed_report"), "line_count") == [1]
