"""Tests for physical plan properties that determine job cost at scale."""

import re

import pytest

from glasshouse.plans.catalog.rules import BrickRules
from glasshouse.plans.code_lists.snapshots import (
    code_list_snapshot_diff,
    code_list_snapshot_load,
)
from glasshouse.plans.drives.files import drive_tabular_files, text_file_decode
from glasshouse.plans.mail.gln_feed import gln_feed_findings
from glasshouse.plans.mail.import_files import mailbox_import_files
from glasshouse.plans.mail.inbox import mail_attachments, mail_triage
from glasshouse.plans.registry.cleaning import (
    company_raw_findings,
    registry_field_findings,
)
from glasshouse.plans.registry.master import registry_active_by_month
from glasshouse.plans.revenue.totals import revenue_cube
from glasshouse.plans.timesheets.hours import duration_hours
from glasshouse.sources.tables import read_table
from tests.samples import make_gln_mail
from tests.support import get_physical_plan, recorded_plans


@pytest.mark.parametrize(
    "job",
    [registry_field_findings, company_raw_findings, duration_hours, text_file_decode],
)
def test_row_level_jobs_use_single_scan_and_no_shuffle(spark, data_dir, job):
    plan = get_physical_plan(job(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (drive_tabular_files, "content"),
        (mail_triage, "attachments"),
        (registry_active_by_month, "company_name"),
    ],
)
def test_unused_large_columns_are_pruned_from_scans(spark, data_dir, job, column):
    with recorded_plans(spark) as plans:
        plans.append(get_physical_plan(job(spark, data_dir)))
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    assert scanned_columns and not any(
        f"{column}#" in columns for columns in scanned_columns
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [code_list_snapshot_load, code_list_snapshot_diff])
def test_files_are_ranked_without_content_and_filtered_before_shuffle(
    spark, data_dir, job
):
    with recorded_plans(spark, with_columns=True) as plans:
        plans.append(
            get_physical_plan(job(spark, f"{data_dir}/../sf0.001"), with_columns=True)
        )
    content_nodes = [
        node for plan in plans for node in plan.split("\n\n") if "content#" in node
    ]
    assert content_nodes and not [
        node for node in content_nodes if re.match(r"\s*\(\d+\) Window", node)
    ]
    for plan in plans:
        if re.search(r"\) Exchange\nInput .*content#", plan):
            assert re.search(
                r"Condition : (?=.*RLIKE\(name#)(?=.*isnotnull\(content#)", plan
            )


def test_only_selected_attachments_of_duplicate_messages_are_shuffled(spark, data_dir):
    with recorded_plans(spark) as plans:
        mail_attachments(spark, data_dir)
    unique_plan, duplicate_plan = plans[0].split("Union")[1].split("SortAggregate", 1)
    assert (
        unique_plan.index("LeftAnti")
        < unique_plan.index("FileScan")
        < unique_plan.index("Exchange")
    )
    assert (
        duplicate_plan.index("Exchange")
        < duplicate_plan.index("transform(attachments")
        < duplicate_plan.index("LeftSemi")
    )


def test_folder_filter_is_pushed_down_to_mail_scan(spark, data_dir):
    plan = get_physical_plan(gln_feed_findings(spark, data_dir))
    assert plan.count("EqualTo(folder,gln_feed)") == plan.count("FileScan")


def test_import_layout_is_resolved_per_file_not_per_line(spark, data):
    # The message is synthetic test data.
    data.add("mail_messages", make_gln_mail("9520000000004"))
    with recorded_plans(spark) as plans:
        mailbox_import_files(spark, data.path)
    [per_line_plan] = [
        plan.split("posexplode(data_lines")[0]
        for plan in plans
        if "posexplode(data_lines" in plan
    ]
    assert "array_except" not in per_line_plan and "array_position" not in per_line_plan


def test_product_classification_uses_broadcast_joins_without_shuffle(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("glasshouse.plans.catalog.rules.on_all_cores", lambda df: df)
    plan = get_physical_plan(
        BrickRules.read(spark, data_dir).classify(
            read_table(spark, data_dir, "products")
        )
    )
    assert plan.count("BroadcastHashJoin") == 4 and " Exchange" not in plan


def test_customers_are_deduplicated_and_shuffled_before_cube_expansion(spark, data):
    data.add("subscriptions", {"relatie_gln": "A"})
    plan = get_physical_plan(revenue_cube(spark, data.path))
    post_shuffle_plan, *shuffle_inputs = re.split(r"Exchange .*relatie_gln.*\n", plan)
    assert shuffle_inputs and not re.search(
        "Expand|Generate|netto_prijs", "".join(shuffle_inputs)
    )
    assert all("HashAggregate" in subplan.splitlines()[0] for subplan in shuffle_inputs)
    assert (
        post_shuffle_plan.count("Sort [") == 1
        and "REPARTITION_BY_NUM" in plan
        and "Broadcast" not in plan
    )
