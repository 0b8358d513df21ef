"""Orchestration of the eight daily back-office jobs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.layouts import DEFAULT_RUN_DATE
from glasshouse.operators.shapes import MissingColumnsError, require_columns
from glasshouse.plans.catalog.exports import catalog_code_list_export
from glasshouse.plans.catalog.rules import LOOKUP_TABLES
from glasshouse.plans.certificates.extraction import certificate_extract
from glasshouse.plans.mail.gln_feed import gln_feed_clean
from glasshouse.plans.mail.mutations import mutation_merge
from glasshouse.plans.registry.cleaning import (
    company_registry_clean,
    location_registry_split,
)
from glasshouse.plans.revenue.report import revenue_report
from glasshouse.plans.timesheets.report import timesheet_report
from glasshouse.session import run_concurrently
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import column_names, read_table

log = logging.getLogger(__name__)

MANIFEST = "manifest"


class Job(NamedTuple):
    run: Callable[[SparkSession, str, str], DataFrame]
    tables: Sequence[str]


def daily_jobs(run_date: date) -> dict[str, Job]:
    midnight = datetime.combine(run_date, time.min)
    return {
        "catalog_code_list_export": Job(
            partial(catalog_code_list_export, run_date=run_date),
            ["products", *LOOKUP_TABLES, "fetched_pages"],
        ),
        "company_registry_clean": Job(company_registry_clean, ["registry_rows"]),
        "location_registry_split": Job(location_registry_split, ["registry_rows"]),
        "gln_feed_clean": Job(gln_feed_clean, ["mail_messages"]),
        "mutation_merge": Job(
            partial(mutation_merge, run_date=run_date), ["mail_messages"]
        ),
        "certificate_extract": Job(certificate_extract, ["fetched_pages"]),
        "revenue_report": Job(
            partial(revenue_report, generated_at=midnight), ["subscriptions"]
        ),
        "timesheet_report": Job(timesheet_report, ["time_entries"]),
    }


def back_office_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    jobs: Sequence[str] | None = None,
) -> DataFrame:
    """Run the eight daily jobs, or the subset in `jobs`, concurrently and return the manifest.

    Each job publishes under `<output_dir>/<run date>/<job>`; the date only labels the output and does not
    filter the input. When a job finishes, it is upserted into the manifest as 'done', or as 'failed' with
    its error. A failure doesn't stop the other jobs. Rerunning the same date skips completed jobs.
    """
    all_jobs = daily_jobs(run_date)
    if unknown := set(jobs or ()) - set(all_jobs):
        raise ValueError(
            f"unknown job(s) {sorted(unknown)}; choose from {list(all_jobs)}"
        )
    store = Store(spark, f"{Store(spark, output_dir).root}/{run_date}")
    completed = _get_completed_jobs(store)
    pending = {
        name: all_jobs[name] for name in jobs or all_jobs if name not in completed
    }

    tables = sorted({table for job in pending.values() for table in job.tables})
    checks = (partial(_get_input_error, spark, data_dir, table) for table in tables)
    input_errors = dict(zip(tables, run_concurrently(spark, *checks)))
    manifest_lock = threading.Lock()

    def run_and_record(name: str, job: Job) -> None:
        row_count = None
        error = (
            "; ".join(
                input_errors[table] for table in job.tables if input_errors[table]
            )
            or None
        )
        if error is None:
            try:
                row_count = job.run(spark, data_dir, f"{store.root}/{name}").count()
            except Exception as exc:
                log.exception("%s failed", name)
                error = f"{type(exc).__name__}: {exc}"
        with manifest_lock:
            store.upsert(
                MANIFEST,
                _build_manifest_entry(spark, name, run_date, row_count, error),
                ["job"],
            )

    run_concurrently(
        spark, *(partial(run_and_record, name, job) for name, job in pending.items())
    )
    return store.read(MANIFEST).drop("error")


def _get_completed_jobs(store: Store) -> set[str]:
    if not store.exists(MANIFEST):
        return set()
    return {
        entry.job
        for entry in store.read(MANIFEST).filter(F.col("status") == "done").collect()
    }


def _get_input_error(spark: SparkSession, data_dir: str, table: str) -> str | None:
    try:
        require_columns(read_table(spark, data_dir, table), column_names(table), table)
    except (AnalysisException, MissingColumnsError) as exc:
        log.error("%s", exc)
        return str(exc)
    return None


def _build_manifest_entry(
    spark: SparkSession,
    job: str,
    run_date: date,
    row_count: int | None,
    error: str | None,
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.lit(job).alias("job"),
        F.lit(run_date).alias("run_date"),
        F.lit("failed" if error else "done").alias("status"),
        F.lit(row_count).cast("bigint").alias("row_count"),
        F.lit(error).cast("string").alias("error"),
    )
