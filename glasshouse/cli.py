"""Command-line interface with one subcommand per job. A job's keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from glasshouse.jobs import JOBS
from glasshouse.plans.back_office import back_office_run
from glasshouse.session import build_session
from glasshouse.sinks.store import Store
from glasshouse.streaming.runner import Pace

Job = Callable[..., DataFrame]

_CLI_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day to run for, as yyyy-mm-dd",
    },
    "cutover": {
        "type": date.fromisoformat,
        "help": "a new table is first loaded from what arrived before this day",
    },
    "first_month": {
        "type": date.fromisoformat,
        "help": "any day of the first month to cover",
    },
    "generated_at": {
        "type": datetime.fromisoformat,
        "help": "the time to put on the report",
    },
    "jobs": {"nargs": "+", "metavar": "JOB", "help": "run only these"},
    "loose_files": {
        "action": "store_true",
        "help": "the input is a folder of files, not of tables",
    },
    "threshold": {
        "type": float,
        "help": "the least similarity or probability that makes a match",
    },
    "max_distance": {
        "type": int,
        "help": "the most edits between a word and its suggestion",
    },
    "bins": {"type": int, "help": "the number of bins"},
    "towns": {"type": int, "help": "the number of towns to name"},
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    program: str = "glasshouse",
) -> int:
    """Run a job and publish its output to `results/<job>`. Return exit code 1 if any daily job failed."""
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "input", "output")
    )
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    if senders := options.pop("senders", None):
        options["feed"] = replace(parameters["feed"].default, senders=senders)
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("glasshouse").setLevel(logging.INFO)
    spark = build_session(f"glasshouse {job.__name__}")
    result_df = Store(spark, output_dir).publish(
        f"results/{job.__name__}", job(spark, data_dir, **options)
    )
    result_df.show(truncate=40)
    return int(
        job is back_office_run and not result_df.filter("status = 'failed'").isEmpty()
    )


def _build_parser(jobs: Sequence[Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one Spark job and publish what it returns."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--input", required=True, help="the folder with the input tables"
    )
    subparser.add_argument("--output", required=True, help="the folder to publish in")
    # Jobs never read the system clock, so runs are reproducible. The CLI defaults to the current date and time.
    time_defaults = {"run_date": date.today(), "generated_at": datetime.now()}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _CLI_OPTIONS:
            default = parameter.default and time_defaults.get(name, parameter.default)
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **_CLI_OPTIONS[name]
            )
        elif name == "feed":
            subparser.add_argument(
                "--senders",
                nargs="+",
                metavar="ADDRESS",
                help="the trusted sender addresses",
            )
        elif name == "pace":
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files to take at a time",
            )
            subparser.add_argument(
                "--interval",
                help="keep running, and look for new files this often: '5 minutes'",
            )
