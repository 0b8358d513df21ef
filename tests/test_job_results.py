"""Compare each exact job's output on the sample data with its SQL or brute-force reference implementation."""

import re
import tomllib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

import glasshouse
from glasshouse.jobs import JOBS
from tests.plain import catalog, drives, mail, pages
from tests.support import (
    assert_same_rows,
    paths_for_large_data,
    get_physical_plan,
    recorded_plans,
    records,
    run_sql,
)

JOBS_BY_NAME = {job.__name__: job for job in JOBS}
JOBS_WITH_SQL = sorted(
    file.stem
    for file in Path(glasshouse.__file__).parent.rglob("*.sql")
    if file.stem in JOBS_BY_NAME
)
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (catalog, drives, mail, pages)
    for name in JOBS_BY_NAME
    if hasattr(module, name)
}

# These jobs use approximations or ML models; their own tests check them against error bounds.
APPROXIMATE_JOBS = {
    "brick_suggestions",
    "company_record_linkage",
    "delivery_anomaly_scores",
    "price_quantiles_approx",
    "registry_distinct_approx",
    "subscription_price_model",
}

EXPECTED_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_layouts.toml").read_text()
)

# Together, these jobs cover every large-input code path (salted joins, range-partitioned windows and tiled joins).
# Pass --as-if-large to run all jobs in large-input mode.
LARGE_INPUT_MODE_JOBS = [
    "catalog_classify_products",
    "company_registry_clean",
    "company_name_near_duplicates",
    "mailbox_import_files",
    "organisation_roots",
    "plant_taxonomy",
    "registry_history",
    "snapshot_code_list_export",
]


def compute_expected_rows(data_dir, job_name):
    return (
        run_sql(data_dir, job_name)
        if job_name in JOBS_WITH_SQL
        else REFERENCE_IMPLEMENTATIONS[job_name](data_dir)
    )


@pytest.fixture(scope="module")
def schemas():
    return {}


@pytest.fixture(scope="module")
def plans(spark):
    with recorded_plans(spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, spark, data_dir, plans, schemas):
    """Map each selected job to a future of its rows. Jobs mostly wait on small inputs, so they run concurrently."""

    def run_job(name):
        result_df = JOBS_BY_NAME[name](spark, data_dir)
        plans.append(get_physical_plan(result_df))
        schemas[name] = result_df.schema
        return records(result_df)

    selected_jobs = [
        item.callspec.params["job_name"]
        for item in request.session.items
        if "job_name" in item.fixturenames
    ]
    execution_mode = (
        paths_for_large_data(spark)
        if request.config.getoption("--as-if-large")
        else nullcontext()
    )
    with execution_mode, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in dict.fromkeys(selected_jobs)
            or [*JOBS_WITH_SQL, *REFERENCE_IMPLEMENTATIONS]
        }


@pytest.mark.parametrize("job_name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dir, job_name):
    assert_same_rows(results[job_name].result(), run_sql(data_dir, job_name))


@pytest.mark.parametrize("job_name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(results, data_dir, job_name):
    assert_same_rows(
        results[job_name].result(), REFERENCE_IMPLEMENTATIONS[job_name](data_dir)
    )


@pytest.mark.parametrize("job_name", EXPECTED_SCHEMAS)
def test_job_has_expected_schema_and_unique_key(results, schemas, job_name):
    rows = results[job_name].result()
    expected_schema = EXPECTED_SCHEMAS[job_name]
    assert (
        schemas[job_name].simpleString()
        == StructType.fromDDL(expected_schema["columns"]).simpleString()
    )
    assert not expected_schema["key"] or len(
        {tuple(row[name] for name in expected_schema["key"]) for row in rows}
    ) == len(rows)


@pytest.mark.usefixtures("plans", "as_if_large")
def test_jobs_match_reference_in_large_input_mode(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        job_results = list(
            pool.map(
                lambda name: records(JOBS_BY_NAME[name](spark, data_dir)),
                LARGE_INPUT_MODE_JOBS,
            )
        )
    for name, rows in zip(LARGE_INPUT_MODE_JOBS, job_results):
        assert_same_rows(rows, compute_expected_rows(data_dir, name))


@pytest.mark.usefixtures("results")
def test_plans_avoid_cross_joins_row_udfs_and_single_partition_sorts(plans):
    forbidden_pattern = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
    assert plans and not [plan for plan in plans if re.search(forbidden_pattern, plan)]
