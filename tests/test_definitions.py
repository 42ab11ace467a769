"""Check every job against its reference SQL definition on typical, edge-case and empty data."""

import pytest

from rxmart.catalogue import all_jobs
from rxmart.definitions import definition_sql
from rxmart.scratch import stage
from rxmart.silver.extract import Extract
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    data_dir,
    run_jobs,
    run_sql,
    settings,
)

JOBS = all_jobs()

# Jobs with no exact expected result. Their quality is covered by their own packages' tests.
JOBS_WITHOUT_DEFINITIONS = [
    name
    for name, job in JOBS.items()
    if name.startswith(("approx_", "rebalance_"))
    or job.__module__.startswith("rxmart.models")
]
DEFINITIONS = {name: name for name in JOBS if name not in JOBS_WITHOUT_DEFINITIONS} | {
    "build_silver_layer": "silver_column_summary",
    "build_gold_layer": "gold_column_summary",
}


@pytest.fixture(scope="module", params=["ordinary", "awkward", "monthly", "empty"])
def outcomes(request, spark, odd_dir, empty_dir):
    """Run the selected jobs on an extract and return its directory and the job results.

    The edge-case dataset is run twice: once through the large-data code paths, and once with its
    sales in the monthly layout of the persisted silver table.
    """
    case = request.param
    extract_dir = {"ordinary": data_dir("sf0.01"), "empty": empty_dir}.get(
        case, odd_dir
    )
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = {test.callspec.params["name"] for test in tests}
    selected_jobs = {name: job for name, job in JOBS.items() if name in job_names}
    with pytest.MonkeyPatch.context() as patch:
        if case == "monthly":
            patch.setattr(
                Extract,
                "sales",
                stage(Extract(spark, extract_dir).monthly_sales, "sales"),
            )
        with settings(spark, LARGE_DATA_SETTINGS if case == "awkward" else {}):
            return extract_dir, run_jobs(spark, selected_jobs, extract_dir)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(outcomes, name):
    extract_dir, results = outcomes
    assert_tables_equal(
        results[name].result(), run_sql(definition_sql(DEFINITIONS[name]), extract_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITIONS)
def test_estimate_or_model_output_is_empty_only_for_empty_input(
    outcomes, empty_dir, name
):
    extract_dir, results = outcomes
    assert (results[name].result().num_rows == 0) == (extract_dir == empty_dir)
