"""Run every job on typical, edge-case and empty tables, and compare the result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadflow.catalog import discover_jobs
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, get_reference_sql, write_tables

JOBS = discover_jobs()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(small_data, tmp_path_factory):
    return {
        "ordinary": small_data,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected test case. Cases run concurrently because one alone leaves most cores idle."""

    def run_job(name, tables):
        df = JOBS[name](spark, folders[tables])
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_has_scalable_plan_and_matches_reference_sql(runs, folders, name, tables):
    result, plan = runs[name, tables].result()

    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if sql := get_reference_sql(JOBS[name]):
        existing_leads_sql = (
            "FROM leads WHERE false" if name == "leads_first_load" else "FROM leads"
        )
        assert_matches_sql(result, folders[tables], sql, existing_leads_sql)
