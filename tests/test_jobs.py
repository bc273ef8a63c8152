"""Compare each job with its DuckDB reference query, if it has one, on regular tables plus edge-case rows."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from skyweave.jobs import all_jobs
from tests.comparison import assert_same_rows, run_sql
from tests.tables import EDGE_CASE_ROWS, write_tables

JOBS = all_jobs()
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
JOBS_REQUIRING_ALL_PLANES = ("duplicate_ids", "image_band_stats")
JOBS_WITH_ROWS_ON_EMPTY_INPUT = (
    "crossmatch_report",
    "index_stats",
    "index_validate",
    "pair_counts",
    "radius_sweep",
)


def statement_of(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def odd_tables(spark, small_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), small_tables, **EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def results(request, spark, odd_tables):
    """Yield futures for the selected jobs by name. Jobs run concurrently because query planning is single-threaded."""

    def run_job(name):
        result_df = JOBS[name](spark, odd_tables)
        return result_df.toArrow(), result_df

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_job, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(statement_of, JOBS)))
def test_job_matches_reference_sql(name, results, odd_tables, capsys):
    actual, result_df = results[name].result()
    assert actual.num_rows
    assert_same_rows(actual, run_sql(statement_of(name), odd_tables))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]
    assert ("image_ivar" in plan) == (name in JOBS_REQUIRING_ALL_PLANES)


@pytest.mark.parametrize("name", JOBS_WITH_ROWS_ON_EMPTY_INPUT)
def test_reports_return_rows_for_empty_input(name, spark, tmp_path):
    empty_tables = write_tables(tmp_path)
    assert_same_rows(
        JOBS[name](spark, empty_tables).toArrow(),
        run_sql(statement_of(name), empty_tables),
    )
