"""Compare each SQL-expressible job with its reference SQL on generated, edge-case and empty data."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tallymill.catalog import BATCH_JOBS, STREAM_JOBS
from tallymill.settings import configured
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming import results_sql
from tests.awkward import edge_case_tables
from tests.compare import assert_matches_sql
from tests.support import LARGE_DATA_CONF, get_query_plan, write_tables

JOBS = BATCH_JOBS | STREAM_JOBS

# These jobs are tested separately against a brute-force implementation or holdout data.
JOBS_WITHOUT_SQL = [
    "approx_frequent_words",
    "approx_top_neighbors",
    "rating_factor_model",
    "factor_recommendations",
    "follow_pagerank_converged",
    "social_communities",
    "flight_time_regression",
    "late_flight_classifier",
]
JOBS_WITH_SQL = [
    name for name in JOBS if name not in [*JOBS_WITHOUT_SQL, "score_with_stored_model"]
]


def get_reference_sql(name: str) -> str:
    module = (
        results_sql
        if name in STREAM_JOBS
        else import_module(f"{JOBS[name].__module__}_sql")
    )
    return getattr(module, name.upper())


def compare_selected_jobs(request, spark, data_dir: str) -> dict[str, Future[int]]:
    """Compare each selected job with its SQL, returning a future with its row count or exception.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def compare_job(name: str) -> int:
        result_df = JOBS[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
        )
        return assert_matches_sql(result_df, data_dir, get_reference_sql(name))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare_job, name) for name in job_names}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="module")
def on_generated_tables(request, spark, sample_data):
    return compare_selected_jobs(request, spark, sample_data)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for part in range(3):
        write_tables(
            data_dir,
            **{name: rows[part::3] for name, rows in edge_case_tables().items()},
        )
    with configured(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        return compare_selected_jobs(request, spark, str(data_dir))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_data):
    return compare_selected_jobs(request, spark, empty_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_generated_tables(on_generated_tables, name):
    assert on_generated_tables[name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_conf_and_non_utc_zone(
    on_awkward_tables, name
):
    assert on_awkward_tables[name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_return_no_rows_on_empty_tables(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []
