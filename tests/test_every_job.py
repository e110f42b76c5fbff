"""Compare each job with its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdbook import sql
from holdbook.catalog import JOBS
from tests.comparison import SqlResults, assert_same_rows

JOBS_WITH_SQL = [name for name in JOBS if name in sql.definitions()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder: str) -> SqlResults:
    return SqlResults(folder)


@pytest.fixture(scope="module")
def results(request, spark, folder: str) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the selected jobs concurrently, since query planning dominates on tiny tables."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(lambda n: JOBS[n](spark, folder).toArrow(), name)
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(results, expected, job):
    assert_same_rows(results[job].result(), expected[job])


def test_sql_definitions_compose_into_one_statement(folder, expected):
    actual = SqlResults(folder).query(sql.build_statement("dashboard_overview"))
    assert_same_rows(actual, expected["dashboard_overview"])
