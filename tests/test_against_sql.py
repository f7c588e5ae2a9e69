"""Compare each job that has a SQL equivalent with its reference query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pacelake.cli import discover_jobs
from pacelake.plans import sql
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST
from tests.comparison import assert_same_rows, run_sql
from tests.scrambling import write_fuzzed_source

JOBS_WITH_SQL = sorted(discover_jobs().keys() & set(sql.names()))

# Disable broadcast joins, force file splits, and use a session time zone with daylight saving time.
LARGE_CLUSTER_CONF = NO_BROADCAST | {
    "spark.sql.files.maxPartitionBytes": "400k",
    "spark.sql.session.timeZone": "America/New_York",
}


def run_selected_jobs(request, spark, source_dir: str) -> dict[str, Future]:
    """Run the job for each selected test that uses the calling fixture, in a thread pool."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, source_dir).toArrow(), discover_jobs()[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def scrambled_dir(sample_dir, tmp_path_factory):
    return write_fuzzed_source(sample_dir, tmp_path_factory.mktemp("scrambled"))


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def scrambled_results(request, spark, scrambled_dir):
    with temporary_settings(spark, LARGE_CLUSTER_CONF):
        return run_selected_jobs(request, spark, scrambled_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_jobs(request, spark, str(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_dir, sample_results, name):
    expected = run_sql(sample_dir, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_fuzzed_tables_without_broadcasts(
    scrambled_dir, scrambled_results, name
):
    assert_same_rows(
        scrambled_results[name].result(),
        run_sql(scrambled_dir, sql.load_statement(name)),
    )


@pytest.mark.parametrize("name", sorted(discover_jobs()))
def test_empty_input_returns_no_rows(empty_results, name):
    result = empty_results[name].result()
    assert result.num_columns > 0 and result.num_rows == 0
