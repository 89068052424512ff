"""Check that every job with reference SQL matches DuckDB on both sample and dirty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests import markets
from tests.compare import assert_same_rows, run_sql
from tickloom.cli import jobs


def _find_reference_sql(name: str, job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


CASES = {
    name: (job, sql)
    for name, job in jobs().items()
    if (sql := _find_reference_sql(name, job))
}


def test_most_jobs_have_reference_sql():
    assert len(CASES) >= 60


@pytest.fixture(scope="module")
def comparisons(
    spark, sample_dir, odd_dir, request
) -> Iterator[dict[str, list[Future]]]:
    """Run the selected jobs' comparisons concurrently, since each leaves most cores idle."""

    def assert_matches_sql(name: str, data_dir: str) -> None:
        job, sql = CASES[name]
        expected = run_sql(sql, data_dir)
        assert expected.num_rows
        assert_same_rows(job(spark, data_dir), expected)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(assert_matches_sql, name, data_dir)
                for data_dir in (sample_dir, odd_dir)
            ]
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()


@pytest.mark.parametrize("name", ["naive_forecast_error", "stream_late_tick_upsert"])
def test_job_matches_reference_sql_on_empty_tables(spark, sample_dir, tmp_path, name):
    job, sql = CASES[name]
    empty_dir = markets.write(
        tmp_path, dict.fromkeys(markets.make_edge_case_market(), []), sample_dir
    )
    assert_same_rows(job(spark, empty_dir), run_sql(sql, empty_dir))
