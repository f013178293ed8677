"""Test each job's output against hand-calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tendertrace.plans.catalog import JOBS
from tests.building import write_tables
from tests.comparing import MAX_CONCURRENCY, sort_nulls_first, rows
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        return rows(
            JOBS[name](spark, write_tables(base_dir / name, **example.tables)),
            *example.columns.split()
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENCY)
    yield {name: pool.submit(run_example, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == sort_nulls_first(EXAMPLES[name].expected)
