"""Tests that every job with a uniquely defined result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tendertrace.plans import sql
from tendertrace.plans.catalog import JOBS
from tests.comparing import (
    MAX_CONCURRENCY,
    RESULT_COLUMNS,
    assert_matches_sql,
    format_schema,
)

JOBS_WITH_SQL = [name for name in JOBS if name in sql.STATEMENT_NAMES]


class SqlAgreementBase:
    """Compare the selected jobs with their reference SQL, using the subclass's ``tables`` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, tables):
        def compare_with_sql(name: str) -> None:
            result = JOBS[name](spark, tables)
            assert format_schema(result) == RESULT_COLUMNS[name]
            assert_matches_sql(result, sql.get_statement(name), tables)

        selected_jobs = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is request.cls
        ]
        pool = ThreadPoolExecutor(MAX_CONCURRENCY)
        yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnSampleTables(SqlAgreementBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, sample_tables):
        return sample_tables


class TestOnEmptyTables(SqlAgreementBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, empty_tables):
        return empty_tables


@pytest.mark.parametrize(
    "name", [name for name in RESULT_COLUMNS if name not in JOBS_WITH_SQL]
)
def test_jobs_without_reference_sql_have_expected_schema(spark, empty_tables, name):
    assert format_schema(JOBS[name](spark, empty_tables)) == RESULT_COLUMNS[name]
