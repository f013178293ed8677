"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tendertrace.operators import sketches
from tendertrace.plans import estimates, sql
from tests.comparing import rows, run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated: dict, exact: dict, usually: float, always: float) -> None:
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - exact_value), exact_value)
        for key, exact_value in exact.items()
    ]
    assert all(error <= max(always * exact_value, 3) for error, exact_value in errors)
    assert (
        sum(error > max(usually * exact_value, 1) for error, exact_value in errors)
        <= len(errors) / 100
    )


def test_supplier_reach(spark, tables):
    exact = {
        row[:2]: row[2]
        for row in run_sql(sql.get_statement("exact_supplier_reach"), tables)[1]
    }
    estimated = {
        row[:2]: row[2] for row in rows(estimates.approx_supplier_reach(spark, tables))
    }
    assert_close(estimated, exact, usually=0.05, always=0.2)
    assert 0 not in estimated.values()


def test_sketches_from_two_loads_can_be_merged(spark):
    def build_sketches(start_id: int, year: int):
        facts = spark.range(start_id, start_id + 60_000).selectExpr(
            "'s' AS supplier_id",
            "string(id) AS agency_id",
            f"make_date({year}, 1, 1) AS signed_on",
        )
        return sketches.build_yearly_agency_sketches(facts)

    reach = sketches.estimate_supplier_reach(
        build_sketches(0, 2024).union(build_sketches(40_000, 2025))
    )
    exact = {"2024": 60_000, "2025": 60_000, "all": 100_000}
    assert_close(
        dict(rows(reach, "period", "approx_agencies")), exact, usually=0.05, always=0.05
    )


def test_network_reach(spark, tables):
    exact = sorted(run_sql(sql.get_statement("exact_network_reach"), tables)[1])
    estimated = rows(estimates.approx_network_reach(spark, tables))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        n_links <= within_2 <= within_3 for _, n_links, within_2, within_3 in estimated
    )
    for col_index in (2, 3):
        assert_close(
            {row[0]: row[col_index] for row in estimated},
            {row[0]: row[col_index] for row in exact},
            0.1,
            0.3,
        )


def test_quantiles_are_group_values_within_rank_tolerance(spark, tables):
    groups = {
        row[:2]: row[2]
        for row in run_sql(sql.get_statement("sorted_values"), tables)[1]
    }
    actual = estimates.approx_value_quantiles(spark, tables).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.method_id, row.category]
        assert row.n_contracts == len(values)
        tolerance = 0.005 * len(values) + 1
        for name, fraction in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )
