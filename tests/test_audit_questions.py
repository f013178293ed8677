"""Test the seven audit queries on ten contracts with known results and on boundary cases."""

from datetime import date, timedelta

import pytest

from tendertrace.plans import audit, inquiry, splits
from tendertrace.storage.store import Store
from tests import seed
from tests.building import contract, write_tables
from tests.comparing import rows
from tests.seed import ALFA, BETA, DELTA, GAMA, INSTITUTE, MINISTRY, SHARED_ADDRESS


@pytest.fixture(scope="module")
def audited(spark, seed_tables, tmp_path_factory):
    target = tmp_path_factory.mktemp("audited")
    audit.full_audit_run(spark, seed_tables, target=target)
    return target


@pytest.fixture(params=["warehouse", "stored graph"])
def ask(request, spark, seed_tables, audited):
    graph_path = audited if request.param == "stored graph" else None
    return lambda job, **options: job(
        spark, seed_tables, graph_at=graph_path, **options
    )


def test_agency_contracts_are_ranked_by_value_descending(ask):
    result = ask(audit.agency_contracts, agency_id=INSTITUTE)
    assert rows(result, "position", "contract_id") == [
        (1, "C10"),
        (2, "C05"),
        (3, "C01"),
        (4, "C02"),
    ]


def test_date_range_is_inclusive(ask):
    result = ask(
        audit.agency_contracts,
        agency_id=INSTITUTE,
        since=date(2026, 3, 5),
        until=date(2026, 3, 7),
    )
    assert rows(result, "position", "contract_id") == [(1, "C05"), (2, "C01")]


def test_agency_supplier_totals(ask):
    result = ask(audit.agency_supplier_totals, agency_id=INSTITUTE)
    assert rows(result, "position", "supplier", "n_contracts", "total_value") == [
        (1, "Delta", 1, 130000),
        (2, "Alfa", 2, 19500),
        (3, "Beta", 1, 9900),
    ]


def test_multi_agency_suppliers(ask):
    assert rows(ask(audit.multi_agency_suppliers), "supplier", "n_agencies") == [
        ("Alfa", 3),
        ("Delta", 2),
        ("Gama", 2),
    ]
    assert rows(ask(audit.multi_agency_suppliers, more_than=2), "supplier") == [
        ("Alfa",)
    ]


def test_common_agency_report_includes_only_directly_linked_suppliers(ask):
    assert rows(ask(audit.linked_suppliers_common_agency)) == [
        ("Alfa", "Beta", SHARED_ADDRESS, "Institute"),
        ("Beta", "Delta", SHARED_ADDRESS, "Institute"),
    ]


def test_shortest_path_traverses_address_and_manual_links(ask):
    path = ask(audit.shortest_supplier_path, between=(ALFA, DELTA))
    assert rows(path, "hops", "chain") == [(2, ["Alfa", "Beta", "Delta"])]


def test_seeded_pair_is_flagged_as_repeat_and_split_purchase(ask):
    for job in (audit.repeat_contract_pairs, audit.split_purchase_pairs):
        actual = rows(
            ask(job),
            "contract_id_1",
            "contract_id_2",
            "supplier",
            "gap_days",
            "combined_value",
        )
        assert actual == [("C01", "C02", "Alfa", 13, 19500)]


def test_split_pairs_subgraph_contains_seeded_pair_edges(ask):
    assert rows(ask(inquiry.split_pairs_subgraph), "src", "rel", "dst") == [
        (INSTITUTE, "AWARDED", "C01"),
        (INSTITUTE, "AWARDED", "C02"),
        (ALFA, "SUPPLIED", "C01"),
        (ALFA, "SUPPLIED", "C02"),
    ]


def test_entity_network_for_supplier(ask):
    assert rows(ask(inquiry.entity_network, supplier_id=BETA), "src", "rel", "dst") == [
        (INSTITUTE, "AWARDED", "C05"),
        (ALFA, "LINKED", BETA),
        (BETA, "LINKED", DELTA),
        (BETA, "SUPPLIED", "C05"),
        ("C05", "VIA_METHOD", "2"),
    ]


def test_search_ignores_case_accents_and_word_order(spark, seed_tables):
    result = inquiry.entity_search(spark, seed_tables, term="HÁLL, town")
    assert rows(result, "label", "name", "n_contracts") == [("agency", "Town Hall", 3)]


def test_audit_rerun_overwrites_results(spark, seed_tables, audited):
    assert Store(spark, audited).read("split_purchase_pairs").count() == 1
    summary = dict(
        rows(
            audit.full_audit_run(spark, seed_tables, target=audited, threshold=9800),
            "report",
            "n_rows",
        )
    )
    assert summary["agency_contracts"] == 10
    assert (summary["repeat_contract_pairs"], summary["split_purchase_pairs"]) == (1, 0)
    assert Store(spark, audited).read("split_purchase_pairs").count() == 0


def test_window_and_threshold_boundaries(spark, tmp_path):
    cases = {
        "same day": (0, 6000, 6000),
        "thirty days": (30, 6000, 6000),
        "thirty-one days": (31, 6000, 6000),
        "a month and five days": (36, 6000, 6000),
        "smaller id later": (-4, 6000, 6000),
        "at the threshold": (1, 9999.99, 10000),
        "sum at the threshold": (1, 5000, 5000),
        "unknown value": (1, None, 500),
    }
    facts = [
        contract("undated 1", MINISTRY, GAMA, 1, None),
        contract("undated 2", MINISTRY, GAMA, 1, None),
    ]
    for year, (name, (gap_days, first_value, second_value)) in enumerate(
        cases.items(), start=1965
    ):
        signed_on = date(year, 1, 1)
        facts += [
            contract(name, MINISTRY, GAMA, first_value, signed_on),
            contract(
                f"{name}, again",
                MINISTRY,
                GAMA,
                second_value,
                signed_on + timedelta(gap_days),
            ),
        ]
    tables = write_tables(tmp_path, **seed.TABLES | {"facts": facts})

    def collect_pairs(job):
        return {
            pair.contract_id_1: (pair.gap_days, pair.combined_value)
            for pair in job(spark, tables).collect()
        }

    expected_strict_splits = {
        "same day": (0, 12000),
        "thirty days": (30, 12000),
        "smaller id later": (4, 12000),
    }
    expected_splits = expected_strict_splits | {
        "sum at the threshold": (1, 10000),
        "unknown value": (1, None),
    }
    assert collect_pairs(splits.split_purchase_pairs_strict) == expected_strict_splits
    assert collect_pairs(audit.split_purchase_pairs) == expected_splits
    repeat_pairs = collect_pairs(audit.repeat_contract_pairs)
    assert repeat_pairs.keys() == {*expected_splits, "at the threshold"}
    assert repeat_pairs["unknown value"] == (1, 500)


@pytest.mark.parametrize(
    ("job", "sort_key"),
    [
        (audit.multi_agency_suppliers, lambda row: -row.n_agencies),
        (audit.repeat_contract_pairs, lambda row: (row.gap_days, -row.combined_value)),
        (audit.split_purchase_pairs, lambda row: row.gap_days),
    ],
)
def test_findings_are_sorted(spark, sample_tables, job, sort_key):
    keys = [sort_key(row) for row in job(spark, sample_tables).collect()]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)
