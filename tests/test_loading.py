"""What the loads leave in the store, and how they behave when repeated or stopped."""

from dataclasses import replace

import pytest

from tendertrace.execution import run_concurrently
from tendertrace.operators.staging import warehouse_records
from tendertrace.plans import audit, checks, loading, sql
from tendertrace.sources.inputs import open_inputs
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Store
from tests import seed
from tests.building import contract, make_registry_row, write_tables
from tests.comparing import assert_matches_sql, rows
from tests.seed import ALFA, BETA, DELTA, GAMA, INSTITUTE, SHARED_ADDRESS
from tests.worked_examples import make_api_responses, make_response_body, ids, warehouse


def test_registry_load_stores_edges_links_and_a_report_once(
    spark, seed_tables, tmp_path
):
    for _ in range(2):
        assert (
            loading.load_graph_registry(spark, seed_tables, target=tmp_path).count()
            == 10
        )
    store = Store(spark, tmp_path)
    assert store.version == 1
    assert rows(store.read("edges").groupBy("rel").count()) == [
        ("AWARDED", 10),
        ("SUPPLIED", 10),
        ("VIA_METHOD", 10),
    ]
    assert rows(store.read("address_links")) == [(ALFA, BETA, SHARED_ADDRESS)]
    assert store.read("load_report").first().asDict() == {
        "n_contracts": 10,
        "n_suppliers": 5,
        "n_with_address": 9,
        "n_links": 1,
    }


def test_a_full_load_extends_a_sample_without_changing_it(spark, seed_tables, tmp_path):
    for _ in range(2):
        sample = loading.load_sample_lookups(
            spark, seed_tables, target=tmp_path, suppliers=2, contracts=2
        )
    assert rows(sample, "supplier", "total_value") == [
        ("Alfa Ltda", 220000),
        ("Gama", 980000),
    ]
    store = Store(spark, tmp_path)
    assert store.version == 1
    assert rows(store.read("pending_lookups"), "tax_digits") == [(ALFA,), (GAMA,)]

    assert (
        loading.load_graph_registry(spark, seed_tables, target=tmp_path).count() == 10
    )
    suppliers = {
        row.supplier_id: (row.supplier, row.address)
        for row in store.read("suppliers").collect()
    }
    assert (suppliers[ALFA], suppliers[BETA]) == (
        ("Alfa Ltda", None),
        ("Beta", SHARED_ADDRESS),
    )


def test_an_unknown_value_leads_the_sample_and_is_stored_as_zero(spark, tmp_path):
    facts = [*seed.TABLES["facts"], contract("C99", INSTITUTE, DELTA, None, None)]
    tables = write_tables(tmp_path / "in", **seed.TABLES | {"facts": facts})
    loading.load_sample_registry(spark, tables, target=tmp_path / "out", contracts=1)
    contracts = Store(spark, tmp_path / "out").read("contracts")
    assert rows(
        contracts, "contract_id", "initial_value", "total_value", "installment_value"
    ) == [("C99", 0, 0, 0)]


def test_a_stopped_load_resumes_with_the_unfinished_batch(
    spark, awkward_tables, tmp_path, monkeypatch
):
    add = stored.add
    attempts = []

    def add_but_stop_in_the_second_batch(change, records):
        attempts.append(add(change, records))
        if len(attempts) == 2:
            raise KeyboardInterrupt
        return attempts[-1]

    monkeypatch.setattr(stored, "add", add_but_stop_in_the_second_batch)
    with pytest.raises(KeyboardInterrupt):
        loading.resume_graph_load(spark, awkward_tables, target=tmp_path)
    store = Store(spark, tmp_path)
    assert rows(store.read("load_batches"), "batch") == [("2024",)]

    batches = loading.resume_graph_load(spark, awkward_tables, target=tmp_path)
    assert len(attempts) == batches.count() + 1
    assert_matches_sql(batches, sql.get_statement("resume_graph_load"), awkward_tables)
    loaded = sql.prepend_dependencies("SELECT contract_id FROM loaded_contracts")
    assert_matches_sql(
        store.read("contracts").select("contract_id"), loaded, awkward_tables
    )
    assert store.read("edges").count() == 3 * store.read("contracts").count()
    assert_matches_sql(
        store.read("address_links"),
        sql.get_statement("links_among_loaded"),
        awkward_tables,
    )


def test_a_rebuild_leaves_nothing_of_the_earlier_graph_and_refuses_repeated_keys(
    spark, awkward_tables, seed_tables, tmp_path
):
    loading.load_graph_registry(spark, awkward_tables, target=tmp_path)
    assert loading.rebuild_graph(spark, seed_tables, target=tmp_path).count() == 20
    store = Store(spark, tmp_path)
    assert store.snapshot().tables == [
        "agencies",
        "contracts",
        "edges",
        "hand_links",
        "methods",
        "suppliers",
    ]

    records = warehouse_records(open_inputs(spark, seed_tables))
    with pytest.raises(
        stored.RepeatedKeysError, match="2 method"
    ), store.change() as change:
        stored.rebuild(
            change, replace(records, methods=records.methods.union(records.methods))
        )
    assert store.read("methods").count() == 2


def test_a_load_refuses_two_versions_of_one_contract(spark, tmp_path):
    facts = [
        contract("C01", INSTITUTE, supplier, 1, "2026-01-01")
        for supplier in (ALFA, BETA)
    ]
    tables = write_tables(tmp_path / "in", **seed.TABLES | {"facts": facts})
    with pytest.raises(stored.RepeatedKeysError, match="1 contract"):
        loading.load_graph_registry(spark, tables, target=tmp_path / "out")
    assert Store(spark, tmp_path / "out").version == 0


def test_checks_write_verdicts_and_the_orphans_in_full(spark, tmp_path):
    orphan = contract("C99", INSTITUTE, "nobody", 1, "2026-01-01", subject="Paper")
    tables = write_tables(tmp_path / "in", **seed.TABLES | {"facts": [orphan, orphan]})
    checks.check_unique_keys(spark, tables, target=tmp_path / "out")
    checks.orphan_contracts(spark, tables, target=tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    verdicts = dict(rows(store.read("key_verdicts"), "label", "passed"))
    assert verdicts == {
        "agency": True,
        "supplier": True,
        "method": True,
        "contract": False,
    }
    assert rows(store.read("orphan_contracts"), "supplier_id", "subject") == [
        ("nobody", "Paper")
    ]


def test_every_load_stores_all_links_of_a_crowded_address(spark, tmp_path):
    tenants = [f"{number:08d}000100" for number in range(600)]
    # The resumed load meets 400 of them in its first batch and the rest in its second.
    facts = [
        contract(tax_id, "X", tax_id, 1, None, published_on=f"{2024 + n // 400}-01-01")
        for n, tax_id in enumerate(tenants)
    ]
    crowded = warehouse(
        *facts,
        suppliers=ids(*tenants),
        registry=[make_registry_row(tax_id, "A", "1") for tax_id in tenants],
        responses=make_api_responses(
            *((tax_id, 200, make_response_body()) for tax_id in tenants)
        ),
    )
    tables = write_tables(tmp_path / "in", **crowded)

    def check(job) -> None:
        job(spark, tables, target=tmp_path / job.__name__)
        store = Store(spark, tmp_path / job.__name__).snapshot()
        links = store.read("address_links")
        assert links.count() == links.filter("src < dst").distinct().count() == 179_700
        assert (
            "load_report" not in store
            or store.read("load_report").first().n_links == 179_700
        )
        assert "load_batches" not in store or rows(
            store.read("load_batches"), "new_links"
        ) == [(79_800,), (99_900,)]

    jobs = (
        loading.load_graph_registry,
        loading.load_graph_lookups,
        loading.resume_graph_load,
        audit.full_audit_run,
    )
    run_concurrently(spark, *(lambda job=job: check(job) for job in jobs))


def test_pending_lookups_follow_the_answers_even_if_the_graph_does_not_change(
    spark, tmp_path
):
    source = write_tables(tmp_path / "in", **seed.TABLES)
    target = tmp_path / "out"
    loading.load_graph_registry(spark, source, target=target)
    loading.load_graph_lookups(spark, source, target=target)
    assert Store(spark, target).read("pending_lookups").count() == 4

    write_tables(
        source,
        **seed.TABLES,
        responses=make_api_responses(
            *((company, 404, "") for company in (ALFA, BETA, GAMA))
        ),
    )
    loading.load_graph_lookups(spark, source, target=target)
    assert rows(Store(spark, target).read("pending_lookups"), "tax_digits") == [
        (DELTA,)
    ]
