"""Tests for the effect of each maintenance operation on the stored graph."""

from datetime import datetime

import pytest

from tendertrace.operators.joins import among
from tendertrace.plans import audit, links, loading, maintenance, splits, streams
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Store
from tests import seed
from tests.building import make_feed_rows, contract, write_tables
from tests.comparing import rows, get_shuffle_partitionings
from tests.seed import ALFA, BETA, GAMA, INSTITUTE, THIRD_SPLIT_CONTRACT
from tests.worked_examples import make_partners, make_tenders


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    feed = make_feed_rows(
        THIRD_SPLIT_CONTRACT | {"agency_id": None},
        THIRD_SPLIT_CONTRACT,
        THIRD_SPLIT_CONTRACT | {"supplier_id": GAMA},
        contract("C01", INSTITUTE, GAMA, 1, "2026-03-01"),
        contract("C12", INSTITUTE, "newcomer", None, "None"),
        contract(None, INSTITUTE, ALFA, 1, "2026-03-01"),
    )
    deletions = [
        {"label": "supplier", "node_key": BETA},
        {"label": "method", "node_key": "01"},
    ]
    extra_tables = {
        "feed": feed,
        "delete_requests": deletions,
        "bids": make_tenders([ALFA, BETA, None]),
        "partners": make_partners((BETA, "p")),
    }
    return write_tables(
        tmp_path_factory.mktemp("changes"), **seed.TABLES, **extra_tables
    )


def read_all_tables(store: Store) -> dict[str, list]:
    return {table: rows(store.read(table)) for table in store.snapshot().tables}


def test_third_split_contract_is_inserted_once_and_yields_three_pairs(
    spark, tables, tmp_path
):
    outcomes = maintenance.insert_contracts(spark, tables, target=tmp_path)
    assert [outcome for _, outcome in rows(outcomes, "feed_id", "outcome")] == [
        *("unknown_agency", "inserted", "duplicate"),
        *("duplicate", "unknown_supplier", "no_id"),
    ]
    pairs = audit.split_purchase_pairs(spark, tables, graph_at=tmp_path)
    assert rows(
        pairs, "gap_days", "contract_id_1", "contract_id_2", "combined_value"
    ) == [
        (7, "C02", "C11", 19300),
        (13, "C01", "C02", 19500),
        (20, "C01", "C11", 19400),
    ]
    store = Store(spark, tmp_path)
    assert store.read("edges").count() == 33

    version = store.version
    assert (
        maintenance.insert_contracts(spark, tables, target=tmp_path)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert store.version == version


def test_insert_recheck_undo_leaves_store_unchanged(spark, tables, tmp_path):
    loading.rebuild_graph(spark, tables, target=tmp_path)
    store = Store(spark, tmp_path)
    tables_before = read_all_tables(store)
    manifest_before = store.snapshot().manifest
    assert rows(maintenance.insert_recheck_undo(spark, tables, target=tmp_path)) == [
        (INSTITUTE, 1, 1, 3, 1)
    ]
    assert read_all_tables(store) == tables_before
    assert store.snapshot().manifest == manifest_before


def test_insert_validates_parties_and_deduplicates_without_shuffling_full_rows(
    without_broadcasts, tables, writes
):
    maintenance.insert_contracts(without_broadcasts, tables)
    # Ignore the methods join: that table is small enough to be broadcast in a normal session.
    method_partitioning = "hashpartitioning(coalesce(method_id"
    [shuffle] = [
        p
        for p in get_shuffle_partitionings(writes["contracts"][0], "subject")
        if not p.startswith(method_partitioning)
    ]
    assert shuffle.startswith("rangepartitioning(agency_id")


def test_deleting_supplier_retains_its_contracts(spark, tables, tmp_path):
    audit.full_audit_run(spark, tables, target=tmp_path)
    remaining = maintenance.delete_cascade(spark, tables, target=tmp_path)
    assert rows(remaining.filter("lost_edges > 0"), "node_key", "degree") == [
        (ALFA, 4),
        (seed.DELTA, 2),
        ("C05", 2),
    ]
    store = Store(spark, tmp_path)
    assert rows(
        store.read("contracts").filter("supplier_id IS NULL"), "contract_id"
    ) == [("C05",)]
    assert store.read("methods").count() == 2
    assert store.read("address_links").isEmpty() and store.read("hand_links").isEmpty()


def test_batch_of_inserts_and_deletes_rewrites_stored_contracts_once(
    spark, tmp_path, writes
):
    nodes_to_delete = [("contract", "C01"), ("supplier", ALFA)]
    deletions = [
        {
            "delete_id": delete_id,
            "requested_at": datetime(2026, 5, 1),
            "label": label,
            "node_key": key,
        }
        for delete_id, (label, key) in enumerate(nodes_to_delete)
    ]
    source = write_tables(
        tmp_path / "in",
        **seed.TABLES,
        feed=make_feed_rows(THIRD_SPLIT_CONTRACT),
        delete_requests=deletions
    )
    streams.stream_finding_changes(
        spark, source, target=tmp_path / "graph", deliveries=1
    )
    # Three writes: the initial load, one rewrite, and the insert of the new contract.
    assert len(writes["contracts"]) == len(writes["edges"]) == 3
    store = Store(spark, tmp_path / "graph")
    assert rows(
        store.read("contracts").filter("feed_id = 1"), "agency_id", "supplier_id"
    ) == [(INSTITUTE, None)]
    assert rows(store.read("edges").filter("feed_id = 1"), "rel") == [
        ("AWARDED",),
        ("VIA_METHOD",),
    ]


def test_upsert_creates_missing_parties_without_updating_existing_rows(
    spark, tables, tmp_path
):
    merged = maintenance.upsert_contracts(spark, tables, target=tmp_path)
    feed_contracts = merged.filter("origin = 'feed' OR contract_id = 'C01'")
    assert rows(feed_contracts, "contract_id", "supplier_id", "total_value") == [
        ("C01", ALFA, 9800),
        ("C11", ALFA, 9600),
        ("C12", "newcomer", 0),
    ]
    store = Store(spark, tmp_path)
    assert rows(store.read("suppliers").filter("supplier IS NULL")) == [
        ("newcomer", None, "PF", None)
    ]

    version = store.version
    assert maintenance.upsert_edges(spark, tables, target=tmp_path).count() == 36
    assert store.version == version


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_suppliers,
        maintenance.load_tender_graph,
        links.same_address_links,
        splits.new_split_alerts,
    ],
)
def test_job_is_idempotent(spark, tables, tmp_path, job):
    first_result = rows(job(spark, tables, target=tmp_path))
    version = Store(spark, tmp_path).version
    assert first_result and rows(job(spark, tables, target=tmp_path)) == first_result
    assert Store(spark, tmp_path).version == version


def test_recheck_interrupted_before_undo_persists_no_inserts(
    spark, tables, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(stored, "delete_nodes", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        maintenance.insert_recheck_undo(spark, tables, target=tmp_path)
    assert Store(spark, tmp_path).read("contracts").count() == 10


def test_deleting_one_contract_rewrites_only_affected_files(
    spark, sample_tables, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loading.rebuild_graph(session, sample_tables, target=tmp_path)
    store = Store(session, tmp_path)
    snapshot_before = store.snapshot()
    with store.change() as change:
        stored.delete_nodes(
            change,
            snapshot_before.read("contracts").selectExpr(
                "'contract' AS label", "max(contract_id) AS node_key"
            ),
        )
    for table, n_deleted in {"contracts": 1, "edges": 3}.items():
        old_df = snapshot_before.read(table)
        new_df = store.read(table)
        assert old_df.count() - new_df.count() == n_deleted
        assert (
            len(set(old_df.inputFiles()) - set(new_df.inputFiles()))
            == 1
            < len(old_df.inputFiles())
        )


def test_undoing_inserts_avoids_skewed_join_keys(spark, tables, monkeypatch):
    rows_per_key = []

    def spy_among(stored_rows, keys, columns):
        rows_per_key.extend(
            count for (count,) in rows(stored_rows.groupBy(*columns).count(), "count")
        )
        return among(stored_rows, keys, columns)

    monkeypatch.setattr("tendertrace.storage.store.among", spy_among)
    assert rows(maintenance.insert_recheck_undo(spark, tables)) == [
        (INSTITUTE, 1, 1, 3, 1)
    ]
    # A contract has one row and three edges.
    assert set(rows_per_key) == {1, 3}


def test_tenders_are_loaded_and_supplier_delete_cascades_to_tender_edges(
    spark, tables, tmp_path
):
    assert maintenance.load_tender_graph(spark, tables, target=tmp_path).count() == 3
    store = Store(spark, tmp_path)
    assert (rows(store.read("tenders")), rows(store.read("partners"))) == (
        [("t0",)],
        [("p",)],
    )
    assert rows(store.read("bid_quarantine"), "tender_id", "supplier_id") == [
        ("t0", None)
    ]
    maintenance.delete_cascade(spark, tables, target=tmp_path)
    assert rows(store.read("tender_edges"), "src", "rel", "dst") == [
        (ALFA, "ENTERED", "t0")
    ]
