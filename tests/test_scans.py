"""Tests that jobs avoid redundant scans of stored tables. All test data is synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from tendertrace.model import GraphRecords
from tendertrace.operators import ranking
from tendertrace.plans import audit, loading, maintenance, streams
from tendertrace.storage.store import Snapshot, Store
from tendertrace.streaming import findings
from tests import seed
from tests.building import make_feed_rows, contract, write_tables
from tests.comparing import sort_nulls_first, rows, get_shuffle_partitionings
from tests.seed import ALFA, BETA, GAMA, INSTITUTE, MINISTRY

# Includes duplicates and rows with a missing ID, value, party or name.
EDGE_CASE_TABLES = seed.TABLES | {
    "suppliers": [
        *seed.TABLES["suppliers"],
        {"supplier_id": "nameless"},
        {"supplier": "No id"},
    ],
    "facts": [
        *seed.TABLES["facts"] * 2,
        contract(None, INSTITUTE, GAMA, 5, "2026-03-01"),
        contract("no value", MINISTRY, BETA, None, None),
        contract("no agency", None, ALFA, 5, "2026-03-01"),
        contract("no supplier", MINISTRY, None, 5, "2026-03-01"),
        contract("", MINISTRY, "nameless", 5, "2026-03-01"),
    ],
}


def test_audit_reuses_one_contract_aggregation_for_three_reports(
    spark, tmp_path, monkeypatch
):
    original_contracts = GraphRecords.contracts
    calls = []
    monkeypatch.setattr(
        GraphRecords,
        "contracts",
        lambda graph, *args: calls.append(args) or original_contracts(graph, *args),
    )
    source = write_tables(tmp_path / "in", **EDGE_CASE_TABLES)
    target = tmp_path / "out"
    audit.full_audit_run(spark, source, target=target)
    # Exclude the contract listing and the two pair reports, which need signing dates.
    assert [properties for properties in calls if "signed_on" not in properties] == [
        ("total_value",)
    ]
    for job in (
        audit.agency_supplier_totals,
        audit.multi_agency_suppliers,
        audit.linked_suppliers_common_agency,
    ):
        assert (
            rows(Store(spark, target).read(job.__name__))
            == rows(job(spark, source, graph_at=target))
            != []
        )


def test_ranked_rows_are_not_reshuffled_or_reranked(without_broadcasts):
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    sales = without_broadcasts.range(40).selectExpr(
        "string(NULL) AS agency", "id AS name", "id DIV 15 AS paid"
    )
    ranked = ranking.rank_descending(sales, ["agency"], "paid", "name")
    assert get_shuffle_partitionings(ranked, "paid") == []
    assert (
        rows(ranked, "paid", "position")
        == [(0, 26)] * 15 + [(1, 11)] * 15 + [(2, 1)] * 10
    )


def test_revise_finds_affected_files_in_one_scan_for_multiple_key_sets(
    spark, tmp_path, monkeypatch, capsys
):
    store = Store(spark, tmp_path)
    # The first of the five files is an empty placeholder.
    numbers = (
        spark.range(10, numPartitions=5)
        .filter("id > 1")
        .selectExpr("id", "nullif(-id, -3) AS negated")
    )
    old_files = set(store.replace("numbers", numbers).inputFiles())
    key_sets = [spark.range(3, 4), spark.range(-6, -5).toDF("negated")]
    original_collect = type(numbers).collect
    with monkeypatch.context() as patch, store.change() as change:
        patch.setattr(
            type(numbers), "collect", lambda df: df.explain() or original_collect(df)
        )
        assert not change.revise(
            "numbers", key_sets, lambda df: df.filter("id NOT IN (3, 6)")
        )
    assert capsys.readouterr().out.count("FileScan") == 1
    assert rows(store.read("numbers"), "id") == [(2,), (4,), (5,), (7,), (8,), (9,)]
    assert (
        len(old_files),
        len(old_files.intersection(store.read("numbers").inputFiles())),
    ) == (5, 2)


@pytest.mark.parametrize("spares_a_file", [False, True])
def test_delete_scans_edges_only_when_it_can_skip_rewriting_files(
    spark, tmp_path, monkeypatch, spares_a_file
):
    nodes_to_delete = [
        ("contract", "C01"),
        ("supplier", BETA),
        ("agency", seed.TOWN_HALL),
        ("method", "1"),
    ]
    unmatched_nodes = [
        ("contract", None),
        (None, ALFA),
        ("method", "02"),
        ("tender", ALFA),
        ("supplier", "unknown"),
    ]
    requests = [
        {"label": label, "node_key": key}
        for label, key in nodes_to_delete * 2 + unmatched_nodes
    ]
    source = write_tables(
        tmp_path / "in",
        **EDGE_CASE_TABLES,
        feed=make_feed_rows(seed.THIRD_SPLIT_CONTRACT),
        delete_requests=requests
    )
    loading.rebuild_graph(spark, source, target=tmp_path / "out")
    if spares_a_file:
        maintenance.insert_contracts(spark, source, target=tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    edges = {
        edge: [(edge.src_label, edge.src), (edge.dst_label, edge.dst)]
        for edge in store.read("edges").collect()
    }
    old_files = set(store.read("edges").inputFiles())

    original_scan, scans = Snapshot._scan, []
    monkeypatch.setattr(
        Snapshot, "_scan", lambda *args: scans.append(original_scan(*args)) or scans[-1]
    )
    remaining = rows(maintenance.delete_cascade(spark, source, target=tmp_path / "out"))
    assert any(old_files.intersection(df.inputFiles()) for df in scans) == spares_a_file

    retained_edges = [
        edge
        for edge, endpoints in edges.items()
        if set(endpoints).isdisjoint(nodes_to_delete)
    ]
    assert rows(store.read("edges")) == sort_nulls_first(retained_edges)
    degrees = Counter(node for edge in retained_edges for node in edges[edge])
    # Delta also loses its manual link to Beta.
    lost_edges = (
        Counter(node for endpoints in edges.values() for node in endpoints)
        + Counter([("supplier", seed.DELTA)])
        - degrees
    )
    assert remaining == sorted(
        (*node, degrees[node], lost_edges[node])
        for node in degrees + lost_edges
        if node not in nodes_to_delete
    )


def test_batch_orders_events_and_finds_affected_contracts_once(
    spark, tmp_path, monkeypatch
):
    original_number_rows = findings.number_rows
    original_split_pairs = findings.new_split_pairs
    numbering_inputs = []
    pairing_inputs = []
    monkeypatch.setattr(
        findings,
        "number_rows",
        lambda df, *args: numbering_inputs.append(df)
        or original_number_rows(df, *args),
    )
    monkeypatch.setattr(
        findings,
        "new_split_pairs",
        lambda df, *args: pairing_inputs.append(df) or original_split_pairs(df, *args),
    )
    # Each event's ID is also its timestamp hour. C01 is already stored, and every delete is duplicated.
    inserts = {1: "C01", 2: "C11", 3: "C11", 6: "C11", 7: "C11", 9: None, 11: "C01"}
    deletes = {0: "C11", 4: "C11", 5: "C11", 8: "C11", 10: "C01", 12: None}
    feed = [
        contract(
            key,
            INSTITUTE,
            ALFA,
            None,
            "2026-03-25",
            feed_id=hour,
            received_at=datetime(2026, 4, 1, hour),
        )
        for hour, key in inserts.items()
    ]
    requests = [
        {
            "delete_id": hour,
            "requested_at": datetime(2026, 4, 1, hour),
            "label": "contract",
            "node_key": key,
        }
        for hour, key in deletes.items()
    ]
    source = write_tables(
        tmp_path, **EDGE_CASE_TABLES, feed=feed, delete_requests=requests * 2
    )
    changes = streams.stream_finding_changes(spark, source, deliveries=1)

    third_contract_changes = {2: "raised", 4: "withdrawn", 6: "raised", 8: "withdrawn"}
    assert rows(changes, "event_id", "change", "contract_id_1", "contract_id_2") == [
        *(
            (*event, paired_id, "C11")
            for event in third_contract_changes.items()
            for paired_id in ("C01", "C02")
        ),
        (10, "withdrawn", "C01", "C02"),
        (11, "raised", "C01", "C02"),
    ]
    assert len(numbering_inputs) == 1
    assert not any("/contracts/" in file for file in pairing_inputs[0].inputFiles())
