"""Shortest-path tests, checked against a plain breadth-first search because any shortest path is valid."""

from itertools import pairwise
from random import Random

import pytest

from tendertrace.operators import paths
from tendertrace.operators.ties import LINK_KINDS
from tendertrace.plans import sql
from tendertrace.plans.audit import shortest_supplier_path
from tendertrace.plans.inquiry import path_subgraph
from tendertrace.plans.network import explain_supplier_connection
from tests import awkward
from tests.building import make_registry_row, write_tables
from tests.comparing import run_sql, get_shuffle_partitionings


def network(tables) -> dict[tuple[str, str], str]:
    """Return the kind of each link, keyed by both (src, dst) and (dst, src)."""
    kinds = {}
    for kind in ("hand_entered", "same_address"):
        for src, dst, *_ in run_sql(sql.get_statement(f"{kind}_links"), tables)[1]:
            kinds[src, dst] = kinds[dst, src] = kind
    return kinds


def assert_shortest_paths(spark, tables) -> list:
    results = shortest_supplier_path(spark, tables).collect()
    assert sorted(row[:4] for row in results) == sorted(
        run_sql(sql.get_statement("path_lengths"), tables)[1]
    )
    links = network(tables)
    names = dict(
        run_sql(
            "SELECT cnpj_contratada, nome_contratada FROM dim_fornecedores", tables
        )[1]
    )
    for row in results:
        assert (row.path[0], row.path[-1], len(row.path)) == (
            row.supplier_id,
            row.target_id,
            row.hops + 1,
        )
        assert all(step in links for step in pairwise(row.path))
        assert row.chain == [names[supplier_id] for supplier_id in row.path]
    return results


def make_tax_id(number: int) -> str:
    return f"{number:08d}000100"


def write_network_tables(
    folder, street_numbers: list[int | None], manual_edges, requested_pairs
):
    return write_tables(
        folder,
        suppliers=[{"supplier_id": make_tax_id(i)} for i in range(len(street_numbers))],
        registry=[
            make_registry_row(make_tax_id(i), "A", str(number))
            for i, number in enumerate(street_numbers)
            if number
        ],
        manual_links=[
            {"src": make_tax_id(src), "dst": make_tax_id(dst)}
            for src, dst in manual_edges
        ],
        requests=[
            {
                "request_id": i,
                "kind": "path",
                "supplier_id": make_tax_id(origin),
                "target_id": make_tax_id(target),
            }
            for i, (origin, target) in enumerate(requested_pairs)
        ],
    )


def test_paths_on_sample_tables(spark, sample_tables):
    assert max(row.hops for row in assert_shortest_paths(spark, sample_tables)) > 4


def test_paths_on_edge_case_tables(spark, awkward_tables):
    assert assert_shortest_paths(spark, awkward_tables)


def test_empty_requests_return_no_paths(spark, empty_tables):
    assert assert_shortest_paths(spark, empty_tables) == []


@pytest.mark.parametrize(
    ("wide_step", "landmark_cost"), [(512, 10**6), (2, 10**6), (2, 2), (2, 0)]
)
def test_all_pairs_shortest_paths_on_random_graph(
    spark, tmp_path, monkeypatch, wide_step, landmark_cost
):
    monkeypatch.setattr(paths, "WIDE_STEP", wide_step)
    monkeypatch.setattr(paths, "LANDMARK_COST", landmark_cost)
    rng = Random(wide_step + landmark_cost)
    nodes = range(45)
    street_numbers = [
        rng.choice([None, 1, *rng.sample(range(2, 25), 5)]) for _ in nodes
    ]
    manual_edges = [
        (rng.choice([0, *rng.sample(nodes, 5)]), rng.choice(nodes)) for _ in range(28)
    ]
    requested_pairs = [(origin, target) for origin in nodes for target in nodes]
    results = assert_shortest_paths(
        spark,
        write_network_tables(tmp_path, street_numbers, manual_edges, requested_pairs),
    )
    assert len(nodes) < len(results) < len(requested_pairs)


def test_paths_have_no_length_limit(spark, tmp_path):
    tables = write_network_tables(tmp_path, [None] * 42, pairwise(range(42)), [(41, 0)])
    assert [row.hops for row in assert_shortest_paths(spark, tables)] == [41]


def test_path_steps_are_contiguous_and_report_link_kind(spark, awkward_tables):
    steps = {}
    for row in path_subgraph(spark, awkward_tables).orderBy("step").collect():
        steps.setdefault(row.request_id, []).append(row)
    expected = {
        row[0]: row[1:]
        for row in run_sql(sql.get_statement("path_lengths"), awkward_tables)[1]
        if row[3] > 0
    }
    assert {
        request_id: (path[0].src, path[-1].dst, len(path))
        for request_id, path in steps.items()
    } == expected

    links = network(awkward_tables)
    for path in steps.values():
        assert [(row.step, row.hops) for row in path] == [
            (step + 1, len(path)) for step in range(len(path))
        ]
        assert all(previous.dst == current.src for previous, current in pairwise(path))
        assert all(links[row.src, row.dst] == row.kind for row in path)


def test_requests_with_common_endpoint_share_one_search(spark, tmp_path, monkeypatch):
    original_search = paths._search_from_both_ends
    searched_pairs = []
    monkeypatch.setattr(
        paths,
        "_search_from_both_ends",
        lambda pairs, *args: searched_pairs.extend(pairs.collect())
        or original_search(pairs, *args),
    )
    requested_pairs = [(0, 2), (4, 0), (0, 5), (1, 3)]
    assert (
        len(
            assert_shortest_paths(
                spark,
                write_network_tables(
                    tmp_path, [1, 1, 2, 2, 3, None], [(1, 2), (3, 4)], requested_pairs
                ),
            )
        )
        == 3
    )
    assert {(row.origin, row.target) for row in searched_pairs} == {
        (make_tax_id(1), make_tax_id(3))
    }


def test_search_shuffles_only_numeric_ids_and_colocates_each_pair(
    without_broadcasts, tmp_path, monkeypatch
):
    original_assess, states = paths._assess, []
    monkeypatch.setattr(
        paths,
        "_assess",
        lambda *args: states.append(original_assess(*args)) or states[-1],
    )
    # Link the suppliers at two addresses one-to-one so that one expansion exceeds WIDE_STEP.
    size = paths.WIDE_STEP + 10
    manual_edges = [(node, node + size) for node in range(1, size)]
    tables = write_network_tables(
        tmp_path, [1] * size + [9] * size, manual_edges, [(0, size)]
    )
    [result] = explain_supplier_connection(without_broadcasts, tables).collect()
    assert result.path == [make_tax_id(node) for node in (0, 1, size + 1, size)]
    for state in states:
        assert "string" not in state.schema.simpleString()
        assert (
            sum(
                "stop#" in shuffle or "REPARTITION_BY_COL" in shuffle
                for shuffle in get_shuffle_partitionings(state, "out")
            )
            == 1
        )


def assert_path_evidence(spark, tables, kinds) -> None:
    evidence = {}
    for src, dst, all_kinds in run_sql(sql.get_statement("link_kinds"), tables)[1]:
        if matched_kinds := ",".join(kind for kind in all_kinds if kind in kinds):
            evidence[src, dst] = evidence[dst, src] = matched_kinds

    def compute_bfs_distance(origin: str, target: str) -> int | None:
        visited, frontier, hops = set(), {origin}, 0
        while frontier and target not in frontier:
            visited |= frontier
            frontier, hops = {
                dst for src, dst in evidence if src in frontier
            } - visited, hops + 1
        return hops if frontier else None

    supplier_ids_sql = "SELECT cnpj_contratada FROM dim_fornecedores"
    requests = run_sql(
        "SELECT request_id, supplier_id, target_id FROM audit_requests"
        f" WHERE kind = 'path' AND supplier_id IN ({supplier_ids_sql})",
        tables,
    )[1]
    results = explain_supplier_connection(spark, tables, kinds=kinds).collect()
    expected = [(*request, compute_bfs_distance(*request[1:])) for request in requests]
    assert sorted(row[:4] for row in results) == sorted(
        row for row in expected if row[3] is not None
    )
    for row in results:
        assert (row.path[0], row.path[-1], len(row.path)) == (
            row.supplier_id,
            row.target_id,
            row.hops + 1,
        )
        assert row.evidence == [evidence[step] for step in pairwise(row.path)]


@pytest.mark.parametrize(
    "kinds", [LINK_KINDS, ["shared_partner"], ["near_address", "hand_entered"]], ids=len
)
def test_connections_use_only_selected_link_kinds(spark, tmp_path, monkeypatch, kinds):
    monkeypatch.setattr(paths, "LANDMARK_COST", 10**6)
    tables = awkward.tables(seed=2)
    supplier_ids = [row["supplier_id"] for row in tables["suppliers"]]
    pairs = (
        {"supplier_id": origin, "target_id": target}
        for origin in supplier_ids[::2]
        for target in supplier_ids
    )
    requests = [
        pair | {"request_id": i, "kind": "path"} for i, pair in enumerate(pairs)
    ]
    assert_path_evidence(
        spark, write_tables(tmp_path, **tables | {"requests": requests}), kinds
    )


def test_connections_through_high_degree_addresses_used_as_landmarks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(paths, "WIDE_STEP", 2)
    monkeypatch.setattr(paths, "LANDMARK_COST", 0.2)
    rng = Random(5)
    nodes = rng.sample(range(120), 120)
    street_numbers = [
        rng.choice([None, 10, 30, *rng.sample(range(1, 70), 6)]) for _ in nodes
    ]
    manual_edges = [rng.sample(nodes, 2) for _ in range(25)]
    assert_path_evidence(
        spark,
        write_network_tables(
            tmp_path, street_numbers, manual_edges, zip(nodes[:60], nodes[60:])
        ),
        LINK_KINDS,
    )


def test_connections_on_sample_tables(spark, sample_tables):
    assert_path_evidence(spark, sample_tables, LINK_KINDS)


def test_search_retains_partial_paths_only_for_recently_visited_nodes(
    spark, tmp_path, monkeypatch
):
    original_departures = paths._departures
    states = []
    monkeypatch.setattr(
        paths,
        "_departures",
        lambda state: states.append(state) or original_departures(state),
    )
    tables = write_network_tables(tmp_path, [None] * 10, pairwise(range(10)), [(0, 9)])
    assert [row.hops for row in assert_shortest_paths(spark, tables)] == [9]
    earlier_visits = (
        states[-1].filter("out.hops < out_hops - 1").select("out.trail").collect()
    )
    assert [row.trail for row in earlier_visits] == [None, None]
