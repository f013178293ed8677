"""Test that PageRank matches a reference power iteration and scans each edge once per iteration."""

from collections import Counter

import pytest

from tendertrace.model import GraphRecords
from tendertrace.operators import centrality
from tests.comparing import rows

AGENCY_SUPPLIER_EDGES = ["Ax", "Ax", "Ay", "Az", "Bx", "Bw", "Bw", "Bw", "Cv"]


@pytest.mark.parametrize("iterations", [0, 1, 6, 7])
def test_pagerank_scans_edges_once_per_iteration(spark, monkeypatch, iterations):
    degrees = Counter("".join(AGENCY_SUPPLIER_EDGES))
    expected = dict.fromkeys(degrees, 1 / len(degrees))
    directed_edges = [
        *AGENCY_SUPPLIER_EDGES,
        *(edge[::-1] for edge in AGENCY_SUPPLIER_EDGES),
    ]
    for _ in range(iterations):
        expected = {
            node: 0.15 / len(degrees)
            + 0.85
            * sum(
                expected[src] / degrees[src]
                for src, dst in directed_edges
                if dst == node
            )
            for node in degrees
        }

    original_send, row_counts = centrality._send, []
    monkeypatch.setattr(
        centrality,
        "_send",
        lambda scores, flows, sharded: row_counts.append(flows.count())
        or original_send(scores, flows, sharded),
    )
    contracts = spark.createDataFrame(
        [
            (contract_id, *edge)
            for contract_id, edge in enumerate(AGENCY_SUPPLIER_EDGES)
        ],
        "contract_id int, agency_id string, supplier_id string",
    )
    result = centrality.network_centrality(
        GraphRecords(None, None, None, contracts), iterations
    )
    assert dict(rows(result, "node_key", "score")) == pytest.approx(expected, rel=1e-12)
    assert sum(row_counts) <= (iterations + 1) * len(set(AGENCY_SUPPLIER_EDGES))


def test_iteration_uses_one_row_per_tile_and_shards_high_degree_node(
    spark, monkeypatch
):
    n_blocks = spark.sparkContext.defaultParallelism + 4
    n_suppliers = 10 * n_blocks**2
    edges = [("hub", f"s{n}") for n in range(n_suppliers)] + [
        (f"a{n % 7}", f"s{n % 30}") for n in range(300)
    ]
    monkeypatch.setattr(centrality, "EDGES_PER_BLOCK", len(set(edges)) // n_blocks + 1)
    monkeypatch.setattr(centrality, "EDGES_PER_SHARD", 10)
    degrees = Counter(node for edge in edges for node in edge)
    expected = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(3):
        previous = expected
        expected = dict.fromkeys(degrees, 0.15 / len(degrees))
        for src, dst in [*edges, *(edge[::-1] for edge in edges)]:
            expected[dst] += 0.85 * previous[src] / degrees[src]

    original_send = centrality._send
    captured_flows = []
    monkeypatch.setattr(
        centrality,
        "_send",
        lambda scores, flows, sharded: captured_flows.append(flows)
        or original_send(scores, flows, sharded),
    )
    contracts = spark.createDataFrame(
        [(contract_id, *edge) for contract_id, edge in enumerate(edges)],
        "contract_id int, agency_id string, supplier_id string",
    )
    result = centrality.network_centrality(GraphRecords(None, None, None, contracts), 3)
    assert dict(rows(result, "node_key", "score")) == pytest.approx(expected, rel=1e-12)
    assert captured_flows[0].count() <= n_blocks**2
    shard_sizes = (
        captured_flows[0]
        .selectExpr("block", "shard", "size(slots) AS n_edges")
        .groupBy("block", "shard")
        .sum("n_edges")
    )
    assert max(n_edges for *_, n_edges in shard_sizes.collect()) < len(edges) / 3
