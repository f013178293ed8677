"""PageRank over the bipartite graph of agencies and suppliers, weighted by contract count.

Agency scores depend only on supplier scores and vice versa, so the iterations form two
independent sequences. Offsetting one by a step lets both traverse the edges in the same
direction: a pass propagates one side's previous (``earlier``) and current (``score``)
values to the other side, reading each edge once instead of twice.

Nodes are hash-partitioned into blocks, and a node's slot is its index within its block.
A block's scores are stored as one row of arrays, as are the edges between two blocks (a tile).
A pass therefore shuffles one row per tile rather than one per edge.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import (
    run_concurrently,
    materialize_with_metric,
    pin_as_table,
)
from tendertrace.model import AGENCY, SUPPLIER, Graph, NodeType
from tendertrace.operators.joins import lookup, union_all

DAMPING = 0.85
ITERATIONS = 20
# Passes between score checkpoints. Within each interval Spark shuffles the edges only once per side.
CHECKPOINT_INTERVAL = 5
# Upper bound on the average number of edges per block, used to choose the block count.
EDGES_PER_BLOCK = 200_000
# Skewed blocks with more edges than this (e.g. around a high-degree node) have their tiles split across shards.
EDGES_PER_SHARD = 2 * EDGES_PER_BLOCK

_SIDES = (AGENCY, SUPPLIER)
_SCORES_SCHEMA = "block int, shards int, earlier array<double>, score array<double>"


def network_centrality(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each node's ``n_contracts`` and PageRank ``score`` after exactly ``iterations`` steps; scores sum to 1."""
    weights, n_edges = materialize_with_metric(
        pin_as_table, graph.contracts().groupBy("agency_id", "supplier_id").count()
    )
    spark = weights.sparkSession
    n_blocks = max(
        math.ceil(n_edges / EDGES_PER_BLOCK), spark.sparkContext.defaultParallelism
    )
    nodes = run_concurrently(
        spark, *(partial(_partition_nodes, weights, side, n_blocks) for side in _SIDES)
    )
    n_nodes, max_shards = (
        union_all(*nodes)
        .selectExpr("greatest(count(*), 1)", "coalesce(max(shards), 1)")
        .first()
    )
    flows = _build_transition_tiles(weights, nodes)

    def propagate_scores(scores: DataFrame, step: int) -> DataFrame:
        """Propagate one side's scores at iteration ``step`` to get the other side's at ``step + 1``."""
        updated = _update_scores(
            _send(scores, flows[step % 2], sharded=max_shards > 1), damping, n_nodes
        )
        return (
            updated
            if step
            else updated.withColumn(
                "earlier", F.array_repeat(F.lit(1 / n_nodes), F.size("score"))
            )
        )

    n_steps = max(iterations, 0)
    initial_scores = F.array_repeat(F.lit(1 / n_nodes), F.count("*").cast("int"))
    scores = (
        nodes[0]
        .groupBy("block", "shards")
        .agg(initial_scores.alias("earlier"), initial_scores.alias("score"))
    )
    for step in range(n_steps):
        scores = propagate_scores(scores, step)
        if (n_steps - 1 - step) % CHECKPOINT_INTERVAL == 0:
            scores = pin_as_table(scores)
    other_scores = propagate_scores(scores, n_steps).selectExpr(
        "block", "earlier AS score"
    )
    return union_all(
        _join_scores(nodes[n_steps % 2], scores),
        _join_scores(nodes[1 - n_steps % 2], other_scores),
    )


def _partition_nodes(weights: DataFrame, side: NodeType, n_blocks: int) -> DataFrame:
    """Assign each node of one side a ``block``, a ``slot`` within it, and the block's number of ``shards``."""
    degrees = weights.groupBy(F.col(side.key).alias("node_key")).agg(
        F.expr("sum(count) AS n_contracts"), F.expr("count(*) AS n_edges")
    )
    block_window = Window.partitionBy("block")
    shards = F.least(
        F.ceil(F.sum("n_edges").over(block_window) / EDGES_PER_SHARD), F.lit(n_blocks)
    ).cast("int")
    slot = F.row_number().over(block_window.orderBy("node_key")) - 1
    hashed = degrees.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(node_key), {n_blocks}))")
    )
    return pin_as_table(
        hashed.withColumns({"label": F.lit(side.label), "slot": slot, "shards": shards})
    )


def _build_transition_tiles(
    weights: DataFrame, nodes: list[DataFrame]
) -> list[DataFrame]:
    """Build each side's tiles, where ``parts`` holds the transition probabilities from ``slots`` to ``other_slots``."""
    edges = weights
    for side, side_nodes in zip(_SIDES, nodes):
        node_exprs = (
            f"{name} AS {side.label}_{name}"
            for name in ("block", "shards", "slot", "n_contracts")
        )
        edges = lookup(
            edges,
            side_nodes.selectExpr(f"node_key AS {side.key}", *node_exprs),
            [side.key],
        ).drop(side.key)
    edge_fields = ", ".join(
        f"{side.label}_slot, count / {side.label}_n_contracts AS {side.label}_part"
        for side in _SIDES
    )
    tile_keys = [
        f"{side.label}_{name}" for side in _SIDES for name in ("block", "shards")
    ]
    array_columns = (
        f"edges.{side.label}_{name}" for side in _SIDES for name in ("slot", "part")
    )
    tiles = edges.groupBy(*tile_keys).agg(
        F.expr(f"collect_list(struct({edge_fields})) AS edges")
    )
    tiles = pin_as_table(tiles.select(*tile_keys, *array_columns))
    return [
        tiles.selectExpr(
            f"{src.label}_block AS block",
            f"{dst.label}_block % {src.label}_shards AS shard",
            f"{src.label}_slot AS slots",
            f"{src.label}_part AS parts",
            *(f"{dst.label}_{name} AS other_{name}" for name in ("block", "shards")),
            f"{dst.label}_slot AS other_slots",
        )
        for src, dst in (_SIDES, reversed(_SIDES))
    ]


def _send(scores: DataFrame, flows: DataFrame, sharded: bool) -> DataFrame:
    """Sum each tile's score contributions to the ``slots`` of its destination block."""

    # Nested functions are pickled by value, so the executors do not need this library installed.
    def compute_contributions(tiles: pa.Table, src_scores: pa.Table) -> pa.Table:
        if tiles.num_rows == 0:
            return pa.table({})
        score_vectors = {
            name: src_scores[name][0].values.to_numpy() for name in ("earlier", "score")
        }
        contributions = {name: [] for name in (*score_vectors, "slots")}
        for tile in zip(tiles["slots"], tiles["parts"], tiles["other_slots"]):
            src_slots, probabilities, dst_slots = (
                array.values.to_numpy() for array in tile
            )
            unique_dst_slots, inverse_indices = np.unique(
                dst_slots, return_inverse=True
            )
            contributions["slots"].append(unique_dst_slots)
            for name, vector in score_vectors.items():
                contributions[name].append(
                    np.bincount(inverse_indices, vector[src_slots] * probabilities)
                )
        return pa.table(
            {
                "block": tiles["other_block"],
                "shards": tiles["other_shards"],
                **contributions,
            }
        )

    if sharded:
        scores = scores.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    group_keys = ["block", "shard"] if sharded else ["block"]
    return (
        flows.groupBy(*group_keys)
        .cogroup(scores.groupBy(*group_keys))
        .applyInArrow(compute_contributions, f"{_SCORES_SCHEMA}, slots array<int>")
    )


def _update_scores(contributions: DataFrame, damping: float, n_nodes: int) -> DataFrame:
    """Compute each block's new scores. Every node has an edge, so every slot receives a contribution."""

    def aggregate_contributions(totals: pa.Table) -> pa.Table:
        slots, *vectors = (
            totals[name].combine_chunks().flatten().to_numpy()
            for name in ("slots", "earlier", "score")
        )
        previous, current = (
            [np.bincount(slots, vector) * damping + (1 - damping) / n_nodes]
            for vector in vectors
        )
        block = totals["block"][:1]
        shards = totals["shards"][:1]
        return pa.table(
            {"block": block, "shards": shards, "earlier": previous, "score": current}
        )

    return contributions.groupBy("block").applyInArrow(
        aggregate_contributions, _SCORES_SCHEMA
    )


def _join_scores(nodes: DataFrame, scores: DataFrame) -> DataFrame:
    slot_scores = scores.selectExpr("block", "posexplode(score) AS (slot, score)")
    return nodes.join(slot_scores, ["block", "slot"]).select(
        "label", "node_key", "n_contracts", "score"
    )
