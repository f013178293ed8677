"""Connected components of the supplier graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table, checkpoint_iteration
from tendertrace.operators.joins import lookup


def find_clusters(ties: DataFrame) -> DataFrame:
    """Return ``cluster_id`` (the smallest member id) and ``cluster_size`` for each linked supplier."""
    representatives = ties.groupBy("hub").agg(F.expr("min(supplier_id) AS anchor"))
    edges = lookup(ties, representatives, ["hub"]).selectExpr(
        "supplier_id AS src", "anchor AS dst"
    )
    members = pin_as_table(
        connected_components(edges).withColumnRenamed("node", "supplier_id")
    )
    summary = members.groupBy("component").agg(
        F.expr("min(supplier_id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return lookup(members, summary, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` connected to another node with its ``component``, the id of a representative member.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node
    merges into the neighbour with the smallest hash, which shrinks the graph by a constant
    factor per step regardless of its diameter.
    """
    mappings = []
    while True:
        step = len(mappings)
        edges, n_edges = checkpoint_iteration(_normalize_edges(edges), step)
        if n_edges == 0:
            break
        mappings.append(pin_as_table(_merge_targets(edges, step)))
        for endpoint in ("src", "dst"):
            edges = _relabel(edges, endpoint, mappings[-1])

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum-hash neighbour (including itself), then apply one pointer-jumping step."""
    min_neighbours = (
        edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, other)"
        )
        .groupBy("node")
        .agg(
            F.expr(
                f"min_by(other, struct(xxhash64(other, {seed}), other)) AS component"
            )
        )
    )
    return _relabel(min_neighbours, "component", min_neighbours)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup(df, mapping.toDF(column, "_target"), [column])
    return joined.withColumn(column, F.expr(f"coalesce(_target, {column})")).drop(
        "_target"
    )
