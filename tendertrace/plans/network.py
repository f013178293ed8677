"""Multi-hop graph analysis jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertrace.execution import run_concurrently, pin
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount
from tendertrace.operators import centrality, ownership
from tendertrace.operators.components import find_clusters
from tendertrace.operators.paths import find_shortest_paths, with_evidence
from tendertrace.operators.split_counts import find_flagged_suppliers
from tendertrace.operators.ties import LINK_KINDS, build_ties, compute_seed_distances
from tendertrace.plans.context import open_graph, get_path_requests
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Target


def supplier_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group suppliers into connected components over address, branch, partner and manual links."""
    inputs = open_inputs(spark, source)
    return inputs.suppliers.join(
        find_clusters(build_ties(inputs)), "supplier_id", "left"
    ).selectExpr(
        "supplier_id",
        "coalesce(cluster_id, supplier_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def explain_supplier_connection(
    spark: SparkSession,
    source: Source,
    *,
    kinds: Sequence[str] = LINK_KINDS,
    between: Sequence[str] | None = None
) -> DataFrame:
    """Find a shortest path over links of the given ``kinds`` for each path request, with evidence for each hop."""
    inputs = open_inputs(spark, source)
    ties = build_ties(inputs, kinds)
    return with_evidence(
        find_shortest_paths(
            ties, inputs.suppliers, get_path_requests(spark, inputs, between)
        ),
        ties,
    )


def distance_to_flagged(
    spark: SparkSession,
    source: Source,
    *,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each supplier's hop distance to the nearest supplier flagged for split purchases."""
    inputs = open_inputs(spark, source)
    flagged, ties = run_concurrently(
        spark,
        lambda: pin(find_flagged_suppliers(open_graph(spark, inputs), threshold, days)),
        lambda: build_ties(inputs),
    )
    return compute_seed_distances(flagged, ties).withColumnRenamed(
        "nearest", "nearest_flagged"
    )


def ultimate_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each supplier's ultimate beneficial owners through its holding companies."""
    inputs = open_inputs(spark, source)
    return ownership.find_ultimate_owners(inputs.suppliers, inputs.partners)


def network_centrality(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    iterations: int = centrality.ITERATIONS
) -> DataFrame:
    """Score agencies and suppliers by their PageRank in the contracting network."""
    return centrality.network_centrality(
        open_graph(spark, source, graph_at), iterations
    )
