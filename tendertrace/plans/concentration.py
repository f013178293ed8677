"""Jobs that measure supplier concentration in agency spending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertrace.model import THRESHOLD, Amount
from tendertrace.operators import spending
from tendertrace.operators.components import find_clusters
from tendertrace.operators.ownership import find_common_owners
from tendertrace.operators.ties import LINK_KINDS, build_address_ties, build_ties
from tendertrace.plans.context import open_graph
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Target


def supply_concentration(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Compute each supplier's share of each agency's spending."""
    return spending.supply_concentration(open_graph(spark, source, graph_at))


def agency_concentration(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Compute supplier concentration per agency and year."""
    return spending.agency_concentration(open_graph(spark, source, graph_at))


def group_concentration(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Compute spending concentration for companies that sell through multiple branches."""
    return spending.group_concentration(open_graph(spark, source, graph_at))


def cluster_common_agency(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Find agencies that buy from multiple suppliers in the same connected component of address links."""
    graph = open_graph(spark, source, graph_at)
    return spending.compute_cluster_concentration(
        graph, find_clusters(build_address_ties(graph))
    )


def owner_concentration(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Compute spending concentration for owners who sell to an agency through multiple companies."""
    inputs = open_inputs(spark, source)
    graph = open_graph(spark, inputs, graph_at)
    return spending.owner_concentration(
        graph, find_common_owners(graph.suppliers, inputs.partners)
    )


def method_spend_rollup(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD
) -> DataFrame:
    """Aggregate spending by agency and method, and count the contracts close to the threshold."""
    return spending.method_spend_rollup(open_graph(spark, source, graph_at), threshold)


def related_suppliers_exposure(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    kinds: Sequence[str] = LINK_KINDS
) -> DataFrame:
    """Compute each agency's spending with both suppliers in any link of the given ``kinds``."""
    inputs = open_inputs(spark, source)
    return spending.compute_linked_exposure(
        open_graph(spark, inputs, graph_at), build_ties(inputs, kinds)
    )
