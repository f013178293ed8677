"""Jobs that answer auditors' requests and return evidence as edge lists for visualization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount
from tendertrace.operators import evidence, names, paths, spending, splitting, warehouse
from tendertrace.plans.context import (
    open_graph,
    get_path_requests,
    build_single_request,
)
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Target


def agency_contracts_in_period(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Return the contracts signed for each requested agency and period, highest value first."""
    inputs = open_inputs(spark, source)
    return spending.find_contracts_in_periods(
        open_graph(spark, inputs, graph_at), inputs.requests("period")
    )


def entity_search(
    spark: SparkSession,
    source: Source,
    *,
    term: str | None = None,
    limit: int = names.MAX_SEARCH_RESULTS,
) -> DataFrame:
    """Return the most active agencies and suppliers matching each name search request, or ``term`` if given."""
    inputs = open_inputs(spark, source)
    requests = (
        inputs.requests("search")
        if term is None
        else build_single_request(spark, term=term)
    )
    entities = names.build_searchable_entities(
        warehouse.agencies(inputs.agency_units), inputs.suppliers, inputs.facts
    )
    return names.search(requests, entities, limit)


def entity_network(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    agency_id: str | None = None,
    supplier_id: str | None = None,
) -> DataFrame:
    """Return the neighbourhood edges of each requested agency or supplier, or of the one given."""
    if agency_id is None and supplier_id is None:
        requests = open_inputs(spark, source).requests("network")
    else:
        requests = build_single_request(
            spark, agency_id=agency_id, supplier_id=supplier_id
        )
    return evidence.entity_network(open_graph(spark, source, graph_at), requests)


def path_subgraph(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    between: Sequence[str] | None = None,
) -> DataFrame:
    """Return each requested shortest supplier path as numbered edges, with the evidence for each hop."""
    graph = open_graph(spark, source, graph_at)
    return paths.explode_path_edges(
        paths.find_address_paths(graph, get_path_requests(spark, source, between)),
        graph.addresses,
    )


def repeat_pairs_subgraph(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the four evidence edges for each repeat pair."""
    return evidence.pair_evidence(
        splitting.find_repeat_pairs(open_graph(spark, source, graph_at), days)
    )


def split_pairs_subgraph(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the four evidence edges for each split pair."""
    return evidence.pair_evidence(
        splitting.find_split_pairs(open_graph(spark, source, graph_at), threshold, days)
    )
