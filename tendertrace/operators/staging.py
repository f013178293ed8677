"""Stage warehouse and feed rows as records to load into a stored graph."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.model import CONTRACT, PARTIES, GraphRecords
from tendertrace.operators.addresses import enrich_addresses, enrich_from_responses
from tendertrace.operators.cleansing import fill_amounts, parse_dates
from tendertrace.operators.joins import among
from tendertrace.operators.links import hand_links
from tendertrace.operators.ranking import get_first_per_key
from tendertrace.operators.warehouse import (
    WarehouseGraph,
    agencies,
    select_audit_sample,
)
from tendertrace.sources.inputs import Inputs


def warehouse_records(
    inputs: Inputs, warehouse: WarehouseGraph | None = None
) -> GraphRecords:
    """Stage all dimension rows and loadable contracts, with values unchanged and no supplier links."""
    graph = warehouse or WarehouseGraph(inputs)
    return GraphRecords(
        graph.agencies,
        inputs.suppliers,
        graph.methods,
        graph.contract_rows,
        in_ranges=True,
    )


def hand_linked_records(inputs: Inputs) -> GraphRecords:
    """Stage `warehouse_records` with the manual links."""
    return replace(
        warehouse_records(inputs),
        link_rows=hand_links(inputs.manual_links, inputs.suppliers),
    )


def stage_audit_records(inputs: Inputs) -> GraphRecords:
    """Stage `hand_linked_records` with registry addresses, covering everything the audit queries need."""
    return replace(
        hand_linked_records(inputs), suppliers=stage_registry_suppliers(inputs)
    )


def stage_registry_suppliers(
    inputs: Inputs, suppliers: DataFrame | None = None
) -> DataFrame:
    """Stage the given suppliers (all by default) with the name on their contracts and registry addresses."""
    supplier_names = (inputs.suppliers if suppliers is None else suppliers).select(
        "supplier_id", "supplier"
    )
    return enrich_addresses(supplier_names, inputs.registry).drop("in_registry")


def stage_lookup_suppliers(
    inputs: Inputs, suppliers: DataFrame | None = None
) -> DataFrame:
    """Like `stage_registry_suppliers`, but prefer the legal name and take addresses from lookup responses."""
    rows = inputs.suppliers if suppliers is None else suppliers
    supplier_names = rows.selectExpr(
        "supplier_id", "coalesce(legal_name, supplier) AS supplier"
    )
    return enrich_from_responses(supplier_names, inputs.responses)


def stage_sample_records(
    inputs: Inputs, n_suppliers: int, n_contracts: int
) -> GraphRecords:
    """Stage `warehouse_records` limited to the contracts from `select_audit_sample` and their suppliers."""
    sample = pin_as_table(select_audit_sample(inputs, n_suppliers, n_contracts))
    sampled_suppliers = pin_as_table(among(inputs.suppliers, sample, ["supplier_id"]))
    return GraphRecords(
        agencies(inputs.agency_units), sampled_suppliers, inputs.methods, sample
    )


def stage_registry_load(inputs: Inputs, graph: GraphRecords) -> GraphRecords:
    """Stage the contracts of ``graph`` with null amounts set to 0 and suppliers from `stage_registry_suppliers`."""
    suppliers = stage_registry_suppliers(inputs, graph.suppliers)
    return replace(
        graph,
        suppliers=suppliers,
        contract_rows=fill_amounts(graph.contract_rows),
        link_rows=None,
    )


def stage_lookup_load(
    inputs: Inputs, graph: GraphRecords, facts: DataFrame | None = None
) -> GraphRecords:
    """Stage the contracts of ``graph`` with null amounts set to 0 and suppliers from `stage_lookup_suppliers`.

    Supplier ids are trimmed. Ids that then collide are deduplicated by keeping the supplier with
    the highest-value contract, with nulls ranked highest. Duplicate contracts do not affect this
    ranking, so it uses ``facts`` (the same contracts before deduplication) if provided.
    """
    trimmed_id = F.trim("supplier_id")
    precedence = F.expr("min(struct(-total_value, contract_id)) AS precedence")
    ranking_source = graph if facts is None else replace(graph, contract_rows=facts)
    supplier_precedence = (
        ranking_source.contracts("total_value").groupBy("supplier_id").agg(precedence)
    )
    candidates = supplier_precedence.join(
        stage_lookup_suppliers(inputs, graph.suppliers), "supplier_id"
    )
    candidates = candidates.withColumn("supplier_id", trimmed_id)
    suppliers = get_first_per_key(candidates, ["supplier_id"], ["precedence"]).drop(
        "precedence"
    )
    contracts = fill_amounts(graph.contract_rows).withColumn("supplier_id", trimmed_id)
    return replace(graph, suppliers=suppliers, contract_rows=contracts, link_rows=None)


def stage_feed_load(inputs: Inputs) -> GraphRecords:
    """Stage each contract's first feed row with no null party keys, even if the parties are not in the warehouse."""
    complete_rows = inputs.feed.dropna(
        subset=[node.key for node in (CONTRACT, *PARTIES)]
    )
    contracts = fill_amounts(
        parse_dates(get_first_per_key(complete_rows, ["contract_id"], ["feed_id"]))
    )
    return GraphRecords(
        agencies(inputs.agency_units), inputs.suppliers, inputs.methods, contracts
    )
