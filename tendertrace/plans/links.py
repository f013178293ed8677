"""Jobs that find links between suppliers."""

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators import links, names, neighbours, ties
from tendertrace.plans.context import open_graph
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Store, Target


def same_address_links(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    id_prefix: str | None = None
) -> DataFrame:
    """Link all supplier pairs with identical addresses, inserting only new pairs into the link table.

    If ``id_prefix`` is given, only suppliers whose id starts with it are included.
    """
    addresses = open_graph(spark, source, graph_at).addresses
    if id_prefix:
        addresses = addresses.filter(addresses["supplier_id"].startswith(id_prefix))
    pairs = links.same_address_links(addresses)
    return Store(spark, target).insert_absent(
        "same_address_links", pairs, ["src", "dst"]
    )


def normalized_address_links(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Link suppliers whose addresses are spelled differently but match after normalization."""
    return links.normalized_address_links(open_graph(spark, source, graph_at).addresses)


def near_address_links(
    spark: SparkSession, source: Source, *, max_gap: int = links.MAX_HOUSE_NUMBER_GAP
) -> DataFrame:
    """Link suppliers at neighbouring house numbers on the same street."""
    inputs = open_inputs(spark, source)
    return links.near_address_links(inputs.suppliers, inputs.registry, max_gap)


def corporate_group_links(spark: SparkSession, source: Source) -> DataFrame:
    """Link suppliers that are branches of the same company."""
    return links.corporate_group_links(open_inputs(spark, source).suppliers)


def shared_partner_links(spark: SparkSession, source: Source) -> DataFrame:
    """Link suppliers of different companies that have a partner in common."""
    inputs = open_inputs(spark, source)
    return links.shared_partner_links(inputs.suppliers, inputs.partners)


def lookalike_supplier_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find unrelated suppliers whose names are within an edit distance of 1, a sign of front companies."""
    return names.find_similar_names(open_inputs(spark, source).suppliers)


def supplier_link_table(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Write a single table of all linked supplier pairs, with the kinds of evidence for each."""
    return Store(spark, target).replace(
        "supplier_links",
        ties.build_link_table(ties.build_ties(open_inputs(spark, source))),
    )


def shared_address_hubs(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize contract activity per shared address to distinguish office buildings from suspicious clusters."""
    inputs = open_inputs(spark, source)
    return neighbours.summarize_shared_addresses(
        open_graph(spark, inputs), inputs.facts
    )
