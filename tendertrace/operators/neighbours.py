"""Queries on suppliers directly connected by a shared address or a manual link.

The two link types are processed separately. Suppliers that share an address are grouped
by it, which avoids enumerating their pairs only to filter or count them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin, pin_as_table
from tendertrace.functions.tax_ids import ROOT_DIGITS, tax_digits
from tendertrace.functions.values import count_unordered_pairs, total
from tendertrace.model import Graph
from tendertrace.operators.joins import (
    find_common_items,
    lookup,
    union_all,
    join_metrics,
)
from tendertrace.operators.links import symmetrize_links
from tendertrace.operators.pairing import match
from tendertrace.operators.spending import (
    has_sales,
    with_agency_name,
    with_supplier_name,
)


def find_shared_addresses(graph: Graph) -> DataFrame:
    """Return pinned ``supplier_id``, ``address`` and ``n_tenants`` rows for addresses with two or more suppliers."""
    tenant_counts = (
        graph.addresses.groupBy("address")
        .agg(F.expr("count(*) AS n_tenants"))
        .filter("n_tenants > 1")
    )
    return pin_as_table(lookup(graph.addresses, tenant_counts, ["address"], "inner"))


def get_non_redundant_manual_links(
    graph: Graph, shared_addresses: DataFrame
) -> DataFrame:
    """Return the manual links not already implied by the output of `find_shared_addresses`."""
    links = graph.hand_links
    for endpoint in ("src", "dst"):
        links = lookup(
            links,
            shared_addresses.selectExpr(
                f"supplier_id AS {endpoint}", f"address AS {endpoint}_address"
            ),
            [endpoint],
        )
    return links.filter("(src_address = dst_address) IS NOT TRUE").select("src", "dst")


def count_links_per_supplier(graph: Graph) -> DataFrame:
    """Count each supplier's direct links as ``n_links``, omitting suppliers with none."""
    shared_addresses = find_shared_addresses(graph)
    counts = union_all(
        shared_addresses.selectExpr("supplier_id", "n_tenants - 1 AS n_links"),
        symmetrize_links(
            get_non_redundant_manual_links(graph, shared_addresses)
        ).selectExpr("supplier_id", "1L AS n_links"),
    )
    return counts.groupBy("supplier_id").agg(F.expr("sum(n_links) AS n_links"))


def count_linked_pairs_per_agency(
    graph: Graph, agency_suppliers: DataFrame
) -> DataFrame:
    """Count linked pairs among each agency's suppliers as ``n_linked_pairs``, omitting agencies with none."""
    shared_addresses = find_shared_addresses(graph)
    address_counts = (
        lookup(agency_suppliers, shared_addresses, ["supplier_id"], "inner")
        .groupBy("agency_id", "address")
        .count()
    )
    manual_pairs = find_common_items(
        get_non_redundant_manual_links(graph, shared_addresses),
        agency_suppliers,
        "agency_id",
    )
    counts = union_all(
        address_counts.select("agency_id", count_unordered_pairs("count").alias("n")),
        manual_pairs.selectExpr("agency_id", "1L AS n"),
    )
    return counts.groupBy("agency_id").agg(F.expr("sum(n) AS n_linked_pairs"))


def linked_suppliers_common_agency(graph: Graph) -> DataFrame:
    """Return the distinct name combinations of two linked suppliers and an agency both sell to.

    ``supplier_a`` has the smaller id, and ``address`` is that supplier's address.
    """
    agency_suppliers, shared_addresses = run_concurrently(
        graph.suppliers.sparkSession,
        lambda: graph.dealings if has_sales(graph) else pin(graph.dealings),
        lambda: find_shared_addresses(graph),
    )

    def build_address_pairs() -> DataFrame:
        # Suppliers with the same name produce duplicate rows, so group by name before pairing.
        # A name can be listed first if any of its ids is smaller than an id of the other name.
        names = pin(
            lookup(
                agency_suppliers,
                with_supplier_name(shared_addresses, graph),
                ["supplier_id"],
                "inner",
            )
            .groupBy("agency_id", "address", "supplier")
            .agg(
                F.expr("min(supplier_id) AS first_id"),
                F.expr("max(supplier_id) AS last_id"),
            )
        )
        pairs = match(names, names, ["agency_id", "address"]).filter(
            "first_id_1 < last_id_2"
        )
        return pairs.selectExpr(
            "supplier_1 AS supplier_a",
            "supplier_2 AS supplier_b",
            "address",
            "agency_id",
        )

    def build_manual_pairs() -> DataFrame:
        pairs = find_common_items(graph.hand_links, agency_suppliers, "agency_id")
        pairs = lookup(
            pairs,
            graph.suppliers.selectExpr("supplier_id AS src", "supplier AS supplier_a"),
            ["src"],
        )
        pairs = lookup(
            pairs,
            graph.suppliers.selectExpr("supplier_id AS dst", "supplier AS supplier_b"),
            ["dst"],
        )
        return lookup(pairs, graph.addresses.toDF("src", "address"), ["src"]).drop(
            "src", "dst"
        )

    named_pairs = with_agency_name(
        union_all(
            *run_concurrently(
                shared_addresses.sparkSession, build_address_pairs, build_manual_pairs
            )
        ),
        graph,
    )
    return named_pairs.selectExpr(
        "supplier_a", "supplier_b", "address", "agency AS common_agency"
    ).distinct()


def summarize_shared_addresses(graph: Graph, facts: DataFrame) -> DataFrame:
    """Aggregate supplier and contract metrics for each shared address.

    ``n_common_agencies`` counts agencies that buy from two or more suppliers at the address. An office
    building has many companies and few common agencies; a cluster of shell companies shows the opposite.
    """
    shared_addresses = find_shared_addresses(graph)
    supplier_counts = shared_addresses.groupBy("address").agg(
        F.expr("count(*) AS n_suppliers"),
        F.count_distinct(F.substring(tax_digits("supplier_id"), 1, ROOT_DIGITS)).alias(
            "n_companies"
        ),
    )
    contracts = facts.select(
        "contract_id", "agency_id", "supplier_id", "total_value"
    ).distinct()
    contract_metrics = (
        lookup(contracts, shared_addresses, ["supplier_id"], "inner")
        .groupBy("address", "agency_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(total_value) AS paid"),
            F.expr("count(DISTINCT supplier_id) AS sellers"),
        )
        .groupBy("address")
        .agg(
            F.expr("sum(n) AS n_contracts"),
            F.expr("count(agency_id) AS n_agencies"),
            total("paid").alias("total_value"),
            F.expr(
                "count_if(agency_id IS NOT NULL AND sellers > 1) AS n_common_agencies"
            ),
        )
    )
    return join_metrics(supplier_counts, contract_metrics, ["address"])
