"""Detect contract pairs that suggest a purchase was split to avoid a tender.

A *repeat pair* is two contracts between one agency and one supplier signed at most
``days`` apart. It is a *split pair* if each value is also under the ``threshold``.
Contract 1 is always the one with the smaller id, regardless of signing order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.tax_ids import company_root
from tendertrace.functions.values import null_to_zero, is_under_threshold
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.joins import find_common_items, grid_join, lookup, union_all
from tendertrace.operators.neighbours import (
    get_non_redundant_manual_links,
    find_shared_addresses,
)
from tendertrace.operators.pairing import (
    join_within_window,
    find_pairs_in_window,
    close_pairs_across,
    find_new_pairs_in_window,
    canonicalize_pairs,
)
from tendertrace.operators.ranking import get_top_per_group, get_top_rows
from tendertrace.operators.spending import with_agency_name, with_supplier_name

PARTY_IDS = ("agency_id", "supplier_id")
PAIR_IDS = ("contract_id_1", "contract_id_2")
COMBINED_VALUE = "total_value_1 + total_value_2 AS combined_value"

_CROSS_SUPPLIER_COLUMNS = (
    *PAIR_IDS,
    "agency_id",
    "supplier_id_1",
    "supplier_id_2",
    "gap_days",
    COMBINED_VALUE,
)


def get_small_contracts(graph: Graph, threshold: Amount, *properties: str) -> DataFrame:
    """Return the dated contracts under the threshold, the only ones eligible for a split pair."""
    contracts = graph.contracts("signed_on", "total_value", *properties)
    return contracts.filter(is_under_threshold(threshold) & F.isnotnull("signed_on"))


def find_repeat_pairs(
    graph: Graph, days: int = WINDOW_DAYS, *properties: str
) -> DataFrame:
    """Return the repeat pairs by id, with ``properties`` of both contracts."""
    return find_pairs_in_window(
        graph.contracts("signed_on", *properties), PARTY_IDS, days
    )


def find_split_pairs(
    graph: Graph,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    *properties: str,
) -> DataFrame:
    """Return the split pairs by id, with ``properties`` of both contracts."""
    return find_pairs_in_window(
        get_small_contracts(graph, threshold, *properties), PARTY_IDS, days
    )


def _with_party_names(pairs: DataFrame, graph: Graph) -> DataFrame:
    return with_supplier_name(with_agency_name(pairs, graph), graph)


def repeat_contract_pairs(graph: Graph, days: int = WINDOW_DAYS) -> DataFrame:
    """The repeat pairs for reading: closest first, then by combined value, unknown values adding 0."""
    pairs = _with_party_names(
        find_repeat_pairs(graph, days, "contract_no", "total_value"), graph
    )
    return (
        pairs.withColumn(
            "combined_value",
            null_to_zero("total_value_1") + null_to_zero("total_value_2"),
        )
        .selectExpr(
            *PAIR_IDS,
            "agency",
            "supplier",
            "contract_no_1 AS contract_1",
            "signed_on_1 AS date_1",
            "contract_no_2 AS contract_2",
            "signed_on_2 AS date_2",
            "gap_days",
            "combined_value",
        )
        .orderBy("gap_days", F.desc("combined_value"), *PAIR_IDS)
    )


def _build_split_findings(graph: Graph, threshold: Amount, days: int) -> DataFrame:
    return _with_party_names(
        find_split_pairs(graph, threshold, days, "contract_no"), graph
    ).selectExpr(
        *PAIR_IDS,
        "supplier",
        "agency",
        "contract_no_1 AS contract_1",
        "total_value_1 AS value_1",
        "contract_no_2 AS contract_2",
        "total_value_2 AS value_2",
        "gap_days",
        COMBINED_VALUE,
    )


def split_purchase_pairs(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Report split pairs ordered by gap. The combined value is null if either value is null.

    The sort key includes the ids so that pairs with the same gap can span multiple tasks.
    """
    return _build_split_findings(graph, threshold, days).orderBy("gap_days", *PAIR_IDS)


def find_strict_split_pairs(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the split pairs whose combined value exceeds the threshold."""
    return _build_split_findings(graph, threshold, days).filter(
        F.col("combined_value") > threshold
    )


def find_closest_split_pairs(
    graph: Graph, limit: int, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the first ``limit`` split pairs by gap and ids without enumerating all pairs.

    Only the ``limit + 1`` smallest ids per agency, supplier and day can appear in the result:
    any larger id has ``limit`` replacements that each give a pair that sorts earlier.
    """
    candidates = get_top_per_group(
        get_small_contracts(graph, threshold),
        [*PARTY_IDS, "signed_on"],
        ["contract_id"],
        limit + 1,
    )
    pairs = find_pairs_in_window(
        candidates.drop("position", "total_value"), PARTY_IDS, days
    )
    return get_top_rows(pairs, ["gap_days", *PAIR_IDS], limit)


def new_split_pairs(
    new: DataFrame,
    earlier: DataFrame,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the split pairs introduced by the ``new`` contracts; ``n_new`` counts the new contracts in each."""
    pairs = find_new_pairs_in_window(
        new.filter(is_under_threshold(threshold)),
        earlier.filter(is_under_threshold(threshold)),
        PARTY_IDS,
        days,
    )
    return pairs.selectExpr(
        "*",
        COMBINED_VALUE,
        "CAST(is_new_1 AS bigint) + CAST(is_new_2 AS bigint) AS n_new",
    )


def split_within_group(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Pair small contracts that one agency signed within ``days`` with different branches of one company."""
    contracts = get_small_contracts(graph, threshold).withColumn(
        "root", company_root("supplier_id")
    )
    pairs = close_pairs_across(
        contracts.filter("root IS NOT NULL"), ["agency_id", "root"], "supplier_id", days
    )
    return pairs.selectExpr(*_CROSS_SUPPLIER_COLUMNS, "root")


def split_across_linked_suppliers(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Pair small contracts that one agency signed within ``days`` with two directly address-linked suppliers."""
    small_contracts = pin(get_small_contracts(graph, threshold))
    shared_addresses = find_shared_addresses(graph)
    address_contracts = lookup(
        small_contracts, shared_addresses.drop("n_tenants"), ["supplier_id"], "inner"
    )
    address_pairs = close_pairs_across(
        address_contracts, ["agency_id", "address"], "supplier_id", days
    )

    agency_suppliers = small_contracts.select(*PARTY_IDS).distinct()
    shared_agencies = pin(
        find_common_items(
            get_non_redundant_manual_links(graph, shared_addresses),
            agency_suppliers,
            "agency_id",
        )
    )
    endpoints = shared_agencies.selectExpr(
        "*", "explode(array(src, dst)) AS supplier_id"
    )
    linked_contracts = pin(grid_join(endpoints, small_contracts, PARTY_IDS))
    src_contracts, dst_contracts = (
        linked_contracts.filter(f"supplier_id = {endpoint}")
        for endpoint in ("src", "dst")
    )
    manual_link_pairs = join_within_window(
        src_contracts, dst_contracts, shared_agencies.columns, days
    )
    return union_all(
        address_pairs.selectExpr(*_CROSS_SUPPLIER_COLUMNS),
        canonicalize_pairs(manual_link_pairs, "contract_id").selectExpr(
            *_CROSS_SUPPLIER_COLUMNS
        ),
    )
