"""Graph storage: four node tables, contract edges and supplier links.

All writes happen inside a `Change`, so nodes, edges and links are always committed
atomically, along with anything else the caller writes.
"""

from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import (
    broadcast_if_small,
    run_concurrently,
    materialize_with_metric,
    pin_as_table,
)
from tendertrace.functions.tax_ids import person_type
from tendertrace.model import (
    CONTRACT,
    CONTRACT_ORDER,
    LABELS,
    NODES,
    PARTIES,
    SUPPLIER,
    GraphRecords,
    NodeType,
)
from tendertrace.operators.arrivals import select_valid_contracts, validate_feed
from tendertrace.operators.evidence import contract_edges
from tendertrace.operators.joins import anti_join, lookup, union_all, join_metrics
from tendertrace.operators.links import ENDPOINT_EXPRS, with_link_counts
from tendertrace.operators.pairing import find_new_pairs_by_key
from tendertrace.operators.quality import (
    key_verdicts,
    select_node_keys,
    find_duplicate_keys,
)
from tendertrace.storage.store import Change, Snapshot

EDGES = "edges"
MANUAL_LINKS = "hand_links"
ADDRESS_LINKS = "address_links"
TENDER_EDGES = "tender_edges"

# Every row of `EDGES` connects a contract and a party. Joining contracts on both endpoints would cause
# skew: a single method's edges, a large share of the total, would end up in one task.
_EDGE_ENDPOINT_EXPRS = (
    f"if(src_label = '{CONTRACT.label}', src, dst) AS {CONTRACT.key}",
    f"if(src_label = '{CONTRACT.label}', dst_label, src_label) AS party_label",
    f"if(src_label = '{CONTRACT.label}', dst, src) AS party",
)


class RepeatedKeysError(ValueError):
    """A business key is duplicated, so the graph was not committed."""


def has_graph(snapshot: Snapshot) -> bool:
    return CONTRACT.table in snapshot


def read_graph(snapshot: Snapshot) -> GraphRecords:
    """Read the stored graph in the form the audit operators expect."""
    nodes = (snapshot.read(node.table) for node in NODES)
    return GraphRecords(
        *nodes, snapshot.read(MANUAL_LINKS) if MANUAL_LINKS in snapshot else None
    )


def get_contracts_version(snapshot: Snapshot) -> str:
    """Return a fingerprint that changes whenever the stored contracts change."""
    return sha256("\n".join(snapshot.paths(CONTRACT.table)).encode()).hexdigest()


def rebuild(change: Change, records: GraphRecords) -> GraphRecords:
    """Overwrite the entire store with ``records``. Raises `RepeatedKeysError` if a key is duplicated."""
    change.clear()
    steps = [
        partial(_append_parties, change, party, records.nodes(party))
        for party in PARTIES
    ]
    steps.append(
        partial(append_contracts, change, records.contract_rows, records.in_ranges)
    )
    if records.link_rows is not None:
        steps.append(partial(change.replace, MANUAL_LINKS, records.link_rows))
    run_concurrently(change.spark, *steps)
    return _validate_written_records(read_graph(change))


def merge(change: Change, records: GraphRecords) -> GraphRecords:
    """Insert the new contracts in ``records`` and any new parties they reference; return the inserted records.

    The merge is insert-only, so existing nodes are never updated. A referenced party missing
    from ``records`` is created with only its key. Raises `RepeatedKeysError` if a new node
    has conflicting records.
    """
    if has_graph(change):
        new_contracts = anti_join(
            records.contract_rows, change.read(CONTRACT.table), [CONTRACT.key]
        )
        records = replace(records, contract_rows=new_contracts, in_ranges=False)
    return add(change, records)


def add(change: Change, records: GraphRecords) -> GraphRecords:
    """Like `merge`, for contracts that are known not to be stored yet."""
    contracts = change.append(
        CONTRACT.table, _cluster_by_agency(records.contract_rows, records.in_ranges)
    )

    def add_parties(party: NodeType) -> DataFrame:
        party_keys = contracts.select(party.key).distinct()
        if party.table in change:
            party_keys = anti_join(party_keys, change.read(party.table), [party.key])
        return _append_parties(
            change, party, party_keys.join(records.nodes(party), party.key, "left")
        )

    *parties, _ = run_concurrently(
        change.spark,
        *(partial(add_parties, party) for party in PARTIES),
        partial(_append_edges, change, contracts),
    )
    return _validate_written_records(GraphRecords(*parties, contracts))


def merge_suppliers(change: Change, suppliers: DataFrame) -> DataFrame:
    """Insert the ``suppliers`` not yet stored, with their address links, and return the inserted suppliers."""
    existing = change.read(SUPPLIER.table, or_like=suppliers)
    return _append_suppliers(change, anti_join(suppliers, existing, [SUPPLIER.key]))


def insert_contracts(change: Change, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new contracts whose parties already exist; return the validated ``feed`` and the inserted rows."""
    graph = read_graph(change)
    validated_feed = validate_feed(feed, graph)
    return validated_feed, append_contracts(
        change, select_valid_contracts(validated_feed, graph.contract_ids)
    )


def require_unique_keys(keys: DataFrame) -> None:
    """Raise `RepeatedKeysError` if any (``label``, ``node_key``) pair is duplicated."""
    duplicates = find_duplicate_keys(keys)
    if not duplicates.isEmpty():
        failed = (
            key_verdicts(duplicates).filter("NOT passed").orderBy("label").collect()
        )
        raise RepeatedKeysError(
            "Repeated keys: "
            + ", ".join(f"{row.n_repeated_keys} {row.label}" for row in failed)
        )


def _validate_written_records(written: GraphRecords) -> GraphRecords:
    require_unique_keys(
        union_all(*(select_node_keys(written.nodes(node), node) for node in NODES))
    )
    return written


def _append_parties(change: Change, node: NodeType, rows: DataFrame) -> DataFrame:
    """Append parties of any node type along with any derived links, and return the written parties."""
    if node is SUPPLIER:
        return _append_suppliers(change, rows)
    return change.append(node.table, node.conform(rows))


def append_contracts(
    change: Change, contracts: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Append new contracts of existing parties along with their edges, and return the written contracts."""
    written = change.append(CONTRACT.table, _cluster_by_agency(contracts, in_ranges))
    _append_edges(change, written)
    return written


def _append_suppliers(change: Change, suppliers: DataFrame) -> DataFrame:
    if "person_type" not in suppliers.columns:
        suppliers = suppliers.withColumn("person_type", person_type(SUPPLIER.key))
    rows = SUPPLIER.conform(suppliers)
    existing = change.read(SUPPLIER.table, or_like=rows)
    written = change.append(SUPPLIER.table, rows)
    if "address" in suppliers.columns:
        _append_address_links(change, written, existing)
    return written


def _cluster_by_agency(contracts: DataFrame, in_ranges: bool) -> DataFrame:
    """Range-partition and sort contracts so that a query or delete for one agency touches few files."""
    rows = CONTRACT.conform(contracts)
    return (
        rows if in_ranges else rows.repartitionByRange(*CONTRACT_ORDER)
    ).sortWithinPartitions(*CONTRACT_ORDER)


def _append_edges(change: Change, contracts: DataFrame) -> None:
    change.append(EDGES, _build_contract_edges(contracts))


def _build_contract_edges(contracts: DataFrame) -> DataFrame:
    """Derive the edges of ``contracts``. The `EDGES` table always equals this result for the stored contracts."""
    return contract_edges(contracts, "feed_id")


def _append_address_links(change: Change, new: DataFrame, earlier: DataFrame) -> None:
    """Append shared-address links among the ``new`` suppliers, and between them and the ``earlier`` ones."""
    addresses = (
        df.select("supplier_id", "address").filter("address IS NOT NULL")
        for df in (new, earlier)
    )
    change.append(
        ADDRESS_LINKS,
        find_new_pairs_by_key(*addresses, ["address"], "supplier_id").selectExpr(
            *ENDPOINT_EXPRS, "address"
        ),
    )


def delete_nodes(change: Change, keys: DataFrame) -> None:
    """Delete the nodes identified by ``label`` and ``node_key``, with all their incident edges and links.

    Deletes do not cascade to neighbours: a deleted supplier's contracts remain, with a null supplier id.
    """
    delete_keys, n_delete_keys = materialize_with_metric(
        pin_as_table, keys.select("label", "node_key").dropna().distinct()
    )
    counts = count_by_label(delete_keys)
    affected_types = [node for node in NODES if counts[node.label]]
    keys_by_label = {
        node.label: broadcast_if_small(
            _select_typed_keys(delete_keys, node), counts[node.label]
        )
        for node in affected_types
    }
    if not keys_by_label:
        return

    keys_to_drop = {
        node.table: [keys_by_label[node.label]]
        for node in NODES
        if node.label in keys_by_label
    }
    edge_keys = {EDGES: [*keys_to_drop.get(CONTRACT.table, [])], TENDER_EDGES: []}
    if n_non_contract_keys := n_delete_keys - counts[CONTRACT.label]:
        non_contract_keys = broadcast_if_small(
            delete_keys.filter(F.col("label") != CONTRACT.label), n_non_contract_keys
        )
        edge_keys[EDGES].append(non_contract_keys.toDF("party_label", "party"))
        edge_keys[TENDER_EDGES] = [
            non_contract_keys.toDF(f"{endpoint}_label", endpoint)
            for endpoint in ("src", "dst")
        ]
    keys_to_drop |= {
        table: key_sets
        for table, key_sets in edge_keys.items()
        if key_sets and table in change
    }
    if SUPPLIER.label in keys_by_label:
        endpoint_keys = [
            keys_by_label[SUPPLIER.label].toDF(endpoint) for endpoint in ("src", "dst")
        ]
        keys_to_drop |= {
            table: endpoint_keys
            for table in (MANUAL_LINKS, ADDRESS_LINKS)
            if table in change
        }
    keys_to_clear = {
        CONTRACT.table: [
            keys_by_label[party.label]
            for party in PARTIES
            if party.label in keys_by_label
        ]
    }

    def rewrite_table(table: str) -> bool:
        to_drop = keys_to_drop.get(table, [])
        to_clear = keys_to_clear.get(table, [])
        derived_exprs = _EDGE_ENDPOINT_EXPRS if table == EDGES else ()
        return change.revise(
            table,
            to_drop + to_clear,
            partial(_apply_deletes, to_drop, to_clear),
            derived_exprs,
        )

    def rewrite_contracts_and_edges() -> None:
        if rewrite_table(CONTRACT.table):
            # Every file was rewritten, so rebuilding the edges in one pass is cheaper than searching and filtering them.
            change.replace(EDGES, _build_contract_edges(change.read(CONTRACT.table)))
        else:
            rewrite_table(EDGES)

    other_rewrites = (
        partial(rewrite_table, table)
        for table in keys_to_drop
        if table not in (CONTRACT.table, EDGES)
    )
    run_concurrently(change.spark, rewrite_contracts_and_edges, *other_rewrites)


def count_by_label(keys: DataFrame) -> dict[str, int]:
    """Return the row count for each label in `LABELS`."""
    counts = keys.filter(F.col("label").isin(LABELS)).groupBy("label").count()
    return dict.fromkeys(LABELS, 0) | dict(counts.collect())


def _select_typed_keys(delete_keys: DataFrame, node: NodeType) -> DataFrame:
    """Select and cast the keys of one node type. Numbers must be in canonical form: 02 does not match method 2."""
    key_expr = f"try_cast(node_key AS {node.columns[node.key]})"
    return delete_keys.filter(
        f"label = '{node.label}' AND string({key_expr}) = node_key"
    ).selectExpr(f"{key_expr} AS {node.key}")


def _apply_deletes(
    to_drop: list[DataFrame], to_clear: list[DataFrame], rows: DataFrame
) -> DataFrame:
    """Drop the rows with a key in ``to_drop``, and null out the values found in ``to_clear``."""
    for keys in to_drop:
        rows = anti_join(rows, keys, keys.columns)
    for keys in to_clear:
        [column] = keys.columns
        flagged = lookup(rows, keys.selectExpr(column, "true AS _gone"), [column])
        rows = flagged.withColumn(
            column, F.expr(f"CASE WHEN _gone IS NULL THEN {column} END")
        ).drop("_gone")
    return rows


def compute_node_degrees(snapshot: Snapshot) -> DataFrame:
    """Return each node's ``label``, ``node_key``, ``name`` and ``degree`` (its number of edges and links).

    A contract has one edge per party it references, so only the party endpoints need aggregating.
    """
    graph = read_graph(snapshot)
    edges = _build_contract_edges(graph.contract_rows).selectExpr(*_EDGE_ENDPOINT_EXPRS)
    endpoints = union_all(
        edges.selectExpr("party_label AS label", "party AS node_key", "1L AS n"),
        graph.hand_links.selectExpr(
            "'supplier' AS label", "explode(array(src, dst)) AS node_key", "1L AS n"
        ),
        select_node_keys(with_link_counts(graph.addresses), SUPPLIER, "n_links AS n"),
    )
    degrees = endpoints.groupBy("label", "node_key").agg(F.expr("sum(n) AS degree"))
    parties = union_all(
        *(
            select_node_keys(graph.nodes(party), party, f"{party.name} AS name")
            for party in PARTIES
        )
    )
    degree_expr = " + ".join(
        f"bigint({CONTRACT.key} IS NOT NULL AND {party.key} IS NOT NULL)"
        for party in PARTIES
    )
    contracts = select_node_keys(
        graph.contract_rows,
        CONTRACT,
        f"{CONTRACT.name} AS name",
        f"{degree_expr} AS degree",
    )
    return union_all(join_metrics(parties, degrees, ["label", "node_key"]), contracts)
