"""Edge lists for visualizing the subgraph around a finding, an agency or a supplier."""

from pyspark.sql import DataFrame

from tendertrace.execution import run_concurrently, pin
from tendertrace.model import AGENCY, CONTRACT, METHOD, SUPPLIER, Graph
from tendertrace.operators.joins import among, grid_join, lookup, union_all
from tendertrace.operators.links import symmetrize_links
from tendertrace.operators.neighbours import find_shared_addresses
from tendertrace.operators.splitting import PAIR_IDS, PARTY_IDS

# Source and destination node types for each contract edge type.
RELATIONS = {
    "AWARDED": (AGENCY, CONTRACT),
    "SUPPLIED": (SUPPLIER, CONTRACT),
    "VIA_METHOD": (CONTRACT, METHOD),
}
EDGE_COLUMNS = ("src_label", "src", "rel", "dst_label", "dst")

_CENTRE_COLUMNS = ("centre_label", "centre_key")


def contract_edges(contracts: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one edge per party a contract references, with ``keep_columns`` followed by `EDGE_COLUMNS`."""
    edge_exprs = [
        f"'{src.label}', CAST({src.key} AS string), '{rel}', '{dst.label}', CAST({dst.key} AS string)"
        for rel, (src, dst) in RELATIONS.items()
        if {src.key, dst.key} <= set(contracts.columns)
    ]
    edges = contracts.selectExpr(
        *keep_columns,
        f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) AS ({', '.join(EDGE_COLUMNS)})",
    )
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def pair_evidence(pairs: DataFrame) -> DataFrame:
    """Return four edges per contract pair: from the agency and from the supplier to each contract."""
    contracts = pairs.selectExpr(
        *PAIR_IDS,
        *PARTY_IDS,
        "explode(array(contract_id_1, contract_id_2)) AS contract_id",
    )
    return contract_edges(contracts, *PAIR_IDS)


def _unpivot_centres(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "stack(2, 'agency', agency_id, 'supplier', supplier_id) AS (centre_label, centre_key)",
    )


def entity_network(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the contract edges and supplier links around each requested ``agency_id`` or ``supplier_id``."""
    centres = (
        _unpivot_centres(requests)
        .filter("centre_key IS NOT NULL")
        .select(*_CENTRE_COLUMNS)
        .distinct()
    )
    contracts, shared_addresses, manual_links = run_concurrently(
        requests.sparkSession,
        lambda: pin(
            among(
                _unpivot_centres(graph.contracts("method_id")), centres, _CENTRE_COLUMNS
            )
        ),
        lambda: find_shared_addresses(graph),
        lambda: pin(symmetrize_links(graph.hand_links)),
    )
    suppliers = union_all(
        contracts.select(*_CENTRE_COLUMNS, "supplier_id"),
        centres.filter("centre_label = 'supplier'").selectExpr(
            *_CENTRE_COLUMNS, "centre_key AS supplier_id"
        ),
    )
    suppliers = pin(
        lookup(
            suppliers.distinct(), shared_addresses.drop("n_tenants"), ["supplier_id"]
        )
    )
    neighbours = run_concurrently(
        requests.sparkSession,
        lambda: grid_join(
            suppliers,
            shared_addresses.selectExpr("address", "supplier_id AS other_id"),
            ["address"],
        ),
        lambda: grid_join(suppliers, manual_links, ["supplier_id"]),
    )
    linked_pairs = union_all(*neighbours).filter("supplier_id <> other_id")
    links = linked_pairs.selectExpr(
        *_CENTRE_COLUMNS,
        "least(supplier_id, other_id) AS src",
        "'LINKED' AS rel",
        "greatest(supplier_id, other_id) AS dst",
    )
    return union_all(
        contract_edges(contracts, *_CENTRE_COLUMNS).select(*links.columns),
        links.distinct(),
    )
