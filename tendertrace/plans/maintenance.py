"""Jobs that modify a stored graph. If ``target`` has no graph yet, one is first built from the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently
from tendertrace.model import CONTRACT, SUPPLIER, THRESHOLD, WINDOW_DAYS, Amount
from tendertrace.operators import arrivals, staging
from tendertrace.operators.cleansing import fill_amounts
from tendertrace.operators.evidence import EDGE_COLUMNS
from tendertrace.operators.joins import anti_join, among, lookup, join_metrics
from tendertrace.operators.quality import select_node_keys
from tendertrace.operators.split_counts import dealing_summary
from tendertrace.operators.splitting import get_small_contracts
from tendertrace.operators.tenders import tender_edges
from tendertrace.operators.warehouse import WarehouseGraph
from tendertrace.plans.context import get_or_create_graph_store
from tendertrace.sources import schemas
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Snapshot, Store, Target

SUPPLIER_ORIGINS = "supplier_origins"
# Contracts published before this date were loaded using the lookup service, later ones using the registry.
REGISTRY_SINCE = date(2025, 1, 1)


def insert_contracts(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Insert new feed contracts whose parties exist in the graph, and return the outcome of each feed row."""
    inputs = open_inputs(spark, source)
    store = get_or_create_graph_store(inputs, target)
    with store.change() as change:
        screened, inserted = stored.insert_contracts(change, inputs.feed)
    return arrivals.outcomes(screened, inserted)


def insert_recheck_undo(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Insert and then delete the new feed contracts, returning split pair counts per agency at each stage.

    Both steps run in one transaction, so the intermediate state is never visible to readers or left by a failure.
    """
    inputs = open_inputs(spark, source)
    with get_or_create_graph_store(inputs, target).change() as change:
        stages = {"pairs_before": stored.read_graph(change)}
        _, inserted = stored.insert_contracts(change, inputs.feed)
        stages["pairs_after"] = stored.read_graph(change)
        stored.delete_nodes(change, select_node_keys(inserted, CONTRACT))
        stages["pairs_undone"] = stored.read_graph(change)

    report = inserted.groupBy("agency_id").agg(F.expr("count(*) AS n_inserted"))
    for stage, graph in stages.items():
        # Filter agencies after aggregating to avoid skew: joining first puts a large agency's contracts in one task.
        summary = dealing_summary(
            get_small_contracts(graph, threshold), threshold, days
        )
        pair_counts = summary.groupBy("agency_id").agg(
            F.sum("n_split_pairs").alias(stage)
        )
        report = join_metrics(report, pair_counts, ["agency_id"])
    return report


def delete_cascade(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Delete the requested nodes and their edges, and return each remaining node's degree and removed edge count."""
    inputs = open_inputs(spark, source)
    store = get_or_create_graph_store(inputs, target, staging.hand_linked_records)
    before = stored.compute_node_degrees(store.snapshot()).selectExpr(
        "label", "node_key", "degree AS former_degree"
    )
    with store.change() as change:
        stored.delete_nodes(change, inputs.delete_requests)
    remaining = stored.compute_node_degrees(store.snapshot()).join(
        before, ["label", "node_key"]
    )
    return remaining.selectExpr(
        "label", "node_key", "degree", "former_degree - degree AS lost_edges"
    )


def upsert_contracts(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Merge the feed into the graph (insert-only), creating missing parties, and return all contracts."""
    return fill_amounts(
        _merge_feed(spark, source, target).read(CONTRACT.table)
    ).selectExpr(
        "contract_id",
        "if(feed_id IS NULL, 'stored', 'feed') AS origin",
        "agency_id",
        "supplier_id",
        "method_id",
        "total_value",
        "signed_on",
    )


def upsert_edges(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Merge the feed as in `upsert_contracts` and return the edge table, with three edges per contract."""
    edges = _merge_feed(spark, source, target).read(stored.EDGES)
    return edges.selectExpr(*EDGE_COLUMNS, "feed_id IS NOT NULL AS is_new")


def _merge_feed(spark: SparkSession, source: Source, target: Target) -> Snapshot:
    inputs = open_inputs(spark, source)
    store = get_or_create_graph_store(inputs, target)
    with store.change() as change:
        stored.merge(change, staging.stage_feed_load(inputs))
    return store.snapshot()


def upsert_suppliers(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    registry_since: date = REGISTRY_SINCE,
) -> DataFrame:
    """Merge the lookup load, then the registry load, into one supplier table. Existing rows are never updated."""
    inputs = open_inputs(spark, source)
    store = Store(spark, target)
    graph = WarehouseGraph(inputs)
    pre_registry_contracts = graph.contracts("published_on").filter(
        F.col("published_on") < registry_since
    )
    loads = {
        "lookup": (staging.stage_lookup_suppliers(inputs), pre_registry_contracts),
        "registry": (staging.stage_registry_suppliers(inputs), graph.dealings),
    }
    for load_name, (suppliers, contracts) in loads.items():
        with store.change() as change:
            candidates = among(
                suppliers, contracts.select("supplier_id").distinct(), ["supplier_id"]
            )
            inserted = stored.merge_suppliers(change, candidates)
            change.append(
                SUPPLIER_ORIGINS,
                inserted.select("supplier_id", F.lit(load_name).alias("created_by")),
            )
    suppliers = store.read(SUPPLIER.table).select("supplier_id", "supplier", "address")
    return lookup(suppliers, store.read(SUPPLIER_ORIGINS), ["supplier_id"])


def load_tender_graph(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Add tenders and partners to the stored graph, and return the bidding and ownership edges.

    Only missing rows are inserted. Bids with a null or unknown supplier are deduplicated into ``bid_quarantine``.
    """
    inputs = open_inputs(spark, source)
    inputs.verify(schemas.BIDS, schemas.PARTNERS)
    with get_or_create_graph_store(
        inputs, target, staging.hand_linked_records
    ).change() as change:
        graph = stored.read_graph(change)
        edges = tender_edges(graph, inputs.bids, inputs.partners)
        inserted_edges = change.insert_absent(
            stored.TENDER_EDGES, edges, ["src", "rel", "dst"]
        )
        tables = {
            "tenders": inputs.bids.select("tender_id"),
            "partners": inserted_edges.filter("src_label = 'partner'").selectExpr(
                "src AS partner_id"
            ),
            "bid_quarantine": anti_join(inputs.bids, graph.suppliers, ["supplier_id"]),
        }
        inserts = (
            partial(change.insert_absent, table, df.distinct(), df.columns)
            for table, df in tables.items()
        )
        run_concurrently(spark, *inserts)
    return change.read(stored.TENDER_EDGES).drop("src_label", "dst_label")
