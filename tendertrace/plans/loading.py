"""Jobs that load the warehouse into a stored graph.

Loads are idempotent: they only insert records that are not already stored. A one-row
``load_report`` table is written alongside the graph.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, new_scratch_path, pin_as_table
from tendertrace.functions.values import count_unordered_pairs, total
from tendertrace.model import (
    CONTRACT,
    NODES,
    SAMPLE_CONTRACTS,
    SAMPLE_SUPPLIERS,
    GraphRecords,
)
from tendertrace.operators import quality, staging
from tendertrace.operators.addresses import pending_lookups
from tendertrace.operators.joins import lookup, union_all
from tendertrace.operators.links import with_link_counts
from tendertrace.operators.warehouse import WarehouseGraph
from tendertrace.sources import schemas
from tendertrace.sources.inputs import Inputs, Source, open_inputs, read_mapping
from tendertrace.storage import graph as stored
from tendertrace.storage.files import Folder
from tendertrace.storage.store import Snapshot, Store, Target

LOAD_REPORT = "load_report"
LOAD_BATCHES = "load_batches"
PENDING_LOOKUPS = "pending_lookups"
UNDATED_BATCH = "undated"

_CONTRACT_COLUMNS = (
    "contract_id",
    "agency_id",
    "agency",
    "unit_code",
    "supplier_id",
    "supplier",
    "person_type",
    "address",
    "method_id",
    "method",
    "subject",
    "total_value",
    "signed_on",
    "n_links",
)


def load_graph_registry(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Load the full warehouse with registry addresses; return each stored contract with its parties."""
    inputs = _open_validated_inputs(spark, source, schemas.REGISTRY)
    records = staging.stage_registry_load(inputs, staging.warehouse_records(inputs))
    return _join_contracts_with_parties(_load_graph(Store(spark, target), records))


def load_sample_registry(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    suppliers: int = SAMPLE_SUPPLIERS,
    contracts: int = SAMPLE_CONTRACTS,
) -> DataFrame:
    """Load the highest-value contracts of the top multi-agency suppliers, with registry addresses."""
    inputs = _open_validated_inputs(spark, source, schemas.REGISTRY)
    records = staging.stage_registry_load(
        inputs, staging.stage_sample_records(inputs, suppliers, contracts)
    )
    return _join_contracts_with_parties(
        _load_graph(Store(spark, target), records)
    ).drop("unit_code", "method", "subject")


def load_mapped_source(
    spark: SparkSession,
    source: Source,
    *,
    mapping: str | None = None,
    target: Target = None,
) -> DataFrame:
    """Load the graph from a source with custom warehouse and registry naming; return each stored supplier.

    ``mapping`` is the path to a JSON name mapping. If omitted, the source's layout is used unchanged.
    """
    inputs = open_inputs(spark, source)
    inputs = _open_validated_inputs(
        spark,
        inputs.laid_out(read_mapping(spark, mapping)) if mapping else inputs,
        schemas.REGISTRY,
    )
    graph = _load_graph(
        Store(spark, target),
        staging.stage_registry_load(inputs, staging.warehouse_records(inputs)),
    )
    return _compute_supplier_metrics(graph).drop("person_type")


def load_graph_lookups(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Load the full warehouse with legal names and lookup service addresses; return each stored supplier.

    Stored companies that have not been looked up yet are written to ``pending_lookups``.
    """
    inputs = _open_validated_inputs(spark, source, schemas.RESPONSES)
    warehouse = WarehouseGraph(inputs)
    records = staging.stage_lookup_load(
        inputs, staging.warehouse_records(inputs, warehouse), warehouse.loadable_facts
    )
    return _compute_supplier_totals(
        _load_graph(Store(spark, target), records, inputs.responses)
    )


def load_sample_lookups(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    suppliers: int = SAMPLE_SUPPLIERS,
    contracts: int = SAMPLE_CONTRACTS,
) -> DataFrame:
    """Load the same sample as `load_sample_registry`, with legal names and lookup service addresses."""
    inputs = _open_validated_inputs(spark, source, schemas.RESPONSES)
    records = staging.stage_lookup_load(
        inputs, staging.stage_sample_records(inputs, suppliers, contracts)
    )
    return _compute_supplier_totals(
        _load_graph(Store(spark, target), records, inputs.responses)
    ).drop("n_agencies")


def resume_graph_load(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Load the warehouse in batches by publication year; return the insert counts for each batch.

    Each batch is committed atomically with its row in ``load_batches``, so an interrupted
    job resumes from the first uncommitted batch. The warehouse is read once and staged
    in one partition directory per batch.
    """
    inputs = _open_validated_inputs(spark, source, schemas.REGISTRY)
    store = Store(spark, target)
    records = staging.stage_registry_load(inputs, staging.warehouse_records(inputs))
    batches, agencies, suppliers = run_concurrently(
        spark,
        lambda: _stage_pending_batches(records.contract_rows, store.snapshot()),
        lambda: pin_as_table(records.agencies),
        lambda: pin_as_table(records.suppliers),
    )
    for name, contracts in batches.items():
        with store.change() as txn:
            inserted = stored.add(
                txn, GraphRecords(agencies, suppliers, records.methods, contracts)
            )
            txn.append(
                LOAD_BATCHES,
                _compute_batch_metrics(name, inserted, stored.read_graph(txn)),
            )
            txn.notes[LOAD_BATCHES] = [*txn.notes.get(LOAD_BATCHES, []), name]
    return store.snapshot().read(
        LOAD_BATCHES, or_like=_compute_batch_metrics("", records, records)
    )


def rebuild_graph(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Overwrite the store with all dimension rows, loadable contracts and manual links.

    Returns every stored node with its degree. Nothing is committed if there are duplicate keys.
    """
    inputs = _open_validated_inputs(spark, source, schemas.MANUAL_LINKS)
    store = Store(spark, target)
    with store.change() as txn:
        stored.rebuild(txn, staging.hand_linked_records(inputs))
    return stored.compute_node_degrees(store.snapshot())


def _open_validated_inputs(
    spark: SparkSession, source: Source, table: schemas.Table
) -> Inputs:
    inputs = open_inputs(spark, source)
    inputs.verify(*schemas.WAREHOUSE, table)
    return inputs


def _load_graph(
    store: Store, records: GraphRecords, responses: DataFrame | None = None
) -> GraphRecords:
    with store.change() as txn:
        stored.merge(txn, records)
        graph = stored.read_graph(txn)
        if txn.modified:
            suppliers = lookup(
                graph.suppliers,
                quality.count_contracts_per_supplier(graph),
                ["supplier_id"],
            )
            txn.replace(LOAD_REPORT, quality.compute_load_metrics(suppliers))
        if responses is not None:
            # New responses can resolve pending lookups even when the graph is unchanged.
            pending = pin_as_table(pending_lookups(graph.suppliers, responses))
            if PENDING_LOOKUPS not in txn or _rows_differ(
                pending, txn.read(PENDING_LOOKUPS)
            ):
                txn.replace(PENDING_LOOKUPS, pending)
    return graph


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    return not union_all(left.exceptAll(right), right.exceptAll(left)).isEmpty()


def _join_contracts_with_parties(graph: GraphRecords) -> DataFrame:
    contracts = lookup(graph.contract_rows, graph.methods, ["method_id"])
    contracts = lookup(contracts, graph.agencies, ["agency_id"])
    return lookup(contracts, with_link_counts(graph.suppliers), ["supplier_id"]).select(
        *_CONTRACT_COLUMNS
    )


def _compute_supplier_metrics(graph: GraphRecords) -> DataFrame:
    # Pre-aggregate the contracts, because two distinct counts in one aggregation triple the input rows.
    totals = (
        graph.contract_rows.groupBy("supplier_id", "agency_id", "method_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(total_value) AS paid"),
            F.expr("max(signed_on) AS last_signed"),
        )
        .groupBy("supplier_id")
        .agg(
            F.expr("sum(n) AS n_contracts"),
            F.expr("count(DISTINCT agency_id) AS n_agencies"),
            F.expr("count(DISTINCT method_id) AS n_methods"),
            total("paid").alias("total_value"),
            F.expr("max(last_signed) AS last_signed"),
        )
    )
    return with_link_counts(graph.suppliers).join(totals, "supplier_id")


def _compute_supplier_totals(graph: GraphRecords) -> DataFrame:
    """Compute a subset of `_compute_supplier_metrics`. Without method counts, grouping by supplier and agency suffices."""
    totals = (
        graph.contract_rows.groupBy("supplier_id", "agency_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(total_value) AS paid"))
        .groupBy("supplier_id")
        .agg(
            F.sum("n").alias("n_contracts"),
            F.count("agency_id").alias("n_agencies"),
            total("paid").alias("paid"),
        )
    )
    metric_exprs = ("n_contracts", "n_agencies", "paid AS total_value", "n_links")
    return (
        with_link_counts(graph.suppliers)
        .join(totals, "supplier_id")
        .selectExpr(*graph.suppliers.columns, *metric_exprs)
    )


def _stage_pending_batches(
    contracts: DataFrame, snapshot: Snapshot
) -> dict[str, DataFrame]:
    """Stage the pending batches and return the new contracts of each, in load order."""
    spark = snapshot.spark
    batch = F.expr(f"coalesce(string(year(published_on)), '{UNDATED_BATCH}')")
    pending = contracts.withColumn("batch", batch).filter(
        ~batch.isin(snapshot.notes.get(LOAD_BATCHES, []))
    )
    # Flag stored contracts instead of dropping them, so a batch with no inserts still gets a load_batches row.
    stored_ids = snapshot.read(CONTRACT.table, or_like=contracts).selectExpr(
        CONTRACT.key, "true AS is_stored"
    )
    folder = Folder(spark, new_scratch_path(spark, "batches"))
    flagged = lookup(pending, stored_ids, [CONTRACT.key])
    flagged.write.partitionBy("batch").parquet(folder.path("staged"))

    staged = (
        spark.read.schema(flagged.schema)
        .parquet(folder.path("staged"))
        .filter("is_stored IS NULL")
    )
    stored.require_unique_keys(quality.select_node_keys(staged, CONTRACT))
    batch_names = [
        partition.removeprefix("batch=") for partition in folder.subfolders("staged")
    ]
    batch_names.sort(key=lambda name: math.inf if name == UNDATED_BATCH else int(name))
    return {name: staged.filter(F.col("batch") == name) for name in batch_names}


def _compute_batch_metrics(
    name: str, inserted: GraphRecords, graph: GraphRecords
) -> DataFrame:
    """Return one row with counts of the ``inserted`` nodes and the address links they added to ``graph``."""
    new_address_counts = inserted.addresses.groupBy("address").agg(
        F.expr("count(*) AS n_new")
    )
    address_counts = (
        graph.addresses.groupBy("address")
        .agg(F.expr("count(*) AS n_all"))
        .join(new_address_counts, "address")
    )
    new_links = count_unordered_pairs("n_new") + F.expr("n_new * (n_all - n_new)")
    counts = union_all(
        address_counts.select(F.lit("links").alias("kind"), new_links.alias("n")),
        *(
            inserted.nodes(node).selectExpr(f"'{node.table}' AS kind", "1L AS n")
            for node in NODES
        ),
    )
    kinds = ("contracts", "agencies", "suppliers", "methods", "links")
    sums = (
        F.expr(f"coalesce(sum(n) FILTER (WHERE kind = '{kind}'), 0) AS new_{kind}")
        for kind in kinds
    )
    return counts.agg(F.lit(name).alias("batch"), *sums)
