"""Helpers for opening a job's graph and audit requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.model import Graph, GraphRecords
from tendertrace.operators.staging import warehouse_records
from tendertrace.operators.warehouse import WarehouseGraph
from tendertrace.sources.inputs import Inputs, Source, open_inputs
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Store, Target


def open_graph(spark: SparkSession, source: Source, graph_at: Target = None) -> Graph:
    """Return the graph stored at ``graph_at`` if given, otherwise a graph view of the warehouse."""
    if graph_at:
        return stored.read_graph(Store(spark, graph_at).snapshot())
    return WarehouseGraph(open_inputs(spark, source))


def get_or_create_graph_store(
    inputs: Inputs,
    target: Target,
    stage_records: Callable[[Inputs], GraphRecords] = warehouse_records,
) -> Store:
    """Return the store at ``target``, initializing it from ``stage_records`` if it has no graph yet."""
    store = Store(inputs.spark, target)
    with store.change() as txn:
        if not stored.has_graph(txn):
            stored.rebuild(txn, stage_records(inputs))
    return store


def get_path_requests(
    spark: SparkSession, source: Source, between: Sequence[str] | None
) -> DataFrame:
    """Return the auditors' path requests, or a single request for the two supplier ids in ``between``."""
    if between is None:
        return open_inputs(spark, source).requests("path")
    if len(between) != 2:
        raise ValueError(f"A path needs two supplier ids, not {len(between)}.")
    return build_single_request(spark, supplier_id=between[0], target_id=between[1])


def build_single_request(spark: SparkSession, **fields: str | None) -> DataFrame:
    """Build a one-row ad hoc request in the same format as a stored request.

    The result is materialized because Spark's constant folding would otherwise eliminate the join keys.
    """
    columns = (
        F.lit(value).cast("string").alias(name) for name, value in fields.items()
    )
    return pin(
        spark.range(1, numPartitions=1).select(
            F.col("id").alias("request_id"), *columns
        )
    )
