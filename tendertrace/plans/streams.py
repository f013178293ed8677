"""Streaming jobs. Each processes new rows incrementally, then returns its full output table.

Rerun a job with the same ``target`` to resume after an interruption or to process new input.
``deliveries`` is the minimum number of micro-batches for the pending rows; it never affects the
result. With ``graph_at``, incoming rows are checked against that stored graph as of the start
of the run; otherwise they are checked against the warehouse as of the first run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.arrivals import LATENESS_DAYS
from tendertrace.plans.context import open_graph, get_or_create_graph_store
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.graph import get_contracts_version, read_graph
from tendertrace.storage.store import Store, Target
from tendertrace.streaming.feed_monitors import (
    AddressLinker,
    AgencySpend,
    RecentSplitAlerts,
)
from tendertrace.streaming.findings import FindingChanges, build_graph_events
from tendertrace.streaming.graph_monitors import (
    CommonAgencyAlerts,
    GraphInserter,
    MultiAgencyAlerts,
    SplitAlerts,
)
from tendertrace.streaming.landing import (
    DEFAULT_DELIVERIES,
    IncrementalSource,
    stream_new_rows,
)
from tendertrace.streaming.live import (
    DEFAULT_STRIPES,
    LateRowMonitor,
    build_live_split_alerts,
)
from tendertrace.streaming.monitor import Monitor, attach


def stream_graph_insert(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Insert each incoming contract into the stored graph once, quarantining those that cannot be linked to it."""
    store = get_or_create_graph_store(open_inputs(spark, source), target)
    inserted = _run_monitor(
        GraphInserter(), _open_feed(spark, source), store, deliveries
    ).filter("feed_id IS NOT NULL")
    return inserted.select(
        "contract_id",
        "feed_id",
        "agency_id",
        "supplier_id",
        "method_id",
        "total_value",
        "signed_on",
        "published_on",
    )


def stream_split_alerts(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Alert on each split pair when its second contract arrives, matching against history and earlier feed rows."""
    monitor = SplitAlerts(
        *_open_graph_with_version(spark, source, graph_at), threshold, days
    )
    return _run_monitor(
        monitor, _open_feed(spark, source), Store(spark, target), deliveries
    )


def stream_finding_changes(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Apply inserts and deletes to the stored graph in time order, emitting and retracting split findings.

    Each run ends by reconciling its changes with the graph's findings.
    """
    inputs = open_inputs(spark, source)
    store = get_or_create_graph_store(inputs, target)
    monitor = FindingChanges(threshold, days)
    initial_snapshot = store.snapshot()
    changes = _run_monitor(
        monitor,
        build_graph_events(inputs.feed, inputs.delete_requests),
        store,
        deliveries,
    )
    monitor.reconcile(initial_snapshot, store.snapshot())
    return changes


def stream_recent_split_alerts(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    lateness: int = LATENESS_DAYS,
) -> DataFrame:
    """Detect split pairs within the feed only, routing contracts past the allowed lateness to a backfill table."""
    monitor = RecentSplitAlerts(threshold, days, lateness)
    return _run_monitor(
        monitor, _open_feed(spark, source), Store(spark, target), deliveries
    )


def stream_live_split_alerts(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    lateness: int = LATENESS_DAYS,
    stripes: int = DEFAULT_STRIPES,
) -> DataFrame:
    """Check every on-time version of each contract for split pairs, using a watermark to bound state.

    Rows behind the watermark go to ``live_backfill``, and their alerts are also returned. Increasing ``stripes``
    spreads a skewed agency-supplier key over more tasks; the value must not change for an existing ``target``.
    """
    store = Store(spark, target)
    workspace = store.workspace("live_split_alerts_stream")
    late_monitor = LateRowMonitor(threshold, days, lateness)

    def build_alert_writer(feed: DataFrame) -> DataStreamWriter:
        alerts = build_live_split_alerts(feed, threshold, days, lateness, stripes)
        return alerts.writeStream.format("parquet").option(
            "path", f"{workspace}/alerts"
        )

    consumers = {
        "checkpoint": build_alert_writer,
        "backfill_checkpoint": partial(attach, late_monitor, store),
    }
    feed = stream_new_rows(_open_feed(spark, source), consumers, workspace, deliveries)
    emitted = spark.read.parquet(f"{workspace}/alerts")
    late_rows = store.read(late_monitor.name)
    return (
        emitted
        if late_rows.isEmpty()
        else emitted.union(late_monitor.missed_alerts(late_rows, feed, emitted))
    )


def stream_agency_spend(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
    threshold: Amount = THRESHOLD,
) -> DataFrame:
    """Incrementally update each agency's monthly totals, handling late and redelivered contracts."""
    return _run_monitor(
        AgencySpend(threshold),
        _open_feed(spark, source),
        Store(spark, target),
        deliveries,
    )


def stream_multi_agency_alerts(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Alert when a supplier first contracts with a second agency."""
    monitor = MultiAgencyAlerts(*_open_graph_with_version(spark, source, graph_at))
    return _run_monitor(
        monitor, _open_feed(spark, source), Store(spark, target), deliveries
    )


def stream_common_agency_alerts(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Alert when an incoming contract first gives two address-linked suppliers an agency in common."""
    monitor = CommonAgencyAlerts(*_open_graph_with_version(spark, source, graph_at))
    return _run_monitor(
        monitor, _open_feed(spark, source), Store(spark, target), deliveries
    )


def stream_address_links(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally add same-address links as lookup responses arrive."""
    inputs = open_inputs(spark, source)
    responses = IncrementalSource(inputs.responses, "response_id", ["response_id"])
    return _run_monitor(
        AddressLinker(inputs.suppliers), responses, Store(spark, target), deliveries
    )


def _open_feed(spark: SparkSession, source: Source) -> IncrementalSource:
    return IncrementalSource(open_inputs(spark, source).feed, "feed_id", ["feed_id"])


def _open_graph_with_version(
    spark: SparkSession, source: Source, graph_at: Target
) -> tuple[Graph, str]:
    if not graph_at:
        return open_graph(spark, source), "warehouse"
    snapshot = Store(spark, graph_at).snapshot()
    return read_graph(snapshot), get_contracts_version(snapshot)


def _run_monitor(
    monitor: Monitor, stream_source: IncrementalSource, store: Store, deliveries: int
) -> DataFrame:
    workspace = store.workspace(f"{monitor.name}_stream")
    stream_new_rows(
        stream_source,
        {"checkpoint": partial(attach, monitor, store)},
        workspace,
        deliveries,
    )
    return store.read(monitor.name)
