"""Jobs for the seven audit queries, the full audit run and the final reports."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin
from tendertrace.functions.values import total
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators import (
    neighbours,
    paths,
    reports,
    spending,
    splitting,
    staging,
)
from tendertrace.operators.joins import union_all
from tendertrace.operators.scorecard import build_scorecard
from tendertrace.operators.split_counts import dealing_summary
from tendertrace.operators.ties import LINK_KINDS, build_ties
from tendertrace.plans.bidding import bid_rotation, cover_bidders
from tendertrace.plans.context import open_graph, get_path_requests
from tendertrace.sources import schemas
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Store, Target


def agency_contracts(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    agency_id: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """List each agency's contracts in descending order of value."""
    return spending.agency_contracts(
        open_graph(spark, source, graph_at), agency_id, since, until
    )


def agency_supplier_totals(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    agency_id: str | None = None,
) -> DataFrame:
    """Rank each agency's suppliers, grouped by name, by total contract value."""
    return spending.agency_supplier_totals(
        open_graph(spark, source, graph_at), agency_id
    )


def multi_agency_suppliers(
    spark: SparkSession, source: Source, *, graph_at: Target = None, more_than: int = 1
) -> DataFrame:
    """Find suppliers that serve multiple agencies."""
    return spending.multi_agency_suppliers(
        open_graph(spark, source, graph_at), more_than
    )


def linked_suppliers_common_agency(
    spark: SparkSession, source: Source, *, graph_at: Target = None
) -> DataFrame:
    """Find address-linked suppliers that both hold contracts with the same agency."""
    return neighbours.linked_suppliers_common_agency(
        open_graph(spark, source, graph_at)
    )


def shortest_supplier_path(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    between: Sequence[str] | None = None,
) -> DataFrame:
    """Find a shortest path over address links for each path request, or ``between`` two given suppliers."""
    return _find_named_paths(
        open_graph(spark, source, graph_at), get_path_requests(spark, source, between)
    )


def repeat_contract_pairs(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find all contract pairs with the same agency and supplier signed within ``days`` days of each other."""
    return splitting.repeat_contract_pairs(open_graph(spark, source, graph_at), days)


def split_purchase_pairs(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find possible split purchases: repeat pairs in which each value is below the bidding threshold."""
    return splitting.split_purchase_pairs(
        open_graph(spark, source, graph_at), threshold, days
    )


def full_audit_run(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the graph, write all seven audit reports, and return a row count and total for each.

    The graph and the reports are committed atomically and overwrite the contents of ``target``.
    """
    inputs = open_inputs(spark, source)
    inputs.verify(
        *schemas.WAREHOUSE,
        schemas.REGISTRY,
        schemas.MANUAL_LINKS,
        schemas.AUDIT_REQUESTS,
    )
    with Store(spark, target).change() as txn:
        graph = spending.with_sales(
            stored.rebuild(txn, staging.stage_audit_records(inputs))
        )

        def write_report(
            name: str, sum_expr: str, query: Callable[..., DataFrame], *args
        ) -> DataFrame:
            report = txn.replace(name, query(graph, *args))
            return report.agg(
                F.lit(name).alias("report"),
                F.expr("count(*) AS n_rows"),
                total(sum_expr).alias("total"),
            )

        summaries = run_concurrently(
            spark,
            partial(
                write_report,
                "agency_contracts",
                "total_value",
                spending.agency_contracts,
            ),
            partial(
                write_report,
                "agency_supplier_totals",
                "total_value",
                spending.agency_supplier_totals,
            ),
            partial(
                write_report,
                "multi_agency_suppliers",
                "n_agencies",
                spending.multi_agency_suppliers,
            ),
            partial(
                write_report,
                "linked_suppliers_common_agency",
                "1",
                neighbours.linked_suppliers_common_agency,
            ),
            partial(
                write_report,
                "shortest_supplier_path",
                "hops",
                _find_named_paths,
                inputs.requests("path"),
            ),
            partial(
                write_report,
                "repeat_contract_pairs",
                "combined_value",
                splitting.repeat_contract_pairs,
                days,
            ),
            partial(
                write_report,
                "split_purchase_pairs",
                "combined_value",
                splitting.split_purchase_pairs,
                threshold,
                days,
            ),
        )
    return union_all(*summaries)


def top_findings(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    limit: int = reports.FINDINGS_LIMIT,
) -> DataFrame:
    """Return the top multi-agency suppliers and the closest split pairs as a post-load sanity check."""
    return reports.top_findings(open_graph(spark, source, graph_at), limit)


def supplier_risk_report(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Write the final report with each detector's count per supplier."""
    report = reports.supplier_risk_report(
        open_graph(spark, source, graph_at), threshold, days
    )
    return Store(spark, target).replace("supplier_risk_report", report)


def agency_risk_report(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Write each detector's count per agency to help prioritize audits."""
    report = reports.agency_risk_report(
        open_graph(spark, source, graph_at), threshold, days
    )
    return Store(spark, target).replace("agency_risk_report", report)


def detector_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Evaluate each detector's precision and recall against the outcomes of closed audits."""
    inputs = open_inputs(spark, source)
    contracts = open_graph(spark, inputs).contracts("signed_on", "total_value")
    ties, repeat_summary, rotation_pairs, cover_pairs = run_concurrently(
        spark,
        lambda: build_ties(inputs),
        lambda: pin(
            dealing_summary(contracts, threshold, days).filter("n_repeat_pairs > 0")
        ),
        lambda: bid_rotation(spark, inputs),
        lambda: cover_bidders(spark, inputs),
    )
    # Every supplier in a hub has a link of that kind, so there is no need to enumerate pairs.
    flagged = {kind: ties.filter(F.col("kind") == kind) for kind in LINK_KINDS} | {
        "repeat_contract_pairs": repeat_summary,
        "split_purchase_pairs": repeat_summary.filter("n_split_pairs > 0"),
        "bid_rotation": rotation_pairs.selectExpr(
            "explode(array(src, dst)) AS supplier_id"
        ),
        "cover_bidders": cover_pairs.selectExpr(
            "explode(array(winner_id, cover_id)) AS supplier_id"
        ),
    }
    return build_scorecard(flagged, inputs.suppliers, inputs.outcomes)


def _find_named_paths(graph: Graph, requests: DataFrame) -> DataFrame:
    return paths.with_path_names(
        paths.find_address_paths(graph, requests), graph.suppliers
    )
