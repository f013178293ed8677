"""Reports that combine the findings of multiple detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.values import total
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.joins import join_metrics
from tendertrace.operators.neighbours import (
    count_linked_pairs_per_agency,
    count_links_per_supplier,
)
from tendertrace.operators.ranking import get_top_rows
from tendertrace.operators.spending import multi_agency_suppliers, with_supplier_name
from tendertrace.operators.split_counts import dealing_summary
from tendertrace.operators.splitting import PAIR_IDS, find_closest_split_pairs

FINDINGS_LIMIT = 20

_PAIR_COUNT_COLUMNS = ("n_repeat_pairs", "n_split_pairs")


def _aggregate_by_party(
    dealings: DataFrame, party_col: str, count_alias: str
) -> DataFrame:
    return dealings.groupBy(party_col).agg(
        F.expr(f"count(*) AS {count_alias}"),
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("n_contracts", *_PAIR_COUNT_COLUMNS)
        ),
        *(total(column).alias(column) for column in ("total_value", "split_value")),
    )


def supplier_risk_report(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Report each detector's count per supplier, including suppliers with no contracts."""
    dealings = dealing_summary(
        graph.contracts("signed_on", "total_value"), threshold, days
    )
    report = graph.suppliers.select("supplier_id", "supplier")
    for metrics in (
        _aggregate_by_party(dealings, "supplier_id", "n_agencies"),
        count_links_per_supplier(graph),
    ):
        report = join_metrics(report, metrics, ["supplier_id"])
    return report.select(
        "supplier_id",
        "supplier",
        "n_contracts",
        "n_agencies",
        "total_value",
        "n_links",
        *_PAIR_COUNT_COLUMNS,
    )


def agency_risk_report(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Report each detector's count per agency; ``split_value`` counts each contract in a split pair once."""
    dealings = pin(
        dealing_summary(graph.contracts("signed_on", "total_value"), threshold, days)
    )
    report = join_metrics(
        _aggregate_by_party(dealings, "agency_id", "n_suppliers"),
        count_linked_pairs_per_agency(graph, dealings),
        ["agency_id"],
    )
    return report.select(
        "agency_id",
        "n_contracts",
        "n_suppliers",
        "total_value",
        "n_linked_pairs",
        *_PAIR_COUNT_COLUMNS,
        "split_value",
    )


def top_findings(
    graph: Graph,
    limit: int = FINDINGS_LIMIT,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the suppliers serving the most agencies and the closest split pairs, up to ``limit`` of each."""
    top_suppliers = get_top_rows(
        multi_agency_suppliers(graph), [F.desc("n_agencies"), "supplier_id"], limit
    )
    closest_pairs = with_supplier_name(
        find_closest_split_pairs(graph, limit, threshold, days), graph
    )
    common_cols = ("position", "supplier_id", "supplier")
    return closest_pairs.selectExpr(
        "'split_pair' AS finding",
        *common_cols,
        "agency_id",
        *PAIR_IDS,
        "gap_days AS measure",
    ).unionByName(
        top_suppliers.selectExpr(
            "'multi_agency' AS finding", *common_cols, "n_agencies AS measure"
        ),
        allowMissingColumns=True,
    )
