"""Build collusion cases and graph edges from tenders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.values import TOTAL_TYPE, total
from tendertrace.model import Graph
from tendertrace.operators.evidence import EDGE_COLUMNS
from tendertrace.operators.joins import (
    among,
    find_common_items,
    grid_join,
    lookup,
    union_all,
)
from tendertrace.operators.links import get_company_roots


def find_cover_bid_tenders(cover_pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``tender_id`` of each tender that a ``winner_id`` won and its ``cover_id`` bid on."""
    shared_tenders = find_common_items(
        cover_pairs.selectExpr("winner_id AS src", "cover_id AS dst"),
        entries,
        "tender_id",
    )
    wins = entries.filter("won").selectExpr("tender_id", "supplier_id AS src")
    return among(shared_tenders, wins, wins.columns).select("tender_id")


def collusion_cases(bids: DataFrame, indicators: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per tender flagged by any of the ``indicators``, with a flag for each and the awarded value.

    ``awarded_value`` sums each winner's lowest winning bid, and is null if none has a price.
    """
    indicator_hits = union_all(
        *(
            rows.select("tender_id", F.lit(name).alias("sign"))
            for name, rows in indicators.items()
        )
    )
    flags = pin(
        indicator_hits.groupBy("tender_id").agg(
            *(F.bool_or(F.col("sign") == name).alias(name) for name in indicators)
        )
    )
    tender_aggs = F.expr("min(agency_id) AS agency_id"), F.expr(
        "min(held_on) AS held_on"
    )
    return (
        among(bids, flags, ["tender_id"])
        .groupBy("tender_id", "supplier_id")
        .agg(
            *tender_aggs,
            F.expr(
                "min(bid_value) FILTER (WHERE won AND supplier_id IS NOT NULL) AS price"
            ),
        )
        .groupBy("tender_id")
        .agg(*tender_aggs, F.sum("price").cast(TOTAL_TYPE).alias("awarded_value"))
        .join(flags, "tender_id")
        .select("tender_id", "agency_id", "held_on", *indicators, "awarded_value")
    )


def cases_per_agency(cases: DataFrame) -> DataFrame:
    """Aggregate ``n_cases`` and ``awarded_value`` per ``agency_id``; null ids form one group."""
    return cases.groupBy("agency_id").agg(
        F.expr("count(*) AS n_cases"), total("awarded_value").alias("awarded_value")
    )


def tender_edges(graph: Graph, bids: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the ``ENTERED``, ``HELD`` and ``PARTNER_OF`` edges for the graph's suppliers and agencies.

    A tender's edges use its earliest date, and its ``HELD`` edge uses the smallest known agency id in its rows.
    """
    tender_dates = pin(
        bids.groupBy("tender_id").agg(F.expr("min(held_on) AS dated_on"))
    )
    best_bids = bids.groupBy("supplier_id", "tender_id").agg(
        F.expr("min(bid_value) AS best_bid"), F.expr("bool_or(won IS TRUE) AS won")
    )
    tender_agencies = among(
        bids.select("tender_id", "agency_id").distinct(), graph.agencies, ["agency_id"]
    )
    tender_agencies = tender_agencies.groupBy("tender_id").agg(
        F.expr("min(agency_id) AS agency_id")
    )
    company_partners = pin(
        partners.filter("partner_id <> ''")
        .groupBy("root", "partner_id")
        .agg(F.expr("min(joined_on) AS dated_on"))
    )

    def select_edges(
        rows: DataFrame, src: str, rel: str, dst: str, *bid_columns: str
    ) -> DataFrame:
        values = f"'{src}'", f"{src}_id", f"'{rel}'", f"'{dst}'", f"{dst}_id"
        edge_exprs = (
            f"{value} AS {column}" for value, column in zip(values, EDGE_COLUMNS)
        )
        return rows.selectExpr(
            *edge_exprs,
            "dated_on",
            *(bid_columns or ("NULL AS best_bid", "NULL AS won")),
        )

    entries = lookup(
        among(best_bids, graph.suppliers, ["supplier_id"]), tender_dates, ["tender_id"]
    )
    return union_all(
        select_edges(entries, "supplier", "ENTERED", "tender", "best_bid", "won"),
        select_edges(
            tender_agencies.join(tender_dates, "tender_id"), "agency", "HELD", "tender"
        ),
        select_edges(
            grid_join(company_partners, get_company_roots(graph.suppliers), ["root"]),
            "partner",
            "PARTNER_OF",
            "supplier",
        ),
    )
