"""Spending analysis by agency and supplier: contract listings, totals and concentration."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.tax_ids import company_root
from tendertrace.functions.values import (
    is_just_over_threshold,
    is_just_under_threshold,
    safe_divide,
    total,
    is_under_threshold,
)
from tendertrace.model import THRESHOLD, Amount, Graph, GraphRecords
from tendertrace.operators.joins import (
    among,
    grid_join,
    lookup,
    find_shared_group_items,
)
from tendertrace.operators.links import ENDPOINT_EXPRS
from tendertrace.operators.pairing import match
from tendertrace.operators.ranking import number_rows, rank_descending
from tendertrace.operators.ties import is_evidence


def with_agency_name(df: DataFrame, graph: Graph) -> DataFrame:
    return lookup(df, graph.agencies.select("agency_id", "agency"), ["agency_id"])


def with_supplier_name(df: DataFrame, graph: Graph) -> DataFrame:
    return lookup(
        df, graph.suppliers.select("supplier_id", "supplier"), ["supplier_id"]
    )


def _filter_by_agency(contracts: DataFrame, agency_id: str | None) -> DataFrame:
    return (
        contracts
        if agency_id is None
        else contracts.filter(F.col("agency_id") == agency_id)
    )


def _rank_by_value(
    contracts: DataFrame, group_col: str, details: DataFrame | None = None
) -> DataFrame:
    return number_rows(
        contracts,
        [group_col],
        [F.desc_nulls_first("total_value"), "contract_id"],
        details,
    )


def agency_contracts(
    graph: Graph,
    agency_id: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """List contracts per agency, numbered by descending value and optionally filtered to ``agency_id``.

    Null values sort first. ``since`` and ``until`` are inclusive bounds on the signing date.
    """
    contracts = _filter_by_agency(
        graph.contracts("contract_no", "subject", "total_value", "signed_on"), agency_id
    )
    if since:
        contracts = contracts.filter(F.col("signed_on") >= since)
    if until:
        contracts = contracts.filter(F.col("signed_on") <= until)
    return _rank_by_value(
        contracts.drop("supplier_id"),
        "agency_id",
        graph.agencies.select("agency_id", "agency"),
    ).select(
        "agency_id",
        "agency",
        "position",
        "contract_id",
        "contract_no",
        "subject",
        "total_value",
        "signed_on",
    )


def find_contracts_in_periods(graph: Graph, requests: DataFrame) -> DataFrame:
    """For each request, return its agency's contracts signed from ``date_from`` to ``date_to``.

    A null bound is open-ended. The range join is bucketed by month to avoid
    joining each request to the agency's full history.
    """
    requests = requests.select("request_id", "agency_id", "date_from", "date_to")
    dated_contracts = graph.contracts("contract_no", "total_value", "signed_on").filter(
        "signed_on IS NOT NULL"
    )
    candidates = among(
        dated_contracts, requests.select("agency_id").distinct(), ["agency_id"]
    )
    contracts = pin(
        candidates.drop("supplier_id").withColumn(
            "month", F.trunc("signed_on", "month")
        )
    )

    request_months = grid_join(
        requests, contracts.select("agency_id", "month").distinct(), ["agency_id"]
    ).filter(
        "coalesce(last_day(month) >= date_from, true) AND coalesce(month <= date_to, true)"
    )
    matches = grid_join(pin(request_months), contracts, ["agency_id", "month"]).filter(
        "coalesce(signed_on >= date_from, true) AND coalesce(signed_on <= date_to, true)"
    )
    columns = ("contract_id", "contract_no", "total_value", "signed_on")
    return _rank_by_value(matches.select("request_id", *columns), "request_id").select(
        "request_id", "position", *columns
    )


def agency_supplier_totals(graph: Graph, agency_id: str | None = None) -> DataFrame:
    """Return contract counts and total value per agency and supplier *name*, ranked by value.

    Suppliers with the same name are merged, and ties share a ``position``.
    """
    totals = _aggregate_group_sales(
        with_supplier_name(
            _filter_by_agency(_aggregate_sales(graph), agency_id), graph
        ),
        "supplier",
    )
    return rank_descending(totals, ["agency_id"], "total_value", "supplier")


def multi_agency_suppliers(graph: Graph, more_than: int = 1) -> DataFrame:
    """Return suppliers that serve more than ``more_than`` agencies, sorted by descending agency count."""
    agency_counts = graph.dealings.groupBy("supplier_id").agg(
        F.expr("count(*) AS n_agencies")
    )
    suppliers = with_supplier_name(
        agency_counts.filter(F.col("n_agencies") > more_than), graph
    )
    return suppliers.select("supplier_id", "supplier", "n_agencies").orderBy(
        F.desc("n_agencies"), "supplier_id"
    )


def with_sales(graph: GraphRecords) -> GraphRecords:
    """Return a copy of the graph with totals per agency and supplier materialized for reuse across queries."""
    return replace(graph, sales=pin(_aggregate_sales(graph)))


def has_sales(graph: Graph) -> bool:
    return isinstance(graph, GraphRecords) and graph.sales is not None


def _aggregate_sales(graph: Graph) -> DataFrame:
    if has_sales(graph):
        return graph.sales
    by_parties = graph.contracts("total_value").groupBy("agency_id", "supplier_id")
    return by_parties.agg(
        F.expr("count(*) AS n_contracts"), total("total_value").alias("total_value")
    )


def _with_share(df: DataFrame, sales: DataFrame) -> DataFrame:
    agency_totals = sales.groupBy("agency_id").agg(
        total("total_value").alias("agency_total")
    )
    return lookup(df, agency_totals, ["agency_id"]).withColumn(
        "share", safe_divide("total_value", "agency_total")
    )


def supply_concentration(graph: Graph) -> DataFrame:
    """Compute each supplier's ``share`` of each agency's spending."""
    sales = _aggregate_sales(graph)
    return _with_share(sales, sales)


def _aggregate_group_sales(
    sales: DataFrame, group_col: str, *extra_aggs: str
) -> DataFrame:
    """Aggregate sales by agency and ``group_col``, including any SQL aggregates in ``extra_aggs``."""
    return sales.groupBy("agency_id", group_col).agg(
        *map(F.expr, extra_aggs),
        F.expr("sum(n_contracts) AS n_contracts"),
        total("total_value").alias("total_value"),
    )


def _aggregate_company_sales(sales: DataFrame) -> DataFrame:
    company_sales = sales.withColumn("root", company_root("supplier_id")).filter(
        "root IS NOT NULL"
    )
    return _aggregate_group_sales(
        company_sales, "root", "count(*) AS n_suppliers", "max(total_value) AS largest"
    )


def group_concentration(graph: Graph) -> DataFrame:
    """Compute the combined and largest branch shares of companies selling to an agency through multiple branches."""
    sales = pin(_aggregate_sales(graph))
    groups = _with_share(
        _aggregate_company_sales(sales).filter("n_suppliers > 1"), sales
    )
    return groups.withColumn(
        "largest_share", safe_divide("largest", "agency_total")
    ).selectExpr(
        "agency_id",
        "root",
        "n_suppliers",
        "n_contracts",
        "total_value",
        "share AS group_share",
        "largest_share",
    )


def compute_cluster_concentration(graph: Graph, clusters: DataFrame) -> DataFrame:
    """Compute the combined ``share`` of each cluster with multiple members selling to the same agency."""
    sales = pin(_aggregate_sales(graph))
    cluster_sales = lookup(
        sales, clusters.select("supplier_id", "cluster_id"), ["supplier_id"], "inner"
    )
    totals = _aggregate_group_sales(
        cluster_sales, "cluster_id", "count(*) AS n_suppliers"
    ).filter("n_suppliers > 1")
    return _with_share(totals, sales).select(
        "cluster_id", "agency_id", "n_suppliers", "n_contracts", "total_value", "share"
    )


def owner_concentration(graph: Graph, owners: DataFrame) -> DataFrame:
    """Compute the combined ``share`` of each owner with multiple companies selling to the same agency."""
    sales = pin(_aggregate_sales(graph))
    owner_sales = find_shared_group_items(
        pin(_aggregate_company_sales(sales)), owners, "agency_id", "owner_id", "root"
    )
    totals = _aggregate_group_sales(
        owner_sales,
        "owner_id",
        "count(*) AS n_companies",
        "sum(n_suppliers) AS n_suppliers",
    )
    return _with_share(totals.filter("n_companies > 1"), sales).drop("agency_total")


def agency_concentration(graph: Graph) -> DataFrame:
    """Compute the Herfindahl index (``hhi``) and top supplier per agency and year, using only positive values."""
    sales = (
        graph.contracts("total_value", "signed_on")
        .filter("signed_on IS NOT NULL AND total_value > 0")
        .groupBy("agency_id", F.expr("year(signed_on) AS signed_year"), "supplier_id")
        .agg(F.expr("sum(total_value) AS sold"))
    )
    yearly_metrics = sales.groupBy("agency_id", "signed_year").agg(
        total("sold").alias("total_value"),
        F.expr("count(*) AS n_suppliers"),
        # Clamp the index so that floating-point error cannot push it out of range.
        F.expr(
            "least(1D, greatest(1 / count(*), sum(pow(sold, 2)) / pow(sum(sold), 2))) AS hhi"
        ),
        F.expr("min_by(supplier_id, struct(-sold, supplier_id)) AS top_supplier_id"),
        safe_divide("max(sold)", "sum(sold)").alias("top_share"),
    )
    previous_year_window = (
        Window.partitionBy("agency_id").orderBy("signed_year").rangeBetween(-1, -1)
    )
    return yearly_metrics.withColumn(
        "previous_hhi", F.max("hhi").over(previous_year_window)
    )


def method_spend_rollup(graph: Graph, threshold: Amount = THRESHOLD) -> DataFrame:
    """Aggregate spending by agency and method, with subtotals for each and a grand total.

    Many more values within 10% below the threshold than within 10% above it
    suggest that prices are being set to avoid a tender.
    """
    bands = {
        "n_under": is_under_threshold(threshold),
        "n_just_under": is_just_under_threshold(threshold),
        "n_just_over": is_just_over_threshold(threshold),
    }
    counts = {"n_contracts": F.count("*")} | {
        name: F.count_if(in_band) for name, in_band in bands.items()
    }
    per_supplier = (
        graph.contracts("method_id", "total_value")
        .groupBy("agency_id", "method_id", "supplier_id")
        .agg(
            F.expr("sum(total_value) AS total_value"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    spend_cube = per_supplier.cube("agency_id", "method_id").agg(
        F.expr(
            "elt(CAST(grouping_id() AS int) + 1, 'agency_method', 'agency', 'method', 'all') AS level"
        ),
        F.expr("count(DISTINCT supplier_id) AS n_suppliers"),
        total("total_value").alias("total_value"),
        *(F.expr(f"sum({name}) AS {name}") for name in counts),
    )
    return spend_cube.select(
        "level",
        "agency_id",
        "method_id",
        "n_contracts",
        "n_suppliers",
        "total_value",
        *bands,
    )


def compute_linked_exposure(graph: Graph, ties: DataFrame) -> DataFrame:
    """Return each agency's spending with both ``src`` and ``dst`` of a link, and the link's sorted ``kinds``.

    Suppliers are paired within a hub and an agency, so links without a common buyer are never generated.
    """
    hub_sales = pin(
        find_shared_group_items(
            pin(_aggregate_sales(graph)), ties.drop("hub_size"), "agency_id", "hub"
        )
    )
    return (
        match(
            hub_sales.filter("facing"),
            hub_sales.filter("inside"),
            ["agency_id", "hub", "kind"],
        )
        .selectExpr(
            *ENDPOINT_EXPRS,
            "agency_id",
            "kind",
            "struct(n_contracts_1 AS src_contracts, n_contracts_2 AS dst_contracts,"
            " total_value_1 AS src_value, total_value_2 AS dst_value) AS figures",
        )
        .filter((F.col("src") < F.col("dst")) & is_evidence())
        .groupBy("src", "dst", "agency_id", "figures")
        .agg(F.expr("sort_array(collect_set(kind)) AS kinds"))
        .select("src", "dst", "agency_id", "kinds", "figures.*")
    )
