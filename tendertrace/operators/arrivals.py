"""Validation and deduplication of incoming contracts. The first valid row for each id is kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin, pin_as_table
from tendertrace.functions.values import strict_date
from tendertrace.model import PARTIES, Graph, GraphRecords
from tendertrace.operators.cleansing import parse_dates
from tendertrace.operators.joins import lookup, unseen
from tendertrace.operators.ranking import get_first_per_key

LATENESS_DAYS = 90


def is_timely(max_lag_days: int = LATENESS_DAYS) -> Column:
    """Check that a feed row has contract, agency and supplier ids and arrived 0 to ``max_lag_days`` after signing."""
    lag_days = F.datediff(F.to_date("received_at"), strict_date("signed_on"))
    has_ids = F.expr(
        "contract_id IS NOT NULL AND agency_id IS NOT NULL AND supplier_id IS NOT NULL"
    )
    return (has_ids & lag_days.between(0, max_lag_days)).eqNullSafe(True)


def snapshot_graph(graph: Graph, *properties: str) -> GraphRecords:
    """Snapshot the graph with only the given contract ``properties``, so repeated batch checks are cheap."""
    agencies, contracts = run_concurrently(
        graph.suppliers.sparkSession,
        lambda: pin_as_table(graph.agencies.select("agency_id")),
        lambda: pin_as_table(graph.contracts(*properties)),
    )
    contracts = contracts.withColumn("feed_id", F.expr("bigint(NULL)"))
    return GraphRecords(agencies, graph.suppliers, graph.methods, contracts)


def deduplicate_feed(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the row with the lowest ``feed_id`` for each ``contract_id`` that is not in ``existing``."""
    new_rows = unseen(feed.filter("contract_id IS NOT NULL"), existing, "contract_id")
    return get_first_per_key(new_rows, ["contract_id"], ["feed_id"])


def validate_feed(feed: DataFrame, graph: Graph) -> DataFrame:
    """Add a ``fault`` column with each row's validation error, or null if it is valid. The result is pinned.

    The error is the first that applies of ``no_id``, ``unknown_agency``, ``unknown_supplier``
    and ``unknown_method``. Invalid dates and amounts do not fail validation.
    """
    joined = feed
    for party in PARTIES:
        known_keys = getattr(graph, party.table).selectExpr(
            party.key, f"true AS _has_{party.label}"
        )
        joined = lookup(joined, known_keys, [party.key])
    unknown_key_cases = " ".join(
        f"WHEN _has_{party.label} IS NULL THEN 'unknown_{party.label}'"
        for party in PARTIES
    )
    return pin(
        joined.selectExpr(
            *feed.columns,
            f"CASE WHEN contract_id IS NULL THEN 'no_id' {unknown_key_cases} END AS fault",
        )
    )


def select_valid_contracts(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the contracts that passed `validate_feed` and are not in ``existing``, with dates parsed.

    Invalid rows are dropped before deduplication, so they never displace a valid row.
    """
    return parse_dates(
        deduplicate_feed(validated.filter("fault IS NULL").drop("fault"), existing)
    )


def get_new_contracts(feed: DataFrame, graph: GraphRecords) -> DataFrame:
    """Return the contracts that ``feed`` adds to a `snapshot_graph` result, with the same columns."""
    columns = graph.contract_rows.columns
    return pin(
        select_valid_contracts(
            validate_feed(feed.select(*columns, "method_id"), graph),
            graph.contract_rows,
        ).select(*columns)
    )


def outcomes(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each row's ``outcome``: its validation error, ``duplicate``, or ``inserted`` with the stored date."""
    stored = inserted.selectExpr("feed_id", "signed_on", "'inserted' AS success")
    return lookup(
        validated.select("feed_id", "contract_id", "fault"), stored, ["feed_id"]
    ).selectExpr(
        "feed_id",
        "contract_id",
        "coalesce(fault, success, 'duplicate') AS outcome",
        "signed_on",
    )
