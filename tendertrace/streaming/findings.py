"""Incrementally maintain split-purchase findings as contracts are inserted and graph nodes are deleted.

Events have sequential semantics, but each batch is processed as a whole. Each stored version of a
contract has a *lifetime*, from its insert event to the first delete of the contract, its agency or
its supplier. Two small contracts that form a split pair are a finding while their lifetimes overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import broadcast_if_small, pin, pin_as_table
from tendertrace.functions.values import is_under_threshold
from tendertrace.model import (
    AGENCY,
    CONTRACT,
    NODES,
    PARTIES,
    SUPPLIER,
    THRESHOLD,
    WINDOW_DAYS,
    Amount,
    GraphRecords,
    NodeType,
)
from tendertrace.operators.arrivals import validate_feed
from tendertrace.operators.cleansing import parse_dates
from tendertrace.operators.joins import among, lookup, union_all
from tendertrace.operators.ranking import number_rows
from tendertrace.operators.split_counts import dealing_summary
from tendertrace.operators.splitting import (
    PAIR_IDS,
    PARTY_IDS,
    new_split_pairs,
    get_small_contracts,
)
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Change, Snapshot
from tendertrace.streaming.landing import IncrementalSource

_DETAIL_COLUMNS = ("contract_id", *PARTY_IDS, "signed_on", "total_value")
# Deleting any of these nodes ends a contract's lifetime.
_REQUIRED_NODES = (CONTRACT, AGENCY, SUPPLIER)


class FindingsReconciliationError(RuntimeError):
    """The raised and withdrawn findings do not account for the change in the graph's findings."""


def build_graph_events(
    feed: DataFrame, delete_requests: DataFrame
) -> IncrementalSource:
    """Union both tables into one event source ordered by ``moment``: time, then inserts before deletes, then id."""

    def with_moment(
        df: DataFrame, time_col: str, is_delete: bool, id_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"struct({time_col} AS time, {is_delete} AS deletes, {id_col} AS event_id) AS moment",
            "*",
        )

    inserts = with_moment(feed, "received_at", False, "feed_id")
    deletes = with_moment(delete_requests, "requested_at", True, "delete_id").select(
        "moment", "label", "node_key"
    )
    epoch_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', moment.time)"
    return IncrementalSource(
        inserts.unionByName(deletes, allowMissingColumns=True),
        epoch_seconds,
        ["moment"],
    )


@dataclass(frozen=True)
class FindingChanges:
    """Applies events from `build_graph_events` to the stored graph and records each finding raised or withdrawn."""

    name: ClassVar[str] = "finding_changes"
    threshold: Amount = THRESHOLD
    days: int = WINDOW_DAYS

    def process(self, batch: DataFrame, change: Change) -> None:
        graph = stored.read_graph(change)
        deletes = pin_as_table(
            batch.filter("moment.deletes")
            .select("label", "node_key", "moment")
            .dropna()
        )
        first_deletes = _get_first_deletes(deletes)

        valid_rows = validate_feed(batch.filter("NOT moment.deletes"), graph).filter(
            "fault IS NULL"
        )
        candidates = _with_deletions(valid_rows, first_deletes, PARTIES)
        candidates = pin(
            candidates.filter(
                "coalesce(moment < least(agency_deleted, supplier_deleted, method_deleted), true)"
            )
        )
        lifetimes = _compute_version_lifetimes(
            candidates, deletes.filter(F.col("label") == CONTRACT.label), graph
        )
        inserted = pin(parse_dates(candidates.join(lifetimes, "moment")))

        earlier = _with_deletions(
            graph.contracts("signed_on", "total_value"), first_deletes, _REQUIRED_NODES
        )
        change.append(self.name, self._changes(inserted, earlier))

        # Null out references to deleted parties before appending, so no file is rewritten twice.
        party_keys = {
            party.key: F.when(F.isnull(f"{party.label}_deleted"), F.col(party.key))
            for party in PARTIES
        }
        stored.delete_nodes(change, deletes)
        stored.append_contracts(
            change, inserted.filter("contract_deleted IS NULL").withColumns(party_keys)
        )

    def _changes(self, inserted: DataFrame, earlier: DataFrame) -> DataFrame:
        ends_expr = f"least({', '.join(f'{node.label}_deleted' for node in _REQUIRED_NODES)}) AS ends"
        new = inserted.selectExpr(*_DETAIL_COLUMNS, "moment AS begins", ends_expr)
        existing = earlier.selectExpr(*_DETAIL_COLUMNS, "NULL AS begins", ends_expr)
        # Materialize these rows: pairing reads them twice, and computing them scans the stored contracts.
        changed = pin_as_table(
            new.union(existing.filter("ends IS NOT NULL")).filter(
                is_under_threshold(self.threshold)
            )
        )
        return (
            new_split_pairs(
                changed, existing.filter("ends IS NULL"), self.threshold, self.days
            )
            .selectExpr(
                "*",
                "greatest(begins_1, begins_2) AS begins",
                "least(ends_1, ends_2) AS ends",
            )
            .filter("coalesce(begins < ends, true)")
            .selectExpr(
                "stack(2, 'raised', begins.event_id, 'withdrawn', ends.event_id) AS (change, event_id)",
                *PAIR_IDS,
                *PARTY_IDS,
            )
            .filter("event_id IS NOT NULL")
        )

    def reconcile(self, before: Snapshot, after: Snapshot) -> None:
        """Check per agency and supplier that the findings ``before``, plus raised, minus withdrawn, equal ``after``."""

        def get_signed_counts(snapshot: Snapshot, sign: int) -> DataFrame:
            contracts = get_small_contracts(stored.read_graph(snapshot), self.threshold)
            counts = dealing_summary(contracts, self.threshold, self.days).selectExpr(
                *PARTY_IDS, "n_split_pairs AS n"
            )
            if self.name in snapshot:
                counts = counts.union(
                    snapshot.read(self.name).selectExpr(
                        *PARTY_IDS, "if(change = 'raised', -1, 1)"
                    )
                )
            return counts.withColumn("n", sign * F.col("n"))

        balances = (
            union_all(get_signed_counts(before, -1), get_signed_counts(after, 1))
            .groupBy(*PARTY_IDS)
            .agg(F.expr("sum(n) AS n"))
        )
        if mismatch := balances.filter("n <> 0").first():
            raise FindingsReconciliationError(
                f"{mismatch.agency_id} and {mismatch.supplier_id} are off by {mismatch.n} findings."
            )


def _get_first_deletes(deletes: DataFrame) -> dict[str, DataFrame]:
    """Return a DataFrame per label with the earliest delete ``moment`` of each ``node_key``."""
    earliest = pin_as_table(
        deletes.groupBy("label", "node_key").agg(F.expr("min(moment) AS moment"))
    )
    counts = stored.count_by_label(earliest)
    return {
        label: broadcast_if_small(earliest.filter(F.col("label") == label), count)
        for label, count in counts.items()
    }


def _with_deletions(
    contracts: DataFrame, first_deletes: dict[str, DataFrame], nodes: Sequence[NodeType]
) -> DataFrame:
    """Add a ``<label>_deleted`` column for each of ``nodes``, holding its earliest delete moment or null."""
    for node in nodes:
        node_deletes = first_deletes[node.label].selectExpr(
            "node_key AS _key", f"moment AS {node.label}_deleted"
        )
        contracts = lookup(
            contracts.withColumn("_key", F.col(node.key).cast("string")),
            node_deletes,
            ["_key"],
        )
    return contracts.drop("_key")


def _compute_version_lifetimes(
    candidates: DataFrame, deletes: DataFrame, graph: GraphRecords
) -> DataFrame:
    """Return the start (``moment``) and end (``contract_deleted``) of each candidate insert whose id is not in use.

    Events are ordered per id, with a stored contract as the first insert. An insert takes effect if it comes
    first or right after a delete. It lasts until the next delete, so deletes are also sequenced separately.
    """
    ids = candidates.select("contract_id").distinct()
    deletes = among(
        deletes.selectExpr("node_key AS contract_id", "moment"), ids, ["contract_id"]
    )
    events = pin(
        candidates.selectExpr(
            "contract_id", "moment", "true AS inserts", "'all' AS line"
        )
        .union(
            deletes.selectExpr(
                "contract_id", "moment", "false", "explode(array('all', 'deletes'))"
            )
        )
        .union(
            among(graph.contract_rows, ids, ["contract_id"]).selectExpr(
                "contract_id", "NULL", "true", "'all'"
            )
        )
    )
    with_previous = _with_adjacent_event(
        events, -1, "inserts AS follows_insert", "moment AS previous"
    )
    # A duplicate of a delete must not count as the next delete.
    successors = with_previous.filter(
        "follows_insert IS NOT TRUE AND moment IS DISTINCT FROM previous"
    )
    lifetimes = successors.groupBy("contract_id", "previous").agg(
        F.expr("min(moment) FILTER (WHERE inserts) AS moment"),
        F.expr("min(moment) FILTER (WHERE NOT inserts) AS contract_deleted"),
    )
    return lifetimes.filter("moment IS NOT NULL").select("moment", "contract_deleted")


def _with_adjacent_event(events: DataFrame, offset: int, *exprs: str) -> DataFrame:
    """Emulate lag or lead with a self-join, so a heavily skewed contract id is still spread over many tasks."""
    partition_cols = ["contract_id", "line"]
    numbered = number_rows(events, partition_cols, ["moment"])
    shifted = numbered.selectExpr(
        *partition_cols, f"position - ({offset}) AS position", *exprs
    )
    return numbered.join(shifted, [*partition_cols, "position"], "left")
