"""Monitors that check incoming contracts against a graph, with no cutoff for late data."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin, pin_as_table
from tendertrace.model import CONTRACT, THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.arrivals import select_valid_contracts, validate_feed
from tendertrace.operators.joins import (
    anti_join,
    among,
    find_common_items,
    lookup,
    union_all,
)
from tendertrace.operators.links import ENDPOINT_EXPRS, symmetrize_links
from tendertrace.operators.neighbours import (
    get_non_redundant_manual_links,
    find_shared_addresses,
)
from tendertrace.operators.pairing import find_new_pairs_by_key
from tendertrace.operators.ranking import get_first_per_key, get_top_per_group
from tendertrace.operators.splitting import PAIR_IDS, PARTY_IDS, new_split_pairs
from tendertrace.storage import graph as stored
from tendertrace.storage.store import Change

QUARANTINE = "feed_quarantine"
CONTRACT_IDS = "contract_ids"


class GraphInserter:
    """Inserts incoming contracts into the stored graph and quarantines those that fail validation.

    Each batch reads only the matching shards of `CONTRACT_IDS`, which is rebuilt if another job changed the contracts.
    """

    name = CONTRACT.table

    def process(self, batch: DataFrame, change: Change) -> None:
        graph = stored.read_graph(change)
        if change.notes.get(CONTRACT_IDS) != stored.get_contracts_version(change):
            change.replace(CONTRACT_IDS, graph.contract_ids, [CONTRACT.key])
        validated = validate_feed(batch, graph)
        new = stored.append_contracts(
            change,
            select_valid_contracts(validated, change.read_near(CONTRACT_IDS, batch)),
        )
        run_concurrently(
            change.spark,
            lambda: change.append(CONTRACT_IDS, new),
            lambda: change.append(QUARANTINE, validated.filter("fault IS NOT NULL")),
        )
        change.notes[CONTRACT_IDS] = stored.get_contracts_version(change)


class ContractAlerts(ABC):
    """Appends the alerts raised by each batch of new contracts to the table ``name``.

    The graph's contracts and incoming contracts are stored in two sharded state tables: one keyed
    by id and one by ``meets_by``, the join keys shared by an alert's contracts. Each batch reads
    only the matching shards. The graph's contracts are loaded into state once per ``edition``.
    """

    name: str
    meets_by: tuple[str, ...]
    properties: tuple[str, ...] = ()

    def __init__(self, graph: Graph, edition: str):
        self._graph = graph
        self._edition = edition
        self._contracts, self._ids = (
            f"{self.name}_contracts",
            f"{self.name}_contract_ids",
        )

    @abstractmethod
    def alerts(self, new: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the alerts raised by ``new`` contracts. ``feed_id`` is null for contracts loaded from the graph."""

    def process(self, batch: DataFrame, change: Change) -> None:
        self._remember_graph(change)
        columns = (CONTRACT.key, *PARTY_IDS, *self.properties, "feed_id")
        validated = validate_feed(batch.select(*columns, "method_id"), self._graph)
        new = pin(
            select_valid_contracts(
                validated, change.read_near(self._ids, batch)
            ).select(*columns)
        )
        existing = change.read_near(self._contracts, new)
        run_concurrently(
            change.spark,
            lambda: change.append(self._ids, new),
            lambda: change.append(self._contracts, new),
            lambda: change.append(self.name, self.alerts(new, existing)),
        )

    def _remember_graph(self, change: Change) -> None:
        edition_key = f"{self.name}.edition"
        if change.notes.get(edition_key) == self._edition:
            return
        contracts = self._graph.contracts(*self.properties).withColumn(
            "feed_id", F.expr("bigint(NULL)")
        )
        ingested = change.read(self._contracts, or_like=contracts).filter(
            "feed_id IS NOT NULL"
        )
        change.replace(
            self._contracts,
            union_all(anti_join(contracts, ingested, [CONTRACT.key]), ingested),
            self.meets_by,
        )
        # A contract whose agency or supplier was deleted forms no pairs, but its id is still in use.
        ids = self._graph.contract_ids.union(ingested.select(CONTRACT.key))
        change.replace(self._ids, ids, [CONTRACT.key])
        change.notes[edition_key] = self._edition


class SplitAlerts(ContractAlerts):
    """Alerts on a split pair as soon as its second contract arrives."""

    name = "split_alerts"
    meets_by = PARTY_IDS
    properties = ("signed_on", "total_value")

    def __init__(
        self,
        graph: Graph,
        edition: str,
        threshold: Amount = THRESHOLD,
        days: int = WINDOW_DAYS,
    ):
        super().__init__(graph, edition)
        self._threshold = threshold
        self._days = days

    def alerts(self, new: DataFrame, existing: DataFrame) -> DataFrame:
        pairs = new_split_pairs(new, existing, self._threshold, self._days)
        return pairs.selectExpr(
            *PAIR_IDS,
            *PARTY_IDS,
            "gap_days",
            "greatest(feed_id_1, feed_id_2) AS raised_by",
        )


class MultiAgencyAlerts(ContractAlerts):
    """Alerts when a contract gives a supplier its second distinct agency."""

    name = "multi_agency_alerts"
    meets_by = ("supplier_id",)

    def alerts(self, new: DataFrame, existing: DataFrame) -> DataFrame:
        history = among(existing, new.select("supplier_id").distinct(), ["supplier_id"])
        first_contracts = get_first_per_key(
            union_all(new, history), PARTY_IDS, ["feed_id"]
        )
        first_two = get_top_per_group(
            first_contracts,
            ["supplier_id"],
            [F.asc_nulls_first("feed_id"), "agency_id"],
            2,
        )
        candidates = first_two.groupBy("supplier_id").agg(
            F.expr("max(agency_id) FILTER (WHERE position = 1) AS first_agency_id"),
            F.expr("max(agency_id) FILTER (WHERE position = 2) AS second_agency_id"),
            F.expr("max(contract_id) FILTER (WHERE position = 2) AS contract_id"),
            F.expr("max(feed_id) FILTER (WHERE position = 2) AS raised_by"),
        )
        return among(candidates, new.selectExpr("feed_id AS raised_by"), ["raised_by"])


class CommonAgencyAlerts(ContractAlerts):
    """Alerts when a contract first gives two address-linked suppliers a given agency in common."""

    name = "common_agency_alerts"
    meets_by = ("agency_id",)

    def __init__(self, graph: Graph, edition: str):
        super().__init__(graph, edition)
        self._tenants = find_shared_addresses(graph).drop("n_tenants")
        self._by_hand = pin_as_table(
            get_non_redundant_manual_links(graph, self._tenants)
        )
        linked_suppliers = (
            df.select("supplier_id")
            for df in (self._tenants, symmetrize_links(self._by_hand))
        )
        self._linked = pin_as_table(union_all(*linked_suppliers).distinct())

    def alerts(self, new: DataFrame, existing: DataFrame) -> DataFrame:
        agency_history = among(
            existing, new.select("agency_id").distinct(), ["agency_id"]
        )
        contracts = union_all(
            new.select(*PARTY_IDS, "feed_id"),
            agency_history.selectExpr(*PARTY_IDS, "NULL AS feed_id"),
        )
        # ``since`` is null for agency-supplier pairs that had a contract before this batch.
        since = F.expr("if(count(feed_id) = count(*), min(feed_id), NULL) AS since")
        relationships = pin_as_table(
            among(contracts, self._linked, ["supplier_id"])
            .groupBy(*PARTY_IDS)
            .agg(since)
        )

        colocated = lookup(relationships, self._tenants, ["supplier_id"], "inner")
        address_pairs = find_new_pairs_by_key(
            colocated.filter("since IS NOT NULL"),
            colocated.filter("since IS NULL"),
            ["agency_id", "address"],
            "supplier_id",
        ).selectExpr(*ENDPOINT_EXPRS, "agency_id", "since_1", "since_2")

        manual_pairs = find_common_items(self._by_hand, relationships, "agency_id")
        for suffix, endpoint in enumerate(("src", "dst"), start=1):
            new_relationships = relationships.filter("since IS NOT NULL").toDF(
                "agency_id", endpoint, f"since_{suffix}"
            )
            manual_pairs = lookup(
                manual_pairs, new_relationships, ["agency_id", endpoint]
            )

        pairs = union_all(address_pairs, manual_pairs)
        return pairs.selectExpr(
            "src", "dst", "agency_id", "greatest(since_1, since_2) AS raised_by"
        ).dropna()
