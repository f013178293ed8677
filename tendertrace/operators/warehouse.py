"""Operators on the warehouse star schema: graph view, orphan detection and audit sampling."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin_as_table, materialize_for_joins
from tendertrace.model import (
    AGENCY,
    CONTRACT_ORDER,
    METHOD,
    PARTIES,
    SAMPLE_CONTRACTS,
    SAMPLE_SUPPLIERS,
    SUPPLIER,
    NodeType,
)
from tendertrace.operators.addresses import supplier_sites
from tendertrace.operators.joins import anti_join, among, grid_join, lookup
from tendertrace.operators.links import hand_links
from tendertrace.operators.ranking import (
    deduplicate_by_range,
    get_first_per_key,
    get_top_rows,
)
from tendertrace.sources.inputs import Inputs


def agencies(agency_units: DataFrame) -> DataFrame:
    """Return the first row per agency, ordered by agency name, unit code and unit name with nulls last."""
    nulls_last = [
        term
        for column in ("agency", "unit_code", "unit_name")
        for term in (f"isnull({column})", column)
    ]
    return get_first_per_key(agency_units, ["agency_id"], nulls_last)


class WarehouseGraph:
    """A `Graph` view of the warehouse, for running audits without loading it first.

    Exposes the same contracts as a load: deduplicated, and limited to those whose
    agency, supplier and method all exist in the dimension tables.
    """

    def __init__(self, inputs: Inputs):
        self._inputs = inputs

    @cached_property
    def agencies(self) -> DataFrame:
        return agencies(self._inputs.agency_units)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._inputs.suppliers.select("supplier_id", "supplier")

    @property
    def methods(self) -> DataFrame:
        return self._inputs.methods

    @cached_property
    def addresses(self) -> DataFrame:
        sites = supplier_sites(self.suppliers, self._inputs.registry)
        return pin_as_table(
            sites.filter("address IS NOT NULL").select("supplier_id", "address")
        )

    @cached_property
    def hand_links(self) -> DataFrame:
        return hand_links(self._inputs.manual_links, self.suppliers)

    @cached_property
    def contract_rows(self) -> DataFrame:
        """All `loadable` rows, deduplicated and range-partitioned by `CONTRACT_ORDER` in a single shuffle."""
        return deduplicate_by_range(self.loadable_facts, CONTRACT_ORDER)

    @cached_property
    def loadable_facts(self) -> DataFrame:
        """Fact rows whose foreign keys are all valid, including duplicates.

        Shuffling full rows is expensive, so unmatched keys (usually few) are found using only the key columns.
        """
        facts = self._inputs.steady_facts
        parties = (AGENCY, SUPPLIER)

        def find_unmatched_ids(party: NodeType) -> DataFrame:
            return materialize_for_joins(
                anti_join(
                    facts.groupBy(party.key).count(), self.party_ids(party), [party.key]
                )
            )

        valid_facts = among(facts, self.methods, [METHOD.key])
        for party, unmatched_ids in zip(
            parties,
            run_concurrently(
                facts.sparkSession, *(partial(find_unmatched_ids, p) for p in parties)
            ),
        ):
            valid_facts = anti_join(valid_facts, unmatched_ids, [party.key])
        return valid_facts

    @property
    def contract_ids(self) -> DataFrame:
        return self.contracts().select("contract_id")

    @property
    def dealings(self) -> DataFrame:
        return self.loadable(self._inputs.facts, "agency_id", "supplier_id")

    def contracts(self, *properties: str) -> DataFrame:
        return self.loadable(
            self._inputs.facts, "contract_id", "agency_id", "supplier_id", *properties
        )

    def loadable(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Return the distinct ``columns`` of the fact rows whose foreign keys are all valid.

        Deduplicates first to keep duplicates out of the join shuffles. If a dimension is small
        enough to broadcast, Spark pushes its semi join down automatically.
        """
        valid_facts = (
            among(facts, self.methods, [METHOD.key]).select(*columns).distinct()
        )
        for party in (AGENCY, SUPPLIER):
            valid_facts = among(valid_facts, self.party_ids(party), [party.key])
        return valid_facts

    def party_ids(self, party: NodeType) -> DataFrame:
        """Return the unique ids of the given dimension."""
        if party is AGENCY:
            return self._inputs.agency_units.select(party.key).distinct()
        return {SUPPLIER.label: self.suppliers, METHOD.label: self.methods}[
            party.label
        ].select(party.key)


def denormalize(
    facts: DataFrame, agency_units: DataFrame, suppliers: DataFrame, methods: DataFrame
) -> DataFrame:
    """Join facts to their dimensions. Duplicates are kept, and contracts fan out to one row per agency unit."""
    return (
        grid_join(facts, agency_units, ["agency_id"])
        .join(methods, "method_id")
        .join(suppliers, "supplier_id")
    )


def orphan_contracts(inputs: Inputs) -> DataFrame:
    """Return the full contract rows a load would drop, with a status for each of the three foreign keys."""
    graph = WarehouseGraph(inputs)
    keys = [party.key for party in PARTIES]
    key_statuses = inputs.facts.select(*keys).distinct()
    for party in PARTIES:
        known_ids = graph.party_ids(party).selectExpr(party.key, "true AS _known")
        status = f"CASE WHEN {party.key} IS NULL THEN 'missing' WHEN _known THEN 'ok' ELSE 'unknown' END"
        key_statuses = lookup(key_statuses, known_ids, [party.key]).selectExpr(
            *key_statuses.columns, f"{status} AS {party.label}_status"
        )
    invalid_keys = pin_as_table(
        key_statuses.filter(
            " OR ".join(f"{party.label}_status <> 'ok'" for party in PARTIES)
        )
    )
    return lookup(
        among(inputs.facts.distinct(), invalid_keys, keys), invalid_keys, keys
    )


def get_top_multi_agency_suppliers(
    facts: DataFrame, limit: int = SAMPLE_SUPPLIERS
) -> DataFrame:
    """Return the top ``limit`` suppliers serving two or more agencies, ranked by agency count, then total value."""
    supplier_totals = (
        facts.filter("supplier_id IS NOT NULL")
        .select("contract_id", "supplier_id", "agency_id", "total_value")
        .distinct()
        .groupBy("supplier_id")
        .agg(
            F.expr("count(DISTINCT agency_id) AS n_agencies"),
            F.expr("sum(total_value) AS total_value"),
        )
        .filter("n_agencies > 1")
    )
    ranked = get_top_rows(
        supplier_totals,
        [F.desc("n_agencies"), F.desc_nulls_first("total_value"), "supplier_id"],
        limit,
    )
    return ranked.select("position", *supplier_totals.columns)


def select_audit_sample(
    inputs: Inputs,
    max_suppliers: int = SAMPLE_SUPPLIERS,
    max_contracts: int = SAMPLE_CONTRACTS,
) -> DataFrame:
    """Return the highest-value loadable contracts of the top multi-agency suppliers. Null values sort first."""
    top_supplier_facts = among(
        inputs.facts,
        get_top_multi_agency_suppliers(inputs.facts, max_suppliers),
        ["supplier_id"],
    )
    loadable = WarehouseGraph(inputs).loadable(top_supplier_facts, "*")
    return loadable.orderBy(F.desc_nulls_first("total_value"), "contract_id").limit(
        max_contracts
    )
