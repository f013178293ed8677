"""The procurement graph model and default audit parameters.

Agencies award contracts, suppliers supply them, and each contract has a procurement
method. Those three edge types are foreign keys on the contract, so most traversals need
a single scan. Suppliers are linked to each other by a shared address or a manual link.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import Protocol

from pyspark.sql import DataFrame

Amount = int | Decimal

# Purchases below this value do not require a tender.
THRESHOLD = Decimal(10_000)
# Contracts signed at most this many days apart fall within the same window.
WINDOW_DAYS = 30
# Size of the audit sample.
SAMPLE_SUPPLIERS = 80
SAMPLE_CONTRACTS = 200

MONEY_TYPE = "decimal(18,2)"
AMOUNT_COLUMNS = ("initial_value", "total_value", "installment_value")
DATE_COLUMNS = ("signed_on", "starts_on", "ends_on", "published_on")


@dataclass(frozen=True)
class NodeType:
    """A node type: its label, backing table and table schema."""

    label: str
    table: str
    key: str
    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema; missing columns become null."""
        existing_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({column if column in existing_columns else 'NULL'} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            )
        )


AGENCY = NodeType(
    label="agency",
    table="agencies",
    key="agency_id",
    name="agency",
    columns=dict.fromkeys(("agency_id", "agency", "unit_code", "unit_name"), "string"),
)
SUPPLIER = NodeType(
    label="supplier",
    table="suppliers",
    key="supplier_id",
    name="supplier",
    columns=dict.fromkeys(
        ("supplier_id", "supplier", "person_type", "address"), "string"
    ),
)
METHOD = NodeType(
    label="method",
    table="methods",
    key="method_id",
    name="method",
    columns={"method_id": "bigint", "method": "string"},
)
CONTRACT = NodeType(
    label="contract",
    table="contracts",
    key="contract_id",
    name="contract_no",
    columns={
        **dict.fromkeys(("contract_id", "agency_id", "supplier_id"), "string"),
        "method_id": "bigint",
        **dict.fromkeys(("contract_no", "process_no", "category", "subject"), "string"),
        **dict.fromkeys(AMOUNT_COLUMNS, MONEY_TYPE),
        **dict.fromkeys(DATE_COLUMNS, "date"),
        # The source feed row; null if the contract was loaded from the warehouse.
        "feed_id": "bigint",
    },
)
PARTIES = (AGENCY, SUPPLIER, METHOD)
NODES = (*PARTIES, CONTRACT)
LABELS = [node.label for node in NODES]
# Sort order of stored contracts.
CONTRACT_ORDER = ("agency_id", "supplier_id", "signed_on", CONTRACT.key)


class Graph(Protocol):
    """Read interface for the audit operators, backed by a stored graph or a view of the warehouse."""

    @property
    def agencies(self) -> DataFrame:
        """One row per ``agency_id``, with its name in ``agency``."""

    @property
    def suppliers(self) -> DataFrame:
        """One row per ``supplier_id``, with its name in ``supplier``."""

    @property
    def methods(self) -> DataFrame:
        """One row per ``method_id``, with its name in ``method``."""

    @property
    def addresses(self) -> DataFrame:
        """``supplier_id`` and ``address`` of each supplier that has an address."""

    @property
    def hand_links(self) -> DataFrame:
        """One row per manually entered supplier link, with ``src`` < ``dst``."""

    @property
    def contract_rows(self) -> DataFrame:
        """One row per contract, with all its properties."""

    @property
    def contract_ids(self) -> DataFrame:
        """The ``contract_id`` column of `contract_rows`."""

    @property
    def dealings(self) -> DataFrame:
        """Distinct (``agency_id``, ``supplier_id``) pairs with at least one contract."""

    def contracts(self, *properties: str) -> DataFrame:
        """Return one row per contract with its contract, agency and supplier ids and the requested ``properties``."""


@dataclass(frozen=True)
class GraphRecords:
    """A graph represented as explicit tables, used as the input and output of a store.

    ``in_ranges`` indicates that the contracts are already range-partitioned by `CONTRACT_ORDER`.
    ``sales``, if given, must be the same contracts aggregated by agency and supplier, and pinned.
    """

    agencies: DataFrame
    suppliers: DataFrame
    methods: DataFrame
    contract_rows: DataFrame
    link_rows: DataFrame | None = None
    in_ranges: bool = False
    sales: DataFrame | None = None

    @property
    def hand_links(self) -> DataFrame:
        if self.link_rows is None:
            return self.suppliers.selectExpr(
                "supplier_id AS src", "supplier_id AS dst"
            ).limit(0)
        return self.link_rows

    @property
    def addresses(self) -> DataFrame:
        return self.suppliers.filter("address IS NOT NULL").select(
            "supplier_id", "address"
        )

    @property
    def contract_ids(self) -> DataFrame:
        return self.contract_rows.select(CONTRACT.key)

    @property
    def dealings(self) -> DataFrame:
        if self.sales is not None:
            return self.sales.select("agency_id", "supplier_id")
        return self.contracts().select("agency_id", "supplier_id").distinct()

    def contracts(self, *properties: str) -> DataFrame:
        """Return contracts with both an agency and a supplier; orphaned contracts match no audit pattern."""
        valid_contracts = self.contract_rows.filter(
            "agency_id IS NOT NULL AND supplier_id IS NOT NULL"
        )
        return valid_contracts.select(
            "contract_id", "agency_id", "supplier_id", *properties
        )

    def nodes(self, node_type: NodeType) -> DataFrame:
        return (
            self.contract_rows
            if node_type is CONTRACT
            else getattr(self, node_type.table)
        )
