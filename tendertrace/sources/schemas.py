"""The input tables as their owners name them, and the names this library gives their columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tendertrace.model import MONEY_TYPE


class MissingColumnsError(ValueError):
    """The input lacks tables or columns that its layout requires, or holds a key in a type that loses zeros."""


@dataclass(frozen=True)
class Field:
    """A column: ``source`` is its name in the input, or None if the layout lacks it."""

    source: str | None
    name: str
    kind: str = "string"
    must_be_text: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    fields: tuple[Field, ...]

    @property
    def source_types(self) -> dict[str, str]:
        """The type of each source column, by its name in lower case."""
        return {
            column.source.lower(): column.kind
            for column in self.fields
            if column.source
        }

    @property
    def source_schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(source)} {kind}"
            for source, kind in self.source_types.items()
        )

    def faults(self, found: Mapping[str, str] | None) -> list[str]:
        """What is wrong with a table that has the ``found`` columns and types, or with one that does not exist."""
        if found is None:
            return [f"{self.name} is missing"]
        present = {column.lower(): kind for column, kind in found.items()}
        sourced = [column for column in self.fields if column.source]
        missing = [
            column.source for column in sourced if column.source.lower() not in present
        ]
        keys = [column.source for column in sourced if column.must_be_text]
        numeric = [
            source
            for source in keys
            if present.get(source.lower(), "string") != "string"
        ]
        complaints = {
            "lacks required columns": missing,
            "has key columns that are not text": numeric,
        }
        return [
            f"{self.name} {complaint}: {', '.join(names)}"
            for complaint, names in complaints.items()
            if names
        ]

    def require(self, found: Mapping[str, str] | None) -> None:
        """Raise `MissingColumnsError` if there are `faults`."""
        if faults := self.faults(found):
            raise MissingColumnsError("; ".join(faults))

    def translate(self, rows: DataFrame) -> DataFrame:
        """Give source rows the library's names and types; columns the layout lacks are null."""
        sources = (
            quote_identifier(column.source) if column.source else "NULL"
            for column in self.fields
        )
        casts = (
            f"CAST({source} AS {column.kind}) AS {column.name}"
            for source, column in zip(sources, self.fields)
        )
        return rows.selectExpr(*casts)


def quote_identifier(column: str) -> str:
    """A column's name as SQL, whatever characters it has."""
    return f"`{column.replace('`', '``')}`"


def _build_identity_fields(**kinds: str) -> tuple[Field, ...]:
    return tuple(Field(name, name, kind) for name, kind in kinds.items())


FACTS = Table(
    "fato_contratos",
    (
        Field("id_contrato", "contract_id"),
        Field("numero_contrato", "contract_no"),
        Field("processo", "process_no"),
        Field("categoria_processo", "category"),
        Field("objeto_contrato", "subject"),
        Field("orgao_entidade_id", "agency_id"),
        Field("cnpj_contratada", "supplier_id"),
        Field("id_modalidade", "method_id", "bigint"),
        Field("valor_inicial", "initial_value", MONEY_TYPE),
        Field("valor_global", "total_value", MONEY_TYPE),
        Field("valor_parcelas", "installment_value", MONEY_TYPE),
        Field("data_assinatura", "signed_on", "date"),
        Field("data_vigencia_inicio", "starts_on", "date"),
        Field("data_vigencia_fim", "ends_on", "date"),
        Field("data_publicacao", "published_on", "date"),
    ),
)
AGENCY_UNITS = Table(
    "dim_orgaos",
    (
        Field("orgao_entidade_id", "agency_id"),
        Field("nome_orgao", "agency"),
        Field("codigo_unidade", "unit_code"),
        Field("nome_unidade", "unit_name"),
    ),
)
SUPPLIERS = Table(
    "dim_fornecedores",
    (
        Field("cnpj_contratada", "supplier_id"),
        Field("nome_contratada", "supplier"),
        Field("nome_razao_social", "legal_name"),
    ),
)
METHODS = Table(
    "dim_modalidades",
    (Field("id_modalidade", "method_id", "bigint"), Field("nome_modalidade", "method")),
)
WAREHOUSE = (FACTS, AGENCY_UNITS, SUPPLIERS, METHODS)

REGISTRY = Table(
    "estabelecimento",
    (
        Field("cnpj_basico", "root", must_be_text=True),
        Field("cnpj_ordem", "branch", must_be_text=True),
        Field("cnpj_dv", "check_digits", must_be_text=True),
        Field("tipo_logradouro", "street_type"),
        Field("logradouro", "street_name"),
        Field("numero", "house_number"),
        Field("bairro", "district"),
        Field("municipio", "town"),
        Field("uf", "state"),
    ),
)
RESPONSES = Table(
    "lookup_responses",
    _build_identity_fields(
        response_id="bigint",
        tax_digits="string",
        fetched_at="timestamp_ntz",
        status="int",
        body="string",
    ),
)
PARTNERS = Table(
    "partners",
    (
        Field("cnpj_basico", "root"),
        *_build_identity_fields(
            partner_id="string",
            partner_name="string",
            partner_role="string",
            joined_on="date",
        ),
    ),
)
BIDS = Table(
    "bids",
    _build_identity_fields(
        tender_id="string",
        agency_id="string",
        held_on="date",
        supplier_id="string",
        bid_value=MONEY_TYPE,
        won="boolean",
    ),
)
MANUAL_LINKS = Table(
    "manual_links",
    _build_identity_fields(src="string", dst="string", entered_on="date"),
)
# The feed sends dates as text, and not always valid text.
FEED = Table(
    "contract_feed",
    (
        *_build_identity_fields(feed_id="bigint", received_at="timestamp_ntz"),
        *(
            replace(column, kind="string") if column.kind == "date" else column
            for column in FACTS.fields
        ),
    ),
)
DELETE_REQUESTS = Table(
    "delete_requests",
    (
        *_build_identity_fields(delete_id="bigint", requested_at="timestamp_ntz"),
        Field("node_label", "label"),
        Field("node_key", "node_key"),
    ),
)
AUDIT_REQUESTS = Table(
    "audit_requests",
    _build_identity_fields(
        request_id="bigint",
        asked_at="timestamp_ntz",
        kind="string",
        agency_id="string",
        supplier_id="string",
        target_id="string",
        date_from="date",
        date_to="date",
        term="string",
    ),
)
AUDIT_OUTCOMES = Table(
    "audit_outcomes",
    _build_identity_fields(
        audit_id="bigint",
        closed_at="timestamp_ntz",
        supplier_id="string",
        outcome="string",
    ),
)


@dataclass(frozen=True)
class Layout:
    """Which tables a warehouse holds, and how it departs from their usual names.

    ``columns`` maps a column, written ``column`` or ``table.column``, to its name there, or to None if it is lacking.
    """

    columns: dict[str, str | None] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    holds: tuple[Table, ...] = WAREHOUSE

    @classmethod
    def from_mapping(cls, mapping: Mapping[str, Mapping]) -> "Layout":
        """The layout of a source that holds the registry too.

        ``mapping`` reads ``{usual table: {"table": own name, "columns": {usual column: own name}}}``,
        and whatever it leaves out keeps its usual name.
        """
        held = (*WAREHOUSE, REGISTRY)
        tables = {table: entry.get("table", table) for table, entry in mapping.items()}
        columns = {
            f"{table}.{usual}": own
            for table, entry in mapping.items()
            for usual, own in entry.get("columns", {}).items()
        }
        known = {
            name
            for table in held
            for name in (
                table.name,
                *(f"{table.name}.{c.source}" for c in table.fields),
            )
        }
        if unknown := sorted({*tables, *columns} - known):
            raise ValueError(
                f"The mapping names unknown tables or columns: {', '.join(unknown)}"
            )
        return cls(columns, tables, held)

    def apply(self, table: Table) -> Table:
        def own_name(usual: str) -> str | None:
            return self.columns.get(
                f"{table.name}.{usual}", self.columns.get(usual, usual)
            )

        moved = (
            replace(column, source=own_name(column.source)) for column in table.fields
        )
        return Table(self.tables.get(table.name, table.name), tuple(moved))


FULL_LAYOUT = Layout()
LAYOUTS = {
    "full": FULL_LAYOUT,
    "lookup": Layout({"objeto_contrato": None}),
    "registry": Layout(
        {
            "categoria_processo": None,
            "nome_razao_social": None,
            "nome_orgao": "orgao_entidade_nome",
            "nome_modalidade": "modalidade_nome",
        }
    ),
}
