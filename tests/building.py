"""Helpers for writing input tables from rows keyed by the library's column names."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tendertrace.model import MONEY_TYPE
from tendertrace.sources import schemas

TABLES = {
    "facts": schemas.FACTS,
    "agency_units": schemas.AGENCY_UNITS,
    "suppliers": schemas.SUPPLIERS,
    "methods": schemas.METHODS,
    "registry": schemas.REGISTRY,
    "responses": schemas.RESPONSES,
    "partners": schemas.PARTNERS,
    "bids": schemas.BIDS,
    "manual_links": schemas.MANUAL_LINKS,
    "feed": schemas.FEED,
    "delete_requests": schemas.DELETE_REQUESTS,
    "requests": schemas.AUDIT_REQUESTS,
    "outcomes": schemas.AUDIT_OUTCOMES,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write every input table as Parquet. Omitted tables are empty, and omitted columns are null."""
    assert tables.keys() <= TABLES.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        columns = {
            field.source: pa.array(
                [
                    _cast_value(row.get(field.name), field.kind)
                    for row in tables.get(name, [])
                ],
                ARROW_TYPES[field.kind],
            )
            for field in table.fields
        }
        pq.write_table(pa.table(columns), folder / f"{table.name}.parquet")
    return folder


def _cast_value(value, dtype: str):
    if value is None:
        return None
    if dtype == MONEY_TYPE:
        return Decimal(str(value))
    return date.fromisoformat(str(value)) if dtype == "date" else value


def make_registry_row(
    tax_id: str,
    street_name: str | None,
    house_number: str | None,
    **overrides: str | None,
) -> dict:
    """Build a registry row for an unformatted 14-digit tax id."""
    return {
        "root": tax_id[:8],
        "branch": tax_id[8:12],
        "check_digits": tax_id[12:],
        "street_type": "Rua",
        "street_name": street_name,
        "house_number": house_number,
        "district": "Centro",
        "town": "Vila",
        "state": "XX",
    } | overrides


def contract(
    contract_id: str | None, agency_id, supplier_id, total_value, signed_on, **overrides
) -> dict:
    """Build a fact row. Pass it to `make_feed_rows` to get a feed row."""
    return {
        "contract_id": contract_id,
        "contract_no": contract_id and contract_id.lower(),
        "agency_id": agency_id,
        "supplier_id": supplier_id,
        "method_id": 2,
        "total_value": total_value,
        "signed_on": signed_on,
    } | overrides


def make_feed_rows(*contracts: dict) -> list[dict]:
    """Convert contracts to feed rows, assigning ``feed_id`` in the order given."""
    defaults = {"received_at": datetime(2026, 4, 1)}
    return [
        defaults | row | {"feed_id": feed_id}
        for feed_id, row in enumerate(contracts, start=1)
    ]
