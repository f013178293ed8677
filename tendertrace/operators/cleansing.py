"""Row-level cleansing of supplier and contract records. Invalid values never fail a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.functions.tax_ids import person_type, tax_digits
from tendertrace.functions.values import null_to_zero, strict_date
from tendertrace.model import AMOUNT_COLUMNS, DATE_COLUMNS


def clean_suppliers(suppliers: DataFrame) -> DataFrame:
    """Trim ids, classify suppliers as companies or individuals, and prefer the legal name."""
    return suppliers.select(
        F.expr("supplier_id AS raw_id"),
        F.expr("trim(supplier_id) AS supplier_id"),
        tax_digits("supplier_id").alias("tax_digits"),
        person_type("supplier_id").alias("person_type"),
        F.expr("coalesce(legal_name, supplier) AS name"),
    )


def parse_dates(contracts: DataFrame) -> DataFrame:
    """Parse the contracts' date strings; malformed values become null."""
    return contracts.withColumns(
        {name: strict_date(name) for name in DATE_COLUMNS if name in contracts.columns}
    )


def fill_amounts(contracts: DataFrame) -> DataFrame:
    """Fill nulls in the three amount columns with 0, matching how the loaders store them."""
    return contracts.withColumns({name: null_to_zero(name) for name in AMOUNT_COLUMNS})


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """Parse dates, fill null amounts, and count unparseable dates in ``n_bad_dates``."""
    date_count_expr = " + ".join(
        f"CAST({name} IS NOT NULL AS bigint)" for name in DATE_COLUMNS
    )
    cleaned = fill_amounts(
        parse_dates(contracts.selectExpr("*", f"{date_count_expr} AS _n_written"))
    )
    return cleaned.selectExpr(
        *contracts.columns, f"_n_written - ({date_count_expr}) AS n_bad_dates"
    )
