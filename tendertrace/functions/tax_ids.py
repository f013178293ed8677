"""Brazilian tax ids: 14 digits for a company (CNPJ: 8 root, 4 branch, 2 check), 11 for a person (CPF)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPANY_DIGITS = 14
PERSON_DIGITS = 11
ROOT_DIGITS = 8


def tax_digits(tax_id: str) -> Column:
    """Strip non-digit characters from a tax id, preserving leading zeros."""
    return F.regexp_replace(tax_id, "[^0-9]", "")


def is_company(tax_id: str) -> Column:
    """Check whether a tax id belongs to a company based on its digit count. Check digits are not validated."""
    return F.length(tax_digits(tax_id)) == COMPANY_DIGITS


def person_type(tax_id: str) -> Column:
    """Return ``PJ`` for a company and ``PF`` otherwise."""
    return F.when(is_company(tax_id), "PJ").otherwise("PF")


def company_root(tax_id: str) -> Column:
    """Return the root digits shared by all branches of a company, or null for non-company ids."""
    return F.when(is_company(tax_id), F.substring(tax_digits(tax_id), 1, ROOT_DIGITS))
